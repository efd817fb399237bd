"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import pytest

from foldline.operators.encoders import count_encode
from foldline.plans.images import pictures
from foldline.plans.load import statistics
from foldline.plans.reviews import sentiment
from foldline.runtime import repartition_small_scan
from foldline.sources.tables import read_table


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that executes a DataFrame and returns its final physical plan."""

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    yield get_final_plan
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def count_shuffles(plan):
    return plan.count("- Exchange ")


def test_three_lags_use_one_window_and_no_join(spark, tiny_dir, plan_of):
    plan = plan_of(statistics.baseline_forecast(spark, tiny_dir))
    assert (count_shuffles(plan), plan.count("- Window "), plan.count("Join")) == (
        2,
        1,
        0,
    )


def test_top_k_limit_is_applied_before_shuffle(spark, tiny_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        statistics.best_and_worst_days(spark, tiny_dir)
    )


def test_folder_index_prunes_content_column(spark, tiny_dir, plan_of):
    assert "content" not in plan_of(pictures.folder_index(spark, tiny_dir))


def test_both_scorers_share_one_tokenisation(spark, tiny_dir, plan_of):
    assert (
        plan_of(sentiment.score_pairs(spark, tiny_dir)).count("regexp_extract_all") == 1
    )


def test_review_scoring_does_not_shuffle(spark, tiny_dir, plan_of):
    scorers = sentiment.load_lexicon_scorer(
        spark, tiny_dir
    ), sentiment.load_model_scorer(spark, tiny_dir)
    scored_df = sentiment.score_reviews(
        read_table(spark, tiny_dir, "reviews"), *scorers, ["review_text"]
    )
    assert "Exchange" not in plan_of(scored_df)


def test_count_encode_reuses_broadcast_across_columns(spark, plan_of):
    df = spark.range(50).selectExpr(
        "id", *[f"id % {cardinality} AS c{cardinality}" for cardinality in range(2, 7)]
    )
    plan = plan_of(count_encode(df, df.columns[1:], "id"))
    assert (plan.count("- BroadcastExchange"), plan.count("- ReusedExchange")) == (1, 4)


def test_large_scan_is_not_repartitioned(spark):
    large_df = spark.range(
        1000, numPartitions=spark.sparkContext.defaultParallelism + 1
    )
    assert repartition_small_scan(large_df) is large_df
