"""Tests for reshaping, cleaning and joining DataFrames."""

from math import inf, nan

import pytest
from pyspark.sql import functions as F

from foldline.operators import joins, shaping
from tests.comparing import assert_rows

MIXED_TYPES_SCHEMA = "id bigint, `a number` double, text string"


def test_project_rejects_unknown_columns(table):
    df = table(MIXED_TYPES_SCHEMA, [])
    assert shaping.project(df, drop=["text"], rename={"id": "key"}).columns == [
        "key",
        "a number",
    ]
    with pytest.raises(KeyError, match="txt"):
        shaping.project(df, drop=["txt"])


def test_select_by_type_and_cast_columns(table):
    df = table(MIXED_TYPES_SCHEMA, [(2**40, 1.5, "7"), (1, None, "x")])
    assert shaping.select_by_type(df, "integer", "float").columns == ["id", "a number"]
    assert_rows(
        shaping.cast_columns(df, {"id": "int", "text": "int"}),
        [(None, 1.5, 7), (1, None, None)],
    )


def test_ensure_columns_and_flatten_struct(table):
    df = shaping.ensure_columns(
        table("id int", [1]),
        {"id": F.lit(9), "scores": F.struct(F.lit(0.5).alias("pos"))},
    )
    assert shaping.flatten_struct(df, "scores", "lex_").first().asDict() == {
        "id": 1,
        "lex_pos": 0.5,
    }


def test_tagged_union_round_trips_with_empty_source(table):
    sources = {
        "train": table("id int, y int", [(1, 0)]),
        "test": table("id int", [2]),
        "extra": table("id int", []),
    }
    train_df, test_df, extra_df = shaping.split_tagged(
        shaping.union_tagged(sources), list(sources)
    ).values()
    assert_rows(train_df, [(1, 0)])
    assert_rows(test_df, [(2, None)])
    assert_rows(extra_df, [])


def test_unpivot_preserves_large_integer_precision(table):
    long_df = shaping.unpivot_columns(
        table(MIXED_TYPES_SCHEMA, [(2**60, -0.0, ""), (2**60 + 1, nan, "")]),
        ["id", "a number"],
    )
    assert_rows(long_df, [(0, str(2**60)), (0, str(2**60 + 1)), (1, "0.0"), (1, None)])


@pytest.mark.parametrize("frequency", [None, "n"])
@pytest.mark.parametrize("fits", [True, False])
def test_lookup_results_match_across_join_strategies(request, table, fits, frequency):
    if not fits:
        request.getfixturevalue("large_scale")
    df = table("id int, k string", [(1, "a"), (2, None), (3, "unknown")])
    lookup = joins.LookupTable(
        table("k string, v int, n bigint", [("a", 10, 5000), (None, 20, 1)]),
        ["k"],
        frequency,
    )
    assert lookup.fits_broadcast == fits
    assert_rows(
        lookup.attach(df).drop("n"), [(1, "a", 10), (2, None, 20), (3, "unknown", None)]
    )
    assert_rows(lookup.attach(df, "inner").select("id"), [(1,), (2,)])


def test_skewed_join_key_is_distributed_across_partitions(spark, large_scale):
    df = spark.range(60_000).withColumn(
        "k", F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id"))
    )
    joined_df = joins.lookup_join(df, df.groupBy("k").count(), ["k"], frequency="count")
    partition_sizes = [
        size
        for _, size in joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("count"))
        .collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 15_000


def test_lookup_without_keys_and_with_defaults(table):
    df = table("id int", [1, 2])
    assert_rows(joins.lookup_join(df, table("total int", [3]), []), [(1, 3), (2, 3)])
    assert_rows(
        joins.lookup_join(df, table("total int", []), [], defaults={"total": 0}),
        [(1, 0), (2, 0)],
    )
    assert_rows(joins.lookup_join(df, table("total int", []), [], how="inner"), [])


def test_attach_predictions_joins_on_key(table):
    df = table("id int", [1, 2, 3])
    predictions_df = table("id int, p double", [(3, 0.3), (1, 0.1)])
    joined_df = joins.attach_predictions(df, predictions_df, "id")
    assert_rows(joined_df, [(1, 0.1), (2, None), (3, 0.3)])
    with pytest.raises(ValueError, match="already"):
        joins.attach_predictions(joined_df, predictions_df, "id")
