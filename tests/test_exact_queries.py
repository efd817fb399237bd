"""Tests that every query with an exact result matches its DuckDB reference SQL."""

import pytest
from foldline.plans.fertilizer import plots
from foldline.plans.fertilizer import sql as fertilizer_sql
from foldline.plans.images import pictures
from foldline.plans.images import sql as images_sql
from foldline.plans.load import readings, statistics
from foldline.plans.load import sql as load_sql
from foldline.plans.loans import exploration, intake
from foldline.plans.loans import sql as loans_sql
from foldline.plans.overview import profiles
from foldline.plans.overview import sql as overview_sql
from foldline.plans.reviews import corpus, sentiment
from foldline.plans.reviews import sql as reviews_sql
from foldline.plans.runs import analysis
from foldline.plans.runs import sql as runs_sql
from foldline.streaming import load as load_stream
from foldline.streaming import reviews as review_stream
from foldline.streaming import sql as streaming_sql
from tests.comparing import assert_matches_sql

QUERIES = [
    (readings.ingest_series, load_sql.ROW_STATUSES),
    (statistics.zone_overview, load_sql.ZONE_OVERVIEW),
    (statistics.first_and_last_rows, load_sql.FIRST_AND_LAST_ROWS),
    (statistics.load_boxes, load_sql.LOAD_BOXPLOT_STATS),
    (statistics.baseline_errors, load_sql.BASELINE_ERRORS),
    (statistics.best_and_worst_days, load_sql.BEST_AND_WORST_DAYS),
    (statistics.outages, load_sql.OUTAGES),
    (statistics.worst_day_curves, load_sql.WORST_DAY_CURVES),
    (load_stream.replay_series_upsert, streaming_sql.CURRENT_SERIES),
    (load_stream.replay_error_monitor, streaming_sql.HOURLY_PROFILE_ERRORS),
    (profiles.column_profile, overview_sql.COLUMN_PROFILE),
    (profiles.numeric_histograms, overview_sql.NUMERIC_HISTOGRAMS),
    (intake.ingest_applications, loans_sql.INGESTED_APPLICATIONS),
    (intake.file_schemas, loans_sql.FILE_SCHEMAS),
    (exploration.describe_loans, loans_sql.SUMMARY_STATISTICS),
    (exploration.repayment_rates, loans_sql.REPAYMENT_RATES),
    (exploration.label_balance, loans_sql.CLASS_BALANCE),
    (exploration.number_auc, loans_sql.NUMERIC_AUC),
    (plots.category_frequencies, fertilizer_sql.CATEGORY_FREQUENCIES),
    (plots.measure_correlations, fertilizer_sql.MEASURE_CORRELATIONS),
    (plots.measure_outliers, fertilizer_sql.MEASURE_OUTLIERS),
    (plots.model_input, fertilizer_sql.MODEL_INPUT),
    (analysis.top_classes, runs_sql.TOP_CLASSES),
    (analysis.binary_metrics, runs_sql.BINARY_METRICS),
    (analysis.last_confusion_matrices, runs_sql.LAST_CONFUSION_MATRICES),
    (analysis.ranking_quality, runs_sql.RANKING_METRICS),
    (analysis.training_history, runs_sql.TRAINING_HISTORY),
    (analysis.early_stopping, runs_sql.EARLY_STOPPING),
    (analysis.best_score_summary, runs_sql.BEST_SCORE_SUMMARY),
    (corpus.export_and_reload, reviews_sql.EXPORTED_REVIEWS),
    (corpus.rating_counts, reviews_sql.RATING_COUNTS),
    (corpus.review_tokens, reviews_sql.REVIEW_TOKENS),
    (corpus.word_classes, reviews_sql.POS_TAGS),
    (corpus.named_entities, reviews_sql.NAMED_ENTITIES),
    (sentiment.lexicon_sentiment, reviews_sql.LEXICON_SENTIMENT),
    (sentiment.model_sentiment, reviews_sql.MODEL_SENTIMENT),
    (sentiment.run_sentiment_scoring, reviews_sql.SCORED_REVIEWS),
    (sentiment.sentiment_by_rating, reviews_sql.SENTIMENT_BY_RATING),
    (sentiment.score_pairs, reviews_sql.SCORE_PAIRS),
    (sentiment.extreme_reviews, reviews_sql.EXTREME_REVIEWS),
    (review_stream.replay_review_scoring, streaming_sql.PRODUCT_SENTIMENT),
    (pictures.folder_index, images_sql.FOLDER_INDEX),
]

parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"), QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, data_dir, capsys, query, sql):
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, sql, data_dir)
    result_df.explain()
    plan = capsys.readouterr().out
    assert not [
        slow_op
        for slow_op in ("EvalPython", "CartesianProduct", "NestedLoopJoin")
        if slow_op in plan
    ]


@parametrize_queries
def test_matches_sql_on_edge_cases_without_broadcasts(
    spark, odd_dir, large_scale, query, sql
):
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)
