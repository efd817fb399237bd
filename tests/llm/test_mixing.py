"""Tests for source mixing with weighted fair queueing."""

import pytest
from pyspark.sql import functions as F

from foldline.llm import queries, sql
from foldline.llm.mixing import Mixture, assign_cyclic_weights
from tests.comparing import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, prose


@pytest.fixture(scope="module")
def docs(docs_of):
    """Return documents with skewed sources: one source holds half the rows, and another is null."""
    source = F.get(
        F.lit(["hot", "hot", "hot", "Z", "é", None]), (F.col("doc_id") % 6).cast("int")
    )
    return docs_of(
        [*EDGE_CASE_TEXTS, *(prose(i, 1 + i % 20) for i in range(400))]
    ).withColumn("source", source)


def test_targets_match_sql_and_are_met(spark, tiny_dir):
    actual = queries.source_mix(spark, tiny_dir).toArrow()
    assert_matches_sql(
        actual.select(["doc_id", "size", "source_size", "target"]),
        sql.SOURCE_TARGETS,
        tiny_dir,
    )
    report = actual.to_pandas()
    source_totals = report.groupby("source").agg({"taken": "sum", "target": "max"})
    assert (source_totals.taken - source_totals.target).abs().max() < report[
        "size"
    ].max()
    assert (
        0 <= 1.5 * report["size"].sum() - report.taken.sum() < report["size"].max()
        and report.copies.max() == 2
    )


def test_weights_are_assigned_in_code_point_order_with_nulls_last(docs):
    assert_rows(
        assign_cyclic_weights(docs, (5, 2, 1)),
        [("Z", 5.0), ("hot", 2.0), ("é", 1.0), (None, 5.0)],
    )


def test_schedule_is_ordered_by_virtual_finish_time(docs, large_scale):
    weights = {"Z": 5, "hot": 2, "é": 1, None: 5}
    size_by_source = dict.fromkeys(weights, 0)
    offset = 0
    finish_times = []
    for row in queries.build_training_mix(docs).schedule().orderBy("start").collect():
        assert row.start == offset and row.size > 0
        offset += row.size
        size_by_source[row.source] += row.size
        finish_times.append(size_by_source[row.source] / weights[row.source])
    assert finish_times == sorted(finish_times) and size_by_source[
        "hot"
    ] == pytest.approx(2 * size_by_source["é"], abs=40)


def test_copy_counts_match_report_regardless_of_partitioning(docs):
    copies = dict(
        queries.build_training_mix(docs.repartition(5))
        .report()
        .select("doc_id", "copies")
        .collect()
    )
    mixed = queries.build_training_mix(docs).documents()
    assert mixed.columns == docs.columns and [
        copies[doc_id] for doc_id in range(3)
    ] == [0, 0, 0]
    assert_rows(
        mixed, [row for row in collect_sorted_rows(docs) for _ in range(copies[row[0]])]
    )


def test_duplicate_rows_are_aggregated_and_unweighted_sources_are_excluded(table):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (None, "c", "x"), (2, "d", "y")]
    docs = table("doc_id long, text string, source string", rows)
    mix = Mixture(
        docs,
        table("source string, weight int", [("x", 3)]),
        budget_share=5.0,
        max_passes=3,
    )
    actual = mix.report().select("doc_id", "size", "target", "taken")
    assert_rows(actual, [(1, 4, 15.0, 12), (None, 1, 15.0, 3), (2, 1, 0.0, 0)])


def test_empty_input_returns_empty_report(docs):
    assert queries.build_training_mix(docs.limit(0)).report().count() == 0
