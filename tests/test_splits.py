"""Tests for the size, reproducibility and independence of splits and samples."""

from collections import Counter
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from foldline.operators import splits
from foldline.plans.images.pictures import sample_test_cards
from tests.comparing import collect_sorted_rows


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.range(129).withColumn(
        "y", F.expr("CASE WHEN id < 100 THEN 'a' WHEN id < 125 THEN 'b' ELSE 'c' END")
    )


@pytest.mark.parametrize("boundary", ["train", "test"])
def test_time_split_assigns_cutoff_to_configured_subset(table, boundary):
    df = table(
        "ts timestamp_ntz", [datetime(2015, 1, day) for day in (1, 2, 3)] + [None]
    )
    split_df = splits.time_split(df, "ts", "2015-01-02", boundary)
    assert [subset for _, subset in collect_sorted_rows(split_df)] == [
        None,
        "train",
        boundary,
        "test",
    ]


def test_expanding_folds_leave_a_gap(spark):
    df = spark.range(11).withColumn("series", F.col("id") < 10)
    folds_pdf = (
        splits.expanding_folds(df, ["id"], k=2, test_size=2, gap=1, by=["series"])
        .toPandas()
        .sort_values("id")
    )
    assert folds_pdf.test_fold.fillna(-1).tolist() == [-1] * 6 + [0, 0, 1, 1, -1]
    assert folds_pdf.first_train_fold.fillna(-1).tolist() == [0] * 5 + [1, 1] + [-1] * 4
    assert folds_pdf.too_short.tolist() == [False] * 10 + [True]


def test_stratified_split_has_exact_sizes_regardless_of_partitioning(
    labelled, large_scale
):
    def collect_split(df, seed=42):
        return collect_sorted_rows(
            splits.stratified_split(df, "y", "id", seed=seed).select(
                "id", "y", "subset"
            )
        )

    rows = collect_split(labelled.repartition(1))
    sizes = Counter(row[1:] for row in rows)
    sizes_by_label = [
        [sizes[y, subset] for subset in ("train", "val", "test")] for y in "abc"
    ]
    assert sizes_by_label == [[81, 9, 10], [20, 2, 3], [4, 0, 0]]
    assert (
        collect_split(labelled.repartition(7))
        == rows
        != collect_split(labelled, seed=43)
    )


def test_classes_are_sampled_uniformly(labelled):
    samples_pdf = splits.sample_class_uniform(labelled, "y", "id", 3000).toPandas()
    assert sorted(samples_pdf.draw_no) == list(range(3000))
    assert samples_pdf.y.value_counts().between(900, 1100).all()
    assert (
        samples_pdf[samples_pdf.y == "c"]
        .id.value_counts()
        .reindex(range(125, 129))
        .between(200, 300)
        .all()
    )


def test_sampled_cards_come_from_test_directories(spark, odd_dir):
    samples = collect_sorted_rows(sample_test_cards(spark, odd_dir))
    assert [sample[0] for sample in samples] == list(range(10))
    for _, class_name, path, class_size in samples:
        assert path.startswith(f"test/{class_name}/") and class_size == (
            6 if class_name == "ace of clubs" else 1
        )
