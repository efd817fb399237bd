"""Tests that approximate queries stay within their error bounds and return exact counts."""

import numpy as np
import pandas as pd
import pytest

from foldline.operators.profile import approximate_distinct
from foldline.plans.load.statistics import approximate_outlier_fences
from foldline.plans.reviews.corpus import estimate_distinct_counts
from tests.comparing import assert_matches_sql


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(values, estimate, probability):
    assert estimate in values
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_outlier_fences(spark, folder):
    readings = pd.read_parquet(f"{folder}/hourly_load.parquet")
    zones = {
        zone: loads.to_numpy()
        for zone, loads in readings[np.isfinite(readings.load_mw)]
        .groupby("zone_id")
        .load_mw
    }
    fences = approximate_outlier_fences(spark, folder).collect()
    assert sorted(row.zone_id for row in fences) == sorted(zones)
    for row in fences:
        loads, iqr_margin = zones[row.zone_id], 1.5 * (row.q3 - row.q1)
        for estimate, probability in (
            (row.q1, 0.25),
            (row.median, 0.5),
            (row.q3, 0.75),
        ):
            assert_near_quantile(loads, estimate, probability)
        assert (row.n, row.lower_fence, row.upper_fence) == (
            len(loads),
            row.q1 - iqr_margin,
            row.q3 + iqr_margin,
        )
        assert (
            row.n_outliers
            == ((loads < row.lower_fence) | (loads > row.upper_fence)).sum()
        )


def test_distinct_counts_are_exact_at_low_cardinality(spark, folder):
    expected_sql = """
        SELECT score, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users,
            count(DISTINCT product_id) AS n_products, count(DISTINCT review_text) AS n_texts
        FROM reviews WHERE score IS NOT NULL GROUP BY score"""
    assert_matches_sql(estimate_distinct_counts(spark, folder), expected_sql, folder)


def test_duplicates_do_not_change_high_cardinality_estimate(spark):
    ids_df = spark.range(200_000, numPartitions=3)
    estimate, estimate_with_duplicates = (
        df.agg(approximate_distinct("id")).first()[0]
        for df in (ids_df, ids_df.union(ids_df).repartition(7))
    )
    assert estimate == estimate_with_duplicates == pytest.approx(200_000, rel=0.03)
