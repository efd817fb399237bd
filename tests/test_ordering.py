"""Tests for ordering and window operators against pandas, using skewed groups."""

from math import nan

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from foldline.operators import ordering, profile
from foldline.operators.joins import BROADCAST_BYTES_SETTING
from tests.comparing import assert_rows

pytestmark = pytest.mark.usefixtures("large_scale")


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(0)
    groups = rng.choice(["hot", "b", "c"], 600, p=[0.8, 0.19, 0.01])
    return pd.DataFrame(
        {
            "id": range(601),
            "the group": [*groups.tolist(), "single"],
            "x": rng.integers(0, 150, 601) / 4,
        }
    )


@pytest.fixture(params=[1, 7], ids=["1 partition", "7 partitions"])
def df(request, spark, frame):
    return spark.createDataFrame(frame).repartition(request.param)


def test_with_row_position(df, frame):
    groups = frame.sort_values(["x", "id"], ascending=[False, True]).groupby(
        "the group"
    )["id"]
    expected = frame.assign(position=groups.cumcount(), size=groups.transform("size"))
    assert_rows(
        ordering.with_row_position(df, [F.desc("x"), "id"], ["the group"]),
        expected.values.tolist(),
    )


def test_row_numbering_distributes_large_group_across_partitions(spark):
    # Broadcasting the offsets preserves the partitioning used to number the rows.
    spark.conf.unset(BROADCAST_BYTES_SETTING)
    numbered_df = ordering.with_row_position(spark.range(40_000), ["id"])
    assert numbered_df.where("row_pos <> id OR n_rows <> 40000").isEmpty()
    assert (
        max(
            size
            for _, size in numbered_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 10_000
    )


def test_running_totals(df, frame):
    grouped_x = frame.groupby("the group")["x"]
    expected = frame.assign(
        before=grouped_x.cumsum() - frame.x, total=grouped_x.transform("sum")
    )
    assert_rows(
        ordering.running_totals(df, ["id"], ["x"], ["the group"]),
        expected.values.tolist(),
    )


@pytest.mark.parametrize("k", [3, 2000])
def test_top_k_rows(spark, frame, k):
    top_k_df = ordering.top_k_rows(
        spark.createDataFrame(frame), ["x", "id"], k, ["the group"]
    )
    ranked = frame.assign(
        place=frame.sort_values(["x", "id"]).groupby("the group").cumcount() + 1
    )
    assert_rows(top_k_df, ranked[ranked.place <= k].values.tolist())


def test_missing_values_sort_last_and_are_ignored_by_aggregates(table):
    df = table("id int, x double", [(1, nan), (2, 5), (3, 5), (4, 1)])
    assert [
        row.id for row in ordering.sort_rows(df, ["x", "id"], ascending=False).collect()
    ] == [3, 2, 4, 1]
    assert_rows(ordering.argmax_row(df, "x", "id"), [(2, 5)])
    assert_rows(profile.min_max_by_group(df, ["id", "x"]), [(1, 4, 1, 5)])
    assert_rows(
        profile.top_k_categories(df, ["id", "x"]), [("id", 1, 1, 1), ("x", 5, 2, 1)]
    )
