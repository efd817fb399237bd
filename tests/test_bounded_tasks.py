"""Tests that partition sizes stay bounded when grouping by high-cardinality keys."""

import pytest
from pyspark.sql import functions as F

from foldline.operators import ordering
from tests.comparing import assert_rows


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(ordering, "_GROUPED_ROWS", (500, 500), raising=False)
    monkeypatch.setattr(ordering, "_SIZING_SHARE", 1.0, raising=False)


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_large_partition_is_split_for_grouping(spark):
    df = spark.range(4000, numPartitions=1).withColumn("key", F.col("id") % 3990)
    latest_df = ordering.get_latest_rows(df, ["key"], "id")
    assert_rows(latest_df, [(i % 3990, i) for i in range(10, 4000)])
    assert max_partition_rows(latest_df) < 600


def test_hot_key_is_distributed_across_partitions(spark):
    df = spark.range(4000, numPartitions=1).withColumn("key", F.least("id", F.lit(2)))
    assert max_partition_rows(ordering.repartition_for_grouping(df, ["key"])) < 600
    assert_rows(
        ordering.get_latest_rows(df, ["key"], "id", "n"),
        [(0, 0, 1), (1, 1, 1), (2, 3999, 3998)],
    )
