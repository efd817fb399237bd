"""Tests for ``materialize``, including shuffle file cleanup on executor disks."""

import time
from pathlib import Path

from pyspark import SparkFiles, StorageLevel, cloudpickle
from foldline.models.boosting import BoostSettings
from foldline.runtime import materialize


def find_block_manager_dir(spark):
    """Identify this session's block manager directory among those on the host by persisting a marker block."""
    marker_rdd = spark.sparkContext.parallelize([0], 1)
    local_dir = Path(SparkFiles.getRootDirectory()).parents[1]
    pattern = f"blockmgr-*/*/rdd_{marker_rdd.id()}_0"
    existing_blocks = set(local_dir.glob(pattern))
    marker_rdd.persist(StorageLevel.DISK_ONLY).count()
    (block,) = set(local_dir.glob(pattern)) - existing_blocks
    return block.parents[1]


def test_materialize_cleans_up_shuffle_files(spark):
    block_manager_dir = find_block_manager_dir(spark)

    def list_shuffle_files():
        return set(block_manager_dir.glob("*/shuffle_*.data"))

    existing_files = list_shuffle_files()
    counts_df = (
        spark.range(1000).repartition(3).selectExpr("id % 10 AS k").groupBy("k").count()
    )
    materialized_df = materialize(counts_df)
    deadline = time.monotonic() + 10
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files
    assert (
        sorted(materialized_df.collect())
        == sorted(counts_df.collect())
        == [(k, 100) for k in range(10)]
    )
    assert list_shuffle_files() - existing_files


def test_materialize_is_picklable():
    assert callable(cloudpickle.loads(cloudpickle.dumps(materialize)))
