"""Streaming sources for the declared tables, and a helper for starting queries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from foldline.runtime import new_scratch_path
from foldline.sources import storage
from foldline.sources.files import relative_path
from foldline.sources.outputs import OutputFolder

REPLAY_BATCHES = 3
_FILES_PER_SMALL_BATCH = 4
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in a directory, using an explicit schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def read_binary_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the files that land under ``root`` as ``file_path`` and ``content``.

    Spark skips empty files and names that start with a dot or an underscore, treating them as incomplete. To
    stream all files regardless of name, write them as Parquet rows and use ``read_parquet_stream``.
    """
    files = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(root, recursiveFileLookup=True)
    )
    return files.select(relative_path(spark, root, F.col("path")), "content")


def replay_as_stream(
    df: DataFrame, batches: int = REPLAY_BATCHES, order: str | None = None
) -> DataFrame:
    """Replay a static DataFrame unchanged as roughly ``batches`` micro-batches, sequenced by the ``order`` column.

    Large inputs are not shuffled unless ``order`` is set.
    """
    spark = df.sparkSession
    n_partitions = df.rdd.getNumPartitions()
    n_files = max(n_partitions, batches * _FILES_PER_SMALL_BATCH)
    if order:
        df = df.repartitionByRange(n_files, order)
    elif n_partitions < n_files:
        df = df.repartition(n_files)
    staging_dir = new_scratch_path(spark, "replay")
    df.write.parquet(staging_dir)
    # Spark's file source processes files by modification time, oldest first.
    files = [
        f"{staging_dir}/{name}"
        for name in storage.list_names(spark, staging_dir)
        if name.endswith(".parquet")
    ]
    storage.set_ascending_mtimes(spark, files)
    return read_parquet_stream(
        spark, staging_dir, df.schema, math.ceil(len(files) / batches)
    )


def start(
    writer: DataStreamWriter, outputs: OutputFolder, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or uses ``availableNow`` if no interval is given.

    The checkpoint is stored in the output directory so that it stays in sync with the output.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", outputs.path("progress"))
        .trigger(**trigger)
        .start()
    )
