"""Idempotent Parquet sinks that write each micro-batch exactly once, even if Spark replays it after a restart."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from foldline.sources import storage
from foldline.sources.outputs import write_table

# Number of directories, each covering the same number of batches, that are compacted into one.
COMPACTION_FAN_IN = 8


def _is_complete(spark: SparkSession, folder: str) -> bool:
    return storage.exists(spark, f"{folder}/_SUCCESS")


def _write_idempotent(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` and read it back. Committed output is never rewritten, so readers never see it disappear."""
    spark = df.sparkSession
    return (
        spark.read.schema(df.schema).parquet(folder)
        if _is_complete(spark, folder)
        else write_table(df, folder)
    )


def append_batch(batch_df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Idempotently write a batch to its own partition and return the stored rows."""
    return _write_idempotent(batch_df, f"{path}/batch_id={batch_id}")


class UpsertTable:
    """A merge-on-read table with one row per key, stored as per-batch changes.

    The ``merge_exprs`` aggregates reduce each key's rows to one and must support re-aggregating their own output.
    Each batch writes only its changes. Every eighth batch also compacts the last eight directories into one, every
    64th compacts the last eight of those, and so on, which keeps read and write amplification logarithmic. Files
    are sorted by key, so a filter on the leading key columns can skip most of them.
    """

    def __init__(
        self, path: str, schema: str, keys: Sequence[str], merge_exprs: Sequence[Column]
    ):
        self.path = path
        self._schema = schema
        self._keys = list(keys)
        self._combine = list(merge_exprs)

    def _folder(self, first_batch: int, last_batch: int) -> str:
        return f"{self.path}/batches-{first_batch:09d}-{last_batch:09d}"

    def _spans(self, spark: SparkSession) -> list[tuple[int, int]]:
        """Return each directory's (first, last) batch IDs, sorted by first ID, with wider ranges first on ties."""
        matches = (
            re.fullmatch(r"batches-(\d+)-(\d+)", name)
            for name in storage.list_names(spark, self.path)
        )
        return sorted(
            ((int(match[1]), int(match[2])) for match in matches if match),
            key=lambda span: (span[0], -span[1]),
        )

    def current_folders(self, spark: SparkSession, start_batch: int = 0) -> list[str]:
        """Return the fewest committed directories that cover all batches from ``start_batch`` onward.

        The directories they supersede can be safely deleted.
        """
        folders = []
        for first_batch, last_batch in self._spans(spark):
            if first_batch >= start_batch and _is_complete(
                spark, self._folder(first_batch, last_batch)
            ):
                folders.append(self._folder(first_batch, last_batch))
                start_batch = last_batch + 1
        return folders

    def changes(self, spark: SparkSession, start_batch: int = 0) -> DataFrame:
        """Read the unmerged changes, which may contain several rows per key."""
        folders = self.current_folders(spark, start_batch)
        return (
            spark.read.schema(self._schema).parquet(*folders)
            if folders
            else spark.createDataFrame([], self._schema)
        )

    def combined(self, changes: DataFrame) -> DataFrame:
        """Merge the changes into one row per key."""
        return changes.groupBy(*self._keys).agg(*self._combine)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest snapshot of the table, which is empty if nothing has been written yet."""
        return self.combined(self.changes(spark))

    def _store(
        self, changes: DataFrame, first_batch: int, last_batch: int
    ) -> DataFrame:
        return _write_idempotent(
            self.combined(changes).orderBy(*self._keys),
            self._folder(first_batch, last_batch),
        )

    def upsert(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Idempotently upsert a batch, run any compaction that is due, and return the batch's stored, merged changes."""
        stored_changes = self._store(changes, batch_id, batch_id)
        compaction_span = COMPACTION_FAN_IN
        while (batch_id + 1) % compaction_span == 0:
            first_batch = batch_id + 1 - compaction_span
            self._store(
                self.changes(changes.sparkSession, first_batch), first_batch, batch_id
            )
            compaction_span *= COMPACTION_FAN_IN
        return stored_changes
