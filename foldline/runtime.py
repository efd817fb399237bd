"""Utilities for checkpointing, temporary storage and concurrent Spark job submission."""

from __future__ import annotations

import gc
import math
import tempfile
import threading
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS_SETTING = "spark.foldline.concurrentJobs"
DEFAULT_CONCURRENT_JOBS = 8
# Minimum seconds between forced garbage collections, and the maximum fraction of wall time spent on them.
_SWEEP_SECONDS, _SWEEP_SHARE = 10.0, 0.03


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="foldline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


class _CleanupTrigger:
    """Forces garbage collection so that Spark cleans up unreferenced shuffles, broadcasts and checkpoints.

    Spark's ContextCleaner only detects them after a GC, which may not run for 30 minutes on a mostly idle driver.
    """

    def __init__(self) -> None:
        self._turn = threading.Lock()
        self._ended = time.monotonic()
        self._took = 0.0

    def __reduce__(self) -> tuple:
        """Pickle as a new instance: task closures may capture this object, and its lock is not picklable."""
        return _CleanupTrigger, ()

    def sweep_if_due(self, spark: SparkSession) -> None:
        with self._turn:
            start_time = time.monotonic()
            if start_time - self._ended >= max(
                _SWEEP_SECONDS, self._took / _SWEEP_SHARE
            ):
                gc.collect()
                spark._jvm.System.gc()
                self._ended = time.monotonic()
                self._took = self._ended - start_time


_CLEANUP_TRIGGER = _CleanupTrigger()


@contextmanager
def sweeping(spark: SparkSession) -> Iterator[None]:
    """Clean up unused shuffle files in a background thread during a long call that runs many Spark jobs."""
    stop_event = threading.Event()

    def run_cleanup_loop() -> None:
        while not stop_event.wait(_SWEEP_SECONDS / 4):
            _CLEANUP_TRIGGER.sweep_if_due(spark)

    cleanup_thread = threading.Thread(target=run_cleanup_loop, daemon=True)
    cleanup_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        cleanup_thread.join()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, preserving its partitioning and surviving executor loss.

    Upstream shuffle files are no longer needed, so they are cleaned up immediately. They belong to a copy of
    the plan, so ``df`` itself is unaffected.
    """
    get_shared_dir(df.sparkSession)
    _CLEANUP_TRIGGER.sweep_if_due(df.sparkSession)
    df_copy = df.select("*")
    checkpointed = df_copy.checkpoint()
    df_copy.rdd.cleanShuffleDependencies()
    return checkpointed


def _delete_app_dir(spark: SparkSession, folder: str) -> None:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


def _get_checkpoint_path(checkpointed: DataFrame) -> str:
    return checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()


class RollingCheckpoint:
    """Checkpoints successive DataFrames, retaining only the latest."""

    def __init__(self) -> None:
        self._written: str | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Delete the previous checkpoint, then checkpoint ``df``, which must not depend on the deleted one."""
        if self._written:
            _delete_app_dir(df.sparkSession, self._written)
        checkpointed = materialize(df)
        self._written = _get_checkpoint_path(checkpointed)
        return checkpointed


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores ahead of expensive per-row processing.

    A scan with more partitions than cores is returned unchanged to avoid shuffling large inputs.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path in the shared directory and delete it on exit."""
    folder = new_scratch_path(spark, "temporary")
    try:
        yield folder
    finally:
        _delete_app_dir(spark, folder)


class CheckpointScope(ExitStack):
    """Context manager that materializes DataFrames and deletes their files on exit."""

    def store(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` for the lifetime of this scope."""
        checkpointed = materialize(df)
        self.callback(
            _delete_app_dir, df.sparkSession, _get_checkpoint_path(checkpointed)
        )
        return checkpointed

    def store_columns(self, df: DataFrame) -> DataFrame:
        """Write a wide DataFrame to temporary Parquet files and read it back.

        This loses the partitioning, but is far smaller than a checkpoint and supports column pruning.
        """
        spark = df.sparkSession
        folder = self.enter_context(temporary_folder(spark))
        with sweeping(spark):
            df.write.parquet(folder, compression="zstd")
        return spark.read.schema(df.schema).parquet(folder)


def choose_task_count(total_size: int, min_task_size: int, max_task_size: int) -> int:
    """Choose the number of tasks for a repeatedly run job with a workload of ``total_size``.

    Task count and task size grow together, from ``min_task_size`` (the smallest worthwhile task) up to
    ``max_task_size``. Cluster size is ignored, so partition-dependent results are reproducible across clusters.
    """
    return max(
        math.ceil(math.sqrt(total_size / min_task_size)),
        math.ceil(total_size / max_task_size),
        1,
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side values, such as settings or scores."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list:
    """Collect a small DataFrame, such as a class list, raising ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"More than {limit} {description}.")
    return rows


class WeightedSemaphore:
    """Limits the total weight of the work that threads run concurrently."""

    def __init__(self) -> None:
        self._queue = threading.Lock()
        self._released = threading.Condition()
        self._taken = 0

    @contextmanager
    def share(self, weight: int, limit: int) -> Iterator[None]:
        """Block until ``weight`` fits within ``limit`` and hold it until exit. Work over the limit runs alone."""
        with self._queue, self._released:
            self._released.wait_for(
                lambda: not self._taken or self._taken + weight <= limit
            )
            self._taken += weight
        try:
            yield
        finally:
            with self._released:
                self._taken -= weight
                self._released.notify_all()


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Map ``func`` over ``items`` in a thread pool to submit Spark jobs concurrently, preserving result order."""
    max_workers = int(
        spark.conf.get(CONCURRENT_JOBS_SETTING, str(DEFAULT_CONCURRENT_JOBS))
    )
    get_shared_dir(spark)
    pool = ThreadPoolExecutor(max_workers)
    try:
        # Wrap once per item so that each gets its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps, submitting their Spark jobs concurrently, and return the results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
