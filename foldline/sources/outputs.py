"""Manage job outputs: named tables, exports, models and reports under one directory."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.runtime import map_concurrently, new_scratch_path
from foldline.sources import storage

log = logging.getLogger(__name__)

HISTORY_SCHEMA = "run bigint, step int, metric string, value double"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, replacing any previous version, and read it back."""
    df.write.mode("append").parquet(storage.claim_output_folder(df.sparkSession, path))
    log.info("Wrote %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class OutputFolder:
    """A job's output directory. Rerunning the job replaces only its own outputs.

    The location defaults to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = location or new_scratch_path(spark, "output")

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.location}/{name}"

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back, so downstream steps do not recompute it."""
        return write_table(df, self.path(name))

    def tables(self, **dfs_by_name: DataFrame) -> list[DataFrame]:
        """Write several independent tables concurrently."""
        return map_concurrently(
            self.spark, lambda entry: self.table(*entry), dfs_by_name.items()
        )

    def report(self, name: str, **metrics: Any) -> None:
        """Log metrics and save them to ``NAME.json``."""
        log.info("%s: %s", name, metrics)
        storage.write_json(self.spark, self.path(f"{name}.json"), metrics)

    def report_counts(
        self, name: str, df: DataFrame, conditions: Mapping[str, Column], **metrics: Any
    ) -> None:
        """Count the rows matching each named condition in one pass, and report the counts along with ``metrics``."""
        counts = df.agg(
            *[F.count_if(condition) for condition in conditions.values()]
        ).first()
        self.report(name, **dict(zip(conditions, counts)), **metrics)


def write_history(history: DataFrame, path: str, run_col: str, step_col: str) -> None:
    """Write per-step metrics in long format (run, step, metric, value), so new metrics need no schema change."""
    metrics = [
        F.col(name).cast("double")
        for name in history.columns
        if name not in (run_col, step_col)
    ]
    wide_df = history.select(
        F.col(run_col).cast("bigint").alias("run"),
        F.col(step_col).cast("int").alias("step"),
        *metrics,
    )
    write_table(wide_df.unpivot(["run", "step"], None, "metric", "value"), path)


def read_history(spark: SparkSession, path: str, metrics: Sequence[str]) -> DataFrame:
    """Read a metrics history, pivoted to one row per run and step and one column per metric."""
    long_df = spark.read.schema(HISTORY_SCHEMA).parquet(path)
    metric_cols = [
        F.max(F.when(F.col("metric") == name, F.col("value"))).alias(name)
        for name in metrics
    ]
    return long_df.groupBy("run", "step").agg(*metric_cols)
