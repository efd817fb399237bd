"""Helpers for reading corpus tables and joining results to documents without column name collisions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.operators.joins import lookup_join


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def join_result(
    docs: DataFrame,
    result: DataFrame,
    on: Sequence[str] | Mapping[str, Column],
    how: str = "left",
) -> DataFrame:
    """Join ``docs``, nested in a ``row`` struct, to a ``result`` that has one row per join key.

    ``on`` lists the join key columns or maps their names to expressions over ``docs``. If ``result`` is measured
    to be small enough, it is broadcast to avoid shuffling the document texts.
    """
    keys = on if isinstance(on, Mapping) else {name: F.col(name) for name in on}
    rows = docs.select(
        F.struct("*").alias("row"), *[key.alias(name) for name, key in keys.items()]
    )
    return lookup_join(rows, result, list(keys), how=how)
