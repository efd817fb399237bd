"""Column profiles and histograms of the tabular inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from foldline.operators.profile import histogram, profile_columns
from foldline.operators.shaping import union_tables, union_tagged
from foldline.plans.loans.applications import NUMERIC_COLUMNS, read_training_loans
from foldline.runtime import map_concurrently
from foldline.sources.tables import read_table


def column_profile(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("loans", "wellbeing", "fertilizer"),
) -> DataFrame:
    """Return the type category, missing-value ratio and distinct count of every column in ``tables``."""
    return union_tagged(
        {name: profile_columns(read_table(spark, data_dir, name)) for name in tables},
        "table_name",
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms: 40 bins per numeric column of the training loans and 100 for the power load."""
    histogram_specs = [
        (read_training_loans(spark, data_dir), NUMERIC_COLUMNS, 40),
        (read_table(spark, data_dir, "hourly_load"), ["load_mw"], 100),
    ]
    return union_tables(
        *map_concurrently(spark, lambda spec: histogram(*spec), histogram_specs)
    )
