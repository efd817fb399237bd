"""Columns and readers for the ``loans`` table, whose origins are ``train``, ``test`` and ``extra`` (training only)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.sources.tables import read_table

KEY = "loan_id"
LABEL = "loan_paid_back"
ORIGINS = ("train", "test", "extra")
NUMERIC_COLUMNS = (
    "annual_income",
    "debt_to_income_ratio",
    "credit_score",
    "loan_amount",
    "interest_rate",
)
CATEGORICAL_COLUMNS = (
    "gender",
    "marital_status",
    "education_level",
    "employment_status",
    "loan_purpose",
    "grade_subgrade",
)


def is_labelled() -> Column:
    """Return a predicate that is true for loans with a valid repayment label (0 or 1)."""
    return F.col(LABEL).isin(0, 1)


def read_loans(spark: SparkSession, data_dir: str, verify: bool = False) -> DataFrame:
    """Read the loans of all origins."""
    return read_table(spark, data_dir, "loans", verify=verify)


def read_training_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loans with origin ``train``, including unlabelled ones."""
    return read_loans(spark, data_dir).filter(F.col("origin") == "train")
