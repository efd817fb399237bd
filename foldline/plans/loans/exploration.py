"""Exploratory analysis of the loans: distributions, repayment rates and univariate AUC of the numeric features."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.functions.columns import name_at, index_of
from foldline.operators.metrics import roc_auc
from foldline.operators.profile import class_weights, describe, target_rate_by_category
from foldline.operators.shaping import unpivot_columns
from foldline.plans.loans.applications import (
    LABEL,
    NUMERIC_COLUMNS,
    is_labelled,
    read_loans,
    read_training_loans,
)
from foldline.runtime import create_small_df

_SCOPES = ("pooled", "train", "extra")


def describe_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of the training loans' numeric columns and label."""
    return describe(read_training_loans(spark, data_dir), [*NUMERIC_COLUMNS, LABEL])


def repayment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank grades and employment statuses by repayment rate, lowest first."""
    labelled = read_training_loans(spark, data_dir).filter(is_labelled())
    rates = target_rate_by_category(
        labelled, ["grade_subgrade", "employment_status"], LABEL
    )
    return rates.withColumnRenamed("rate", "repayment_rate")


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training loans per label and compute the class weights that balance them."""
    return class_weights(read_training_loans(spark, data_dir), LABEL)


def number_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each numeric column as a repayment score, per labelled origin and pooled."""
    loans = read_loans(spark, data_dir).filter(
        F.col("origin").isin(*_SCOPES[1:]) & is_labelled()
    )
    scoped = loans.withColumn(
        "scope_no", F.explode(F.array(F.lit(0), index_of(_SCOPES, "origin")))
    )
    group_keys = ["column_no", "scope_no"]
    auc_df = roc_auc(
        unpivot_columns(scoped, NUMERIC_COLUMNS, [LABEL, "scope_no"]),
        LABEL,
        "value",
        group_keys,
    )
    all_groups = create_small_df(
        spark,
        product(range(len(NUMERIC_COLUMNS)), range(len(_SCOPES))),
        "column_no int, scope_no int",
    )
    return (
        all_groups.join(F.broadcast(auc_df), group_keys, "left")
        .fillna(0, ["n_positive", "n_negative"])
        .select(
            name_at(NUMERIC_COLUMNS, "column_no").alias("score_name"),
            name_at(_SCOPES, "scope_no").alias("scope"),
            "n_positive",
            "n_negative",
            "auc",
        )
    )
