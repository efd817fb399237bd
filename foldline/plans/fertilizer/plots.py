"""Exploratory analysis and feature engineering for the ``fertilizer`` table of field plots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.functions.categories import category_text
from foldline.models.inputs import FeatureEncoder
from foldline.operators.encoders import UNKNOWN_CODE, fit_vocabulary, ordinal_encode
from foldline.operators.profile import correlation_matrix, value_counts
from foldline.operators.quantiles import iqr_outliers
from foldline.sources.outputs import OutputFolder
from foldline.sources.tables import read_table

KEY = "plot_id"
LABEL = "fertilizer_name"
MEASURES = (
    "temparature",
    "humidity",
    "moisture",
    "nitrogen",
    "potassium",
    "phosphorous",
)
CATEGORIES = ("soil_type", "crop_type")


def _read_training_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fertilizer").filter(F.col("origin") == "train")


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share and rank of each soil type, crop type and fertilizer in the training set."""
    counts_df = value_counts(
        _read_training_plots(spark, data_dir), [*CATEGORIES, LABEL]
    )
    return counts_df.withColumn("is_most_frequent", F.col("count_rank") == 1)


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of the soil and climate measures in the training set."""
    return correlation_matrix(_read_training_plots(spark, data_dir), MEASURES)


def measure_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IQR outliers in the training set, one row per plot and outlying measure."""
    outliers_df = iqr_outliers(_read_training_plots(spark, data_dir), MEASURES, KEY)
    return outliers_df.withColumnRenamed("value", "measured")


def model_input(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each plot's category codes, label id and 14 non-null ``features``, fitted on the training set only.

    The features are the imputed measures, their missing indicators, and the two category codes offset by one, so
    that an unseen category is 0. Writes the codes and label ids to ``vocabulary`` and reports the ``fill_values``.
    """
    outputs = OutputFolder(spark, output_dir)
    plots_df = read_table(spark, data_dir, "fertilizer").withColumns(
        {name: category_text(name) for name in CATEGORIES}
    )
    train_df = plots_df.filter(F.col("origin") == "train")
    vocabulary = fit_vocabulary(train_df, [*CATEGORIES, LABEL])
    encoder = FeatureEncoder.fit(train_df, MEASURES)
    outputs.table("vocabulary", vocabulary.named().drop("n"))
    outputs.report("fill_values", **encoder.fills)
    soil_code = F.col("soil_type_code")
    crop_code = F.col("crop_type_code")
    return ordinal_encode(plots_df, vocabulary, KEY).select(
        KEY,
        "origin",
        soil_code.alias("soil_code"),
        crop_code.alias("crop_code"),
        F.nullif(F.col(f"{LABEL}_code"), F.lit(UNKNOWN_CODE)).alias("label_id"),
        F.concat(
            encoder.values(plots_df), F.array(soil_code + 1.0, crop_code + 1.0)
        ).alias("features"),
    )
