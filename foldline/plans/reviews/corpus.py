"""Corpus processing for the ``reviews`` table: export, counts, tokenization, POS tagging and named entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.operators.profile import approximate_distinct, value_counts
from foldline.operators.shaping import project
from foldline.operators.tagging import chunk_entities, tag_tokens, tokenize
from foldline.runtime import repartition_small_scan
from foldline.sources.csv import scan_csv, write_csv
from foldline.sources.outputs import OutputFolder
from foldline.sources.tables import read_table

KEY = "review_id"
TEXT = "review_text"
PII_COLUMNS = ("user_id", "profile_name", "review_time")


def read_reviews(spark: SparkSession, data_dir: str, verify: bool = False) -> DataFrame:
    """Read the reviews without PII columns, repartitioning small inputs for text processing."""
    return repartition_small_scan(
        project(read_table(spark, data_dir, "reviews", verify=verify), drop=PII_COLUMNS)
    )


def export_and_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Export the reviews without PII columns to the ``reviews`` CSV directory and read them back.

    The round trip preserves free text, except that empty strings become null.
    """
    reviews = project(
        read_table(spark, data_dir, "reviews"), drop=PII_COLUMNS, rename={KEY: "id"}
    )
    path = OutputFolder(spark, output_dir).path("reviews")
    write_csv(reviews, path, single_file=single_file, quote_all=True)
    return scan_csv(spark, path, reviews.schema, multiline=True, line_end="\n")


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count, share of reviews and frequency rank for each star rating."""
    counts = value_counts(read_table(spark, data_dir, "reviews"), ["score"])
    return project(counts, drop=["column_name"], rename={"category": "score"})


def estimate_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and approximate distinct user, product and text counts per star rating."""
    columns_by_alias = {
        "n_users": "user_id",
        "n_products": "product_id",
        "n_texts": TEXT,
    }
    rated = read_table(spark, data_dir, "reviews").filter(F.col("score").isNotNull())
    estimates = [
        approximate_distinct(column).alias(name)
        for name, column in columns_by_alias.items()
    ]
    return rated.groupBy("score").agg(F.count("*").alias("n_reviews"), *estimates)


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each review into word and punctuation tokens with their positions."""
    return tokenize(read_reviews(spark, data_dir), KEY, TEXT)


def word_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each token with its part of speech."""
    return tag_tokens(
        review_tokens(spark, data_dir), read_table(spark, data_dir, "lexicon")
    )


def named_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract named entities, labelling those found in the lexicon as a person, organisation or place."""
    return chunk_entities(
        word_classes(spark, data_dir), KEY, read_table(spark, data_dir, "lexicon")
    )
