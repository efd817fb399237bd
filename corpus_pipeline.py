"""Five-stage pipeline that turns raw documents into a sequence packing plan for training.

Each stage takes the session, the previous stage's output, and the input table directory. All stages except the
last preserve the input columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.llm.credentials import REDACTED, redact_secrets
from foldline.llm.jaccard import JaccardJoin
from foldline.llm.queries import (
    REJECTING,
    build_packing_plan,
    fit_toxicity_chain,
    build_training_mix,
)
from foldline.llm.tables import read_corpus_table
from foldline.runtime import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on ``labels``. Null text is treated as empty."""
    return fit_toxicity_chain(docs, sf_dir).accepted(docs, REJECTING)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per group of exact and near duplicates. Texts without words never match."""
    return JaccardJoin(docs).without_duplicates()


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for the redacted rows. No rows are dropped."""
    n_chars = F.when(F.col("text").contains(REDACTED), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redact_secrets(docs).withColumn("n_chars", n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times according to the mix weights. Texts without words are dropped."""
    return build_training_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row to a sequence, including repeated documents. Null text is treated as empty."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output.

    Each stage's output is written as Parquet to a subdirectory named after the stage and read back, so losing an
    executor recomputes at most one stage. These subdirectories must not already exist in ``output_dir``, which
    defaults to a new directory under ``spark.checkpoint.dir``.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
