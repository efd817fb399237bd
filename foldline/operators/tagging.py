"""Tokenisation, and lexicon-based part-of-speech tagging and named entity recognition.

The lexicon has the columns ``term`` (lowercase), ``kind``, ``tag`` and ``weight``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldline.functions.text import PROPER_NOUN, guess_pos_tag, tokens
from foldline.operators.joins import lookup_join
from foldline.operators.ordering import argmax_row


def tokenize(docs_df: DataFrame, key: str, text: str) -> DataFrame:
    """Return one row per token, with the key, the 0-based ``token_pos`` and ``token``."""
    return docs_df.select(key, F.posexplode(tokens(text)).alias("token_pos", "token"))


def _add_most_likely_tag(
    df: DataFrame, term_col: str, lexicon: DataFrame, kind: str, output_col: str
) -> DataFrame:
    """Add the highest-weighted tag for each lowercased term, or null if not found. Ties go to the first tag."""
    top_tags_df = argmax_row(
        lexicon.filter(F.col("kind") == kind), "weight", "tag", ["term"]
    )
    lookup_df = top_tags_df.select(
        F.col("term").alias("_term"), F.col("tag").alias(output_col)
    )
    return lookup_join(
        df.withColumn("_term", F.lower(term_col)), lookup_df, ["_term"]
    ).drop("_term")


def tag_tokens(tokens_df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add each token's part-of-speech ``tag`` from the lexicon's ``pos`` rows, falling back to word shape."""
    tagged_df = _add_most_likely_tag(tokens_df, "token", lexicon, "pos", "tag")
    return tagged_df.withColumn("tag", F.coalesce("tag", guess_pos_tag("token")))


def chunk_entities(tagged_df: DataFrame, key: str, lexicon: DataFrame) -> DataFrame:
    """Merge consecutive proper nouns into rows of key, ``start_pos``, ``end_pos``, ``entity`` and ``entity_type``.

    Only proper nouns are shuffled. Uses gaps and islands: position minus row number is constant within a run.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy("token_pos"))
    ordered_tokens = F.sort_array(F.collect_list(F.struct("token_pos", "token")))[
        "token"
    ]
    entities_df = (
        tagged_df.filter(F.col("tag") == PROPER_NOUN)
        .withColumn("_run", F.col("token_pos") - row_number)
        .groupBy(key, "_run")
        .agg(
            F.min("token_pos").alias("start_pos"),
            F.max("token_pos").alias("end_pos"),
            F.array_join(ordered_tokens, " ").alias("entity"),
        )
    )
    return _add_most_likely_tag(
        entities_df.drop("_run"), "entity", lexicon, "entity", "entity_type"
    )
