"""Queries that apply each corpus operator to a full table, with the same settings as the pipeline.

The data directory contains ``documents``, ``embeddings``, ``conversations`` and ``labels``. The ``labels`` table
has binary (0 or 1) ``quality`` and ``toxic`` columns for a subset of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.llm.chat import PART_CHARS, ChatTemplate, format_chats
from foldline.llm.credentials import scan_secrets
from foldline.llm.expressions import null_to_empty
from foldline.llm.jaccard import JaccardJoin
from foldline.llm.mixing import Mixture, assign_cyclic_weights
from foldline.llm.neighbours import PartitionIndex
from foldline.llm.packing import pack_pieces
from foldline.llm.quality_classifier import OrdinalQualityModel
from foldline.llm.quality_rules import LikelihoodRatio, apply_quality_rules
from foldline.llm.tables import read_corpus_table
from foldline.llm.token_counts import count_tokens
from foldline.llm.token_ids import tokenize_into_pieces
from foldline.llm.tokenizer_files import tokenizer_path
from foldline.llm.toxicity import ClassifierChain

SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_PASSES = 2
NEIGHBOURS, QUERY_EVERY = 20, 20
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
END_ID = 0
# Spam is an input to the next classifier in the chain, but does not itself cause a document to be rejected as toxic.
CATEGORIES = ("spam", "toxic")
REJECTING = ("toxic",)
JUNK, READABLE, CLEAN = GRADES = range(3)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def build_training_mix(docs: DataFrame) -> Mixture:
    """Build a mix with a budget of 150% of all words, source weights 5, 2, 1, 5, ... and at most two passes."""
    return Mixture(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        budget_share=BUDGET_SHARE,
        max_passes=MAX_PASSES,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix takes from each document, with its source's size and target."""
    return build_training_mix(read_corpus_table(spark, data_dir, "documents")).report()


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of each vector whose id is divisible by 20, at a target recall of 0.96."""
    index = PartitionIndex(read_corpus_table(spark, data_dir, "embeddings"))
    return index.search(
        index.rows.filter(F.col("vec_id") % QUERY_EVERY == 0),
        NEIGHBOURS,
        index.probes_for(NEIGHBOURS),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    counted = count_tokens(
        _texts(spark, data_dir), tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    n_bytes = F.octet_length(null_to_empty("text")).cast("long").alias("n_bytes")
    return counted.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document piece a position in a 2,048-token sequence, replacing its token ids with a checksum."""
    pieces = tokenize_into_pieces(
        docs, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), SEQUENCE_LENGTH, END_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packing plan for all documents."""
    return build_packing_plan(_texts(spark, data_dir), tokenizer_dir)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade (0 junk, 1 readable but toxic, 2 clean); likely junk is not ``kept``."""
    grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") == 1, CLEAN - F.col("toxic")
    )
    ratings = read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    docs = _texts(spark, data_dir)
    return (
        OrdinalQualityModel.fit(docs, ratings, len(GRADES))
        .score(docs, READABLE)
        .drop("text")
    )


def fit_toxicity_chain(docs: DataFrame, data_dir: str) -> ClassifierChain:
    """Fit a classifier chain on ``docs`` that predicts spam (text labelled as low quality) and then toxicity."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return ClassifierChain.fit(
        docs, labels.withColumn("spam", F.col("quality") == 0), CATEGORIES
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spam and toxicity probabilities, and whether it is rejected as toxic."""
    docs = _texts(spark, data_dir)
    probabilities = [
        F.col("probabilities")[name].alias(f"{name}_probability") for name in CATEGORIES
    ]
    return (
        fit_toxicity_chain(docs, data_dir)
        .score(docs, REJECTING)
        .select("doc_id", *probabilities, "rejected")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strong matches, plus all its matches as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_secrets(_texts(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["is_strong"])), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def compute_chat_digests(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Format the conversations, parse them back, and return counts and digests of the turns and the loss-masked text.

    Digests of individual parts cannot be combined, so the parsed text is concatenated before hashing.
    """
    formatted = F.col("formatted")
    parts = format_chats(turns, template, part_chars=part_chars).withColumn(
        "turns", template.parse(formatted)
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )

    def concat_parts(texts: Column) -> Column:
        sorted_parts = F.sort_array(
            F.collect_list(F.struct("part", F.array_join(texts, "").alias("text")))
        )
        return F.array_join(sorted_parts["text"], "")

    loss_text = concat_parts(template.masked_texts(formatted, F.col("loss_spans")))
    return parts.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sha2(concat_parts(lines), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        F.sum(F.length(formatted)).alias("formatted_chars"),
        F.sum("n_escaped").alias("n_escaped"),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and its connected component at a Jaccard threshold of 0.8."""
    return JaccardJoin(_texts(spark, data_dir)).components()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality statistics and flags, using documents labelled as high quality as the target."""
    docs = _texts(spark, data_dir)
    trusted = read_corpus_table(spark, data_dir, "labels").filter(F.col("quality") == 1)
    return apply_quality_rules(docs, LikelihoodRatio.fit(docs, trusted)).drop("text")
