"""Quality rules using only built-in DataFrame functions: repetition statistics and similarity to trusted text.

Similarity is the mean log-likelihood ratio of a document's hashed unigrams and bigrams under two multinomials,
one for a trusted target set and one for the raw corpus (Xie et al. 2023). Both are estimated in a single pass over
all documents, which shuffles only one partial aggregate per bucket and task. A second pass scores each document
without a shuffle.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldline.functions.columns import bind_once, quoted
from foldline.llm.expressions import WORD_PATTERN, indices, null_to_empty, split_words
from foldline.operators.joins import lookup_join

SYMBOL_PATTERN = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3

# Log ratios are stored as fixed-point integers at this scale so that their sums are exact.
_UNITS_PER_NAT = 10_000


def _hash_words(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _hash_bigram(first: Column, second: Column) -> Column:
    """Hash a pair of consecutive words. The last word of a text is paired with null."""
    return F.xxhash64(first, second)


def _filter_adjacent_duplicates(
    sorted_array: Column, equals: Callable[[Column, Column], Column]
) -> Column:
    """Keep the elements of a sorted array that match an adjacent element according to ``equals``."""
    return F.filter(
        sorted_array,
        lambda x, i: equals(x, F.get(sorted_array, i - 1))
        | equals(x, F.get(sorted_array, i + 1)),
    )


def _with_repeated_word_count(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of words covered by repeated windows, from ``words`` and ``hashes``.

    Sorting integers is much cheaper than sorting strings, so each window is encoded as one integer with its hash in
    the high bits and its position in the low bits. Only windows with duplicate hashes are then compared by text.
    """
    words = F.col("words")
    hashes = F.col("hashes")
    position_mask = F.col("position_mask")

    def encode_window(start: Column) -> Column:
        window_hash = F.xxhash64(
            *[hashes[start + offset] for offset in range(REPEAT_WINDOW)]
        )
        return window_hash.bitwiseOR(position_mask) - start

    def decode_window(encoded: Column) -> Column:
        start = (position_mask - encoded.bitwiseAND(position_mask)).cast("int")
        window = F.concat_ws(
            " ", *[words[start + offset] for offset in range(REPEAT_WINDOW)]
        )
        return F.struct(window.alias("words"), start.alias("at"))

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0).cast("long"), lambda acc, x: acc + x)

    def has_same_hash(left: Column, right: Column) -> Column:
        return left.bitwiseOR(position_mask) == right.bitwiseOR(position_mask)

    candidates = _filter_adjacent_duplicates(F.col("windows"), has_same_hash)
    repeated = _filter_adjacent_duplicates(
        F.col("suspects"), lambda left, right: left["words"] == right["words"]
    )
    return (
        df.withColumn(
            "position_mask", F.pow(2, F.length(F.bin(F.size(words)))).cast("long") - 1
        )
        .withColumn(
            "windows",
            F.sort_array(
                F.transform(
                    indices(F.size(hashes) - (REPEAT_WINDOW - 1)), encode_window
                )
            ),
        )
        .withColumn("suspects", F.sort_array(F.transform(candidates, decode_window)))
        .withColumn(
            "n_repeat_words",
            bind_once(F.sort_array(repeated["at"]), count_covered_words),
        )
    )


@dataclass(frozen=True)
class LikelihoodRatio:
    """The log ratio of target probability to corpus probability for each hashed n-gram bucket."""

    log_ratios: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trusted: DataFrame,
        *,
        buckets: int = 16_384,
        prior: float = 20.0,
    ) -> LikelihoodRatio:
        """Fit on the n-gram counts of all ``docs``, using those whose ``doc_id`` is in ``trusted`` as the target.

        ``prior`` is a pseudocount added to each bucket's observed and expected target counts, which shrinks the
        ratios of sparse buckets towards 1. The expected count excludes the n-gram being scored (leave-one-out), so
        a rare word is not penalized by its own occurrence. Without trusted text, all ratios are 1.
        """
        trusted_flags = (
            trusted.select("doc_id", F.lit(1).alias("trusted")).dropna().distinct()
        )
        flagged_docs = lookup_join(
            docs.select("doc_id", "text"), trusted_flags, ["doc_id"]
        )
        words = flagged_docs.select("trusted", split_words("text").alias("words"))
        # Unlike a plain explode, an outer explode adds no filter that would split every text a second time.
        exploded = words.select(
            "trusted", "words", F.posexplode_outer("words").alias("at", "word")
        )
        next_word = F.get("words", F.col("at") + 1)
        word_hash = F.xxhash64("word")
        next_hash = F.when(next_word.isNotNull(), F.xxhash64(next_word))
        ngram_cols = word_hash.alias("word"), _hash_bigram(word_hash, next_hash).alias(
            "pair"
        )
        ngrams = exploded.filter(F.col("at").isNotNull()).select("trusted", *ngram_cols)
        hashes = ngrams.unpivot("trusted", ["word", "pair"], "kind", "hash")
        counts = (
            hashes.groupBy(F.pmod("hash", F.lit(buckets)))
            .agg(F.count("trusted"), F.count("*"))
            .collect()
        )
        target_fraction = sum(row[1] for row in counts) / max(
            sum(row[2] for row in counts), 1
        )
        ratios = {
            bucket: (n_target + prior) / ((n_raw - 1) * target_fraction + prior)
            for bucket, n_target, n_raw in counts
        }
        return cls(
            tuple(
                round(_UNITS_PER_NAT * math.log(ratios.get(bucket, 1.0)))
                for bucket in range(buckets)
            )
        )

    def per_ngram(self, hashes: Column) -> Column:
        """Return the mean log ratio per n-gram, in nats, for an array of word hashes, or 0 if it is empty."""
        lookup_table = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<long>")

        def get_log_ratio(ngram_hash: Column) -> Column:
            return lookup_table[F.pmod(ngram_hash, F.lit(len(self.log_ratios)))]

        def score_word(word_hash: Column, i: Column) -> Column:
            return get_log_ratio(word_hash) + get_log_ratio(
                _hash_bigram(word_hash, F.get(hashes, i + 1))
            )

        word_scores = F.transform(hashes, score_word)
        total = F.aggregate(word_scores, F.lit(0).cast("long"), lambda acc, x: acc + x)
        return total / (2.0 * _UNITS_PER_NAT * F.greatest(F.size(hashes), F.lit(1)))


def apply_quality_rules(
    docs: DataFrame, model: LikelihoodRatio, min_log_ratio: float = -0.05
) -> DataFrame:
    """Add full-text statistics, the ``log_ratio`` per n-gram, and the ``base_failed`` and ``kept`` flags.

    The statistics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank
    lines that duplicate an earlier line) and ``n_repeat_words``. A text fails the base rules if it has fewer than
    50 words (including null and empty texts) or more than half of its words are repeated. Any other text is kept
    if its log ratio is at least ``min_log_ratio``. The default allows a margin below 0, the point at which a text
    is equally likely under the target and the corpus. Rows are evaluated independently. Existing output columns
    are overwritten.
    """
    text = null_to_empty("row.text")
    tokenized = (
        docs.select(F.struct("*").alias("row"), split_words("text").alias("words"))
        .withColumn("hashes", _hash_words(F.col("words")))
        .withColumn(
            "lines",
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.col("n_repeat_words"),
    }
    metrics = {name: count.cast("long") for name, count in counts.items()}
    metrics["log_ratio"] = model.per_ngram(F.col("hashes"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    flags = {
        "base_failed": failed,
        "kept": ~failed & (F.col("log_ratio") >= min_log_ratio),
    }
    added_cols = [*counts, *flags, "log_ratio"]
    passthrough_cols = [
        f"row.{quoted(name)}" for name in docs.columns if name.lower() not in added_cols
    ]
    return (
        _with_repeated_word_count(tokenized)
        .withColumns(metrics)
        .withColumns(flags)
        .select(*passthrough_cols, *added_cols)
    )
