"""Sentiment scoring from lookup tables: a rule-based lexicon scorer and a linear token model.

Both look up a text's whole token array at once and then compute scores within the row. ``score_tokens`` shares
one tokenisation across scorers, and needs no shuffle when the lookup tables are small enough to broadcast.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from foldline.functions.columns import bind_once, name_at
from foldline.functions.scores import argmax_class, class_columns, softmax
from foldline.functions.text import has_lower_case, is_word, tokens
from foldline.operators.joins import LookupTable, lookup_join
from foldline.operators.shaping import with_columns_evaluated_once

LEXICON_SCORES = ("lex_neg", "lex_neu", "lex_pos", "lex_compound")
MODEL_SCORES = ("model_neg", "model_neu", "model_pos")
MODEL_LABELS = ("negative", "neutral", "positive")
MAX_MODEL_TOKENS = 512
# Tables with more terms are joined instead of inlined, because a larger literal would slow down query planning.
_MAX_CONSTANT_TERMS = 100_000

# Rule weights from VADER (Hutto and Gilbert, 2014).
ALL_CAPS_BOOST = 0.733
BOOSTER_DECAY = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
EXCLAMATION_BOOST, MAX_EXCLAMATIONS = 0.292, 4
COMPOUND_NORMALIZATION_ALPHA = 15


class TermLookup:
    """A lookup table with one ``_entry`` per ``_term``, applied to whole arrays of terms.

    If its measured size is small enough to broadcast, it is inlined in the query plan as a literal and lookups
    need no shuffle. Otherwise the terms are exploded, joined with frequency-based salting, and regrouped per text.
    """

    def __init__(self, entries_df: DataFrame):
        lookup = LookupTable(entries_df.dropna(subset="_term"), ["_term"])
        self._entries = lookup.table
        self._n_buckets = max(lookup.total, 1)
        can_inline = lookup.fits_broadcast and lookup.total <= _MAX_CONSTANT_TERMS
        self._buckets = self._as_constant() if can_inline else None

    def _bucket_of(self, term: Column) -> Column:
        return F.pmod(F.hash(term), F.lit(self._n_buckets))

    def _as_constant(self) -> Column:
        """Build a literal array with one small map per hash bucket, because Spark map lookups are linear scans."""
        buckets: list[dict] = [{} for _ in range(self._n_buckets)]
        for row in (
            self._entries.withColumn("_bucket", self._bucket_of(F.col("_term")))
            .toArrow()
            .to_pylist()
        ):
            buckets[row["_bucket"]][row["_term"]] = row["_entry"]
        bucket_type = MapType(StringType(), self._entries.schema["_entry"].dataType)
        return F.from_json(F.lit(json.dumps(buckets)), ArrayType(bucket_type))

    def attach(self, docs_df: DataFrame, key: str) -> DataFrame:
        """Add ``_entries``: the entry for each element of ``_terms``, or null if not found. ``key`` must be unique."""
        if self._buckets is None:
            return self._join(docs_df.drop("_entries"), key)
        entries = F.transform(
            "_terms",
            lambda term: F.try_element_at(self._buckets[self._bucket_of(term)], term),
        )
        return docs_df.withColumn("_entries", entries)

    def _join(self, docs_df: DataFrame, key: str) -> DataFrame:
        exploded_df = docs_df.select(key, F.posexplode("_terms").alias("_at", "_term"))
        lookup_df = (
            exploded_df.groupBy("_term").count().join(self._entries, "_term", "left")
        )
        ordered_entries = F.array_sort(F.collect_list(F.struct("_at", "_entry")))[
            "_entry"
        ].alias("_entries")
        entries_df = (
            lookup_join(exploded_df, lookup_df, ["_term"], frequency="count")
            .groupBy(key)
            .agg(ordered_entries)
        )
        return docs_df.join(entries_df, key, "left").withColumn(
            "_entries", F.coalesce("_entries", F.array())
        )


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + F.zeroifnull(x))


class TokenScorer(Protocol):
    """Interface for scoring tokenised texts. Intermediate columns are prefixed with an underscore."""

    def prepare(self, docs_df: DataFrame, key: str) -> DataFrame:
        """Add the scorer's intermediate columns, derived from the non-null ``_text`` and ``_tokens`` columns."""

    def scores(self) -> dict[str, Column]:
        """Return the score expressions to evaluate on the output of ``prepare``, keyed by column name."""


class LexiconScorer:
    """Scores word valences, adjusted for all caps, boosters, negation, contrastive "but" and exclamation marks.

    Outputs the negative, neutral and positive proportions of a text and a compound score from -1 to 1. Uses the
    lexicon rows of kind ``sentiment``, with the tags ``valence``, ``booster`` and ``negator``.
    """

    def __init__(self, lexicon: DataFrame):
        tag_weights = [
            F.max(F.when(F.col("tag") == tag, F.col("weight"))).alias(tag)
            for tag in ("valence", "booster")
        ]
        entry = F.struct(
            *tag_weights, F.bool_or(F.col("tag") == "negator").alias("negates")
        ).alias("_entry")
        terms_df = (
            lexicon.filter(F.col("kind") == "sentiment")
            .groupBy(F.col("term").alias("_term"))
            .agg(entry)
        )
        self._terms = TermLookup(terms_df)

    def prepare(self, docs_df: DataFrame, key: str) -> DataFrame:
        """Add the non-zero word valences. Punctuation is filtered out because the rules measure distance in words."""
        words_df = docs_df.withColumns(
            {
                "_words": F.filter("_tokens", is_word),
                "_mixed_case": has_lower_case("_text"),
            }
        )
        terms_df = words_df.withColumn(
            "_terms", F.transform("_words", lambda word: F.lower(word))
        )
        but_index = F.nullif(F.array_position("_terms", "but"), F.lit(0)) - 1
        entries_df = self._terms.attach(terms_df.withColumn("_but_at", but_index), key)
        valences = F.transform("_entries", self._valence)
        return entries_df.withColumn(
            "_valences", F.filter(valences, lambda valence: valence != 0)
        )

    @staticmethod
    def _valence(entry: Column, index: Column) -> Column:
        base_valence = entry["valence"]
        prev_entries = [
            F.get("_entries", index - distance)
            for distance in range(1, len(BOOSTER_DECAY) + 1)
        ]
        has_caps_emphasis = F.col("_mixed_case") & ~has_lower_case(
            F.get("_words", index)
        )
        valence = base_valence + F.when(
            has_caps_emphasis, ALL_CAPS_BOOST * F.signum(base_valence)
        ).otherwise(0.0)
        for prev_entry, decay in zip(prev_entries, BOOSTER_DECAY):
            valence += (
                F.signum(base_valence)
                * F.coalesce(prev_entry["booster"], F.lit(0.0))
                * decay
            )
        for prev_entry in prev_entries:
            valence *= F.when(prev_entry["negates"], NEGATION_FACTOR).otherwise(1.0)
        valence *= (
            F.when(index < F.col("_but_at"), BEFORE_BUT)
            .when(index > F.col("_but_at"), AFTER_BUT)
            .otherwise(1.0)
        )
        return F.when(base_valence != 0, valence)

    def scores(self) -> dict[str, Column]:
        """Return the lexicon score expressions. All scores are zero for a text without words."""
        class_sums = [
            _total(
                F.transform(
                    "_valences", lambda valence: F.when(valence < 0, 1 - valence)
                )
            ),
            F.size("_words") - F.size("_valences"),
            _total(
                F.transform(
                    "_valences", lambda valence: F.when(valence > 0, valence + 1)
                )
            ),
        ]
        denominator = F.size("_words") + _total(
            F.transform("_valences", lambda valence: F.abs(valence))
        )
        proportions = [
            F.coalesce(F.try_divide(class_sum, denominator), F.lit(0.0))
            for class_sum in class_sums
        ]
        valence_sum = _total(F.col("_valences"))
        n_exclamations = F.size("_tokens") - F.size(F.array_remove("_tokens", "!"))
        emphasis = EXCLAMATION_BOOST * F.least(n_exclamations, F.lit(MAX_EXCLAMATIONS))
        # Valences that cancel out can leave floating-point error, which must not trigger the exclamation boost.
        raw_score = F.when(
            F.abs(valence_sum) > 1e-9, valence_sum + F.signum(valence_sum) * emphasis
        ).otherwise(0.0)
        compound = bind_once(
            raw_score,
            lambda value: value / F.sqrt(value * value + COMPOUND_NORMALIZATION_ALPHA),
        )
        return dict(zip(LEXICON_SCORES, [*proportions, compound]))


class TokenModelScorer:
    """A pretrained linear model with three weights per token: negative, neutral and positive.

    Outputs the three class probabilities, ``label`` and ``confidence``. Texts are never truncated: ``error`` is
    ``no_text`` for an empty text and ``too_long`` for one that exceeds ``max_tokens``.
    """

    def __init__(
        self,
        model_weights: DataFrame,
        model_name: str = "sentiment",
        max_tokens: int = MAX_MODEL_TOKENS,
    ):
        weights_df = model_weights.filter(F.col("model_name") == model_name)
        self._units = TermLookup(
            weights_df.selectExpr("unit_name AS _term", "weights AS _entry")
        )
        self._max_tokens = max_tokens

    def prepare(self, docs_df: DataFrame, key: str) -> DataFrame:
        """Add ``_logits``: each class's weight sum divided by sqrt(token count). Unknown tokens have zero weight."""
        entries_df = self._units.attach(
            docs_df.withColumn(
                "_terms", F.transform("_tokens", lambda token: F.lower(token))
            ),
            key,
        )

        def compute_logit(class_index: int) -> Column:
            weight_sum = F.aggregate(
                "_weights",
                F.lit(0.0),
                lambda acc, weights: acc + F.zeroifnull(F.get(weights, class_index)),
            )
            return weight_sum / F.sqrt(F.greatest(F.size("_tokens"), F.lit(1)))

        weights_df = entries_df.withColumn("_weights", F.array_compact("_entries"))
        return weights_df.withColumn(
            "_logits", F.array(*map(compute_logit, range(len(MODEL_LABELS))))
        )

    def scores(self) -> dict[str, Column]:
        """Return expressions for the class probabilities, ``label``, ``confidence`` and ``error``."""
        n_tokens = F.size("_tokens")
        logits = F.col("_logits")
        probabilities = softmax(logits)
        return {
            **class_columns(probabilities, MODEL_SCORES),
            "label": name_at(MODEL_LABELS, argmax_class(logits)),
            "confidence": F.array_max(probabilities),
            "error": F.when(n_tokens == 0, "no_text").when(
                n_tokens > self._max_tokens, "too_long"
            ),
        }


def score_tokens(
    docs_df: DataFrame,
    key: str,
    text: str,
    scorers: Sequence[TokenScorer],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per text with its unique ``key``, the ``keep`` columns and every scorer's output columns."""
    prepared_df = docs_df.select(
        key, *keep, F.coalesce(text, F.lit("")).alias("_text")
    ).withColumn("_tokens", tokens("_text"))
    for scorer in scorers:
        prepared_df = scorer.prepare(prepared_df, key)
    score_exprs = {
        name: expr for scorer in scorers for name, expr in scorer.scores().items()
    }
    return with_columns_evaluated_once(prepared_df, **score_exprs).select(
        key, *keep, *score_exprs
    )
