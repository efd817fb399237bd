"""Document quality scoring by ordinal regression on graded ratings (McCullagh's cumulative-link model).

A single weight vector over hashed text features scores each document, and ordered thresholds convert the score to
``P(grade >= k) = sigmoid(score - threshold_k)``. All grades therefore share the same feature weights, and the tail
probabilities cannot cross. The model is trained on a bounded sample and scores all documents without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldline.llm.batches import (
    to_list_array,
    distinct_per_segment,
    flatten_list_array,
    segment_ids,
    iter_text_slices,
    configure_arrow_batch_size,
)
from foldline.llm.fitting import SampleLimits, minimize_lbfgs, sigmoid
from foldline.llm.hashing import TokenizedTexts, build_byte_map, mix64
from foldline.runtime import materialize

FEATURE_BITS = 16
_N_FEATURES = 1 << FEATURE_BITS
_MAX_FIT_ITERATIONS = 60


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse feature vectors for the full texts in COO format: row indices, feature indices and values.

    Words and their two-byte suffixes are weighted by the square root of their relative frequency in the text. Two
    additional indicator features encode the text's length bucket and its bigram diversity bucket.
    """
    words = TokenizedTexts(texts, build_byte_map(lower=False))
    hashes = words.hashes()
    rows = segment_ids(words.counts)
    all_rows = np.arange(len(texts))
    n_words = np.maximum(words.counts, 1)
    prev_hashes = np.where(
        np.diff(rows, prepend=-1) == 0, np.roll(hashes, 1), np.uint64(0)
    )
    bigram_diversity = (
        distinct_per_segment(mix64(prev_hashes) ^ hashes, words.counts)[1] / n_words
    )
    buckets = np.concatenate(
        [2 * np.floor(np.log2(n_words)), 2 * np.floor(5 * bigram_diversity) + 1]
    ).astype(np.uint64)

    def encode_keys(row_ids: np.ndarray, feature_hashes: np.ndarray) -> np.ndarray:
        return row_ids << FEATURE_BITS | (
            feature_hashes >> np.uint64(64 - FEATURE_BITS)
        ).view(np.int64)

    word_keys = np.concatenate(
        [encode_keys(rows, hashes), encode_keys(rows, words.endings(2))]
    )
    unique_keys, counts = np.unique(word_keys, return_counts=True)
    keys = np.concatenate(
        [unique_keys, encode_keys(np.tile(all_rows, 2), mix64(buckets))]
    )
    values = np.concatenate(
        [np.sqrt(counts / n_words[unique_keys >> FEATURE_BITS]), np.ones(len(buckets))]
    )
    return keys >> FEATURE_BITS, keys & _N_FEATURES - 1, values


def _build_feature_lists(texts: pa.Array) -> pa.Array:
    def featurize_batch(batch: pa.Array) -> pa.Array:
        rows, features, values = extract_text_features(batch)
        order = np.argsort(rows, kind="stable")
        lengths = np.bincount(rows)
        lists = [
            to_list_array(column[order], lengths)
            for column in (features.astype(np.int32), values.astype(np.float32))
        ]
        return pa.StructArray.from_arrays(lists, ["features", "values"])

    return pa.concat_arrays(
        [featurize_batch(texts[rows]) for rows in iter_text_slices(texts)]
    )


def _to_ordered_thresholds(parameters: np.ndarray) -> np.ndarray:
    """Build ascending thresholds from the first threshold and the logarithms of the gaps between them."""
    return np.cumsum(
        np.concatenate([parameters[:1], np.exp(np.minimum(parameters[1:], 30))])
    )


@dataclass(frozen=True)
class OrdinalQualityModel:
    """An ordinal regression model with hashed feature weights and ascending thresholds for grades 1 and above."""

    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        n_grades: int,
        *,
        ridge: float = 0.05,
        sample: SampleLimits = SampleLimits(),
    ) -> OrdinalQualityModel:
        """Fit on ``ratings`` with a ``doc_id`` and a ``grade`` in ``[0, n_grades)``; other ratings are ignored.

        If no document is rated, there is no evidence of low quality, so the model always predicts the top grade.
        """
        if n_grades < 2:
            raise ValueError("Ratings need at least two grades.")
        configure_arrow_batch_size(docs.sparkSession)
        grade = F.col("grade").cast("int")
        labels = ratings.filter(grade.between(0, n_grades - 1)).select(
            "doc_id", grade.alias("label")
        )
        vectors = F.arrow_udf(
            _build_feature_lists, "features array<int>, values array<float>"
        )(F.col("text")).alias("vector")
        examples = (
            sample.draw(docs, labels)
            .select("ticket", "label", vectors)
            .select("ticket", "label", "vector.*")
        )
        table = sample.collect(materialize(examples.dropDuplicates(["ticket"])))
        if not len(table):
            return cls(np.zeros(_N_FEATURES), np.full(n_grades - 1, -np.inf))
        (features, lengths), (values, _) = flatten_list_array(
            table["features"]
        ), flatten_list_array(table["values"])
        grades = np.asarray(table["label"])
        starts = np.cumsum(lengths) - lengths

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            weights = parameters[:_N_FEATURES]
            spacing = parameters[_N_FEATURES:]
            bounds = np.concatenate(
                [[-np.inf], _to_ordered_thresholds(spacing), [np.inf]]
            )
            scores = np.add.reduceat(weights[features] * values, starts)
            p_at_least = sigmoid(scores - bounds[grades])
            p_above = sigmoid(scores - bounds[grades + 1])
            likelihood = np.maximum(p_at_least - p_above, 1e-15)
            lower = p_at_least * (1 - p_at_least) / likelihood
            upper = p_above * (1 - p_above) / likelihood
            weight_grad = np.bincount(
                features,
                np.repeat(p_at_least + p_above - 1, lengths) * values,
                _N_FEATURES,
            )
            threshold_grad = (
                np.bincount(grades, lower, n_grades)[1:]
                - np.bincount(grades, upper, n_grades)[:-1]
            )
            spacing_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.concatenate(
                [[1], np.diff(bounds[1:-1])]
            )
            loss = ridge / 2 * (parameters @ parameters) - np.log(likelihood).sum()
            return loss / len(grades), (
                np.concatenate([weight_grad, spacing_grad]) + ridge * parameters
            ) / len(grades)

        fitted = minimize_lbfgs(
            objective, np.zeros(_N_FEATURES + n_grades - 1), _MAX_FIT_ITERATIONS
        )
        return cls(fitted[:_N_FEATURES], _to_ordered_thresholds(fitted[_N_FEATURES:]))

    def score(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Add ``quality_score``, ``expected_grade``, ``tail_probability`` (of ``grade >= min_grade``) and ``kept``.

        ``kept`` is true if the tail probability is at least ``min_probability``. Texts are not truncated, and nulls
        are treated as empty. Rows are scored independently. Existing output columns are overwritten; all others
        are preserved.
        """
        if not 1 <= min_grade <= len(self.thresholds):
            raise ValueError(
                f"The least grade must lie within 1 to {len(self.thresholds)}."
            )
        weights = self.weights

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            vectors = (
                extract_text_features(texts[rows]) for rows in iter_text_slices(texts)
            )
            return pa.array(
                np.concatenate(
                    [
                        np.bincount(rows, weights[features] * values)
                        for rows, features, values in vectors
                    ]
                )
            )

        tail_probs = [
            1 / (1 + F.exp(threshold - F.col("quality_score")))
            for threshold in self.thresholds.tolist()
        ]
        tail_prob = tail_probs[min_grade - 1]
        scored = docs.withColumn("quality_score", quality_score("text"))
        predictions = {
            "expected_grade": sum(tail_probs),
            "tail_probability": tail_prob,
            "kept": tail_prob >= min_probability,
        }
        return scored.withColumns(predictions)
