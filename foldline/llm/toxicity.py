"""Multi-label toxicity classification with a chain of linear classifiers (Read et al. 2009).

Categories are predicted in order, and each classifier takes the text features plus the probabilities of all
earlier categories. Training uses out-of-fold probabilities, so later classifiers rely on earlier ones only to
the extent that they generalize to unseen documents.

The features are log-scaled counts of selected hashed words and word prefixes, plus the log-scaled text length.
Term weights are sparse and non-negative, so benign terms cannot cancel out an abusive passage. The chain is
trained on a bounded sample and scores all documents without a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldline.llm.batches import (
    to_list_array,
    distinct_per_segment,
    flatten_list_array,
    lengths_to_offsets,
    segment_ids,
    iter_text_slices,
    configure_arrow_batch_size,
)
from foldline.llm.fitting import SampleLimits, sigmoid
from foldline.llm.hashing import TokenizedTexts, build_byte_map
from foldline.runtime import materialize, repartition_small_scan

# Set below 0.5 because keeping a toxic document is more costly than dropping a harmless one.
REJECTION_THRESHOLD = 0.3

_BYTE_MAP = build_byte_map(
    lower=True, separators=string.whitespace + string.punctuation
)
# Prefix lengths in bytes. Prefixes approximate stemming by matching a stem's inflections and compounds.
_STEM_BYTES = (3, 4, 5, 6, 8)
_TERMS_PER_WORD = 1 + len(_STEM_BYTES)
_TERM_FILTER_BITS = 20
# Active-set solver: maximum terms added per round, number of rounds, and coordinate descent sweeps per round.
_ADMITTED, _ADMISSIONS, _SWEEPS = 12, 20, 6
# Reference word count used to normalize the length feature.
_TYPICAL_WORD_COUNT = 256


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed terms of all texts, including duplicates, and the term count per text."""
    words = TokenizedTexts(texts, _BYTE_MAP)
    terms = np.column_stack([words.hashes(), *map(words.beginnings, _STEM_BYTES)])
    return terms.view(np.int64).ravel(), _TERMS_PER_WORD * words.counts


def _extract_term_sets(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            to_list_array(*distinct_per_segment(*_terms(texts[rows])))
            for rows in iter_text_slices(texts)
        ]
    )


@dataclass(frozen=True)
class FeatureMatrix:
    """Text features as a sparse COO matrix (``rows``, ``terms``, ``values``) plus a few ``dense`` columns.

    The dense columns are the intercept, the text length, and the probability of each category predicted so far.
    """

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    dense: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: np.ndarray) -> FeatureMatrix:
        """Extract features from whole texts, identifying each term by its index in the sorted vocabulary."""
        terms, lengths = _terms(texts)
        hash_mask = (1 << _TERM_FILTER_BITS) - 1
        prefilter = np.zeros(hash_mask + 1, bool)
        prefilter[vocabulary & hash_mask] = True
        candidates = np.flatnonzero(prefilter[terms & hash_mask])
        vocab_idx = np.minimum(
            np.searchsorted(vocabulary, terms[candidates]), len(vocabulary) - 1
        )
        rows = np.searchsorted(np.cumsum(lengths), candidates, side="right")
        cell_keys, counts = np.unique(
            (rows << 32 | vocab_idx)[vocabulary[vocab_idx] == terms[candidates]],
            return_counts=True,
        )
        dense = np.column_stack(
            [
                np.ones(len(texts)),
                np.log2((1 + lengths / _TERMS_PER_WORD / _TYPICAL_WORD_COUNT) / 2),
            ]
        )
        return cls(*np.divmod(cell_keys, 1 << 32), np.log2(1 + counts), dense)

    def to_arrow(self) -> pa.StructArray:
        """Serialize to one struct per text, so a sample's features can be collected for training."""
        lengths = np.bincount(self.rows, minlength=len(self.dense))
        list_arrays = to_list_array(
            self.terms.astype(np.int32), lengths
        ), to_list_array(self.values.astype(np.float32), lengths)
        return pa.StructArray.from_arrays(
            [*list_arrays, self.dense[:, 1]], ["features", "values", "length"]
        )

    @classmethod
    def from_arrow(cls, table: pa.Table) -> FeatureMatrix:
        """Deserialize from a table whose columns are the struct fields produced by ``to_arrow``."""
        (terms, lengths), (values, _) = flatten_list_array(
            table["features"]
        ), flatten_list_array(table["values"])
        dense = np.column_stack([np.ones(len(table)), table["length"]])
        return cls(segment_ids(lengths).astype(np.int32), terms, values, dense)

    def knowing(self, probabilities: np.ndarray) -> FeatureMatrix:
        """Return a copy with ``probabilities`` appended as a dense column for the next classifier in the chain."""
        return replace(self, dense=np.column_stack([self.dense, probabilities]))


def _select_discriminative_terms(
    examples: DataFrame, n_categories: int, max_terms: int
) -> np.ndarray:
    """Return up to ``max_terms`` terms with the strongest positive association with any category, sorted by hash."""
    positive_counts = [
        F.count_if(F.col("label")[i] == 1).alias(f"n_{i}") for i in range(n_categories)
    ]
    count_aggs = [F.count("*").alias("n"), *positive_counts]
    n_total, *n_positive = examples.agg(*count_aggs).first()

    def log_likelihood_ratio(i: int) -> Column:
        """Return the log-likelihood ratio of the term's positive rate for category ``i`` against the base rate."""
        base_rate = (n_positive[i] + 0.5) / (n_total + 1)
        observed = F.col(f"n_{i}")
        n = F.col("n")
        llr = observed * F.log(observed / (n * base_rate)) + F.zeroifnull(
            (n - observed) * F.log((n - observed) / (n * (1 - base_rate)))
        )
        return F.when(observed > F.greatest(n * base_rate, F.lit(1)), llr)

    terms = F.explode_outer(
        F.arrow_udf(_extract_term_sets, "array<long>")("text")
    ).alias("term")
    term_counts_df = examples.select("label", terms).groupBy("term").agg(*count_aggs)
    max_llr = F.array_max(F.array(*map(log_likelihood_ratio, range(n_categories))))
    scored_df = term_counts_df.select("term", max_llr.alias("surprise")).dropna()
    return np.sort(
        np.asarray(
            scored_df.orderBy(F.desc("surprise"), "term")
            .limit(max_terms)
            .toArrow()["term"],
            np.int64,
        )
    )


@dataclass(frozen=True)
class LogisticClassifier:
    """A logistic regression classifier over a ``FeatureMatrix``."""

    term_weights: np.ndarray
    dense_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        features: FeatureMatrix,
        n_terms: int,
        labels: np.ndarray,
        lasso: float,
        ridge: float,
    ) -> LogisticClassifier:
        """Fit by coordinate descent on an active set of the highest-gain terms, ignoring examples labeled NaN."""
        is_labeled = ~np.isnan(labels)
        order = np.argsort(features.terms, kind="stable")
        order = order[is_labeled[features.rows[order]]]
        rows = features.rows[order]
        terms = features.terms[order]
        values = features.values[order]
        offsets = lengths_to_offsets(np.bincount(terms))
        dense = features.dense * is_labeled[:, None]
        labels = np.nan_to_num(labels)
        term_weights = np.zeros(n_terms)
        dense_weights = np.zeros(dense.shape[1])
        margins = np.zeros(len(labels))
        if not labels.any():
            return cls(term_weights, np.append(-np.inf, dense_weights[1:]))
        active_terms: list[int] = []
        for _ in range(_ADMISSIONS):
            for _ in range(_SWEEPS):
                for term in active_terms:
                    term_rows = rows[offsets[term] : offsets[term + 1]]
                    term_values = values[offsets[term] : offsets[term + 1]]
                    probs = sigmoid(margins[term_rows])
                    gradient = (
                        term_values @ (labels[term_rows] - probs)
                        - lasso
                        - ridge * term_weights[term]
                    )
                    newton_step = gradient / (
                        term_values**2 @ (probs * (1 - probs)) + ridge
                    )
                    step = min(max(newton_step, -term_weights[term], -1.0), 1.0)
                    term_weights[term] += step
                    margins[term_rows] += step * term_values
                probs = sigmoid(margins)
                hessian = dense.T * (probs * (1 - probs)) @ dense + ridge * np.eye(
                    len(dense_weights)
                )
                dense_step = np.linalg.solve(
                    hessian, dense.T @ (labels - probs) - ridge * dense_weights
                )
                dense_step /= max(np.abs(dense_step).max(), 1.0)
                dense_weights += dense_step
                margins += dense @ dense_step
            probs = sigmoid(margins)
            gradients = (
                np.bincount(terms, (labels - probs)[rows] * values, n_terms) - lasso
            ) * (term_weights == 0)
            hessian_diag = np.bincount(
                terms, (probs * (1 - probs))[rows] * values**2, n_terms
            )
            gains = np.maximum(gradients, 0) ** 2 / (hessian_diag + 1)
            new_terms = [
                term
                for term in np.argsort(-gains, kind="stable")[:_ADMITTED].tolist()
                if gains[term] > 0
            ]
            active_terms = np.flatnonzero(term_weights).tolist() + new_terms
        return cls(term_weights, dense_weights)

    def predict(self, features: FeatureMatrix) -> np.ndarray:
        """Return the positive-class probability for each text."""
        term_scores = np.bincount(
            features.rows,
            self.term_weights[features.terms] * features.values,
            len(features.dense),
        )
        return sigmoid(term_scores + features.dense @ self.dense_weights)


@dataclass(frozen=True)
class ClassifierChain:
    """An ordered chain with one classifier per category, sharing a sorted vocabulary of hashed terms."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    links: tuple[LogisticClassifier, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        *,
        folds: int = 3,
        max_terms: int = 20_000,
        lasso: float = 0.3,
        ridge: float = 0.02,
        sample: SampleLimits = SampleLimits(),
    ) -> ClassifierChain:
        """Train on ``labels``, which has ``doc_id`` and one column per category: 1, 0, or null if unknown.

        Sampled documents are deduplicated by text. The vocabulary is the ``max_terms`` most discriminative terms
        in the full sample, while the weights for each out-of-fold prediction are fit on the other folds only. A
        category with no positive examples (for example, when the table is empty) always gets probability 0.
        """
        configure_arrow_batch_size(docs.sparkSession)
        label_array = F.array(
            *[(F.col(name).cast("int") > 0).cast("double") for name in categories]
        )
        labeled_df = labels.select("doc_id", label_array.alias("label")).filter(
            F.exists("label", F.isnotnull)
        )
        first_row = F.min_by(F.struct("ticket", "label", "text"), "ticket").alias(
            "first"
        )
        deduplicated_df = (
            sample.draw(docs, labeled_df)
            .groupBy(F.xxhash64("text"))
            .agg(first_row)
            .select("first.*")
        )
        examples = repartition_small_scan(materialize(deduplicated_df))
        vocabulary = _select_discriminative_terms(examples, len(categories), max_terms)

        @F.arrow_udf("features array<int>, values array<float>, length double")
        def extract_features(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    FeatureMatrix.of(texts[rows], vocabulary).to_arrow()
                    for rows in iter_text_slices(texts)
                ]
            )

        vectors_df = examples.select(
            "ticket", "label", extract_features("text").alias("vector")
        )
        table = sample.collect(
            materialize(vectors_df.select("ticket", "label", "vector.*"))
        )
        features = FeatureMatrix.from_arrow(table)
        fold_ids = np.arange(len(table)) % folds
        classifiers = []
        for targets in (
            flatten_list_array(table["label"])[0].reshape(len(table), len(categories)).T
        ):
            classifiers.append(
                LogisticClassifier.fit(features, len(vocabulary), targets, lasso, ridge)
            )
            if len(classifiers) < len(categories):
                out_of_fold_probs = np.empty(len(table))
                for fold in range(folds):
                    fold_model = LogisticClassifier.fit(
                        features,
                        len(vocabulary),
                        np.where(fold_ids == fold, np.nan, targets),
                        lasso,
                        ridge,
                    )
                    out_of_fold_probs[fold_ids == fold] = fold_model.predict(features)[
                        fold_ids == fold
                    ]
                features = features.knowing(out_of_fold_probs)
        return cls(tuple(categories), vocabulary, tuple(classifiers))

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per category."""
        features = FeatureMatrix.of(texts, self.vocabulary)
        for classifier in self.links:
            features = features.knowing(classifier.predict(features))
        return features.dense[:, -len(self.links) :]

    def probabilities(self) -> Column:
        """Return a struct column of per-category probabilities for the full ``text``, treating null as empty."""

        def toxicity(texts: pa.Array) -> pa.Array:
            probs = np.concatenate(
                [self.predict(texts[rows]) for rows in iter_text_slices(texts)]
            )
            return pa.StructArray.from_arrays(list(probs.T), self.categories)

        return F.arrow_udf(
            toxicity, ", ".join(f"`{name}` double" for name in self.categories)
        )("text")

    def score(
        self,
        docs: DataFrame,
        reject_categories: Sequence[str],
        threshold: float = REJECTION_THRESHOLD,
    ) -> DataFrame:
        """Add ``probabilities`` and a ``rejected`` flag, set if any of ``reject_categories`` exceeds ``threshold``.

        Rows are scored independently. Existing columns with these two names are overwritten, and all other
        columns are preserved.
        """
        scored_df = docs.withColumn("probabilities", self.probabilities())
        return scored_df.withColumn(
            "rejected",
            _max_probability(F.col("probabilities"), reject_categories) > threshold,
        )

    def accepted(
        self,
        docs: DataFrame,
        reject_categories: Sequence[str],
        threshold: float = REJECTION_THRESHOLD,
    ) -> DataFrame:
        """Return the rows that ``score`` would not reject, with their columns unchanged."""
        return docs.filter(
            _max_probability(self.probabilities(), reject_categories) <= threshold
        )


def _max_probability(probabilities: Column, categories: Sequence[str]) -> Column:
    return F.array_max(F.array(*[probabilities[name] for name in categories]))
