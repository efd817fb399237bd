"""MLlib gradient-boosted trees, extended with patience-based early stopping, per-round metrics and multiclass support.

Models train on *examples*: a DataFrame with a ``features`` vector, a ``label`` and, optionally, a ``weight``.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.models.arrays import matrix_to_list_array, to_matrix
from foldline.models.stopping import find_early_stop
from foldline.models.trees import Trees
from foldline.operators.metrics import roc_auc
from foldline.operators.score_counts import count_by_range
from foldline.runtime import (
    WeightedSemaphore,
    map_concurrently,
    materialize,
    sweeping,
    choose_task_count,
)
from foldline.sources import storage

# AUC is computed for this many rounds at a time, which bounds the number of rows each validation row explodes into.
ROUNDS_PER_BLOCK = 32
# Minimum and maximum number of feature values per task; boosting runs one Spark job per tree level.
_VALUES_PER_TASK = (1_000_000, 30_000_000)
# Early stopping first trains for this multiple of the patience; each refit multiplies the rounds by the growth factor.
_INITIAL_PATIENCE_MULTIPLIER = 4
_ROUNDS_GROWTH_FACTOR = 3
_DENSE_VECTOR_TYPE = 1

BOOSTING_BYTES_SETTING = "spark.foldline.boostingBytesPerCore"
DEFAULT_BOOSTING_BYTES = 256 * 1024 * 1024
# Approximate MLlib cache size during a fit: a bin index per feature value, plus each row's label, sample count and error.
_CACHED_VALUE_BYTES, _CACHED_ROW_BYTES = 4, 160
# During repartitioning, each feature value is held in both the shuffle and the sort.
_BYTES_PER_STORED_VALUE = 16
_WORKING_COPIES = WeightedSemaphore()
_OWN_EXAMPLES = WeightedSemaphore()


@dataclass(frozen=True)
class BoostSettings:
    """Boosting hyperparameters. ``row_share`` subsamples rows per tree and ``column_share`` features per node."""

    rounds: int = 100
    learning_rate: float = 0.1
    max_depth: int = 5
    min_leaf_rows: int = 1
    row_share: float = 1.0
    column_share: float = 1.0
    min_gain: float = 0.0
    max_bins: int = 32
    patience: int | None = None
    seed: int = 42

    def estimator_options(self) -> dict[str, object]:
        """Return the settings as MLlib estimator parameters."""
        return {
            "maxIter": self.rounds,
            # MLlib's losses and gradients are twice the conventional ones, so halve the step size.
            "stepSize": self.learning_rate / 2,
            "maxDepth": self.max_depth,
            "minInstancesPerNode": self.min_leaf_rows,
            "subsamplingRate": self.row_share,
            "featureSubsetStrategy": (
                "all" if self.column_share >= 1 else repr(self.column_share)
            ),
            "minInfoGain": self.min_gain,
            "maxBins": self.max_bins,
            "seed": self.seed,
        }


def _features_as_array() -> Column:
    """Return ``features`` as an array column. Dense vectors already store an array, so they skip the conversion."""
    vector = F.unwrap_udt(F.col("features"))
    return F.when(vector["type"] == _DENSE_VECTOR_TYPE, vector["values"]).otherwise(
        vector_to_array("features")
    )


def _predict_margins(trees: Trees, features: np.ndarray) -> np.ndarray:
    return sum(trees.outputs(features), np.zeros(len(features)))


def _log_probability(margins: np.ndarray) -> np.ndarray:
    """Convert margins to log probabilities. MLlib's margin is half the log odds."""
    return -np.logaddexp(0.0, -2 * margins)


def _normalized_log_probabilities(margins: np.ndarray) -> np.ndarray:
    """Convert margins of shape (classes, rows) to log probabilities normalised across classes."""
    log_probs = _log_probability(margins)
    return log_probs - np.logaddexp.reduce(log_probs, axis=0)


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted tree ensemble. A classifier's score is the probability of label 1.

    A model fitted on empty input has no trees and predicts 0 for regression or 0.5 for classification.
    """

    trees: Trees
    is_classifier: bool

    @property
    def rounds(self) -> int:
        """The number of trees."""
        return len(self.trees)

    def first(self, rounds: int) -> BoostedTrees:
        """Return the model truncated to its first ``rounds`` boosting rounds."""
        return replace(self, trees=self.trees.between(0, rounds))

    def score(
        self, examples_df: DataFrame, output_col: str = "prediction"
    ) -> DataFrame:
        """Add the model's predictions as ``output_col``."""

        @F.arrow_udf("double")
        def predict(features: pa.Array) -> pa.Array:
            margins = _predict_margins(self.trees, to_matrix(features))
            return pa.array(
                np.exp(_log_probability(margins)) if self.is_classifier else margins
            )

        return examples_df.withColumn(output_col, predict(_features_as_array()))

    def split_counts(self) -> Counter[int]:
        """Count the splits on each feature index."""
        return Counter(self.trees.feature[self.trees.feature >= 0].tolist())

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory, overwriting any existing model."""
        storage.write_bytes(spark, f"{path}/trees.npz", self.trees.to_bytes())
        storage.write_json(
            spark,
            f"{path}/trees.json",
            {"rounds": self.rounds, "is_classifier": self.is_classifier},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        """Load a saved model."""
        trees = Trees.from_bytes(storage.read_bytes(spark, f"{path}/trees.npz"))
        return cls(
            trees, storage.read_json(spark, f"{path}/trees.json")["is_classifier"]
        )


@dataclass(frozen=True)
class OneVsRestModel:
    """A multiclass model with one binary ensemble per class. Class probabilities are normalised to sum to one."""

    members: tuple[BoostedTrees, ...]

    @property
    def rounds(self) -> int:
        """The number of trees per class."""
        return max((member.rounds for member in self.members), default=0)

    def first(self, rounds: int) -> OneVsRestModel:
        """Return the model truncated to its first ``rounds`` boosting rounds."""
        return OneVsRestModel(tuple(member.first(rounds) for member in self.members))

    def score(
        self, examples_df: DataFrame, output_col: str = "probabilities"
    ) -> DataFrame:
        """Add an array column with one probability per class."""

        @F.arrow_udf("array<double>")
        def predict_proba(features: pa.Array) -> pa.Array:
            margins = np.array(
                [
                    _predict_margins(member.trees, to_matrix(features))
                    for member in self.members
                ]
            )
            return matrix_to_list_array(
                np.exp(
                    _normalized_log_probabilities(
                        margins.reshape(len(self.members), len(features))
                    )
                ).T,
                features,
            )

        return examples_df.withColumn(output_col, predict_proba(_features_as_array()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory, overwriting any existing model."""
        for class_index, member in enumerate(self.members):
            member.save(spark, f"{path}/class-{class_index}")
        storage.write_json(spark, f"{path}/classes.json", len(self.members))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OneVsRestModel:
        """Load a saved model."""
        class_indices = range(storage.read_json(spark, f"{path}/classes.json"))
        return cls(
            tuple(
                BoostedTrees.load(spark, f"{path}/class-{class_index}")
                for class_index in class_indices
            )
        )


Model = TypeVar("Model", BoostedTrees, OneVsRestModel)


def _boosting_memory_budget(spark: SparkSession) -> int:
    bytes_per_core = int(
        spark.conf.get(BOOSTING_BYTES_SETTING, str(DEFAULT_BOOSTING_BYTES))
    )
    return bytes_per_core * spark.sparkContext.defaultParallelism


def _reserve_memory(spark: SparkSession, n_bytes: int) -> AbstractContextManager[None]:
    """Reserve memory for a working copy. Every fold and trial copies its examples, so large fits are throttled."""
    return _WORKING_COPIES.share(n_bytes, _boosting_memory_budget(spark))


def reserve_example_memory(
    spark: SparkSession, n_values: int
) -> AbstractContextManager[None]:
    """Reserve memory until the context exits for a fit that stores its own ``n_values`` repartitioned feature values."""
    return _OWN_EXAMPLES.share(
        n_values * _BYTES_PER_STORED_VALUE, _boosting_memory_budget(spark)
    )


def example_partition_count(n_values: int) -> int:
    """Return the number of partitions that ``repartition_examples`` uses for ``n_values`` feature values."""
    return choose_task_count(n_values, *_VALUES_PER_TASK)


def repartition_examples(
    df: DataFrame,
    keys: Sequence[str],
    n_values: int,
    *columns: Column | str,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Repartition the rows for boosting and materialize ``columns``; ``n_values`` is rows times features.

    MLlib's sampling depends on partitioning and row order. Partitioning and sorting by the unique ``keys`` makes
    a fit deterministic regardless of the input layout. The columns are computed after the shuffle.
    """
    n_partitions = example_partition_count(n_values)
    with _reserve_memory(df.sparkSession, n_values * _BYTES_PER_STORED_VALUE):
        return (store or materialize)(
            df.repartition(n_partitions, *keys)
            .sortWithinPartitions(*keys)
            .select(*columns)
        )


def _fit_trees(
    estimator_cls: type[GBTClassifier | GBTRegressor],
    examples_df: DataFrame,
    options: dict,
    n_examples: int | None = None,
) -> Trees:
    """Fit an MLlib ensemble with enough bins for the highest-cardinality categorical feature."""
    attributes = examples_df.schema["features"].metadata.get("ml_attr", {})
    max_cardinality = max(
        (
            feature["num_vals"]
            for feature in attributes.get("attrs", {}).get("nominal", [])
        ),
        default=1,
    )
    n_rows = examples_df.count() if n_examples is None else n_examples
    if not n_rows:
        return Trees.none()
    # MLlib caps the bin count at the row count. Replicating all rows equally preserves the means and best splits.
    n_copies = math.ceil(max_cardinality / n_rows)
    train_df = (
        examples_df.withColumn(
            "_copy", F.explode(F.sequence(F.lit(1), F.lit(n_copies)))
        )
        if n_copies > 1
        else examples_df
    )
    size_options = {
        "maxBins": max(options["maxBins"], max_cardinality),
        "minInstancesPerNode": options["minInstancesPerNode"] * n_copies,
    }
    weight_options = {"weightCol": "weight"} if "weight" in examples_df.columns else {}
    n_features = attributes.get("num_attrs") or len(
        examples_df.select("features").first()[0]
    )
    spark = examples_df.sparkSession
    # Every tree level shuffles each task's histograms, and MLlib does not clean up those shuffle files.
    with _reserve_memory(
        spark, n_rows * (n_features * _CACHED_VALUE_BYTES + _CACHED_ROW_BYTES)
    ), sweeping(spark):
        ensemble = estimator_cls(**options | size_options | weight_options).fit(
            train_df
        )
    return Trees.of(spark, ensemble)


def fit_boosted_regressor(
    examples_df: DataFrame, settings: BoostSettings, n_rows: int | None = None
) -> BoostedTrees:
    """Fit a regressor with squared error loss.

    For pre-aggregated examples weighted by row count, pass the total weight as ``n_rows`` so that
    ``min_leaf_rows`` applies to the original rows.
    """
    options = settings.estimator_options()
    if n_rows:
        min_weight_fraction = min((settings.min_leaf_rows - 0.5) / n_rows, 0.49)
        options |= {
            "minInstancesPerNode": 1,
            "minWeightFractionPerNode": min_weight_fraction,
        }
    return BoostedTrees(
        _fit_trees(GBTRegressor, examples_df, options), is_classifier=False
    )


def fit_boosted_binary(
    examples_df: DataFrame, settings: BoostSettings, n_examples: int | None = None
) -> BoostedTrees:
    """Fit a binary classifier with logistic loss on labels 0 and 1. Pass ``n_examples`` to avoid a count."""
    return BoostedTrees(
        _fit_trees(
            GBTClassifier, examples_df, settings.estimator_options(), n_examples
        ),
        is_classifier=True,
    )


def fit_boosted_multiclass(
    examples_df: DataFrame, n_classes: int, settings: BoostSettings
) -> OneVsRestModel:
    """Fit one-vs-rest classifiers concurrently for labels 0 to ``n_classes - 1``."""
    n_examples = examples_df.count()

    def fit_class(class_index: int) -> BoostedTrees:
        binary_df = examples_df.withColumn(
            "label", (F.col("label") == class_index).cast("int")
        )
        return fit_boosted_binary(binary_df, settings, n_examples)

    return OneVsRestModel(
        tuple(map_concurrently(examples_df.sparkSession, fit_class, range(n_classes)))
    )


def fit_with_early_stopping(
    fit_fn: Callable[[BoostSettings], Model],
    curve_fn: Callable[[Model, int], Iterable[float]],
    settings: BoostSettings,
    maximize: bool = False,
) -> tuple[Model, list[float]]:
    """Boost until the validation score has not improved for ``settings.patience`` rounds.

    ``curve_fn(model, start_round)`` gives per-round scores from the zero-based ``start_round`` and is consumed only
    until training stops. Returns the model truncated to its best round, and the scores up to the stopping round.
    MLlib has no warm start, so a model that is still improving is refitted with more rounds; the fixed seed
    reproduces the earlier trees, so their scores are reused. Without validation rows there are no scores and all
    rounds are kept.
    """
    models: list[Model] = []
    scores: list[float] = []

    def iter_scores() -> Iterator[float]:
        rounds = min(
            settings.rounds,
            _INITIAL_PATIENCE_MULTIPLIER * (settings.patience or settings.rounds),
        )
        while True:
            models[:] = [fit_fn(replace(settings, rounds=rounds))]
            for score in curve_fn(models[0], len(scores)):
                scores.append(score)
                yield score
            if rounds == settings.rounds:
                return
            rounds = (
                min(settings.rounds, rounds * _ROUNDS_GROWTH_FACTOR)
                if scores
                else settings.rounds
            )

    early_stop = find_early_stop(iter_scores(), settings.patience, maximize)
    return models[0].first(early_stop.best or settings.rounds), scores


def _iter_feature_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield features, labels and cumulative margins from ``x`` and ``label`` rows or ``_update_packed_margins`` output."""
    for batch in filter(len, batches):
        if "margins" not in batch.schema.names:
            yield to_matrix(batch["x"]), batch["label"].to_numpy(
                zero_copy_only=False
            ), np.zeros(len(batch))
            continue
        for packed_row in zip(*batch.columns):
            features, labels, margins = (
                np.frombuffer(cell.as_buffer()) for cell in packed_row
            )
            yield features.reshape(-1, len(labels)).T, labels, margins


def _update_packed_margins(
    trees: Trees, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add the tree outputs to the margins and pack each block of examples into one row of binary columns."""
    for features, labels, margins in _iter_feature_blocks(batches):
        arrays = {
            "x": features.T,
            "labels": labels,
            "margins": sum(trees.outputs(features), margins),
        }
        yield pa.record_batch(
            {name: [array.tobytes()] for name, array in arrays.items()}
        )


def _staged_margins(
    trees: Trees, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the cumulative margins after each tree, grouped by label."""
    for features, labels, margins in _iter_feature_blocks(batches):
        cumulative_margins = np.cumsum([margins, *trees.outputs(features)], axis=0)[1:]
        round_indices = pa.array(range(len(trees)))
        for label in (0, 1):
            label_margins = matrix_to_list_array(
                cumulative_margins.compress(labels == label, axis=1), round_indices
            )
            yield pa.record_batch(
                {
                    "round_no": round_indices,
                    "label": [label] * len(trees),
                    "margins": label_margins,
                }
            )


def auc_curve(
    model: BoostedTrees, examples_df: DataFrame, start_round: int = 0
) -> Iterator[float]:
    """Yield the exact AUC over all rows after each round, starting at the zero-based ``start_round``.

    Yields nothing unless both labels are present. Rounds are evaluated lazily in blocks, each resuming from the
    previous block's margins.
    """
    margins_df = examples_df.select(
        _features_as_array().alias("x"), F.col("label").cast("double")
    )
    pending_trees = model.trees.between(0, start_round)
    for block_start in range(start_round, model.rounds, ROUNDS_PER_BLOCK):
        margins_df = materialize(
            margins_df.mapInArrow(
                partial(_update_packed_margins, pending_trees),
                "x binary, labels binary, margins binary",
            )
        )
        pending_trees = model.trees.between(block_start, block_start + ROUNDS_PER_BLOCK)
        staged_df = margins_df.mapInArrow(
            partial(_staged_margins, pending_trees),
            "round_no long, label long, margins array<double>",
        )
        exploded_df = staged_df.select(
            "round_no", "label", F.explode("margins").alias("margin")
        )
        auc_df = roc_auc(exploded_df, "label", "margin", ["round_no"], count_by_range)
        auc_rows = auc_df.select("round_no", "auc").dropna().collect()
        if not auc_rows:
            return
        yield from (auc for _, auc in sorted(auc_rows))


def _loss_curve(
    members: Sequence[BoostedTrees],
    examples_df: DataFrame,
    start_round: int,
    loss_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> list[float]:
    """Return the weighted mean of ``loss_fn(margins, labels)`` after each round, starting at ``start_round``.

    Each batch accumulates one margin per row and member across all rounds, so only partial sums are shuffled.
    """
    if not members or members[0].rounds <= start_round:
        return []

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, labels, weights = (
                to_matrix(batch["x"]),
                batch["label"].to_numpy(),
                batch["weight"].to_numpy(),
            )
            margins = np.zeros((len(members), len(labels)))
            losses = []
            for round_index, outputs in enumerate(
                zip(*[member.trees.outputs(features) for member in members])
            ):
                margins += outputs
                if round_index >= start_round:
                    total_loss = weights @ loss_fn(margins, labels)
                    losses.append(
                        {
                            "round_no": round_index,
                            "loss": total_loss,
                            "weight": weights.sum(),
                        }
                    )
            yield pa.RecordBatch.from_pylist(losses)

    weight = F.col("weight") if "weight" in examples_df.columns else F.lit(1)
    input_df = examples_df.select(
        _features_as_array().alias("x"), "label", weight.cast("double").alias("weight")
    )
    losses_by_round = input_df.mapInArrow(
        sum_losses, "round_no long, loss double, weight double"
    ).groupBy("round_no")
    return [
        mean
        for _, mean in sorted(
            losses_by_round.agg(F.sum("loss") / F.sum("weight")).collect()
        )
    ]


def squared_error_curve(
    model: BoostedTrees, examples_df: DataFrame, start_round: int = 0
) -> list[float]:
    """Return the weighted mean squared error after each round, starting at the zero-based ``start_round``."""
    return _loss_curve(
        [model],
        examples_df,
        start_round,
        lambda margins, labels: (margins[0] - labels) ** 2,
    )


def log_loss_curve(
    model: OneVsRestModel, examples_df: DataFrame, start_round: int = 0
) -> list[float]:
    """Return the mean cross-entropy after each round, starting at the zero-based ``start_round``."""

    def cross_entropy(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return -_normalized_log_probabilities(margins)[
            labels.astype(np.intp), np.arange(len(labels))
        ]

    return _loss_curve(model.members, examples_df, start_round, cross_entropy)
