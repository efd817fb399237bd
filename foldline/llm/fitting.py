"""Shared training utilities for this package's small models: bounded sampling and an L-BFGS optimizer."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldline.functions.randomness import DEFAULT_SEED, seeded_hash
from foldline.runtime import materialize


def sample_by_min_hash(df: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` rows with the smallest ``ticket``, a 64-bit hash.

    A plain top-k would make every task send ``sample_size`` rows to a single task. To avoid that, rows are first
    filtered to a fraction of the hash range that contains enough of them with very high probability.
    """
    fraction = (sample_size + 8 * math.sqrt(sample_size) + 32) / max(df.count(), 1)
    return (
        df.filter(F.col("ticket") / 2.0**64 + 0.5 <= fraction)
        .orderBy("ticket")
        .limit(sample_size)
    )


@dataclass(frozen=True)
class SampleLimits:
    """Limits a random training sample to ``max_rows`` labelled documents and ``max_features`` features in total."""

    max_rows: int = 10_000
    max_features: int = 4_000_000
    seed: int = DEFAULT_SEED

    def draw(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Sample labelled documents, returning their ``text``, ``label`` and random sort key ``ticket``.

        If a ``doc_id`` has several labels, the maximum is used. The text column is never shuffled.
        """
        max_label = F.max("label").alias("label")
        doc_labels = (
            labels.join(docs.select("doc_id"), "doc_id", "semi")
            .groupBy("doc_id")
            .agg(max_label)
        )
        sampled = sample_by_min_hash(
            materialize(doc_labels).withColumn(
                "ticket", seeded_hash(self.seed, "doc_id")
            ),
            self.max_rows,
        )
        return (
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled), "doc_id")
            .select("ticket", "label", "text")
        )

    def collect(self, examples: DataFrame) -> pa.Table:
        """Collect examples in ``ticket`` order, stopping before their ``features`` exceed ``max_features``.

        ``examples`` should be materialized and have one row per ``ticket``.
        """
        sizes = (
            examples.select("ticket", F.size("features").alias("size"))
            .toArrow()
            .sort_by("ticket")
        )
        n_within_limit = np.searchsorted(
            np.cumsum(sizes["size"]), self.max_features, side="right"
        )
        if n_within_limit < len(sizes):
            examples = examples.filter(
                F.col("ticket") < sizes["ticket"][n_within_limit].as_py()
            )
        return examples.toArrow().sort_by("ticket")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimize a smooth ``objective``, which returns its value and gradient, using limited-memory BFGS."""
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        for _ in range(40):
            new_value, new_gradient = objective(x + direction)
            if new_value <= value + 1e-4 * (gradient @ direction):
                break
            direction /= 2
        if not value - new_value > 1e-9 * abs(value):
            break
        if direction @ (new_gradient - gradient) > 0:
            history.append((direction, new_gradient - gradient))
        x = x + direction
        value = new_value
        gradient = new_gradient
    return x
