"""Column expressions over classifier scores, stored as arrays with one element per 0-based class index.

All rankings break ties in favor of the lower class index.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldline.functions.columns import ColumnOrName, as_column, bind_once, name_at
from foldline.functions.numbers import is_finite

# Probabilities are clipped to this lower bound before taking the logarithm.
_MIN_PROBABILITY = 1e-15


def array_sum(
    values: ColumnOrName, func: Callable[[Column], Column] = lambda x: x
) -> Column:
    """Apply ``func`` to each array element and sum the results in double precision."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + func(x))


def all_finite(scores: ColumnOrName) -> Column:
    """Return true if the array is non-empty and contains no nulls, NaN or infinities."""
    # array_contains returns null instead of false when the value is absent and the array contains a null.
    no_missing = ~F.array_contains(scores, F.lit(math.nan).cast("float"))
    return F.coalesce(
        is_finite(F.array_max(scores)) & is_finite(F.array_min(scores)) & no_missing,
        F.lit(False),
    )


def normalize_weights(weights: Column) -> Column:
    """Scale positive weights so that they sum to one."""
    return bind_once(
        weights,
        lambda values: bind_once(
            array_sum(values), lambda total: F.transform(values, lambda x: x / total)
        ),
    )


def log_sum_exp(logits: ColumnOrName) -> Column:
    """Compute ``log(sum(exp(logits)))``, shifting by the maximum logit to avoid overflow."""
    max_logit = F.array_max(logits).cast("double")
    return bind_once(
        max_logit,
        lambda shift: shift
        + F.log(array_sum(logits, lambda logit: F.exp(logit - shift))),
    )


def softmax(logits: ColumnOrName, classes: ColumnOrName | None = None) -> Column:
    """Compute numerically stable softmax probabilities for all classes, or only for ``classes`` if given."""
    selected = logits if classes is None else gather_values(logits, classes)
    return bind_once(
        log_sum_exp(logits),
        lambda log_norm: F.transform(selected, lambda logit: F.exp(logit - log_norm)),
    )


def cross_entropy(
    logits: ColumnOrName, true_class: ColumnOrName, smoothing: Column | float = 0.0
) -> Column:
    """Compute per-row cross-entropy loss from logits, with label smoothing factor ``smoothing``."""
    mean_logit = array_sum(logits) / F.size(logits)
    return log_sum_exp(logits) - (
        (1 - smoothing) * F.get(logits, true_class) + smoothing * mean_logit
    )


def cross_entropy_from_probabilities(
    probabilities: ColumnOrName, true_class: ColumnOrName, smoothing: float = 0.0
) -> Column:
    """Compute ``cross_entropy`` from probabilities. A zero probability yields a large but finite loss."""
    log_probs = F.transform(
        probabilities, lambda p: F.log(F.greatest(p, F.lit(_MIN_PROBABILITY)))
    )
    return bind_once(
        log_probs, lambda logits: cross_entropy(logits, true_class, smoothing)
    )


def argmax_class(scores: ColumnOrName) -> Column:
    """Return the index of the highest-scoring class."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def binarize(probability: ColumnOrName, threshold: float = 0.5) -> Column:
    """Return 1 if the probability is strictly above the threshold, else 0."""
    return (as_column(probability) > threshold).cast("int")


def top_k_classes(scores: ColumnOrName, k: int) -> Column:
    """Return the top ``k`` class indices by descending score, or all classes if there are fewer than ``k``."""
    sort_keys = F.transform(
        scores, lambda score, i: F.struct((0.0 - score).alias("cost"), i.alias("at"))
    )
    return F.slice(F.sort_array(sort_keys), 1, k)["at"]


def class_rank(scores: ColumnOrName, class_index: ColumnOrName) -> Column:
    """Compute the 1-based rank of a class without sorting."""
    target = F.get(scores, class_index)
    higher = F.filter(
        scores,
        lambda score, i: (score > target)
        | ((score == target) & (i < as_column(class_index))),
    )
    return F.size(higher) + 1


def gather_values(values: ColumnOrName, classes: ColumnOrName) -> Column:
    """Select the elements of ``values`` at the given class indices."""
    return F.transform(classes, lambda i: F.get(values, i))


def classes_to_labels(classes: ColumnOrName, labels: Sequence[str]) -> Column:
    """Map an array of class indices to their labels."""
    return F.transform(classes, lambda i: name_at(labels, i))


def join_top_k_labels(scores: ColumnOrName, labels: Sequence[str], k: int) -> Column:
    """Return the top ``k`` labels as a space-separated string."""
    return F.array_join(classes_to_labels(top_k_classes(scores, k), labels), " ")


def class_columns(scores: ColumnOrName, names: Sequence[str]) -> dict[str, Column]:
    """Split a score array into one named column per class."""
    return {name: F.get(scores, i) for i, name in enumerate(names)}


def average_precision(relevant: ColumnOrName, ranked: ColumnOrName, k: int) -> Column:
    """Compute average precision at ``k`` (AP@k) for the ranked labels. Duplicate labels count once."""
    distinct_relevant = F.array_distinct(relevant)
    ranks = F.transform(
        distinct_relevant, lambda label: F.array_position(F.slice(ranked, 1, k), label)
    )
    hit_ranks = F.sort_array(F.filter(ranks, lambda rank: rank > 0))
    precisions = F.transform(hit_ranks, lambda rank, i: (i + 1) / rank)
    return F.try_divide(
        array_sum(precisions), F.least(F.size(distinct_relevant), F.lit(k))
    )
