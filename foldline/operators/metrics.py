"""Model evaluation metrics. Each metric is grouped by the ``by`` columns and returned as a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldline.functions.columns import ColumnOrName
from foldline.functions.numbers import finite_or_null
from foldline.functions.scores import (
    average_precision,
    cross_entropy_from_probabilities,
)
from foldline.operators.joins import join_null_safe
from foldline.operators.ordering import running_totals
from foldline.operators.score_counts import count_by_score


def regression_errors(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``mse``, ``rmse``, ``mae`` and ``mape`` over rows where both values are finite.

    Percentage error is undefined when the actual is zero; ``n_zero`` counts the rows excluded from ``mape``.
    """
    error = finite_or_null(actual) - finite_or_null(predicted)
    mse = F.avg(error * error)
    return (
        df.filter(error.isNotNull())
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            mse.alias("mse"),
            F.sqrt(mse).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
            (100 * F.avg(F.abs(F.try_divide(error, F.col(actual))))).alias("mape"),
            F.count_if(F.col(actual) == 0).alias("n_zero"),
        )
    )


def error_by_period(
    df: DataFrame,
    ts: str,
    actual: str,
    predicted: str,
    period: str = "day",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the mean actual, prediction and error per day, week, month, quarter or year, keyed by start date.

    The error is actual minus predicted, so a negative error means that the forecast was too high.
    """
    day = F.col(ts).cast("date")
    error = finite_or_null(actual) - finite_or_null(predicted)
    return (
        df.filter(error.isNotNull())
        .groupBy(
            *by, (day if period == "day" else F.trunc(day, period)).alias("period")
        )
        .agg(
            F.count("*").alias("n"),
            F.avg(actual).alias("mean_actual"),
            F.avg(predicted).alias("mean_prediction"),
            F.avg(error).alias("mean_error"),
            F.avg(F.abs(error)).alias("mean_abs_error"),
        )
    )


def fraction_where(condition: Column) -> Column:
    """Return an aggregate expression for the fraction of rows that satisfy ``condition``."""
    return F.try_divide(F.count_if(condition), F.count("*"))


def accuracy(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n`` and the fraction of correct predictions as ``accuracy`` and ``accuracy_pct``."""
    fraction_correct = fraction_where(F.col(actual) == F.col(predicted))
    return df.groupBy(*by).agg(
        F.count("*").alias("n"),
        fraction_correct.alias("accuracy"),
        (100 * fraction_correct).alias("accuracy_pct"),
    )


def precision_recall_f1(
    df: DataFrame,
    actual: str,
    predicted: str,
    positive: int | str = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute binary confusion counts, accuracy, precision, recall and F1. Undefined ratios default to 0."""
    actual_pos = F.col(actual) == positive
    predicted_pos = F.col(predicted) == positive
    outcomes = {
        "tp": actual_pos & predicted_pos,
        "fp": ~actual_pos & predicted_pos,
        "fn": actual_pos & ~predicted_pos,
        "tn": ~actual_pos & ~predicted_pos,
    }
    counts = df.groupBy(*by).agg(
        *[F.count_if(condition).alias(name) for name, condition in outcomes.items()]
    )
    tp, fp, fn, tn = map(F.col, outcomes)
    ratios = {
        "accuracy_pct": (100 * (tp + tn), tp + fp + fn + tn),
        "precision_score": (tp, tp + fp),
        "recall_score": (tp, tp + fn),
        "f1_score": (2 * tp, 2 * tp + fp + fn),
    }
    return counts.withColumns(
        {
            name: F.coalesce(F.try_divide(*terms), F.lit(0.0))
            for name, terms in ratios.items()
        }
    )


def confusion_matrix(
    df: DataFrame,
    actual: str,
    predicted: str,
    n_classes: Column | int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the count ``n`` for each (actual, predicted) class pair from 0 to ``n_classes - 1``, including zeros.

    If ``n_classes`` is a column, its maximum within each group is used.
    """
    counts = df.groupBy(*by, actual, predicted).agg(
        F.count("*").alias("n"), F.max(F.lit(n_classes)).alias("_classes")
    )
    classes = F.sequence(F.lit(0), F.col("_classes") - 1)
    cells = (
        counts.groupBy(*by)
        .agg(F.max("_classes").alias("_classes"))
        .withColumn(actual, F.explode(classes))
        .select(*by, actual, F.explode(classes).alias(predicted))
    )
    return join_null_safe(
        cells, counts.drop("_classes"), [*by, actual, predicted]
    ).fillna({"n": 0})


def roc_auc(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    count_fn: Callable[[DataFrame, Sequence[str]], DataFrame] = count_by_score,
) -> DataFrame:
    """Compute exact ROC AUC: the fraction of positive-negative pairs ranked correctly, with ties counted as half.

    Pairs are counted from running totals over the distinct scores rather than enumerated. Rows without a score are
    excluded, and ``auc`` is null unless both labels (1 and 0) are present. Passing ``count_by_range`` as ``count_fn``
    gives the same result far more cheaply for high-cardinality scores, but requires Python on the executors.
    """
    binary_label = F.when(F.col(label) == 1, 1).when(F.col(label) == 0, 0)
    scores = df.select(
        *by, binary_label.alias("_label"), finite_or_null(score).alias("_score")
    )
    counts = count_fn(scores.filter(F.col("_score").isNotNull()), by)
    concordant_pairs = F.sum(
        F.col("ones").cast("double") * F.col("zeros_before") + F.col("pairs")
    )
    return (
        running_totals(counts, ["_score"], ["zeros"], by)
        .groupBy(*by)
        .agg(
            F.sum("ones").alias("n_positive"),
            F.sum("zeros").alias("n_negative"),
            F.try_divide(
                concordant_pairs, F.sum("ones").cast("double") * F.sum("zeros")
            ).alias("auc"),
        )
    )


def map_at_k(
    df: DataFrame,
    relevant: ColumnOrName,
    ranked: ColumnOrName,
    k: int = 3,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n`` and ``map_at_k``, the mean average precision of ranked label lists against the relevant labels."""
    precision = average_precision(relevant, ranked, k)
    return df.groupBy(*by).agg(
        F.count("*").alias("n"), F.avg(precision).alias("map_at_k")
    )


def log_loss(
    df: DataFrame,
    true_class: str,
    probabilities: ColumnOrName,
    smoothing: float = 0.0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n`` and ``log_loss``, the mean cross-entropy of the class probabilities."""
    loss = cross_entropy_from_probabilities(
        probabilities, F.col(true_class).cast("int"), smoothing
    )
    return df.groupBy(*by).agg(F.count("*").alias("n"), F.avg(loss).alias("log_loss"))


def summarize_folds(
    df: DataFrame, score: str, step: str, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate folds or repeated runs into ``n``, the score's mean and population stddev, and the mean best step."""
    return df.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.avg(score).alias(f"mean_{score}"),
        F.stddev_pop(score).alias(f"std_{score}"),
        F.avg(step).alias(f"mean_{step}"),
    )


def find_best_step(
    history: DataFrame,
    step: str,
    metric: str,
    by: Sequence[str],
    *,
    maximize: bool = False,
    patience: int | None = None,
) -> DataFrame:
    """Replay early stopping on a training history with one row per run (``by``) and step.

    A step is an improvement if its metric is strictly better than at all earlier steps. A run stops after
    ``patience`` consecutive steps without improvement. Returns ``best_step``, ``best_value``, ``stop_step`` and
    ``stopped_early``.
    """
    run_window = Window.partitionBy(*by).orderBy(step)
    preceding_window = run_window.rowsBetween(Window.unboundedPreceding, -1)
    cost = -F.col(metric) if maximize else F.col(metric)
    is_improvement = F.col("_improves")
    row_number = F.col("_serial")
    steps_since_best = row_number - F.max(F.when(is_improvement, row_number)).over(
        run_window
    )
    truncated_history = (
        history.withColumn(
            "_improves",
            F.coalesce(cost < F.min(cost).over(preceding_window), cost.isNotNull()),
        )
        .withColumn("_serial", F.row_number().over(run_window))
        .withColumn(
            "_stops", F.lit(False) if patience is None else steps_since_best >= patience
        )
        .withColumn(
            "_too_late",
            F.coalesce(F.max("_stops").over(preceding_window), F.lit(False)),
        )
        .filter(~F.col("_too_late"))
    )
    improving_step = F.when(is_improvement, F.col(step))
    return truncated_history.groupBy(*by).agg(
        F.max(improving_step).alias("best_step"),
        F.max_by(metric, improving_step).alias("best_value"),
        F.max(step).alias("stop_step"),
        F.max("_stops").alias("stopped_early"),
    )
