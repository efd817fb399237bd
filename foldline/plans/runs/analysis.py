"""Queries over ``network_outputs``, the per-example log of classifier outputs during training.

The log may contain duplicate rows. Logits are reduced to a few derived values before deduplication, so the full
arrays are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.functions.scores import (
    all_finite,
    argmax_class,
    class_rank,
    cross_entropy,
    softmax,
    top_k_classes,
)
from foldline.operators.joins import lookup_join
from foldline.operators.metrics import (
    accuracy,
    find_best_step,
    confusion_matrix,
    summarize_folds,
    precision_recall_f1,
    fraction_where,
)
from foldline.operators.ordering import argmax_row
from foldline.runtime import materialize
from foldline.sources.outputs import OutputFolder, read_history, write_history
from foldline.sources.tables import read_table

EPOCH_KEY = ("run_id", "epoch_no")
PHASES = ("train", "val")
# All tasks except this one are trained with label smoothing.
UNSMOOTHED_TASK, LABEL_SMOOTHING = "card", 0.1


def _read_valid_outputs(spark: SparkSession, data_dir: str, *phases: str) -> DataFrame:
    """Read rows with finite logits and an in-range true class, optionally filtered to ``phases``."""
    outputs = read_table(spark, data_dir, "network_outputs")
    outputs = outputs.filter(F.col("phase").isin(*phases)) if phases else outputs
    return outputs.filter(
        (F.col("true_class") >= 0)
        & (F.col("true_class") < F.size("logits"))
        & all_finite("logits")
    )


def _deduplicate_outputs(outputs: DataFrame, *columns: Column | str) -> DataFrame:
    return outputs.select("output_id", *columns).distinct()


def _loss() -> Column:
    smoothing = F.when(F.col("task") == UNSMOOTHED_TASK, 0.0).otherwise(LABEL_SMOOTHING)
    return cross_entropy("logits", "true_class", smoothing).alias("loss")


def _predicted_class() -> Column:
    return argmax_class("logits").alias("predicted")


def top_classes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each output's predicted class, top ``k`` classes with probabilities, and top three as a string."""
    outputs = read_table(spark, data_dir, "network_outputs").filter(
        all_finite("logits")
    )
    ranked = outputs.withColumn("top_classes", top_k_classes("logits", k))
    probabilities = softmax("logits", "top_classes").alias("top_probabilities")
    return _deduplicate_outputs(ranked, "top_classes", probabilities).select(
        "output_id",
        F.get("top_classes", 0).alias("predicted"),
        "top_classes",
        "top_probabilities",
        F.array_join(F.slice("top_classes", 1, 3).cast("array<string>"), " ").alias(
            "top3_text"
        ),
    )


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 per binary classifier run, epoch and phase."""
    binary_outputs = _read_valid_outputs(spark, data_dir).filter(F.size("logits") == 2)
    predictions = _deduplicate_outputs(
        binary_outputs, *EPOCH_KEY, "phase", "true_class", _predicted_class()
    )
    return precision_recall_f1(
        predictions, "true_class", "predicted", by=[*EPOCH_KEY, "phase"]
    )


def last_confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dense confusion matrix for each run's last validation epoch."""
    val_outputs = _read_valid_outputs(spark, data_dir, "val")
    epoch_counts = val_outputs.groupBy(*EPOCH_KEY).agg(F.count("*").alias("n_logged"))
    runs = epoch_counts.groupBy("run_id").agg(
        F.max("epoch_no").alias("last_epoch"), F.sum("n_logged").alias("n_logged")
    )
    predictions = val_outputs.select(
        "output_id",
        *EPOCH_KEY,
        "true_class",
        _predicted_class(),
        F.size("logits").alias("n_classes"),
    )
    latest = lookup_join(predictions, runs, ["run_id"], frequency="n_logged").filter(
        F.col("epoch_no") == F.col("last_epoch")
    )
    matrices = confusion_matrix(
        materialize(latest.distinct()),
        "true_class",
        "predicted",
        F.col("n_classes"),
        EPOCH_KEY,
    )
    return matrices.select("run_id", "true_class", "predicted", "epoch_no", "n")


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation MAP@3, top-1 accuracy and top-5 accuracy per run and epoch.

    With a single true class, all three metrics depend only on its rank, so the logits need no sorting.
    """
    ranked = _deduplicate_outputs(
        _read_valid_outputs(spark, data_dir, "val"),
        *EPOCH_KEY,
        class_rank("logits", "true_class").alias("rank"),
    )
    rank = F.col("rank")
    return ranked.groupBy(*EPOCH_KEY).agg(
        F.count("*").alias("n"),
        F.avg(F.when(rank <= 3, 1 / rank).otherwise(0.0)).alias("map_at_3"),
        fraction_where(rank == 1).alias("top1_accuracy"),
        fraction_where(rank <= 5).alias("top5_accuracy"),
    )


def training_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write per-epoch training and validation loss and accuracy to ``history`` and read them back."""
    is_correct = (_predicted_class() == F.col("true_class")).cast("int").alias("acc")
    outputs = _deduplicate_outputs(
        _read_valid_outputs(spark, data_dir, *PHASES),
        *EPOCH_KEY,
        "phase",
        _loss(),
        is_correct,
    )
    metrics = {
        f"{phase}_{metric}": F.avg(F.when(F.col("phase") == phase, F.col(metric)))
        for phase in PHASES
        for metric in ("loss", "acc")
    }
    path = OutputFolder(spark, output_dir).path("history")
    write_history(
        outputs.groupBy(*EPOCH_KEY).agg(
            *[mean.alias(name) for name, mean in metrics.items()]
        ),
        path,
        *EPOCH_KEY,
    )
    return read_history(spark, path, list(metrics)).toDF(*EPOCH_KEY, *metrics)


def early_stopping(spark: SparkSession, data_dir: str, patience: int = 5) -> DataFrame:
    """Return each run's best epoch and stopping epoch under early stopping on validation loss.

    Losses are rounded to nine decimal places so that floating-point noise does not count as an improvement.
    """
    losses = _deduplicate_outputs(
        _read_valid_outputs(spark, data_dir, "val"), *EPOCH_KEY, _loss()
    )
    history = losses.groupBy(*EPOCH_KEY).agg(F.round(F.avg("loss"), 9).alias("loss"))
    best_steps = find_best_step(
        history, "epoch_no", "loss", ["run_id"], patience=patience
    )
    return best_steps.withColumnsRenamed(
        {
            "best_step": "best_epoch",
            "best_value": "best_loss",
            "stop_step": "stop_epoch",
        }
    )


def best_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize runs per task: mean and standard deviation of best validation accuracy, and mean best epoch."""
    predictions = _deduplicate_outputs(
        _read_valid_outputs(spark, data_dir, "val"),
        "task",
        *EPOCH_KEY,
        "true_class",
        _predicted_class(),
    )
    epoch_accuracy = accuracy(
        predictions, "true_class", "predicted", ["task", *EPOCH_KEY]
    )
    best_epochs = argmax_row(
        epoch_accuracy, "accuracy", "epoch_no", ["task", "run_id"]
    ).withColumnRenamed("epoch_no", "best_epoch")
    return summarize_folds(
        best_epochs, "accuracy", "best_epoch", ["task"]
    ).withColumnRenamed("n", "n_runs")
