"""Time-based and stratified random splits into training and holdout sets.

Random splits have exact sizes and are deterministic given the seed and each row's unique ``key``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldline.functions.calendar import local_time_literal
from foldline.functions.numbers import fraction_to_count, integer_divide
from foldline.functions.randomness import DEFAULT_SEED, seeded_hash
from foldline.operators.ordering import with_row_position


def time_split(
    df: DataFrame, ts_col: str, cutoff: str, boundary: Literal["train", "test"] = "test"
) -> DataFrame:
    """Add ``subset``: ``train`` before the cutoff and ``test`` after it. Rows at the cutoff go to ``boundary``."""
    if boundary not in ("train", "test"):
        raise ValueError(f"Unknown boundary: {boundary!r}")
    ts = F.col(ts_col)
    cutoff_ts = local_time_literal(cutoff)
    is_train = ts <= cutoff_ts if boundary == "train" else ts < cutoff_ts
    return df.withColumn("subset", F.when(is_train, "train").when(~is_train, "test"))


def expanding_folds(
    df: DataFrame,
    order_by: Sequence[str],
    k: int = 5,
    test_size: int = 8760,
    gap: int = 24,
    by: Sequence[str] = (),
) -> DataFrame:
    """Assign each series' rows to ``k`` expanding-window cross-validation folds, with test windows at the end.

    Each fold tests on ``test_size`` rows, capped at ``1 / (k + 1)`` of the series, and leaves ``gap`` rows between
    the training and test sets. Rows are not duplicated per fold. Instead, each gets ``row_pos``, ``n_rows``, its
    ``test_fold`` and its ``first_train_fold``; all later folds also train on it. ``too_short`` flags series whose
    first fold would have no training or test rows; their rows are not assigned to any fold.
    """
    position = F.col("row_pos")
    n_rows = F.col("n_rows")
    fold_size = F.least(F.lit(test_size), integer_divide(n_rows, k + 1))
    test_start = n_rows - k * fold_size
    has_enough_rows = (test_start > gap) & (fold_size > 0)
    test_fold = integer_divide(position - test_start, fold_size)
    first_train_fold = F.when(position + gap < test_start, 0).otherwise(
        integer_divide(position + gap - test_start, fold_size) + 1
    )
    return with_row_position(df, order_by, by).withColumns(
        {
            "test_fold": F.when(
                has_enough_rows & (position >= test_start), test_fold
            ).cast("int"),
            "first_train_fold": F.when(
                has_enough_rows & (position + gap < n_rows - fold_size),
                first_train_fold,
            ).cast("int"),
            "too_short": ~has_enough_rows,
        }
    )


def shuffle_within_strata(
    df: DataFrame, strata: Sequence[str], key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``place``, a random 0-based position within each stratum, and ``n_label``, the stratum size."""
    hashed_df = df.withColumn("_draw", seeded_hash(seed, key))
    return with_row_position(
        hashed_df, ["_draw", key], strata, "place", "n_label"
    ).drop("_draw")


def stratified_split(
    df: DataFrame,
    label: str,
    key: str,
    test: float = 0.1,
    val: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``subset`` column stratified by label, and the per-label counts ``n_label``, ``n_test`` and ``n_val``.

    The ``test`` fraction is taken first and ``val`` from the remainder, so 0.1 each gives an 81/9/10
    train/val/test split.
    """
    position, n_test = F.col("place"), F.col("n_test")
    subset = (
        F.when(position < n_test, "test")
        .when(position < n_test + F.col("n_val"), "val")
        .otherwise("train")
    )
    return (
        shuffle_within_strata(df, [label], key, seed)
        .withColumn("n_test", fraction_to_count("n_label", test))
        .withColumn("n_val", fraction_to_count(F.col("n_label") - n_test, val))
        .withColumn("subset", subset)
        .drop("place")
    )


def stratified_kfold(
    df: DataFrame,
    label: str,
    key: str,
    k: int = 10,
    repeats: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign a stratified ``fold`` to each row, returning one row per input row and ``repeat_no``.

    Within a label, fold sizes differ by at most one row. Repeat ``r`` uses the seed ``seed + r``.
    """
    hashes = F.array(
        *[seeded_hash(seed + repeat_no, key) for repeat_no in range(repeats)]
    )
    hashed_df = df.select("*", F.posexplode(hashes).alias("repeat_no", "_draw"))
    ranked_df = with_row_position(
        hashed_df, ["_draw", key], ["repeat_no", label], "_place", "_size"
    )
    return ranked_df.select(
        *df.columns, "repeat_no", (F.col("_place") % k).cast("int").alias("fold")
    )


def sample_class_uniform(
    df: DataFrame, label: str, key: str, n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``n`` rows with replacement, choosing a class uniformly at random and then a row within it.

    Adds ``draw_no`` and ``class_size``.
    """
    indexed_df = with_row_position(
        df.filter(F.col(label).isNotNull()), [key], [label], "_member", "class_size"
    )
    classes_df = indexed_df.filter(F.col("_member") == 0).select(label, "class_size")
    indexed_classes_df = with_row_position(classes_df, [label], position="_class")
    draws_df = df.sparkSession.range(n).select(F.col("id").cast("int").alias("draw_no"))
    class_index = F.pmod(
        seeded_hash(seed, "draw_no", F.lit("class")), F.lit(max(classes_df.count(), 1))
    )
    row_index = F.pmod(
        seeded_hash(seed, "draw_no", F.lit("member")), F.col("class_size")
    )
    class_draws_df = draws_df.withColumn("_class", class_index).join(
        indexed_classes_df, "_class"
    )
    sampled_df = indexed_df.join(
        class_draws_df.select("draw_no", label, row_index.alias("_member")),
        [label, "_member"],
    )
    return sampled_df.select("draw_no", *df.columns, "class_size")
