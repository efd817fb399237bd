"""Row numbering, running totals and top-k selection within groups of any size.

A window function shuffles each group to a single task. These operators range-partition by group and sort order
instead, so a large group spans many partitions and the group-wide window sees only one subtotal per partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldline.functions.columns import ColumnOrName
from foldline.operators.cleaning import present_value
from foldline.operators.joins import lookup_join
from foldline.runtime import materialize, choose_task_count

# Minimum and maximum rows per task when grouping by nearly unique keys.
_GROUPED_ROWS = (10_000, 1_000_000)
# Sampling fraction used to estimate the row count and the largest group size.
_SIZING_SHARE = 0.001


def _slice_offsets(
    subtotals: DataFrame, by: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Convert partition subtotals to ``<column>_before`` (sum of earlier partitions) and group ``<column>_total``."""
    running_window = Window.partitionBy(*by or [F.lit(0)]).orderBy("_slice")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = {
        f"{name}_before": F.sum(name).over(running_window) - F.col(name)
        for name in value_cols
    }
    totals = {f"{name}_total": F.sum(name).over(group_window) for name in value_cols}
    return subtotals.withColumns(offsets | totals).drop(*value_cols)


def with_row_position(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    position: str = "row_pos",
    size: str = "n_rows",
) -> DataFrame:
    """Add each row's 0-based ``position`` in its group and the group's ``size``, with one shuffle.

    ``order`` should end in a unique key, which makes positions deterministic and lets ties span partitions.
    """
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    # Range boundaries are sampled, so materialize the partitions before anything depends on them.
    partitioned_df = materialize(
        sorted_df.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    subtotals = partitioned_df.groupBy("_slice", *by).agg(
        F.count("*").alias("_n"), F.min("_serial").alias("_first")
    )
    return lookup_join(
        partitioned_df, _slice_offsets(subtotals, by, ["_n"]), ["_slice", *by]
    ).select(
        *df.columns,
        (F.col("_n_before") + F.col("_serial") - F.col("_first")).alias(position),
        F.col("_n_total").alias(size),
    )


def partition_by_range(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Range-partition by group and sort order, add the partition ID as ``_slice``, and materialize the result."""
    partitioned_df = (
        df.repartitionByRange(tasks, *by, *order)
        if tasks
        else df.repartitionByRange(*by, *order)
    )
    return materialize(partitioned_df.withColumn("_slice", F.spark_partition_id()))


def running_totals(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    value_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<column>_before``, the sum over the group's preceding rows, and ``<column>_total``, the group total."""
    return running_totals_over_slices(
        partition_by_range(df, order, by), order, value_cols, by
    )


def running_totals_over_slices(
    partitioned_df: DataFrame,
    order: Sequence[ColumnOrName],
    value_cols: Sequence[str],
    by: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Compute ``running_totals`` on the output of ``partition_by_range``."""
    subtotals = partitioned_df.groupBy("_slice", *by).agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    running_window = (
        Window.partitionBy("_slice", *by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = {
        f"{name}_before": F.col(f"{name}_before")
        + F.sum(name).over(running_window)
        - F.col(name)
        for name in value_cols
    }
    repartitioned_df = (
        partitioned_df.repartitionByRange(tasks, "_slice", *by)
        if tasks
        else partitioned_df
    )
    with_offsets = lookup_join(
        repartitioned_df, _slice_offsets(subtotals, by, value_cols), ["_slice", *by]
    )
    return with_offsets.withColumns(prefix_sums).drop("_slice")


def sort_rows(df: DataFrame, by: Sequence[str], ascending: bool = True) -> DataFrame:
    """Sort the DataFrame, placing missing values (including NaN) last in either direction."""
    direction = F.asc_nulls_last if ascending else F.desc_nulls_last
    return df.orderBy(*[direction(present_value(df, name)) for name in by])


def top_k_rows(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    k: int = 10,
    by: Sequence[str] = (),
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based rank.

    When ``k`` is below ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark keeps only ``k`` rows per
    group in each task before the shuffle. Otherwise this falls back to range-partitioned row numbering.
    """
    if k < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            rank, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
        return ranked_df.filter(F.col(rank) <= k)
    top_k_df = with_row_position(df, order, by, rank, "_size").filter(F.col(rank) < k)
    return top_k_df.withColumn(rank, (F.col(rank) + 1).cast("int")).drop("_size")


def head_tail(
    df: DataFrame, order: str, n: int = 5, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first and last ``n`` rows of each group by the unique ``order``, with ``row_pos`` and ``n_rows``."""
    head = top_k_rows(df, [F.asc(order)], n, by, "_rank")
    tail = top_k_rows(df, [F.desc(order)], n, by, "_rank").withColumn(
        "_rank", -F.col("_rank")
    )
    combined_df = lookup_join(
        head.unionByName(tail), df.groupBy(*by).agg(F.count("*").alias("n_rows")), by
    )
    rank = F.col("_rank")
    position = F.when(rank > 0, rank - 1).otherwise(F.col("n_rows") + rank)
    return combined_df.filter((rank > 0) | (position >= n)).select(
        *df.columns, position.alias("row_pos"), "n_rows"
    )


def argmax_row(
    df: DataFrame, score: str, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the highest-scoring row of each group, ignoring missing scores. Ties resolve to the smallest key."""
    scored_df = df.filter(present_value(df, score).isNotNull())
    return top_k_rows(scored_df, [F.desc(score), key], 1, by, "_rank").drop("_rank")


def bounded_task_count(n_rows: int) -> int | None:
    """Return the number of tasks for grouping or sorting ``n_rows`` rows, or None if they fit in a single task."""
    min_rows, max_rows = _GROUPED_ROWS
    return choose_task_count(n_rows, min_rows, max_rows) if n_rows > max_rows else None


@dataclass(frozen=True)
class GroupSizeEstimate:
    """Estimated number of ``rows``, upper bound on the number of ``groups``, and size of the ``largest`` group."""

    rows: int
    groups: int
    largest: int

    @classmethod
    def estimate(cls, df: DataFrame, keys: Sequence[str]) -> GroupSizeEstimate:
        """Estimate group sizes from a sample. Keys sampled only once are scaled up to account for unsampled keys."""
        sizes = (
            df.select(*keys)
            .sample(_SIZING_SHARE, seed=0)
            .groupBy(*keys)
            .agg(F.count("*").alias("_n"))
        )
        groups = F.sum(F.when(F.col("_n") == 1, 1.0).otherwise(_SIZING_SHARE))
        return cls(
            *(
                round((n or 0) / _SIZING_SHARE)
                for n in sizes.agg(F.sum("_n"), groups, F.max("_n")).first()
            )
        )


def repartition_for_grouping(
    df: DataFrame, keys: Sequence[str], sizes: GroupSizeEstimate | None = None
) -> DataFrame:
    """Repartition so that each partition is small enough to group by nearly unique ``keys``.

    Aggregating a scan directly would hold an entire input split in one hash table. Rows are partitioned by ``keys``,
    which avoids a second shuffle for the aggregation, unless a key is too hot for one task. Sampling is used only
    to size the partitions; all rows are returned.
    """
    sizes = sizes or GroupSizeEstimate.estimate(df, keys)
    tasks = bounded_task_count(sizes.rows)
    if not tasks:
        return df
    hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
    return df.repartition(
        tasks, *(keys if sizes.largest <= _GROUPED_ROWS[1] else hashable_cols)
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order: str, count_col: str | None = None
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order``. ``count_col`` adds the row count per key.

    This uses an aggregation, so the many versions of a hot key are reduced map-side before reaching a single task.
    """
    latest_exprs = [
        (F.max(name) if name == order else F.max_by(name, order)).alias(name)
        for name in df.columns
        if name not in keys
    ]
    return (
        repartition_for_grouping(df, keys)
        .groupBy(*keys)
        .agg(*latest_exprs, *([F.count("*").alias(count_col)] if count_col else []))
    )
