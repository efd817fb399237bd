"""Exploratory data profiling: column summaries, frequencies, histograms and correlations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldline.functions.columns import name_at
from foldline.functions.numbers import finite_or_null
from foldline.operators.ordering import with_row_position, top_k_rows
from foldline.operators.quantiles import five_numbers, rank_values
from foldline.operators.shaping import (
    normalized_value_exprs,
    get_columns_by_type,
    get_type_category,
    attach_column_names,
    unpivot_columns,
    union_tables,
)
from foldline.runtime import materialize, create_small_df

# Critical z-value for a two-sided 95% confidence interval.
_Z_95 = 1.96


def _unpivot_non_null(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    return unpivot_columns(df, columns, id_columns).filter(F.col("value").isNotNull())


def _join_column_stats(df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Left join per-column statistics. They have one row per column, so they are safe to broadcast."""
    return df.join(F.broadcast(stats_df), "column_no", "left")


def _column_indices(df: DataFrame, num_columns: int) -> DataFrame:
    """Return one row per ``column_no``, so that columns without values still appear in the result."""
    return df.sparkSession.range(num_columns, numPartitions=1).select(
        F.col("id").cast("int").alias("column_no")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type category, missing count and ratio, exact distinct count and rank by missing count."""
    is_not_null = F.col("value").isNotNull()

    def compute_stats(columns: Sequence[str]) -> DataFrame:
        counts_df = unpivot_columns(df, columns).groupBy("column_no", "value").count()
        stats_df = counts_df.groupBy("column_no").agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(~is_not_null, F.col("count"))).alias("n_missing"),
            F.count_if(is_not_null).alias("n_distinct"),
        )
        return attach_column_names(stats_df, columns)

    column_types = {
        field.name: get_type_category(field.dataType) for field in df.schema
    }
    stats_df = union_tables(
        *[
            compute_stats(get_columns_by_type(df, category))
            for category in sorted(set(column_types.values()))
        ]
    )
    columns_df = create_small_df(
        df.sparkSession, column_types.items(), "column_name string, kind string"
    )
    # Both sides of the join have one row per column, so the broadcast and the ranking window stay small.
    missing_rank_window = Window.partitionBy("n_rows").orderBy(
        F.desc("n_missing"), "column_name"
    )
    return (
        columns_df.join(F.broadcast(stats_df), "column_name", "left")
        .fillna(0)
        .select(
            "column_name",
            "kind",
            "n_rows",
            "n_missing",
            F.try_divide("n_missing", "n_rows").alias("missing_ratio"),
            "n_distinct",
            F.row_number().over(missing_rank_window).alias("missing_rank"),
        )
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column."""
    values_df = _unpivot_non_null(df, columns)
    moments_df = values_df.groupBy("column_no").agg(
        F.count("*").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
    )
    quantiles_df = five_numbers(
        rank_values(values_df, "value", ["column_no"]), ["column_no"]
    ).drop("n_total")
    summary_df = _join_column_stats(
        _join_column_stats(_column_indices(df, len(columns)), moments_df), quantiles_df
    )
    return attach_column_names(summary_df.fillna({"n": 0}), columns)


def _count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    grouped = _unpivot_non_null(df, columns).groupBy(
        "column_no", F.col("value").alias("category")
    )
    return grouped.agg(F.count("*").alias("n"))


def _rank_categories(
    categories_df: DataFrame, order_by: Column, rank_col: str
) -> DataFrame:
    ranked_df = with_row_position(
        categories_df, [order_by, "category"], ["column_no"], rank_col, "_size"
    )
    return ranked_df.withColumn(rank_col, F.col(rank_col) + 1).drop("_size")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n``, ``share`` and ``count_rank`` for each column's non-null values. Ties rank by ascending value."""
    ranked_df = _rank_categories(
        _count_categories(df, columns), F.desc("n"), "count_rank"
    )
    totals_df = ranked_df.groupBy("column_no").agg(F.sum("n").alias("total"))
    shares_df = _join_column_stats(ranked_df, totals_df).select(
        "column_no",
        "category",
        "n",
        (F.col("n") / F.col("total")).alias("share"),
        "count_rank",
    )
    return attach_column_names(shares_df, columns)


def top_k_categories(df: DataFrame, columns: Sequence[str], k: int = 1) -> DataFrame:
    """Return each column's ``k`` most frequent non-null values, with ``n`` and ``count_rank``."""
    top_k_df = top_k_rows(
        _count_categories(df, columns),
        [F.desc("n"), "category"],
        k,
        ["column_no"],
        "count_rank",
    )
    return attach_column_names(top_k_df, columns)


def target_rate_by_category(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Return the target mean (``rate``) for each column's non-null values, ranked in ascending order."""
    rates_df = (
        _unpivot_non_null(df, columns, [target])
        .groupBy("column_no", F.col("value").alias("category"))
        .agg(F.count(target).alias("n"), F.avg(target).alias("rate"))
    )
    return attach_column_names(
        _rank_categories(rates_df, F.asc_nulls_last("rate"), "rate_rank"), columns
    )


def class_weights(df: DataFrame, target: str) -> DataFrame:
    """Return the count, share and class weight of labels 0 and 1. Positives are weighted to balance the negatives."""
    counts_df = df.agg(
        F.count_if(F.col(target) == 0).alias("zeros"),
        F.count_if(F.col(target) == 1).alias("ones"),
    )
    n_negative = F.col("zeros")
    n_positive = F.col("ones")
    n = F.col("n")
    return (
        counts_df.select(
            "*", F.posexplode(F.array(n_negative, n_positive)).alias(target, "n")
        )
        .filter(n > 0)
        .select(
            target,
            n,
            (n / (n_negative + n_positive)).alias("share"),
            F.when(F.col(target) == 1, n_negative / n)
            .otherwise(1.0)
            .alias("class_weight"),
        )
    )


def histogram(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Count values in equal-width bins between each column's min and max, including empty bins.

    The last bin includes its upper edge. A constant column gets a range of width one centered on its value.
    """
    values_df = unpivot_columns(df, columns, value_type="double").filter(
        F.col("value").isNotNull()
    )
    min_value = F.min("value")
    max_value = F.max("value")
    margin = F.when(min_value == max_value, 0.5).otherwise(0.0)
    ranges_df = materialize(
        values_df.groupBy("column_no").agg(
            (min_value - margin).alias("low"), (max_value + margin).alias("high")
        )
    )
    low = F.col("low")
    range_width = F.col("high") - F.col("low")
    bin_no = F.col("bin_no")
    bin_expr = F.least(
        F.floor(F.try_divide(bins * (F.col("value") - low), range_width)),
        F.lit(bins - 1),
    )
    counts_df = (
        _join_column_stats(values_df, ranges_df)
        .groupBy("column_no", bin_expr.cast("int").alias("bin_no"))
        .count()
    )
    all_bins_df = ranges_df.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    # The counts have at most one row per column and bin, so they are safe to broadcast.
    histogram_df = all_bins_df.join(
        F.broadcast(counts_df), ["column_no", "bin_no"], "left"
    ).select(
        "column_no",
        bin_no,
        (low + bin_no * range_width / bins).alias("lower_edge"),
        (low + (bin_no + 1) * range_width / bins).alias("upper_edge"),
        F.coalesce("count", F.lit(0)).alias("n"),
    )
    return attach_column_names(histogram_df, columns)


def _column_pairs(num_columns: int) -> Column:
    """Return a generator expression of unordered column index pairs ``(first, second)``, including self-pairs."""
    pairs = combinations_with_replacement(range(num_columns), 2)
    structs = ", ".join(
        f"named_struct('first', {first}, 'second', {second})" for first, second in pairs
    )
    return F.inline(F.expr(f"array({structs})"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair, over the ``n`` rows where both are non-null.

    The correlation is null if either column is constant on those rows.
    """
    values = F.expr(
        f"array({', '.join(normalized_value_exprs(df, columns, 'double'))})"
    )
    # A null placeholder row keeps every pair in the result, even when the input is empty.
    placeholder_df = _column_indices(df, 1).select(
        F.lit(None).cast("array<double>").alias("values")
    )
    pairs_df = (
        df.select(values.alias("values"))
        .union(placeholder_df)
        .select("values", _column_pairs(len(columns)))
    )
    x = F.get("values", "first")
    y = F.get("values", "second")
    denominator = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    upper_triangle_df = pairs_df.groupBy("first", "second").agg(
        F.regr_count(y, x).alias("n"),
        F.try_divide(F.regr_sxy(y, x), denominator).alias("correlation"),
    )
    a = name_at(columns, "first")
    b = name_at(columns, "second")
    symmetric_pairs = [
        F.struct(left.alias("column_a"), right.alias("column_b"))
        for left, right in ((a, b), (b, a))
    ]
    return upper_triangle_df.select(
        F.inline(F.array_distinct(F.array(*symmetric_pairs))), "n", "correlation"
    )


def group_means_ci(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the count, share and mean per group and ``measure``, with a 95% normal confidence interval."""
    half_width = _Z_95 * F.stddev_samp("value") / F.sqrt(F.count("*"))
    means_df = materialize(
        _unpivot_non_null(df, columns, by)
        .groupBy(*by, "column_no")
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            half_width.alias("half_width"),
        )
    )
    return _join_column_stats(
        means_df, means_df.groupBy("column_no").agg(F.sum("n").alias("total"))
    ).select(
        *by,
        name_at(columns, "column_no").alias("measure"),
        "n",
        (F.col("n") / F.col("total")).alias("share"),
        "mean",
        (F.col("mean") - F.col("half_width")).alias("ci_low"),
        (F.col("mean") + F.col("half_width")).alias("ci_high"),
    )


def pairwise_histograms(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compute a 2D histogram of every column pair, for use in a pair plot. Values must be between 0 and 1."""
    # The epsilon stops floating-point error from putting a boundary value such as 0.3 in the bin below.
    bin_exprs = [
        F.when(
            finite_or_null(name).isNotNull(),
            F.least(F.floor(bins * F.col(name) + 1e-9), F.lit(bins - 1)).cast("int"),
        )
        for name in columns
    ]
    binned_df = df.select(*by, F.array(*bin_exprs).alias("places")).select(
        "*", _column_pairs(len(columns))
    )
    bin_x = F.get("places", "first").alias("bin_x")
    bin_y = F.get("places", "second").alias("bin_y")
    return (
        binned_df.groupBy(*by, "first", "second", bin_x, bin_y)
        .agg(F.count("*").alias("n"))
        .dropna(subset=["bin_x", "bin_y"])
        .select(
            *by,
            name_at(columns, "first").alias("measure_x"),
            name_at(columns, "second").alias("measure_y"),
            "bin_x",
            "bin_y",
            "n",
        )
    )


def min_max_by_group(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``min_COLUMN`` and ``max_COLUMN`` per group, ignoring null and non-finite values."""
    float_columns = get_columns_by_type(df, "float")
    agg_exprs = [
        agg_fn(finite_or_null(name) if name in float_columns else name).alias(
            f"{prefix}_{name}"
        )
        for name in columns
        for prefix, agg_fn in (("min", F.min), ("max", F.max))
    ]
    return df.groupBy(*by).agg(*agg_exprs)


def approximate_distinct(column: str) -> Column:
    """Return an aggregate that estimates the distinct count of non-null values with a fixed-size theta sketch.

    The count is exact up to 16,384 values and has a standard error below 1% beyond that.
    """
    # Theta sketches ignore empty strings, so hash the values first.
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.theta_sketch_estimate(F.theta_sketch_agg(hashed, 14))
