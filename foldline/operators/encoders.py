"""Feature encoders: label indexing, ordinal and count encoding, feature crosses and quantile binning."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldline.functions.categories import crossed
from foldline.functions.numbers import finite_or_null
from foldline.operators.joins import lookup_join
from foldline.operators.mappings import ValueMapping
from foldline.operators.ordering import with_row_position
from foldline.operators.quantiles import cut_points, rank_for_cuts, sketch_cut_points
from foldline.operators.shaping import attach_column_names, unpivot_columns
from foldline.runtime import collect_bounded

UNKNOWN_CODE = -1
MAX_CLASSES = 20_000


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    non_null_df = unpivot_columns(df, columns).filter(F.col("value").isNotNull())
    return non_null_df.groupBy("column_no", "value").agg(F.count("*").alias("n"))


def index_labels(
    df: DataFrame, label: str, by: Sequence[str] = (), name: str = "label_id"
) -> DataFrame:
    """Return the distinct labels with their row count ``n_label`` and a 0-based sorted index within each group.

    Join the result on the label to encode, or on the index to decode.
    """
    counts = (
        df.filter(F.col(label).isNotNull())
        .groupBy(*by, label)
        .agg(F.count("*").alias("n_label"))
    )
    return (
        with_row_position(counts, [label], by, name, "_size")
        .withColumn(name, F.col(name).cast("int"))
        .drop("_size")
    )


def class_labels(df: DataFrame, label: str) -> list[str]:
    """Collect the sorted distinct non-null labels. A label's position in the list is its class index."""
    labels = df.select(label).filter(F.col(label).isNotNull()).distinct()
    return sorted(name for (name,) in collect_bounded(labels, MAX_CLASSES, "classes"))


def fit_vocabulary(df: DataFrame, columns: Sequence[str]) -> ValueMapping:
    """Assign a 0-based ``code`` to each column's distinct non-null values, in sorted order."""
    codes_df = with_row_position(
        _value_counts(df, columns), ["value"], ["column_no"], "code", "_size"
    )
    return ValueMapping(columns, codes_df.drop("_size"))


def ordinal_encode(
    df: DataFrame, vocabulary: ValueMapping, key: str, name: str = "{}_code"
) -> DataFrame:
    """Add each column's ordinal code. Missing and out-of-vocabulary values are encoded as -1."""
    return vocabulary.apply(df, key, {"code": name}, {"code": UNKNOWN_CODE})


def fit_first_seen_vocabulary(
    df: DataFrame, columns: Sequence[str], order: Sequence[str]
) -> ValueMapping:
    """Assign a 0-based ``code`` to each column's distinct values, by first appearance in ``order``.

    Missing values are encoded as -1 and leave no gap in the codes. ``order`` must be unique.
    """
    first_seen_df = (
        unpivot_columns(df, columns, order)
        .groupBy("column_no", "value")
        .agg(
            F.count("*").alias("n"),
            F.min(F.struct(*order) if len(order) > 1 else order[0]).alias("_seen"),
        )
        .withColumn("_missing", F.col("value").isNull())
    )
    ranked_df = with_row_position(
        first_seen_df, ["_missing", "_seen"], ["column_no"], "code"
    )
    code = F.when(F.col("_missing"), UNKNOWN_CODE).otherwise(F.col("code"))
    return ValueMapping(
        columns, ranked_df.select("column_no", "value", "n", code.alias("code"))
    )


def factorize(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    order: Sequence[str],
    name: str = "{}_cat",
) -> DataFrame:
    """Add each column's code by order of first appearance, so numeric columns can be treated as categorical."""
    return fit_first_seen_vocabulary(df, columns, order).apply(df, key, {"code": name})


def crossed_column_name(first: str, second: str) -> str:
    """Return the column name for the feature cross of two columns."""
    return f"{first}_{second}"


def cross_categories(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Add a feature cross for each pair of columns, skipping pairs that reference a column not in ``df``."""
    valid_pairs = [pair for pair in pairs if set(pair) <= set(df.columns)]
    return df.withColumns(
        {crossed_column_name(*pair): crossed(*pair) for pair in valid_pairs}
    )


def count_encode(
    df: DataFrame, columns: Sequence[str], key: str, name: str = "{}_count"
) -> DataFrame:
    """Add, for each column, the number of rows with the same value, or null if the value is missing."""
    return ValueMapping(columns, _value_counts(df, columns)).apply(df, key, {"n": name})


def count_encode_long(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Like ``count_encode``, but in long format: ``column_name``, the key, ``value`` and ``n``."""
    encoded_df = lookup_join(
        unpivot_columns(df, columns, [key]),
        _value_counts_with_nulls(df, columns),
        ["column_no", "value"],
        frequency="n",
    )
    return attach_column_names(
        encoded_df.withColumn("n", F.when(F.col("value").isNotNull(), F.col("n"))),
        columns,
    )


def _value_counts_with_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count values including null, so that nulls in a sparse column are salted like any other hot key."""
    return (
        unpivot_columns(df, columns)
        .groupBy("column_no", "value")
        .agg(F.count("*").alias("n"))
    )


def quantile_edges(
    df: DataFrame, columns: Sequence[str], bins: int = 50
) -> dict[str, list[float]]:
    """Compute the exact inner edges of up to ``bins`` equal-frequency bins per column.

    Edges are deduplicated, and edges at the minimum or maximum are dropped. An edge between two distinct
    values always separates them: if no double lies between the two, the larger value is used as the edge.
    """
    ranked_df = rank_for_cuts(df, columns, bins)
    edges_by_column: dict[str, dict[tuple, float]] = {column: {} for column in columns}
    for cut in cut_points(ranked_df, bins, ["column_no"]).collect():
        is_between = cut.low < cut.high
        edge = min(max(cut.edge, math.nextafter(cut.low, math.inf)), cut.high)
        edges_by_column[columns[cut.column_no]][
            cut.low, is_between and cut.edge_no
        ] = edge
    return {
        column: sorted(edges.values())[1:-1]
        for column, edges in edges_by_column.items()
    }


def approx_quantile_edges(
    df: DataFrame, columns: Sequence[str], bins: int = 50
) -> dict[str, list[float]]:
    """Approximate ``bins - 1`` edges per non-empty column in a single pass, without sorting. Edges may repeat."""
    sketches = sketch_cut_points(
        unpivot_columns(df, columns), "value", bins, ["column_no"]
    )
    return {
        columns[column_no]: edges for column_no, _, edges in sorted(sketches.collect())
    }


def assign_quantile_bins(
    df: DataFrame, edges: Mapping[str, Sequence[float]], name: str = "{}_bin"
) -> DataFrame:
    """Add each column's bin index: the number of edges at or below the value, or null if the value is missing."""
    for column, column_edges in edges.items():
        # Adding zero normalizes -0.0 to 0.0; Bucketizer would otherwise sort it below 0.0.
        df = df.withColumn("_value", finite_or_null(column) + 0.0)
        splits = [-math.inf, *sorted({edge + 0.0 for edge in column_edges}), math.inf]
        if column_edges:
            df = Bucketizer(
                splits=splits, inputCol="_value", outputCol="_bin"
            ).transform(df)
        bucket_to_bin = F.lit(
            [sum(edge <= split for edge in column_edges) for split in splits]
        )
        bin_index = F.when(
            F.col("_value").isNotNull(),
            F.get(bucket_to_bin, F.col("_bin").cast("int")) if column_edges else 0,
        )
        df = df.withColumn(name.format(column), bin_index.cast("int")).drop(
            "_value", "_bin"
        )
    return df
