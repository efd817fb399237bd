"""Many-to-one joins that choose a join strategy from measured table sizes and handle key skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from foldline.functions.columns import quoted
from foldline.runtime import materialize

BROADCAST_BYTES_SETTING = "spark.foldline.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# A hot key must account for more than 1 / _MAX_HOT_KEYS of all rows, which caps the number of hot keys.
_MAX_HOT_KEYS = 50_000
_MIN_HOT_ROWS = 1_000
_ROW_OVERHEAD_BYTES = 32


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum number of bytes that a single operator may broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the size in bytes of each row when stored in a hash table."""

    def build_size_expr(expr: str, dtype: DataType) -> str:
        if isinstance(dtype, StringType | BinaryType):
            return f"8 + coalesce(octet_length({expr}), 0)"
        if isinstance(dtype, StructType):
            return " + ".join(
                build_size_expr(f"{expr}.{quoted(field.name)}", field.dataType)
                for field in dtype
            )
        if isinstance(dtype, ArrayType):
            return f"coalesce(aggregate({expr}, 24L, (bytes, x) -> bytes + {build_size_expr('x', dtype.elementType)}), 8)"
        return "8"

    size_exprs = [
        build_size_expr(quoted(field.name), field.dataType) for field in df.schema
    ]
    return F.expr(" + ".join([f"{_ROW_OVERHEAD_BYTES}L", *size_exprs]))


def join_null_safe(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the join key columns from ``df`` only."""
    aliases = {name: f"_key_{position}" for position, name in enumerate(on)}
    condition = " AND ".join(
        f"{quoted(name)} <=> {alias}" for name, alias in aliases.items()
    )
    return df.join(table.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def _shuffle_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str, tasks: int
) -> DataFrame:
    """Perform a null-safe sort-merge join over ``tasks`` partitions, sorting both sides by the key hash only."""
    aliases = {name: f"_key_{position}" for position, name in enumerate(on)}
    key_types = [
        field.dataType for field in df.select(*on).union(table.select(*on)).schema
    ]
    left_keys = [F.col(quoted(name)).cast(dtype) for name, dtype in zip(on, key_types)]
    right_keys = [
        F.col(aliases[name]).cast(dtype) for name, dtype in zip(on, key_types)
    ]
    right_df = (
        table.withColumnsRenamed(aliases)
        .repartition(tasks, F.xxhash64(*right_keys))
        .hint("merge")
    )
    # Express key equality as a range predicate so Spark does not add the raw keys to the shuffle and sort keys.
    condition = (F.xxhash64(*left_keys) == F.xxhash64(*right_keys)) & F.struct(
        *left_keys
    ).between(F.struct(*right_keys), F.struct(*right_keys))
    return (
        df.repartition(tasks, F.xxhash64(*left_keys))
        .join(right_df, condition, how)
        .drop(*aliases.values())
    )


def salted_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    frequency: str,
    total_rows: int,
    how: str = "left",
    tasks: int | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting each hot key in proportion to its row count.

    ``frequency`` is the column of ``table`` with the approximate row count per key, and ``total_rows`` is its sum.
    If ``tasks`` is not set, the session determines the number of shuffle partitions.
    """
    rows_per_salt = max(_MIN_HOT_ROWS, -(-total_rows // _MAX_HOT_KEYS))
    n_salts = F.greatest(F.ceil(F.col(frequency) / rows_per_salt), F.lit(1))
    hot_keys = table.filter(n_salts > 1).select(*on, n_salts.alias("_salts"))
    # Salt with a row hash instead of a random number so that a recomputed row lands in the same partition.
    row_hash = F.xxhash64(*[name for name, dtype in df.dtypes if "map<" not in dtype])
    salt = F.coalesce(F.pmod(row_hash, F.col("_salts")), F.lit(0))
    salted_df = (
        join_null_safe(df, F.broadcast(hot_keys), on)
        .withColumn("_salt", salt)
        .drop("_salts")
    )
    replicated_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    if tasks:
        return _shuffle_join(salted_df, replicated_df, [*on, "_salt"], how, tasks).drop(
            "_salt"
        )
    return join_null_safe(
        salted_df, replicated_df.hint("merge"), [*on, "_salt"], how
    ).drop("_salt")


class LookupTable:
    """A reusable lookup table with one row per join key, materialized and sized once.

    The table is broadcast if it fits within ``spark.foldline.broadcastBytes``. Larger tables use a shuffle join,
    which is salted if a ``frequency`` column gives the row count per key and otherwise relies on AQE skew handling.
    Joins are null-safe. With no key columns, the table is a single row whose values are added to every input row.
    """

    def __init__(
        self, table: DataFrame, on: Sequence[str], frequency: str | None = None
    ):
        self.table = materialize(table)
        self.on = list(on)
        self.frequency = frequency
        size_bytes, total_rows = self.table.agg(
            F.sum(estimate_row_bytes(table)), F.sum(frequency or F.lit(1))
        ).first()
        self.fits_broadcast = (size_bytes or 0) <= get_broadcast_limit(
            table.sparkSession
        )
        self.total = total_rows or 0

    def attach(
        self, df: DataFrame, how: str = "left", tasks: int | None = None
    ) -> DataFrame:
        """Join the table's non-key columns onto ``df``; ``how`` is ``left`` or ``inner``.

        ``tasks`` is the number of shuffle partitions for a salted join.
        """
        if not self.on:
            return self._attach_constants(df, how)
        if self.fits_broadcast:
            return join_null_safe(df, F.broadcast(self.table), self.on, how)
        if self.frequency:
            return salted_join(
                df, self.table, self.on, self.frequency, self.total, how, tasks
            )
        return join_null_safe(df, self.table.hint("merge"), self.on, how)

    def _attach_constants(self, df: DataFrame, how: str) -> DataFrame:
        joined_df = df.withColumn("_only", self.table.select(F.struct("*")).scalar())
        return joined_df.filter(F.col("_only").isNotNull() | (how == "left")).select(
            *df.columns, "_only.*"
        )


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    *,
    defaults: Mapping[str, Any] | None = None,
    how: str = "left",
    frequency: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join a table with one row per key (see ``LookupTable``); ``defaults`` fills nulls, e.g. for unmatched keys."""
    joined_df = LookupTable(table, on, frequency).attach(df, how, tasks)
    return joined_df.fillna(dict(defaults)) if defaults else joined_df


def attach_predictions(df: DataFrame, predictions: DataFrame, key: str) -> DataFrame:
    """Left-join predictions on the unique ``key``, never by row position. Unmatched rows are kept with nulls."""
    conflicting_columns = set(df.columns) & set(predictions.columns) - {key}
    if conflicting_columns:
        raise ValueError(
            f"The rows already have the columns {sorted(conflicting_columns)}."
        )
    return df.join(predictions, key, "left")
