"""DataFrame reshaping: projection, casting, unions and unpivoting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType

from foldline.functions.columns import name_at, quoted

_TYPE_CATEGORIES = {
    "integer": IntegralType,
    "float": FractionalType,
    "text": StringType,
}
_DOUBLE_SAFE_TYPES = {"tinyint", "smallint", "int", "float", "double"}


def get_type_category(data_type: DataType) -> str:
    """Classify a Spark data type as ``integer``, ``float``, ``text`` or ``other``."""
    return next(
        (
            category
            for category, base_type in _TYPE_CATEGORIES.items()
            if isinstance(data_type, base_type)
        ),
        "other",
    )


def get_columns_by_type(df: DataFrame, *type_categories: str) -> list[str]:
    """Return the names of the columns in any of the given type categories."""
    return [
        field.name
        for field in df.schema
        if get_type_category(field.dataType) in type_categories
    ]


def select_by_type(df: DataFrame, *type_categories: str) -> DataFrame:
    """Select the columns in any of the given type categories."""
    return df.select(*get_columns_by_type(df, *type_categories))


def project(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select, drop and rename columns. Unlike in Spark, dropping or renaming an unknown column raises an error.

    This matters when dropping PII: a misspelt column name must not leave the data in the output.
    """
    unknown_columns = {*drop, *(rename or {})} - set(df.columns)
    if unknown_columns:
        raise KeyError(f"Unknown columns: {sorted(unknown_columns)}")
    return (
        df.select(*(keep or df.columns))
        .drop(*drop)
        .withColumnsRenamed(dict(rename or {}))
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types. Values that cannot be cast become null."""
    return df.withColumns(
        {name: F.col(name).try_cast(dtype) for name, dtype in types.items()}
    )


def ensure_columns(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add any missing columns with their default values."""
    return df.withColumns(
        {name: value for name, value in defaults.items() if name not in df.columns}
    )


def flatten_struct(df: DataFrame, column: str, prefix: str = "") -> DataFrame:
    """Replace a struct column with one column per field."""
    fields = [
        F.col(column)[name].alias(prefix + name)
        for name in df.schema[column].dataType.names
    ]
    return df.select(*[name for name in df.columns if name != column], *fields)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter that references it, but cannot do so
    through a generator. Filters on the other columns are still pushed down to the scan.
    """
    struct_expr = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(struct_expr)))


def union_tables(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(
    dfs_by_name: Mapping[str, DataFrame], tag_col: str = "origin"
) -> DataFrame:
    """Union named DataFrames, recording each row's source name in the first column, ``tag_col``."""
    return union_tables(
        *[
            df.select(F.lit(name).alias(tag_col), "*")
            for name, df in dfs_by_name.items()
        ]
    )


def split_tagged(
    df: DataFrame, names: Sequence[str], tag_col: str = "origin"
) -> dict[str, DataFrame]:
    """Split the output of ``union_tagged`` by source. A source without rows maps to an empty DataFrame."""
    return {name: df.filter(F.col(tag_col) == name).drop(tag_col) for name in names}


def common_type(df: DataFrame, columns: Sequence[str]) -> str:
    """Return a type that all the columns can be cast to without collapsing distinct values."""
    types = {dtype for name, dtype in df.dtypes if name in columns}
    if len(types) == 1:
        return types.pop()
    if set(columns) <= set(get_columns_by_type(df, "integer")):
        return "bigint"
    return "double" if types <= _DOUBLE_SAFE_TYPES else "string"


def normalized_value_exprs(
    df: DataFrame, columns: Sequence[str], value_type: str
) -> list[str]:
    """Return SQL that casts each column to ``value_type``, mapping NaN and infinities to null and -0.0 to 0.0."""
    float_columns = set(get_columns_by_type(df, "float"))

    def normalize(column: str) -> str:
        quoted_name = quoted(column)
        return (
            f"IF(abs({quoted_name}) < double('inf'), {quoted_name} + 0, NULL)"
            if column in float_columns
            else quoted_name
        )

    return [f"CAST({normalize(column)} AS {value_type})" for column in columns]


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    value_type: str | None = None,
) -> DataFrame:
    """Unpivot ``columns`` to long format, returning the ``keep`` columns, ``column_no`` and ``value``.

    In long format a single aggregation covers any number of columns. Column indices are cheaper to shuffle than
    names; use ``attach_column_names`` to restore the names.
    """
    values_sql = ", ".join(
        normalized_value_exprs(df, columns, value_type or common_type(df, columns))
    )
    return df.selectExpr(
        *map(quoted, keep), f"posexplode(array({values_sql})) AS (column_no, value)"
    )


def attach_column_names(
    df: DataFrame, columns: Sequence[str], output_col: str = "column_name"
) -> DataFrame:
    """Replace ``column_no`` with the corresponding column name, placed as the first column."""
    return df.select(name_at(columns, "column_no").alias(output_col), "*").drop(
        "column_no"
    )
