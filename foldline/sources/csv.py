"""Spark CSV readers and writers for files with a header row and quotes escaped by doubling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldline.functions.calendar import parse_local_time
from foldline.functions.columns import ColumnOrName, as_column, quoted
from foldline.sources.storage import claim_output_folder

_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Unless charToEscapeQuoteEscaping is set, the parser defaults it to NUL and drops NUL characters from fields.
_READ_OPTIONS = {
    "charToEscapeQuoteEscaping": '"',
    "nanValue": "nan",
    "positiveInf": "inf",
    "negativeInf": "-inf",
}


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    multiline: bool = False,
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV files with a common header. Empty fields become null, and ``schema`` is inferred if omitted.

    ``multiline`` allows line breaks inside fields, but limits parallelism to one task per file. Set
    ``line_end`` to preserve carriage returns inside those fields.
    """
    reader = spark.read.options(
        **_DIALECT_OPTIONS, **_READ_OPTIONS, multiLine=multiline
    )
    return reader.csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        enforceSchema=False,
        lineSep=line_end,
    )


def scan_by_header(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required: Sequence[str] = (),
    multiline: bool = False,
) -> DataFrame:
    """Read the ``schema`` columns from CSV files, matching by exact header name rather than position.

    Extra columns are ignored. Missing columns are filled with null, or raise ``ValueError`` if ``required``.
    """
    header = (
        spark.read.options(**_DIALECT_OPTIONS, multiLine=multiline).csv(path).columns
    )
    if missing := [name for name in required if name not in header]:
        raise ValueError(f"{path} lacks the columns {missing}.")
    types = {field.name: field.dataType.simpleString() for field in schema}
    file_schema = ", ".join(
        f"{quoted(name)} {types.get(name, 'string')}" for name in header
    )
    columns = [
        quoted(name) if name in header else F.lit(None).cast(dtype).alias(name)
        for name, dtype in types.items()
    ]
    return scan_csv(spark, path, file_schema, multiline=multiline).select(*columns)


def scan_time_series(
    spark: SparkSession, path: str, timestamp_col: str, schema: StructType | str
) -> DataFrame:
    """Read a CSV time series and parse ``timestamp_col``, declared as a string. Invalid timestamps become null."""
    return scan_csv(spark, path, schema).withColumn(
        timestamp_col, parse_local_time(timestamp_col)
    )


def write_csv(
    df: DataFrame, path: str, *, single_file: bool = False, quote_all: bool = False
) -> None:
    """Write a directory of CSV files, overwriting any previous export.

    ``single_file`` writes all rows from a single partition, so use it only for small DataFrames.
    """
    output_df = df.repartition(1) if single_file else df
    writer = output_df.write.options(
        **_DIALECT_OPTIONS, quoteAll=quote_all, lineSep="\n"
    )
    writer.mode("append").csv(claim_output_folder(df.sparkSession, path))


def write_predictions(
    df: DataFrame,
    path: str,
    key: str,
    columns: Mapping[str, ColumnOrName],
    *,
    single_file: bool = False,
) -> None:
    """Write predictions to CSV with ``key`` as ``id``, followed by ``columns`` aliased to their header names."""
    output_cols = [
        as_column(value).alias(header)
        for header, value in {"id": key, **columns}.items()
    ]
    write_csv(df.select(*output_cols), path, single_file=single_file)
