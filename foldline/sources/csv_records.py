"""Parse CSV files whose headers may differ from file to file.

Spark's CSV source applies one header to all files and does not report why a record is malformed. This module
reads files as lines, maps fields by name using each file's own header, and gives a reason for every rejected
record. Fields may be quoted, with inner quotes escaped by doubling, but cannot contain line breaks.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, StructType

from foldline.functions.columns import name_at
from foldline.functions.numbers import finite_or_null
from foldline.functions.paths import decode_uri
from foldline.operators.joins import lookup_join
from foldline.operators.shaping import with_columns_evaluated_once
from foldline.runtime import materialize
from foldline.sources import storage
from foldline.sources.files import list_files, read_files, relative_path

_HIDDEN_CSV = r"(?is)(?:\A|/)(?:\.|_(?![^/]*=)).*(?<=\.csv)\z"
_BYTE_ORDER_MARK = r"\A\uFEFF"
_LINE_END = r"\r?\n"
# Expects a comma prepended to the line, so every field follows one. An unclosed quote runs to the end of the line.
_FIELD = r',("(?:[^"]++|"")*+"?[^,]*+|[^,]*+)'
_BALANCED_QUOTES = r'\A(?:,(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+)*+\z'
_QUOTED_PART = r'\A"((?:[^"]++|"")*+)"'

_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL_NUMBER = (
    r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:nan|-?inf))\z"
)
# Inferred types from narrowest to widest.
_SUPPORTED_TYPES = ("bigint", "double", "string")


def extract_records(files: DataFrame) -> DataFrame:
    """Return the ``file_path``, ``header`` and ``line`` of each record in a DataFrame of file paths and contents.

    A header-only file produces one row with a null ``line``.
    """
    text = F.regexp_replace("content", _BYTE_ORDER_MARK, "")
    with_lines = with_columns_evaluated_once(
        files, lines=F.array_remove(F.split(text, _LINE_END), "")
    ).filter(F.size("lines") > 0)
    with_header = with_columns_evaluated_once(
        with_lines, header=_split_fields(F.get("lines", 0))
    )
    return with_header.select(
        "file_path",
        "header",
        F.explode_outer(F.slice("lines", 2, F.size("lines"))).alias("line"),
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of a file or directory tree as ``file_path``, text ``value`` and position ``place``."""
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("row")
    ).alias("place")
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    visible_lines = lines.select(
        relative_path(spark, path, decode_uri("_metadata.file_path")), "value", position
    )
    if not storage.is_folder(spark, path):
        return visible_lines
    # Spark skips hidden files. Read hidden CSVs as whole files, but still ignore checksum and marker files.
    hidden_files = read_files(
        list_files(spark, path).filter(F.col("file_path").rlike(_HIDDEN_CSV)), path
    )
    hidden_lines = hidden_files.select(
        "file_path", F.posexplode(F.split(F.col("content").cast("string"), "\n"))
    )
    position = F.struct(F.lit(0).alias("file_block_start"), F.col("pos").alias("row"))
    return visible_lines.union(hidden_lines.select("file_path", "col", position))


def scan_records(spark: SparkSession, path: str) -> DataFrame:
    """Read records like ``extract_records``, from a CSV file or directory tree. Large files can be split across tasks.

    The ``place`` column orders the records within each file.
    """
    # Line positions depend on the input splits, so materialize the lines before using them twice.
    line = F.regexp_replace("value", rf"{_BYTE_ORDER_MARK}|\r\z", "").alias("line")
    lines = materialize(
        _read_lines(spark, path)
        .select("file_path", "place", line)
        .filter(F.col("line") != "")
    )
    headers = lines.groupBy("file_path").agg(
        F.min("place").alias("header_place"),
        _split_fields(F.min_by("line", "place")).alias("header"),
        F.count("*").alias("n_lines"),
    )
    is_record = F.col("place") != F.col("header_place")
    return (
        lookup_join(lines, headers, ["file_path"], frequency="n_lines")
        .filter(is_record | (F.col("n_lines") == 1))
        .select(
            "file_path",
            "header",
            F.when(is_record, F.col("line")).alias("line"),
            "place",
        )
    )


def _split_fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_replace(field, _QUOTED_PART, "$1"), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    unquoted_fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1), unquote
    )
    return F.when(line.contains('"'), unquoted_fields).otherwise(F.split(line, ","))


def split_records(records: DataFrame) -> DataFrame:
    """Add a ``fields`` array, which is null if a quote is unclosed or the field count differs from the header's."""
    line = F.col("line")
    has_balanced_quotes = ~line.contains('"') | F.concat(F.lit(","), line).rlike(
        _BALANCED_QUOTES
    )
    with_fields = with_columns_evaluated_once(
        records, fields=F.when(has_balanced_quotes, _split_fields(line))
    )
    return with_fields.withColumn(
        "fields", F.when(F.size("fields") == F.size("header"), F.col("fields"))
    )


def _cast_field(text: Column, data_type: DataType) -> tuple[Column, Column]:
    """Return the cast value and a flag that is true if the text is invalid for ``data_type``."""
    if isinstance(data_type, IntegralType):
        value = F.when(text.rlike(_INTEGER), text.try_cast(data_type))
        return value, text.isNotNull() & value.isNull()
    if isinstance(data_type, FractionalType):
        return finite_or_null(text.try_cast("double")).cast(
            data_type
        ), text.isNotNull() & ~text.rlike(_DECIMAL_NUMBER)
    return text, F.lit(False)


def parse_records(records: DataFrame, schema: StructType, key_col: str) -> DataFrame:
    """Parse records into ``file_path``, ``line``, the schema's numeric and string columns, and ``error``.

    Missing columns, empty fields, ``nan`` and ``inf`` become null. A rejected record has null in every schema
    column and the first applicable error: ``field_count``, ``bad_number`` or ``no_id``.
    """

    def get_raw_field(name: str) -> Column:
        field = F.get("fields", F.array_position("header", name).cast("int") - 1)
        return F.nullif(field, F.lit("")).alias(name)

    raw_df = split_records(records.filter(F.col("line").isNotNull())).select(
        "file_path",
        "line",
        F.col("fields").isNull().alias("_misshapen"),
        *map(get_raw_field, schema.names),
    )
    converted = {
        field.name: _cast_field(F.col(field.name), field.dataType) for field in schema
    }
    error = (
        F.when(F.col("_misshapen"), "field_count")
        .when(
            reduce(or_, [is_invalid for _, is_invalid in converted.values()]),
            "bad_number",
        )
        .when(F.col(key_col).isNull(), "no_id")
    )
    values = [
        F.when(F.col("error").isNull(), value).alias(name)
        for name, (value, _) in converted.items()
    ]
    return raw_df.withColumn("error", error).select(
        "file_path", "line", *values, "error"
    )


def infer_column_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file, ignoring malformed records."""
    cells = split_records(records).select(
        "file_path", "fields", F.posexplode("header").alias("column_pos", "column_name")
    )
    text = F.get("fields", "column_pos")
    type_index = (
        F.when(text.rlike(_INTEGER) & text.try_cast("bigint").isNotNull(), 0)
        .when(text.rlike(_DECIMAL_NUMBER), 1)
        .when(text != "", 2)
    )
    return cells.groupBy("file_path", "column_pos", "column_name").agg(
        name_at(_SUPPORTED_TYPES, F.max(type_index)).alias("inferred_type"),
        F.coalesce(F.max(type_index) < 2, F.lit(False)).alias("is_numeric"),
        F.count_if(text != "").alias("n_values"),
        F.count_if(text == "").alias("n_missing"),
    )
