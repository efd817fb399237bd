"""Ingest new loan applications from CSV files whose headers vary between files.

The files are read from the ``loan_files`` directory if it exists, otherwise from rows of the table of that name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldline.plans.loans.applications import CATEGORICAL_COLUMNS, KEY, NUMERIC_COLUMNS
from foldline.runtime import materialize, repartition_small_scan
from foldline.sources import storage
from foldline.sources.csv_records import (
    extract_records,
    infer_column_types,
    parse_records,
    scan_records,
)
from foldline.sources.outputs import OutputFolder
from foldline.sources.tables import SCHEMAS, read_table


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    if storage.exists(spark, f"{data_dir}/loan_files"):
        return scan_records(spark, f"{data_dir}/loan_files")
    return repartition_small_scan(
        extract_records(read_table(spark, data_dir, "loan_files"))
    )


def ingest_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse every incoming CSV record into a typed row, setting ``error`` on rejected records.

    Writes valid records to ``applications`` and rejected records, with their raw line, to ``quarantine``.
    Both outputs are overwritten, so reruns are idempotent.
    """
    loans_schema = StructType.fromDDL(SCHEMAS["loans"])
    record_schema = StructType(
        [loans_schema[name] for name in (KEY, *NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS)]
    )
    parsed = materialize(
        parse_records(_read_records(spark, data_dir), record_schema, KEY)
    )
    OutputFolder(spark, output_dir).tables(
        applications=parsed.filter(F.col("error").isNull()).drop("line", "error"),
        quarantine=parsed.filter(F.col("error").isNotNull()).select(
            "file_path", "line", "error"
        ),
    )
    return parsed.drop("line")


def file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each file to help detect schema drift."""
    return infer_column_types(_read_records(spark, data_dir))
