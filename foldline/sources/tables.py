"""Schemas and readers for the input tables of the built-in jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldline.sources import storage
from foldline.sources.csv import scan_csv
from foldline.sources.files import scan_files
from foldline.sources.photos import scan_photos

_MEDIA_FILES_SCHEMA = "file_path string, content binary"

SCHEMAS = {
    "hourly_load": "reading_id bigint, zone_id bigint, datetime_text string, load_mw double",
    "loans": (
        "loan_id bigint, origin string, annual_income double, debt_to_income_ratio double, credit_score int, "
        "loan_amount double, interest_rate double, gender string, marital_status string, "
        "education_level string, employment_status string, loan_purpose string, grade_subgrade string, "
        "loan_paid_back int"
    ),
    "loan_files": "file_path string, content string",
    "wellbeing": (
        "response_id bigint, origin string, gender string, age double, city string, profession string, "
        "academic_pressure double, work_pressure double, cgpa double, study_satisfaction double, "
        "job_satisfaction double, sleep_duration string, financial_stress double, depression string"
    ),
    "fertilizer": (
        "plot_id bigint, origin string, temparature int, humidity int, moisture int, soil_type string, "
        "crop_type string, nitrogen int, potassium int, phosphorous int, fertilizer_name string"
    ),
    "reviews": (
        "review_id bigint, product_id string, user_id string, profile_name string, review_time bigint, "
        "score int, review_text string"
    ),
    "lexicon": "term string, kind string, tag string, weight double",
    "model_weights": "unit_name string, model_name string, weights array<float>",
    "network_outputs": (
        "output_id bigint, run_id bigint, task string, epoch_no int, phase string, true_class int, "
        "logits array<float>"
    ),
    "audio_files": _MEDIA_FILES_SCHEMA,
    "xray_files": _MEDIA_FILES_SCHEMA,
    "card_files": _MEDIA_FILES_SCHEMA,
    "model_files": _MEDIA_FILES_SCHEMA,
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def require_schema(df: DataFrame, schema: str) -> DataFrame:
    """Validate that ``df`` has every column in ``schema`` with the expected type, and select those columns."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    mismatches = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'absent')}"
        for name, expected_type in expected_types.items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df.select(*expected_types)


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, verify: bool = False
) -> DataFrame:
    """Read a declared table from ``NAME.parquet``, ``NAME.csv`` or, for file datasets, the directory ``NAME/``.

    Spark reads missing Parquet columns as null. Set ``verify`` to validate the stored schema and raise instead.
    """
    path, schema = f"{data_dir}/{name}", SCHEMAS[name]
    if storage.exists(spark, f"{path}.parquet"):
        if verify:
            return require_schema(spark.read.parquet(f"{path}.parquet"), schema)
        return spark.read.schema(schema).parquet(f"{path}.parquet")
    if storage.exists(spark, f"{path}.csv"):
        return scan_csv(spark, f"{path}.csv", schema, multiline=name == "reviews")
    if name.endswith("_files") and storage.exists(spark, path):
        content_type = StructType.fromDDL(schema)["content"].dataType
        return scan_files(spark, path).withColumn(
            "content", F.col("content").cast(content_type)
        )
    raise FileNotFoundError(f"No table {name} in {data_dir}.")


def read_image_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an image dataset like ``read_table``, converting JPEG, PNG and GIF files in a directory tree to bitmaps."""
    path = f"{data_dir}/{name}"
    is_directory_source = storage.exists(spark, path) and not storage.exists(
        spark, f"{path}.parquet"
    )
    return (
        scan_photos(spark, path).drop("format")
        if is_directory_source
        else read_table(spark, data_dir, name)
    )
