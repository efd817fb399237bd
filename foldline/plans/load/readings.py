"""Parse, validate and deduplicate the raw ``hourly_load`` log into time series.

The log is in arrival order and contains malformed timestamps, invalid loads and later corrections. A *reading*
is the latest valid row for a zone and timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.functions.calendar import local_time_literal, parse_local_time
from foldline.functions.numbers import finite_or_null
from foldline.operators.joins import lookup_join
from foldline.operators.ordering import repartition_for_grouping, get_latest_rows
from foldline.operators.shaping import with_columns_evaluated_once
from foldline.sources.outputs import OutputFolder
from foldline.sources.tables import read_table

ZONE_KEY = ("zone_id",)
READING_KEY = ("zone_id", "ts")
ROW_COLUMNS = ("reading_id", "zone_id", "ts", "load_mw")
TIME_ORDER = ("ts", "reading_id")

# Start of the forecast test period.
TEST_START = "2015-01-01 00:00:00"
# Loads below this are outages; only loads strictly above it count as non-outage.
OUTAGE_THRESHOLD_MW = 19_000
# Lags in days to the same weekday one, two and three years earlier.
YEARLY_LAGS = {"lag1": 364, "lag2": 728, "lag3": 1092}


def parse_log(raw_df: DataFrame) -> DataFrame:
    """Add ``ts`` (null if malformed) and null out non-finite ``load_mw``, keeping the original as ``raw_load_mw``."""
    timestamped = with_columns_evaluated_once(
        raw_df, ts=parse_local_time("datetime_text")
    )
    return timestamped.withColumns(
        {"raw_load_mw": F.col("load_mw"), "load_mw": finite_or_null("load_mw")}
    )


def rejection_reason() -> Column:
    """Return the reason a parsed row is rejected, or null if it is valid."""
    return F.when(F.col("ts").isNull(), "bad_time").when(
        F.col("load_mw").isNull(), "bad_load"
    )


def filter_valid_rows(parsed: DataFrame) -> DataFrame:
    """Keep the parsed rows with a non-null timestamp and load, without deduplicating."""
    return parsed.dropna(subset=["ts", "load_mw"]).select(*ROW_COLUMNS)


def filter_rejected_rows(parsed: DataFrame) -> DataFrame:
    """Return the invalid rows with their raw values and rejection ``reason``."""
    raw_load = F.col("raw_load_mw").alias("load_mw")
    return parsed.select(
        "reading_id",
        "zone_id",
        "datetime_text",
        raw_load,
        rejection_reason().alias("reason"),
    ).dropna(subset="reason")


def deduplicate_readings(valid_df: DataFrame) -> DataFrame:
    """Keep the latest row for each zone and timestamp."""
    return get_latest_rows(valid_df, READING_KEY, "reading_id")


def read_log(
    spark: SparkSession,
    data_dir: str,
    since: Column | None = None,
    until: Column | None = None,
) -> DataFrame:
    """Read and parse the log, optionally limited to the inclusive range from ``since`` to ``until``.

    Valid timestamp strings sort chronologically, so the range is pushed down to the scan as a string comparison.
    """
    raw_df = read_table(spark, data_dir, "hourly_load")
    if since is not None:
        raw_df = raw_df.filter(F.col("datetime_text") >= since.cast("string"))
    if until is not None:
        raw_df = raw_df.filter(F.col("datetime_text") <= until.cast("string"))
    return parse_log(raw_df)


def count_log_rows(spark: SparkSession, data_dir: str) -> int:
    """Count all log rows, valid or not; Parquet metadata provides the count without a scan."""
    return read_table(spark, data_dir, "hourly_load").count()


def read_timestamped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows with a valid timestamp, regardless of their load."""
    return read_log(spark, data_dir).dropna(subset="ts").select(*ROW_COLUMNS)


def read_non_outage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows above the outage threshold, without deduplicating."""
    return filter_valid_rows(
        read_log(spark, data_dir).filter(F.col("raw_load_mw") > OUTAGE_THRESHOLD_MW)
    )


def read_readings(
    spark: SparkSession, data_dir: str, **time_range: Column
) -> DataFrame:
    """Read the latest valid row per zone and timestamp, optionally bounded by ``since`` and ``until``."""
    return deduplicate_readings(
        filter_valid_rows(read_log(spark, data_dir, **time_range))
    )


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings before the test period."""
    cutoff = local_time_literal(TEST_START)
    return read_readings(spark, data_dir, until=cutoff).filter(F.col("ts") < cutoff)


def ingest_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign every row a ``status``: ``bad_time``, ``bad_load``, ``replaced`` (by a correction) or ``ok``.

    Writes the ``ok`` rows to ``series`` and the invalid rows to ``quarantine``. Only keys with more than one
    version are joined back to the log.
    """
    parsed = parse_log(read_table(spark, data_dir, "hourly_load", verify=True))
    grouped = repartition_for_grouping(filter_valid_rows(parsed), READING_KEY).groupBy(
        *READING_KEY
    )
    versions = grouped.agg(
        F.max("reading_id").alias("last_id"), F.count("*").alias("n")
    )
    with_versions = lookup_join(
        parsed, versions.filter(F.col("n") > 1), READING_KEY, frequency="n"
    )
    replaced_status = F.when(F.col("reading_id") < F.col("last_id"), "replaced")
    with_status = with_versions.select(
        *ROW_COLUMNS,
        F.coalesce(rejection_reason(), replaced_status, F.lit("ok")).alias("status"),
    )
    series = with_status.filter(F.col("status") == "ok").drop("status")
    OutputFolder(spark, output_dir).tables(
        series=series, quarantine=filter_rejected_rows(parsed)
    )
    return with_status
