"""Incrementally update the load series and a fixed forecast's daily errors as readings and corrections arrive.

Corrections can arrive arbitrarily late, so there is no watermark and the stored table holds the state. Each batch
writes only the changed readings, and daily errors are recomputed only for the affected zones and dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from foldline.functions.calendar import local_time_literal
from foldline.operators.joins import LookupTable, lookup_join
from foldline.plans.load.readings import (
    READING_KEY,
    TEST_START,
    ZONE_KEY,
    parse_log,
    read_history,
    filter_rejected_rows,
    filter_valid_rows,
)
from foldline.plans.load.statistics import DAILY_MEAN_COLUMNS, compute_daily_errors
from foldline.sources.outputs import OutputFolder
from foldline.sources.tables import read_table
from foldline.streaming.feeds import REPLAY_BATCHES, replay_as_stream, start
from foldline.streaming.sinks import UpsertTable, append_batch

_DAILY_KEY = ("load_date", *ZONE_KEY)
_SERIES_SCHEMA = "load_date date, zone_id bigint, ts timestamp_ntz, reading_id bigint, load_mw double, n_versions bigint"
_MEAN_FIELDS_DDL = ", ".join(f"{name} double" for name in DAILY_MEAN_COLUMNS)
_DAILY_ERRORS_SCHEMA = (
    f"load_date date, zone_id bigint, batch_id bigint, n bigint, {_MEAN_FIELDS_DDL}"
)


def series_table(output_dir: str) -> UpsertTable:
    """Return the upsert table holding the latest reading and the number of valid versions per zone and timestamp."""
    merge_exprs = [
        F.max("reading_id").alias("reading_id"),
        F.max_by("load_mw", "reading_id").alias("load_mw"),
        F.sum("n_versions").alias("n_versions"),
    ]
    return UpsertTable(
        f"{output_dir}/series", _SERIES_SCHEMA, [*_DAILY_KEY, "ts"], merge_exprs
    )


def daily_error_table(output_dir: str) -> UpsertTable:
    """Return the upsert table holding the most recently computed mean load, prediction and errors per zone and day."""
    merge_exprs = [
        F.max_by(name, "batch_id").alias(name)
        for name in ("batch_id", "n", *DAILY_MEAN_COLUMNS)
    ]
    return UpsertTable(
        f"{output_dir}/daily_errors", _DAILY_ERRORS_SCHEMA, _DAILY_KEY, merge_exprs
    )


def read_current_series(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current snapshot of the load series."""
    return (
        series_table(output_dir)
        .read(spark)
        .select(*READING_KEY, "reading_id", "load_mw", "n_versions")
    )


def read_current_daily_errors(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current snapshot of the daily forecast errors."""
    return (
        daily_error_table(output_dir)
        .read(spark)
        .select(*ZONE_KEY, "load_date", "n", *DAILY_MEAN_COLUMNS)
    )


def _upsert_series(readings: DataFrame, output_dir: str, batch_id: int) -> DataFrame:
    changes = readings.withColumns(
        {"load_date": F.col("ts").cast("date"), "n_versions": F.lit(1)}
    )
    return series_table(output_dir).upsert(changes, batch_id)


def start_series_upsert(
    raw_stream: DataFrame, output_dir: str, *, interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of raw load rows into ``series``, and append the invalid ones to ``quarantine``."""
    outputs = OutputFolder(raw_stream.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_log(batch_df)
        append_batch(filter_rejected_rows(parsed), outputs.path("quarantine"), batch_id)
        _upsert_series(filter_valid_rows(parsed), output_dir, batch_id)

    return start(raw_stream.writeStream.foreachBatch(process_batch), outputs, interval)


def build_hourly_profile(history: DataFrame) -> LookupTable:
    """Build a fixed forecast from the mean historical load per zone and hour of day."""
    by_hour = history.groupBy(*ZONE_KEY, F.hour("ts").alias("hour"))
    means = by_hour.agg(
        F.avg("load_mw").alias("prediction"), F.count("*").alias("n_history")
    )
    return LookupTable(means, [*ZONE_KEY, "hour"], "n_history")


def start_error_monitor(
    raw_stream: DataFrame,
    forecast: LookupTable,
    output_dir: str,
    *,
    since: str = TEST_START,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``daily_errors`` of a ``build_hourly_profile`` forecast for readings at or after ``since``.

    Readings are upserted into ``series`` so that a correction replaces the earlier value in the daily means.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = filter_valid_rows(parse_log(batch_df)).filter(
            F.col("ts") >= local_time_literal(since)
        )
        affected_keys = (
            _upsert_series(valid_df, output_dir, batch_id)
            .select(*_DAILY_KEY)
            .distinct()
        )
        series = series_table(output_dir)
        # Distinct dates are few enough to collect. A literal IN list is pushed down, so the scan skips other days' files.
        dates = [
            date
            for (date,) in affected_keys.select(F.unix_date("load_date"))
            .distinct()
            .collect()
        ]
        date_filter = F.expr(
            f"load_date IN ({', '.join(f'date_from_unix_date({date})' for date in dates) or 'NULL'})"
        )
        stored_changes = series.changes(batch_df.sparkSession).filter(date_filter)
        readings = series.combined(
            lookup_join(stored_changes, affected_keys, _DAILY_KEY, how="inner")
        )
        daily_errors = compute_daily_errors(
            forecast.attach(
                readings.drop("load_date").withColumn("hour", F.hour("ts")), "inner"
            )
        )
        daily_error_table(output_dir).upsert(
            daily_errors.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id
        )

    return start(
        raw_stream.writeStream.foreachBatch(process_batch),
        OutputFolder(raw_stream.sparkSession, output_dir),
        interval,
    )


def replay_series_upsert(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay ``hourly_load`` through the upsert job and return the resulting series."""
    output_dir = OutputFolder(spark).location
    raw_stream = replay_as_stream(
        read_table(spark, data_dir, "hourly_load"), batches, order="reading_id"
    )
    start_series_upsert(raw_stream, output_dir).awaitTermination()
    return read_current_series(spark, output_dir)


def replay_error_monitor(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay ``hourly_load`` through the error monitor and return the historical hourly profile's daily errors."""
    output_dir = OutputFolder(spark).location
    raw_stream = replay_as_stream(
        read_table(spark, data_dir, "hourly_load"), batches, order="reading_id"
    )
    forecast = build_hourly_profile(read_history(spark, data_dir))
    start_error_monitor(raw_stream, forecast, output_dir).awaitTermination()
    return read_current_daily_errors(spark, output_dir)
