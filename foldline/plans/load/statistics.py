"""Descriptive load statistics and baseline forecast evaluation per zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.functions.calendar import (
    DAY_NAMES,
    SEASONS,
    calendar_parts,
    local_time_literal,
    season_rank,
)
from foldline.functions.columns import name_at
from foldline.operators.joins import LookupTable
from foldline.operators.metrics import error_by_period, regression_errors
from foldline.operators.ordering import head_tail, top_k_rows
from foldline.operators.quantiles import QUARTILES, approximate_fences, box_stats
from foldline.operators.series import align_series, time_lags
from foldline.plans.load.readings import (
    OUTAGE_THRESHOLD_MW,
    TEST_START,
    YEARLY_LAGS,
    ZONE_KEY,
    count_log_rows,
    read_log,
    read_readings,
    filter_valid_rows,
)
from foldline.runtime import materialize
from foldline.sources.tables import read_table

DAILY_MEAN_COLUMNS = ("mean_load", "mean_prediction", "mean_error", "mean_abs_error")

# (kind, name) of each box-plot group. Shuffles carry the group's index in this tuple instead of the strings.
_BOXPLOT_GROUPS = (
    *(("hour", str(hour)) for hour in range(24)),
    *(("month", str(month)) for month in range(1, 13)),
    *(("day_season", f"{day}_{season}") for day in DAY_NAMES for season in SEASONS),
)


def zone_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each zone's time span, load range, earliest peak, and counts below and above the outage threshold."""
    load = F.col("load_mw")
    return (
        read_readings(spark, data_dir)
        .groupBy(*ZONE_KEY)
        .agg(
            F.count("*").alias("n"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min(load).alias("min_mw"),
            F.max(load).alias("max_mw"),
            F.min(F.struct(-load, "ts"))["ts"].alias("peak_ts"),
            F.count_if(load < OUTAGE_THRESHOLD_MW).alias("n_low"),
            F.count_if(load > OUTAGE_THRESHOLD_MW).alias("n_kept"),
        )
    )


def outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows below the outage threshold, for review before they are excluded from training."""
    return filter_valid_rows(
        read_log(spark, data_dir).filter(F.col("raw_load_mw") < OUTAGE_THRESHOLD_MW)
    )


def first_and_last_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return each zone's first and last ``n`` raw rows by arrival order, with their positions."""
    head_tail_df = head_tail(
        read_table(spark, data_dir, "hourly_load"), "reading_id", n, ZONE_KEY
    )
    return head_tail_df.select(
        "reading_id", "zone_id", "row_pos", "n_rows", "datetime_text", "load_mw"
    )


def load_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box-plot statistics of each zone's load by hour, by month, and by weekday and season."""
    group_kinds, group_names = zip(*_BOXPLOT_GROUPS)
    date_parts = calendar_parts("ts")
    group_indices = F.array(
        date_parts["hour"],
        group_kinds.index("month") + date_parts["month"] - 1,
        group_kinds.index("day_season")
        + date_parts["dayofweek"] * len(SEASONS)
        + season_rank("ts"),
    )
    readings = materialize(read_readings(spark, data_dir).drop("reading_id"))
    exploded = readings.select(
        *ZONE_KEY, "load_mw", F.explode(group_indices).alias("box")
    )
    return box_stats(exploded, "load_mw", [*ZONE_KEY, "box"]).select(
        *ZONE_KEY,
        name_at(group_kinds, "box").alias("group_kind"),
        name_at(group_names, "box").alias("group_name"),
        "n",
        *QUARTILES,
        "whisker_low",
        "whisker_high",
        "n_outliers",
    )


def approximate_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles, outlier fences and exact outlier counts over all finite loads per zone."""
    return approximate_fences(
        read_table(spark, data_dir, "hourly_load"), "load_mw", ZONE_KEY
    )


def baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test period's readings with the mean of their non-null yearly lags as ``prediction``."""
    test_start = local_time_literal(TEST_START)
    readings = read_readings(
        spark,
        data_dir,
        since=test_start - F.make_dt_interval(F.lit(max(YEARLY_LAGS.values()))),
    )
    lag_sum = sum(F.coalesce(lag, F.lit(0.0)) for lag in YEARLY_LAGS)
    lag_count = sum(F.col(lag).isNotNull().cast("int") for lag in YEARLY_LAGS)
    lagged = time_lags(
        readings,
        "ts",
        "load_mw",
        YEARLY_LAGS,
        ZONE_KEY,
        n_rows=count_log_rows(spark, data_dir),
    )
    return lagged.filter((F.col("ts") >= test_start) & (lag_count > 0)).withColumn(
        "prediction", F.try_divide(lag_sum, lag_count)
    )


def baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline forecast's error metrics per zone, as a benchmark for trained models."""
    return regression_errors(
        baseline_forecast(spark, data_dir), "load_mw", "prediction", ZONE_KEY
    )


def compute_daily_errors(forecast: DataFrame) -> DataFrame:
    """Compute the mean load, prediction and errors per zone and ``load_date``."""
    daily_errors = error_by_period(
        forecast, "ts", "load_mw", "prediction", "day", ZONE_KEY
    )
    return daily_errors.withColumnsRenamed(
        {"period": "load_date", "mean_actual": "mean_load"}
    )


def rank_days(daily_errors: DataFrame, k: int = 10) -> DataFrame:
    """Return each zone's ``k`` most over-forecast, worst and best days.

    Means are first rounded to six decimals so floating-point error cannot reorder days. Ties go to the earlier date.
    """
    sort_keys = {
        "over_forecast": F.col("mean_error"),
        "worst": -F.col("mean_abs_error"),
        "best": F.col("mean_abs_error"),
    }
    ranking_structs = [
        F.struct(F.lit(name).alias("list_name"), sort_key.alias("order"))
        for name, sort_key in sort_keys.items()
    ]
    rounded = daily_errors.withColumns(
        {name: F.round(name, 6) for name in DAILY_MEAN_COLUMNS}
    )
    exploded = rounded.select("*", F.inline(F.array(*ranking_structs)))
    ranked = top_k_rows(
        exploded, ["order", "load_date"], k, [*ZONE_KEY, "list_name"], "day_rank"
    )
    return ranked.select(
        *ZONE_KEY, "list_name", "day_rank", "load_date", "n", *DAILY_MEAN_COLUMNS
    )


def best_and_worst_days(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each zone's ``k`` best, worst and most over-forecast days under the baseline forecast."""
    return rank_days(compute_daily_errors(baseline_forecast(spark, data_dir)), k)


def worst_day_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual load and baseline forecast for each zone's worst day; the forecast is null if no lag exists."""
    forecast = materialize(
        baseline_forecast(spark, data_dir).select(
            *ZONE_KEY, "ts", "load_mw", "prediction"
        )
    )
    worst_days = rank_days(compute_daily_errors(forecast), 1).filter(
        F.col("list_name") == "worst"
    )
    worst_day_lookup = LookupTable(
        worst_days.select(*ZONE_KEY, "load_date"), [*ZONE_KEY, "load_date"]
    )
    actual = read_readings(spark, data_dir, since=local_time_literal(TEST_START))
    curves = {
        name: worst_day_lookup.attach(
            df.withColumns(
                {"load_date": F.col("ts").cast("date"), "mw": F.col(value_col)}
            ),
            "inner",
        )
        for name, df, value_col in (
            ("actual_mw", actual, "load_mw"),
            ("forecast_mw", forecast, "prediction"),
        )
    }
    return align_series(curves, "ts", "mw", ZONE_KEY)
