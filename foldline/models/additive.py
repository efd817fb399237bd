"""An additive model per series: a piecewise-linear trend plus yearly, weekly and daily Fourier terms.

Follows Taylor and Letham, "Forecasting at Scale" (2018), with Gaussian priors, which makes the fit a ridge
regression. Tasks aggregate the normal equations per shard of a series, and only those partial sums are merged and
solved, so task memory limits neither the number of series nor their length. Forecasting needs only a join and
column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldline.functions.calendar import SECONDS_PER_DAY, epoch_seconds
from foldline.operators.joins import LookupTable, join_null_safe

DAYS_PER_YEAR = 365.25
# Period in days and Fourier order of each seasonality.
SEASONALITIES = {"yearly": (DAYS_PER_YEAR, 10), "weekly": (7.0, 3), "daily": (1.0, 4)}
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8

# Prior standard deviations, relative to the series level: one for the annual slope and each slope change, one for
# a seasonality's first harmonic. The prior scale of higher harmonics is inversely proportional to their order.
_CHANGEPOINT_PRIOR_SCALE = 0.05
_SEASONALITY_PRIOR_SCALE = 0.3
# Residuals are autocorrelated over about this many days, so the trend treats that span as one effective observation.
_DAYS_PER_TREND_OBSERVATION = 30
_SHARD_ROWS = 500_000

_N_TREND_TERMS = 2 + N_CHANGEPOINTS
# Seasonality, harmonic and angular frequency of each sine and cosine pair.
_FOURIER_TERMS = [
    (name, harmonic, math.tau * harmonic / period)
    for name, (period, order) in SEASONALITIES.items()
    for harmonic in range(1, order + 1)
]
_N_TERMS = _N_TREND_TERMS + 2 * len(_FOURIER_TERMS)
_COEFFICIENTS_SCHEMA = (
    "offsets array<double>, slopes array<double>, waves array<double>, drift double"
)


def _day(ts: str) -> Column:
    return epoch_seconds(ts) / SECONDS_PER_DAY


def _compute_series_metadata(train: DataFrame, ts: str, by: Sequence[str]) -> DataFrame:
    """Compute each series' time span, changepoint spacing and supported seasonalities.

    A seasonality requires two full periods of history, observed at more than one phase. Rows are pre-aggregated,
    so the window holds only one row per calendar day.
    """
    date = F.col(ts).cast("date")
    daily_df = train.groupBy(*by, date.alias("date")).agg(
        F.count("*").alias("n"),
        F.min(_day(ts)).alias("first"),
        F.max(_day(ts)).alias("last"),
        F.min(F.hour(ts)).alias("first_hour"),
        F.max(F.hour(ts)).alias("last_hour"),
    )
    series_window = Window.partitionBy(*by or [F.lit(0)])
    n_preceding = F.sum("n").over(series_window.orderBy("date")) - F.col("n")
    in_changepoint_range = n_preceding + 1 <= CHANGEPOINT_RANGE * F.sum("n").over(
        series_window
    )
    span = F.max("last") - F.min("first")
    changepoint_span = F.coalesce(
        F.max(F.when(F.col("may_bend"), F.col("first"))) - F.min("first"), F.lit(0.0)
    )
    has_multiple_phases = {
        "yearly": F.min(F.month("date")) < F.max(F.month("date")),
        "weekly": F.min(F.weekday("date")) < F.max(F.weekday("date")),
        "daily": F.min("first_hour") < F.max("last_hour"),
    }
    return (
        daily_df.withColumn("may_bend", in_changepoint_range)
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n_history"),
            F.count("*").alias("n_days"),
            F.min("first").alias("origin_day"),
            span.alias("span_days"),
            (changepoint_span / N_CHANGEPOINTS / DAYS_PER_YEAR).alias("bend_years"),
            *[
                (has_multiple_phases[name] & (span >= 2 * period)).alias(f"has_{name}")
                for name, (period, _) in SEASONALITIES.items()
            ],
        )
        .where(F.col("n_history") >= 2)
    )


def _gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Compute the Gram matrix of the design matrix with the target appended as its last column."""
    day, years, changepoint_spacing, value = (
        batch[name].to_numpy() for name in ("_day", "_years", "bend_years", "_value")
    )
    hinges = np.maximum(
        years[:, None] - changepoint_spacing[:, None] * np.arange(N_CHANGEPOINTS + 1),
        0.0,
    )
    angles = day[:, None] * [frequency for *_, frequency in _FOURIER_TERMS]
    fourier_features = np.stack([np.sin(angles), np.cos(angles)], axis=2).reshape(
        len(day), -1
    )
    terms = np.column_stack([np.ones(len(day)), hinges, fourier_features, value])
    return terms.T @ terms


def _solve_coefficients(moments: np.ndarray, metadata: dict) -> dict:
    """Solve for one series' coefficients. The trend has an offset and a slope for each segment between changepoints."""
    gram = moments[:-1, :-1] / moments[0, 0]
    target = moments[:-1, -1] / moments[0, 0]
    sum_squares = moments[-1, -1]
    mean_square = sum_squares / moments[0, 0] or 1.0
    trend_observations = min(
        metadata["n_days"], 1 + metadata["span_days"] / _DAYS_PER_TREND_OBSERVATION
    )
    fourier_precision = [
        (harmonic / _SEASONALITY_PRIOR_SCALE) ** 2 / metadata["n_days"]
        for _, harmonic, _ in _FOURIER_TERMS
    ]
    precision = np.r_[
        0.0,
        np.full(N_CHANGEPOINTS + 1, _CHANGEPOINT_PRIOR_SCALE**-2 / trend_observations),
        np.repeat(fourier_precision, 2),
    ]
    fourier_enabled = [metadata[f"has_{name}"] for name, *_ in _FOURIER_TERMS]
    active = np.r_[
        True,
        True,
        np.full(N_CHANGEPOINTS, metadata["bend_years"] > 0),
        np.repeat(fourier_enabled, 2),
    ]
    # The ridge penalty scales with the noise variance, estimated from the previous iteration (initially a constant fit).
    weights = np.r_[target[0], np.zeros(_N_TERMS - 1)]
    for _ in range(3):
        noise_variance = max(
            1 + (weights @ gram @ weights - 2 * weights @ target) / mean_square, 1e-12
        )
        weights[active] = np.linalg.solve(
            (gram + np.diag(noise_variance * precision))[np.ix_(active, active)],
            target[active],
        )
    slope_deltas = weights[1:_N_TREND_TERMS]
    return {
        "offsets": weights[0]
        - np.cumsum(
            slope_deltas * metadata["bend_years"] * np.arange(N_CHANGEPOINTS + 1)
        ),
        "slopes": np.cumsum(slope_deltas),
        "waves": weights[_N_TREND_TERMS:],
        "drift": slope_deltas[1:]
        @ slope_deltas[1:]
        / max(metadata["span_days"] / DAYS_PER_YEAR, 1e-9),
    }


def _fit_coefficients(
    observations_df: DataFrame, metadata_lookup: LookupTable, by: Sequence[str]
) -> DataFrame:
    partial_schema = StructType(
        [*observations_df.select(*by).schema, *StructType.fromDDL("moments binary")]
    )
    final_schema = StructType(
        [*observations_df.select(*by).schema, *StructType.fromDDL(_COEFFICIENTS_SCHEMA)]
    )
    partial_arrow_schema = to_arrow_schema(partial_schema)
    final_arrow_schema = to_arrow_schema(final_schema)

    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            total = total + _gram_matrix(batch)
        first_row = batch.slice(0, 1).to_pylist()[0]
        yield pa.RecordBatch.from_pylist(
            [{**first_row, "moments": total.tobytes()}], partial_arrow_schema
        )

    def solve_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            total = total + np.frombuffer(shard["moments"]).reshape(
                _N_TERMS + 1, _N_TERMS + 1
            )
        yield pa.RecordBatch.from_pylist(
            [{**shard, **_solve_coefficients(total, shard)}], final_arrow_schema
        )

    shard_id = F.pmod(
        F.xxhash64("_day"), F.ceil(F.col("n_history") / _SHARD_ROWS)
    ).alias("_shard")
    sharded_df = observations_df.select(
        *by, "_day", "_years", "bend_years", "_value", shard_id
    )
    partial_sums_df = sharded_df.groupBy(*by, "_shard").applyInArrow(
        aggregate_shard, partial_schema
    )
    return (
        metadata_lookup.attach(partial_sums_df)
        .groupBy(*by)
        .applyInArrow(solve_series, final_schema)
    )


def _with_time_columns(df: DataFrame, ts: str) -> DataFrame:
    return df.withColumn("_day", _day(ts)).withColumn(
        "_years", (F.col("_day") - F.col("origin_day")) / DAYS_PER_YEAR
    )


def _with_components(df: DataFrame) -> DataFrame:
    segment_index = f"int(greatest(0, least({N_CHANGEPOINTS}, coalesce(floor(try_divide(_years, bend_years)), 0))))"
    components = {
        "trend": f"offsets[{segment_index}] + slopes[{segment_index}] * _years"
    } | dict.fromkeys(SEASONALITIES, "0D")
    for i, (name, _, frequency) in enumerate(_FOURIER_TERMS):
        angle = f"{frequency!r}D * _day"
        components[
            name
        ] += f" + waves[{2 * i}] * sin({angle}) + waves[{2 * i + 1}] * cos({angle})"
    components_df = df.withColumns(
        {name: F.expr(formula) for name, formula in components.items()}
    )
    return components_df.withColumn("yhat", F.expr(" + ".join(components)))


@dataclass(frozen=True)
class AdditiveModel:
    """Fitted additive models for many series, stored as a coefficient table with one row per series."""

    ts: str
    coefficients: LookupTable

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        ts: str,
        value_col: str,
        by: Sequence[str],
        coverage: float = 0.8,
    ) -> AdditiveModel:
        """Fit every series with at least two rows.

        ``coverage`` is the fraction of a series' training values that its prediction interval contains.
        """
        metadata_lookup = LookupTable(
            _compute_series_metadata(train, ts, by), by, "n_history"
        )
        observations_df = train.select(
            *by, ts, F.col(value_col).cast("double").alias("_value")
        )
        coefficients_df = _fit_coefficients(
            _with_time_columns(metadata_lookup.attach(observations_df, "inner"), ts),
            metadata_lookup,
            by,
        )
        model_lookup = LookupTable(
            join_null_safe(metadata_lookup.table, coefficients_df, by), by, "n_history"
        )
        fitted_df = _with_components(
            _with_time_columns(model_lookup.attach(observations_df, "inner"), ts)
        )
        residual_quantiles = F.percentile_approx(
            F.col("_value") - F.col("yhat"), [(1 - coverage) / 2, (1 + coverage) / 2]
        )
        intervals_df = fitted_df.groupBy(*by).agg(
            F.greatest(-residual_quantiles[0], F.lit(0.0)).alias("band_below"),
            F.greatest(residual_quantiles[1], F.lit(0.0)).alias("band_above"),
        )
        return cls.from_table(
            join_null_safe(model_lookup.table, intervals_df, by), ts, by
        )

    @classmethod
    def from_table(
        cls, coefficients_df: DataFrame, ts: str, by: Sequence[str]
    ) -> AdditiveModel:
        """Restore a model from a previously saved ``coefficients.table``."""
        return cls(ts, LookupTable(coefficients_df, by, "n_history"))

    def forecast(self, df: DataFrame) -> DataFrame:
        """Add ``trend``, the three seasonal components, their sum ``yhat`` and its prediction interval.

        Rows of unfitted series are dropped. The interval widens beyond the training period, assuming that the
        slope keeps changing at its historical rate.
        """
        components_df = _with_components(
            _with_time_columns(self.coefficients.attach(df, "inner"), self.ts)
        )
        years_ahead = F.greatest(
            F.col("_years") - F.col("span_days") / DAYS_PER_YEAR, F.lit(0.0)
        )
        trend_std = F.sqrt(F.col("drift") * years_ahead**3 / 3)
        return components_df.select(
            *df.columns,
            "trend",
            *SEASONALITIES,
            "yhat",
            (F.col("yhat") - F.hypot("band_below", trend_std)).alias("yhat_lower"),
            (F.col("yhat") + F.hypot("band_above", trend_std)).alias("yhat_upper"),
        )
