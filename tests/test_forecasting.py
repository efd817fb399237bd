"""Tests for the forecasting models on synthetic time series with known components."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from foldline.models import additive
from foldline.models.additive import AdditiveModel
from foldline.models.boosting import BoostSettings
from foldline.operators.splits import expanding_folds

SETTINGS = BoostSettings(
    rounds=2, learning_rate=0.5, max_depth=3, row_share=0.8, column_share=0.8
)


def make_series_df(spark, pdf):
    arrow_table = pa.Table.from_pandas(pdf[["site", "ts", "y"]], preserve_index=False)
    return spark.createDataFrame(arrow_table, "site string, ts timestamp_ntz, y double")


@pytest.fixture(scope="module")
def cycles(spark):
    """Build three series with the same daily seasonality at very different scales, plus a constant series."""
    timestamps = pd.date_range("2015-03-01", periods=960, freq="30min")
    rng = np.random.default_rng(7)
    seasonality = 1 + 0.3 * np.sin(2 * np.pi * (timestamps.hour - 9) / 24)
    sites = {
        site: scale * (seasonality + rng.normal(0, 0.02, 960))
        for site, scale in (("a", 1), ("b", 100), ("c", 1e4))
    }
    site_pdfs = [
        pd.DataFrame({"site": site, "ts": timestamps, "y": y})
        for site, y in (sites | {"flat": 5.0}).items()
    ]
    return make_series_df(spark, pd.concat(site_pdfs))


@pytest.fixture(scope="module")
def planted():
    timestamps = pd.date_range("2010-01-01", "2015-01-01", freq="5h")
    days = ((timestamps - timestamps[0]) / pd.Timedelta(days=1)).to_numpy()
    components = {
        "trend": 1000 + 0.1 * days - 0.15 * np.maximum(days - 700, 0),
        "yearly": 80 * np.cos(2 * np.pi * days / 365.25),
        "weekly": 30 * np.sin(4 * np.pi * days / 7),
        "daily": 50 * np.sin(2 * np.pi * days),
    }
    y = sum(components.values()) + np.random.default_rng(8).normal(0, 5, len(days))
    return pd.DataFrame({"site": "long", "ts": timestamps, "y": y, **components})


def test_recovers_trend_and_seasonality_across_shards(
    spark, planted, large_scale, monkeypatch
):
    monkeypatch.setattr(additive, "_SHARD_ROWS", 1000)
    df = make_series_df(spark, planted)
    model = AdditiveModel.fit(df.where("year(ts) < 2014"), "ts", "y", ["site"])
    forecast = model.forecast(df).toPandas().sort_values("ts")
    for component in ("trend", "yearly", "weekly", "daily"):
        assert_allclose(forecast[component], planted[component], atol=4)
    in_sample = forecast[forecast.ts.dt.year < 2014]
    assert in_sample.y.between(
        in_sample.yhat_lower, in_sample.yhat_upper
    ).mean() == pytest.approx(0.8, abs=0.01)
    interval_widths = (forecast.yhat_upper - forecast.yhat_lower).to_numpy()
    assert interval_widths[-1] > 1.5 * interval_widths[0]


def test_short_history_disables_seasonality_and_keeps_trend_stable(spark, planted):
    histories = {
        "five rows": planted[:5],
        "one row": planted[:1],
        "daily rows": planted[planted.ts.dt.hour == 0],
    }
    train_df = make_series_df(
        spark,
        pd.concat([history.assign(site=site) for site, history in histories.items()]),
    )
    future_df = make_series_df(
        spark, pd.concat([planted[-1:].assign(site=site) for site in histories])
    )
    forecasts = {
        row.site: row
        for row in AdditiveModel.fit(train_df, "ts", "y", ["site"])
        .forecast(future_df)
        .collect()
    }
    assert (
        set(forecasts) == {"five rows", "daily rows"}
        and forecasts["daily rows"].daily == 0 != forecasts["daily rows"].yearly
    )
    forecast = forecasts["five rows"]
    assert (forecast.yearly, forecast.weekly, forecast.daily) == (
        0,
        0,
        0,
    ) and forecast.yhat == pytest.approx(1100, rel=0.05)
