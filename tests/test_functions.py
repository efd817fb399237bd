"""Tests for column expressions against known expected values."""

from datetime import datetime
from math import exp, inf, log, nan

import pandas as pd
import pytest
from pyspark.sql import functions as F

from foldline.functions import calendar, numbers, randomness, scores, text
from tests.comparing import assert_rows


def test_calendar_fields_and_flags_match_pandas(table):
    times = pd.date_range("2019-12-25 02:30", "2021-01-05", freq="13h")
    df = table("`a time` timestamp_ntz", times.to_pydatetime())
    result_df = df.withColumns(
        calendar.calendar_parts("a time") | calendar.calendar_flags("a time")
    )
    fields = [
        times.hour,
        times.dayofweek,
        times.quarter,
        times.month,
        times.year,
        times.dayofyear,
        times.day,
    ]
    flags = [getattr(times, name) for name in result_df.columns[10:]]
    assert_rows(
        result_df,
        zip(times, *fields, times.isocalendar().week, times.dayofweek >= 5, *flags),
    )


def test_timestamps_in_dst_gap_are_not_shifted(table):
    df = table("text string", ["2015-03-08 02:30:15"]).select(
        calendar.parse_local_time("text").alias("ts")
    )
    result_df = df.select(
        "ts", calendar.truncate_to_hour("ts"), calendar.epoch_seconds("ts") % 86_400
    )
    assert_rows(
        result_df, [(datetime(2015, 3, 8, 2, 30, 15), datetime(2015, 3, 8, 2), 9015)]
    )


def test_non_finite_values_become_null(table):
    df = table("x double", [nan, inf, -inf, None, -1.0, 0.0])
    result_df = df.select(
        numbers.finite_or_null("x"),
        numbers.log1p("x"),
        numbers.safe_divide(F.lit(2), "x"),
    )
    assert_rows(
        result_df, [(None, None, None)] * 4 + [(-1, None, 2 / (1e-8 - 1)), (0, 0, 2e8)]
    )


def test_fraction_to_count_rounds_half_up(table):
    df = table("n bigint", [4, 5, 25, 35, 2**55 + 7])
    assert_rows(
        df.select(numbers.fraction_to_count("n", 0.1)),
        [(0,), (1,), (3,), (4,), ((2**55 + 12) // 10,)],
    )


def test_seeded_uniform_is_uniform_and_uncorrelated_across_seeds(spark):
    samples_df = spark.range(20_000).select(
        randomness.seeded_uniform(1, "id").alias("a"),
        randomness.seeded_uniform(2, "id").alias("b"),
    )
    low, high, mean, correlation = samples_df.agg(
        F.min("a"), F.max("a"), F.avg("a"), F.corr("a", "b")
    ).first()
    assert 0 <= low < 0.001 and 0.999 < high < 1
    assert mean == pytest.approx(0.5, abs=0.01) and abs(correlation) < 0.03


def test_large_logits_give_finite_probabilities_and_losses(table):
    df = table("logits array<float>, y int", [([800, 799], 1), ([0, 800], 0)])
    p = 1 / (1 + exp(-1))
    expected = [([p, 1 - p], -0.95 * log(1 - p) - 0.05 * log(p)), ([0.0, 1.0], 760.0)]
    assert_rows(
        df.select(scores.softmax("logits"), scores.cross_entropy("logits", "y", 0.1)),
        expected,
    )


def test_ties_resolve_to_lowest_class_index(table):
    result_df = table("p array<double>", [[0.2, 0.4, 0.4]]).select(
        scores.argmax_class("p"),
        scores.top_k_classes("p", 5),
        scores.class_rank("p", F.lit(2)),
        scores.join_top_k_labels("p", "abc", 2),
        scores.class_columns("p", "abc")["a"],
        scores.binarize(F.lit(0.5)),
    )
    assert_rows(result_df, [(1, [1, 2, 0], 2, "b c", 0.2, 0)])


def test_tokens(table):
    long_token = "a'" * 50_000 + "a"
    df = table("text string", ["The food was excellent!", "don't stop’", long_token])
    expected = [
        ["The", "food", "was", "excellent", "!"],
        ["don't", "stop", "’"],
        [long_token],
    ]
    assert_rows(df.select(text.tokens("text")), [(tokens,) for tokens in expected])
