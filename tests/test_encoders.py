"""Tests for feature encoders, including broadcast, shuffle and mixed join strategies."""

import numpy as np
import pandas as pd
import pytest

from foldline.operators import encoders
from foldline.operators.joins import BROADCAST_BYTES_SETTING
from tests.comparing import assert_rows


@pytest.fixture(params=[10**7, 3000, 0], ids=["broadcast", "mixed", "shuffle"])
def any_strategy(request, spark):
    spark.conf.set(BROADCAST_BYTES_SETTING, request.param)
    yield
    spark.conf.unset(BROADCAST_BYTES_SETTING)


def test_unseen_values_are_encoded_as_minus_one(table):
    vocabulary = encoders.fit_vocabulary(
        table("`soil type` string", ["b", "a", None]), ["soil type"]
    )
    df = table("id int, `soil type` string", [(1, "a"), (2, "b"), (3, "c"), (4, None)])
    assert_rows(
        encoders.ordinal_encode(df, vocabulary, "id").drop("soil type"),
        [(1, 0), (2, 1), (3, -1), (4, -1)],
    )


def test_factorize_assigns_codes_by_first_appearance(table):
    df = table("id int, x double", [(1, 5), (2, None), (3, 2), (4, 5)])
    assert_rows(
        encoders.factorize(df, ["x"], "id", ["id"]).drop("x"),
        [(1, 0), (2, -1), (3, 1), (4, 0)],
    )


def test_count_encode_handles_low_and_high_cardinality(table, any_strategy):
    df = table(
        "id int, few string, many int",
        [(i, "a" if i % 4 else None, i // 2) for i in range(200)],
    )
    encoded_df = encoders.count_encode(df, ["few", "many"], "id").drop("few", "many")
    assert_rows(encoded_df, [(i, 150 if i % 4 else None, 2) for i in range(200)])


def test_value_on_bin_edge_is_assigned_to_upper_bin(table):
    df = table(
        "`x y` double, flat double",
        [(x, x) for x in (-5.0, -0.0, 1e-7, 2.0, np.nan, None)],
    )
    binned_df = encoders.assign_quantile_bins(
        df, {"x y": [-1.0, 0.0, 1e-7], "flat": []}, "{}"
    )
    assert_rows(binned_df, [(0, 0), (2, 0), (3, 0), (3, 0), (None, None), (None, None)])


def test_feature_cross_with_missing_column_is_skipped(table):
    assert encoders.cross_categories(
        table("a int, b int", []), [("a", "b"), ("a", "z")]
    ).columns == ["a", "b", "a_b"]


def test_quantile_edges_separate_adjacent_doubles(table):
    df = table("x double", [1.0, 1.0 + 2**-52])
    assert_rows(
        encoders.assign_quantile_bins(df, encoders.quantile_edges(df, ["x"], 4)).select(
            "x_bin"
        ),
        [(0,), (3,)],
    )
