"""Tests for exact binning and count encoding of bins on large tables."""

from foldline.operators.encoders import count_encode, quantile_edges
from tests.comparing import assert_rows


def test_count_encode_avoids_joins_for_bin_columns(spark, capsys):
    cardinalities = range(2, 12)
    bin_exprs = [f"id % {n_bins} - 1 AS c{n_bins}" for n_bins in cardinalities]
    other_exprs = [
        "IF(id < 7, 126, NULL) AS gaps",
        "id % 2 * 127 AS wide",
        "string(id % 1) AS text",
    ]
    df = spark.range(60).selectExpr("id", *bin_exprs, *other_exprs)
    encoded_df = count_encode(df, df.columns[1:], "id").drop(*df.columns[1:])
    encoded_df.explain()
    assert capsys.readouterr().out.count("BroadcastHashJoin") == 2
    counts = [
        [len(range(i % n_bins, 60, n_bins)) for n_bins in cardinalities]
        for i in range(60)
    ]
    assert_rows(
        encoded_df, [(i, *counts[i], 7 if i < 7 else None, 30, 60) for i in range(60)]
    )
