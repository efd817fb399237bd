"""Tests for encoding many columns at once."""

import re

from foldline.operators import ordering
from foldline.operators.encoders import count_encode
from tests.comparing import assert_rows

CARDINALITIES = range(2, 26)
EXPECTED_COUNTS = [
    (i, *(len(range(i % size, 60, size)) for size in CARDINALITIES)) for i in range(60)
]


def build_count_encoded_df(spark):
    df = spark.range(60).selectExpr(
        "id", *[f"double(id % {size}) AS c{size}" for size in CARDINALITIES]
    )
    return count_encode(df, df.columns[1:], "id").drop(*df.columns[1:])


def test_chained_broadcast_joins_stay_below_jit_method_size_limit(spark, capsys):
    encoded_df = build_count_encoded_df(spark)
    assert sorted(encoded_df.collect()) == EXPECTED_COUNTS
    encoded_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_large_mapping_join_partitions_scale_with_cell_count(
    spark, large_scale, monkeypatch
):
    monkeypatch.setattr(ordering, "_GROUPED_ROWS", (120, 120))
    encoded_df = build_count_encoded_df(spark)
    assert_rows(encoded_df, EXPECTED_COUNTS)
    assert encoded_df.rdd.getNumPartitions() == 12
