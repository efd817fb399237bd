"""Tests for how long a task retains step outputs in memory."""

import weakref

import numpy as np
from pyspark.sql import functions as F

from foldline.media.steps import Step, run_steps


def test_output_arrays_are_released_within_a_batch(spark, monkeypatch):
    monkeypatch.setattr("foldline.media.steps._BATCH_BYTES", 8000)
    array_refs = []

    def emit_tracked_array(data, row):
        row["nested"] = [np.zeros(100)]
        array_refs.append(weakref.ref(row["nested"][0]))
        row["alive"] = sum(ref() is not None for ref in array_refs)
        return data

    files_df = spark.range(200, numPartitions=1).withColumn("content", F.lit(b"x"))
    rows = run_steps(
        files_df,
        [Step(emit_tracked_array, {"nested": "array<array<double>>", "alive": "int"})],
    ).collect()
    assert len(rows) == 200 and max(row.alive for row in rows) <= 12
