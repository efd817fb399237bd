"""Utilities for distributing pretrained model files to executors."""

from __future__ import annotations

from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.runtime import collect_bounded

# Stay below Spark's default spark.driver.maxResultSize.
MAX_MODEL_BYTES = 1_000_000_000


def _broadcast_content(
    file_df: DataFrame, size_col: Column, path: str
) -> Broadcast[bytes]:
    sizes = collect_bounded(file_df.select(size_col), 1, f"file at {path}")
    if not sizes or sizes[0][0] > MAX_MODEL_BYTES:
        raise ValueError(f"{path} must be one file of at most {MAX_MODEL_BYTES} bytes.")
    return file_df.sparkSession.sparkContext.broadcast(
        bytes(file_df.select("content").first().content)
    )


def broadcast_file(
    spark: SparkSession, path: str, collection: DataFrame | None = None
) -> Broadcast[bytes]:
    """Broadcast a file's bytes, read from a Spark-supported file system or from the ``collection`` DataFrame."""
    if collection is None:
        return _broadcast_content(
            spark.read.format("binaryFile").load(path), F.col("length"), path
        )
    return _broadcast_content(
        collection.filter(F.col("file_path") == path), F.octet_length("content"), path
    )


def create_onnx_session(model_bytes: bytes):
    """Create an ONNX Runtime session limited to the CPU cores allocated to the current task."""
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = TaskContext.get().cpus()
    return onnxruntime.InferenceSession(
        model_bytes, options, providers=["CPUExecutionProvider"]
    )
