"""Vectorized conversions between Arrow list columns and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list, skipping null lists."""
    n_rows = len(list_array) - list_array.null_count
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(n_rows, len(values) // max(n_rows, 1))


def matrix_to_list_array(matrix: np.ndarray, like: pa.Array) -> pa.ListArray:
    """Convert matrix rows to a list column with the same null mask as ``like``."""
    valid_mask = like.is_valid().to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(valid_mask) * matrix.shape[1]]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=like.is_null())
