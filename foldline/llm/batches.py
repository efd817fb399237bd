"""Vectorized NumPy helpers for processing Arrow batches in bounded-size slices, without per-word loops."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Built = TypeVar("Built")

SLICE_BYTES = 1 << 20
BATCH_BYTES = 6 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few megabytes, unless the session already sets a limit.

    Several copies of each batch are held outside the executor heap, and the default limit is 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices with about ``max_bytes`` of text each. An oversized text is never split."""
    # Add a fixed per-row overhead so that slices of empty texts are also bounded.
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 64, dtype=np.int64
    )
    split_points = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
    bounds = [0, *split_points.tolist(), len(texts)]
    return (slice(start, end) for start, end in zip(bounds, bounds[1:]) if end > start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of integers, preserving the dtype. Empty segments sum to 0."""
    sums = np.zeros(len(lengths), values.dtype)
    sums[lengths > 0] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][lengths > 0]
    )
    return sums


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of a list array that contains no nulls."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(pc.list_value_length(lists))


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def distinct_per_segment(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and distinct count of each segment. Sorts ``values`` in place."""
    offsets = lengths_to_offsets(lengths)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    is_first[offsets[:-1][lengths > 0]] = True
    return values[is_first], segment_sums(is_first.astype(np.int32), lengths).astype(
        np.int64
    )


def cache_per_worker(
    spark: SparkSession, source: str, build: Callable[[str], Built]
) -> Callable[[], Built]:
    """Return a getter for use in tasks that lazily computes ``build(source)`` and caches it per Python worker."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Built:
        worker_cache = broadcast.value
        if "built" not in worker_cache:
            worker_cache["built"] = build(worker_cache["source"])
        return worker_cache["built"]

    return get_or_build


class IntHashTable:
    """A resizable hash table of non-negative integers with vectorized lookups and inserts."""

    _SPREAD = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self):
        self.size = 0
        self._allocate(10)

    def _allocate(self, bits: int) -> None:
        self._bits = bits
        self._keys = np.full(1 << bits, -1, np.int64)
        self._values = np.full(1 << bits, -1, np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, or the first empty slot if the key is absent."""
        slots = (
            keys.view(np.uint64) * self._SPREAD >> np.uint64(64 - self._bits)
        ).view(np.int64)
        stored_keys = self._keys[slots]
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(collisions):
            slots[collisions] = next_slots = (slots[collisions] + 1) & (
                len(self._keys) - 1
            )
            stored_keys = self._keys[next_slots]
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys >= 0)
            ]
        return slots

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Look up the value of each 64-bit key, returning -1 for missing keys."""
        return self._values[self._slots(keys)]

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already in the table."""
        self.size += len(keys)
        if 2 * self.size > len(self._keys):
            used = self._keys >= 0
            keys = np.concatenate([self._keys[used], keys])
            values = np.concatenate([self._values[used], values])
            self._allocate((2 * self.size).bit_length())
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]
