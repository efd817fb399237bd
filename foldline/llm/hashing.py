"""Vectorized 64-bit hashing of words, word prefixes and suffixes, and shingles over batches of texts."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldline.llm.batches import (
    distinct_per_segment,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

_SPACE = ord(" ")
# The constants of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


def build_byte_map(*, lower: bool, separators: str = string.whitespace) -> bytes:
    """Build a byte translation table that maps ASCII ``separators`` to spaces and optionally lowercases A-Z."""
    uppercase, lowercase = (
        (string.ascii_uppercase, string.ascii_lowercase) if lower else ("", "")
    )
    return bytes.maketrans(
        (separators + uppercase).encode(), (" " * len(separators) + lowercase).encode()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a bijection on uint64 values in which every output bit depends on all input bits."""
    mixed = values + _GOLDEN
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MIX_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


class TokenizedTexts:
    """A batch of texts split into words, in order. ``counts`` holds each text's word count, which is 0 for null."""

    def __init__(self, texts: pa.Array, byte_map: bytes):
        space_terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        text_starts = lengths_to_offsets(pc.binary_length(space_terminated).to_numpy())
        data = (
            space_terminated.buffers()[2][: text_starts[-1]]
            .to_pybytes()
            .translate(byte_map)
            + b" " * 8
        )
        word_boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data, np.uint8) != _SPACE, prepend=False)
        )
        self._starts = word_boundaries[::2].copy()
        self._lengths = word_boundaries[1::2] - word_boundaries[::2]
        # Strided view that reads the eight bytes at each offset as one uint64.
        self._octets = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        self.counts = np.diff(np.searchsorted(self._starts, text_starts))

    def _hash(self, starts: np.ndarray, lengths: np.ndarray, salt: int) -> np.ndarray:
        first_chunks = self._octets[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_chunks + (lengths + (salt << 32)).view(np.uint64) * _MIX_1)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
        extra_chunks = (
            self._octets[starts[word_indices] + chunk_offsets]
            & _PREFIX_BYTE_MASKS[np.minimum(lengths[word_indices] - chunk_offsets, 8)]
        )
        hashes[long_words] += segment_sums(
            mix64(extra_chunks + chunk_offsets.view(np.uint64) * _MIX_2), n_extra_chunks
        )
        return hashes

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return self._hash(self._starts, self._lengths, 0)

    def beginnings(self, n_bytes: int) -> np.ndarray:
        """Hash the first ``n_bytes`` of each word, or the whole word if it is shorter."""
        return self._hash(self._starts, np.minimum(self._lengths, n_bytes), 1)

    def endings(self, n_bytes: int) -> np.ndarray:
        """Hash the last ``n_bytes`` of each word, or the whole word if it is shorter."""
        lengths = np.minimum(self._lengths, n_bytes)
        return self._hash(self._starts + self._lengths - lengths, lengths, 2)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct ``width``-word shingles and the shingle count per text.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields a single shingle, and a text with
    no words yields none.
    """
    words = TokenizedTexts(texts, build_byte_map(lower=True))
    # Zero-pad each text so that a short one still fills a complete shingle.
    starts = lengths_to_offsets(words.counts + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        rolling_hashes *= _GOLDEN
        rolling_hashes += padded[offset : offset + starts[-1]]
    shingle_counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    return distinct_per_segment(
        rolling_hashes[concat_ranges(starts[:-1], shingle_counts)], shingle_counts
    )
