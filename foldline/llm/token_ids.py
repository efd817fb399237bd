"""Tokenize documents and split their token ids into pieces that fit a maximum sequence length."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldline.llm.batches import (
    IntHashTable,
    lengths_to_offsets,
    cache_per_worker,
    concat_ranges,
    segment_ids,
    segment_sums,
    iter_text_slices,
    configure_arrow_batch_size,
)
from foldline.llm.expressions import null_to_empty
from foldline.llm.tokenizer_files import (
    byte_alphabet,
    is_plain_bpe,
    load_tokenizer,
    read_tokenizer_json,
)

EncodedBatch = tuple[np.ndarray, np.ndarray]

# Preprocessing for tokenizers with an end-of-word suffix: NFC and lowercasing, then a split that drops whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Character classes. An irregular character is one whose handling depends on the surrounding characters.
_IRREGULAR, _LETTER, _NUMBER, _OTHER = range(4)
# Words of Latin, Greek and Cyrillic characters, up to this length, use the vectorized BPE path.
_REGULAR_CODE_POINTS = 0x530
_REGULAR_WORD_CHARS = 48
# Bytes of text that share one dictionary of distinct words.
_VOCABULARY_SLICE_BYTES = 8 << 20
_NO_MERGE = np.iinfo(np.int32).max


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, the dictionary index of each word occurrence, and the word count per text."""
    # Arrow's default memory pool would retain these large buffers for the lifetime of the worker.
    pool = pa.system_memory_pool()
    words = pc.ascii_split_whitespace(texts, memory_pool=pool)
    encoded = pc.dictionary_encode(words.values, memory_pool=pool)
    return encoded.dictionary, encoded.indices.to_numpy(), np.diff(words.offsets)


class LibraryEncoder:
    """Encodes whole texts with the ``tokenizers`` library."""

    def __init__(self, source: str):
        self.tokenizer = load_tokenizer(source)

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Return the concatenated token ids of all texts and the token count per text."""
        ids = [
            self.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
            map(len, ids), np.int64
        )

    def encode_slices(self, texts: pa.Array) -> Iterator[tuple[slice, EncodedBatch]]:
        """Yield each size-bounded slice of the texts with its ``encode`` result."""
        return ((rows, self.encode(texts[rows])) for rows in iter_text_slices(texts))


class WordEncoder(LibraryEncoder):
    """A much faster equivalent of ``LibraryEncoder`` for tokenizers that drop whitespace.

    Such tokenizers encode each word independently, so words are deduplicated across texts before encoding.
    Regular words use vectorized BPE merges, and the rest fall back to the library.
    """

    @staticmethod
    def suits(config: dict) -> bool:
        """Return whether the tokenizer is plain BPE with an end-of-word suffix and the expected preprocessing."""
        special_tokens = [token["content"] for token in config["added_tokens"]]
        return (
            is_plain_bpe(config)
            and bool(config["model"].get("end_of_word_suffix"))
            and (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLITTERS
            and all(token.split() == [token] for token in special_tokens)
        )

    def __init__(self, source: str):
        super().__init__(source)
        config = json.loads(source)
        model = config["model"]
        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"]
        self._inner_ids = np.array([vocab[byte] for byte in byte_alphabet()])
        self._last_ids = np.array(
            [vocab[byte + word_suffix] for byte in byte_alphabet()]
        )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merged_ids = np.array([vocab[left + right] for left, right in merges])
        self._ranks = IntHashTable()
        self._ranks.add(
            np.array([vocab[left] << 32 | vocab[right] for left, right in merges]),
            np.arange(len(merges)),
        )
        special_first_chars = {
            "'",
            *(token["content"][0] for token in config["added_tokens"]),
        }
        char_info = [
            self._read(chr(code_point), special_first_chars)
            for code_point in range(_REGULAR_CODE_POINTS)
        ]
        self._kinds, self._lowered = np.array(
            [*char_info, (_IRREGULAR, 0)], np.int32
        ).T.copy()

    def _read(self, character: str, special_first_chars: set[str]) -> tuple[int, int]:
        """Return a character's class and normalized code point, as determined by the tokenizer itself."""
        normalized = self.tokenizer.normalizer.normalize_str(character)
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        is_mark = unicodedata.category(character).startswith("M")
        if (
            is_mark
            or len(normalized) != 1
            or {character, normalized} & special_first_chars
            or not split(normalized)
        ):
            return _IRREGULAR, 0
        char_class = (
            _LETTER
            if len(split("a" + normalized)) == 1
            else _OTHER if len(split("!" + normalized)) == 1 else _NUMBER
        )
        return char_class, ord(normalized)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks.get(left << 32 | right) & _NO_MERGE

    def _merge(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Apply BPE merges in place to the pre-tokens beginning at ``starts``, setting removed symbols to -1.

        Pre-tokens of equal length are stacked into a matrix. Each step merges the leftmost lowest-rank pair in
        every row.
        """
        lengths = np.diff(starts, append=len(symbols))
        for length in np.unique(lengths[lengths > 1]).tolist():
            positions = starts[lengths == length, None] + np.arange(length)
            ids = symbols[positions]
            ranks = np.full(ids.shape, _NO_MERGE, np.int32)
            ranks[:, :-1] = self._rank(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(
                -1, length - 1
            )
            prev_idx = np.arange(-1, ids.size - 1)
            next_idx = np.arange(1, ids.size + 1)
            prev_idx[::length] = next_idx[length - 1 :: length] = -1
            flat_ids = ids.ravel()
            flat_ranks = ranks.ravel()
            rows = np.arange(len(ids))
            while len(rows):
                left = rows * length + ranks[rows].argmin(axis=1)
                can_merge = flat_ranks[left] != _NO_MERGE
                rows, left = rows[can_merge], left[can_merge]
                right = next_idx[left]
                flat_ids[left], flat_ids[right] = self._merged_ids[flat_ranks[left]], -1
                flat_ranks[left] = flat_ranks[right] = _NO_MERGE
                next_idx[left] = successors = next_idx[right]
                non_last = left[successors >= 0]
                predecessors = prev_idx[left]
                prev_idx[next_idx[non_last]] = non_last
                changed = np.concatenate([non_last, predecessors[predecessors >= 0]])
                flat_ranks[changed] = self._rank(
                    flat_ids[changed], flat_ids[next_idx[changed]]
                )
            symbols[positions] = ids
        return symbols

    def _encode_regular(
        self, code_points: np.ndarray, n_chars: np.ndarray
    ) -> EncodedBatch:
        """Encode words made of regular characters, given their concatenated code points and lengths."""
        char_classes = self._kinds[code_points]
        lowered = self._lowered[code_points]
        is_pretoken_start = (np.diff(char_classes, prepend=_IRREGULAR) != 0) | (
            char_classes == _NUMBER
        )
        is_pretoken_start[lengths_to_offsets(n_chars)[:-1]] = True
        utf8_bytes = np.frombuffer(
            lowered.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        char_starts = np.append(
            np.flatnonzero(utf8_bytes & 0xC0 != 0x80), len(utf8_bytes)
        )
        starts = char_starts[:-1][is_pretoken_start]
        symbols = self._inner_ids[utf8_bytes]
        symbols[starts - 1] = self._last_ids[utf8_bytes[starts - 1]]
        is_token = self._merge(symbols, starts) >= 0
        return symbols[is_token], segment_sums(
            is_token.astype(np.int64), np.diff(char_starts[lengths_to_offsets(n_chars)])
        )

    def _encode_words(self, words: pa.Array) -> EncodedBatch:
        n_chars = pc.utf8_length(words).to_numpy()
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[
            0
        ].as_py()
        code_points = np.minimum(
            np.frombuffer(joined.encode("utf-32-le"), np.int32), _REGULAR_CODE_POINTS
        )
        n_irregular = segment_sums(
            (self._kinds[code_points] == _IRREGULAR).astype(np.int32), n_chars
        )
        is_regular = (
            (n_irregular == 0) & (n_chars > 0) & (n_chars <= _REGULAR_WORD_CHARS)
        )
        counts = np.zeros(len(words), np.int64)
        regular_ids, counts[is_regular] = self._encode_regular(
            code_points[np.repeat(is_regular, n_chars)], n_chars[is_regular]
        )
        fallback_ids, counts[~is_regular] = self.encode(words.filter(~is_regular))
        ids = np.empty(counts.sum(), np.uint32)
        regular_mask = np.repeat(is_regular, counts)
        ids[regular_mask], ids[~regular_mask] = regular_ids, fallback_ids
        return ids, counts

    def encode_slices(self, texts: pa.Array) -> Iterator[tuple[slice, EncodedBatch]]:
        """Yield each size-bounded slice of the texts with the same token ids the library would produce."""
        for vocab_slice in iter_text_slices(texts, _VOCABULARY_SLICE_BYTES):
            distinct_words, word_indices, n_words = _dictionary_encode_words(
                texts[vocab_slice]
            )
            word_batches = [
                self._encode_words(distinct_words[rows])
                for rows in iter_text_slices(distinct_words)
            ]
            ids, counts = map(np.concatenate, zip(*word_batches))
            id_offsets = lengths_to_offsets(counts)
            word_offsets = lengths_to_offsets(n_words)
            for rows in iter_text_slices(texts[vocab_slice]):
                indices = word_indices[
                    word_offsets[rows.start] : word_offsets[rows.stop]
                ]
                encoded = ids[
                    concat_ranges(id_offsets[indices], counts[indices])
                ], segment_sums(counts[indices], n_words[rows])
                yield slice(
                    vocab_slice.start + rows.start, vocab_slice.start + rows.stop
                ), encoded


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the ids into pieces of at most ``max_length`` tokens.

    Uses the tokenizer file at ``tokenizer_path``. Returns one row per piece with ``doc_id``, the zero-based
    ``piece`` index, its ``start`` offset in the document, its ``length``, and its ``ids`` packed as little-endian
    uint32. A null or empty text yields only ``end_id``. Rows are not deduplicated, so duplicate rows produce
    duplicate pieces. Other input columns are ignored.
    """
    configure_arrow_batch_size(docs.sparkSession)
    source = read_tokenizer_json(tokenizer_path)
    encoder_cls = (
        WordEncoder if WordEncoder.suits(json.loads(source)) else LibraryEncoder
    )
    get_encoder = cache_per_worker(docs.sparkSession, source, encoder_cls)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, (ids, counts) in get_encoder().encode_slices(batch["text"]):
                terminated_ids = np.insert(ids, np.cumsum(counts), end_id).astype(
                    "<u4", copy=False
                )
                n_pieces = counts // max_length + 1
                doc_idx = segment_ids(n_pieces)
                piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
                lengths = np.minimum(
                    counts[doc_idx] + 1 - piece_idx * max_length, max_length
                )
                buffers = [
                    None,
                    pa.py_buffer((4 * lengths_to_offsets(lengths)).astype(np.int32)),
                    pa.py_buffer(terminated_ids),
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": piece_idx * max_length,
                        "length": lengths,
                        "ids": pa.Array.from_buffers(
                            pa.binary(), len(lengths), buffers
                        ),
                    }
                )

    texts_df = docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    return texts_df.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )
