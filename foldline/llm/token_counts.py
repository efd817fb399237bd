"""Compute exact token counts with a finite-state transducer, without materializing tokens.

Texts are split into fixed-size chunks, and all chunks in a slice of rows are processed in lockstep. A chunk's
entry state depends on the previous chunk, so each chunk produces a *state map* from every candidate entry state
to its exit state and emitted token count. State maps compose associatively, so a parallel prefix scan yields the
exact running count in a logarithmic number of steps. Long texts therefore need no more sequential transducer
steps than short ones. No shuffle is required.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldline.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    cache_per_worker,
    concat_ranges,
    iter_text_slices,
    configure_arrow_batch_size,
)
from foldline.llm.expressions import null_to_empty
from foldline.llm.tokenizer_files import read_tokenizer_json
from foldline.llm.transducer import END_OF_TEXT, START_STATE, CountingTransducer

CHUNK_CHARS = 128
# The state depends mostly on recent input, so this much lookback almost always finds a chunk's entry state.
_LOOKBACK_CHARS = 12
_UNUSED = -1


def _split_into_chunks(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points in chunks of ``width``, and the number of chunks per text.

    Each text is padded with at least one ``END_OF_TEXT`` symbol.
    """
    chunk_counts = np.array([len(text) // width + 1 for text in texts])
    symbols = np.full(chunk_counts.sum() * width, END_OF_TEXT, np.int32)
    for start, text in zip((lengths_to_offsets(chunk_counts) * width).tolist(), texts):
        symbols[start : start + len(text)] = np.frombuffer(
            text.encode("utf-32-le"), np.int32
        )
    return symbols.reshape(-1, width), chunk_counts


def compute_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the next chunk's entry state index and the emitted token count, indexed by entry state and chunk.

    Each chunk has a list of candidate entry states. The first is speculative; the previous chunk's possible exit
    states are then added until a fixed point is reached. A text's first chunk follows ``END_OF_TEXT``, so its
    first candidate is always correct.
    """
    n_chunks = len(chunks)
    candidates, _ = transducer.run(
        np.full(n_chunks, START_STATE), np.roll(chunks[:, -_LOOKBACK_CHARS:], 1, axis=0)
    )
    entries, exits, counts = [], [], []
    while (pending := np.flatnonzero(candidates != _UNUSED)).size:
        exit_states, emitted = np.full(n_chunks, _UNUSED), np.zeros(n_chunks, np.int64)
        exit_states[pending], emitted[pending] = transducer.run(
            candidates[pending], chunks[pending]
        )
        entries.append(candidates)
        exits.append(exit_states)
        counts.append(emitted)
        incoming_states = np.roll(exit_states, 1)
        candidates = np.where(
            (np.array(entries) == incoming_states).any(axis=0), _UNUSED, incoming_states
        )
    next_entries = np.roll(entries, -1, axis=1)
    return np.array(
        [(next_entries == exit_states).argmax(axis=0) for exit_states in exits]
    ), np.array(counts)


def prefix_scan(
    next_entry: np.ndarray, counts: np.ndarray, chunk_positions: np.ndarray
) -> np.ndarray:
    """Return the cumulative token count from the start of each text to the end of each of its chunks.

    ``chunk_positions`` holds each chunk's zero-based index within its text. Each step composes a chunk's state
    map with the map ending just before it, doubling the span it covers.
    """
    stride = 1
    while (active := np.flatnonzero(chunk_positions >= stride)).size:
        intermediate = next_entry[:, active - stride]
        counts[:, active] = counts[:, active - stride] + counts[intermediate, active]
        next_entry[:, active] = next_entry[intermediate, active]
        stride *= 2
    return counts[0]


def running_token_counts(
    transducer: CountingTransducer, texts: list[str], chunk_chars: int = CHUNK_CHARS
) -> pa.ListArray:
    """Return each text's cumulative count of finalized tokens per chunk. The last element is the text's total."""
    transducer.trim()
    chunks, n_chunks = _split_into_chunks(texts, chunk_chars)
    chunk_positions = concat_ranges(np.zeros_like(n_chunks), n_chunks)
    return to_list_array(
        prefix_scan(*compute_state_maps(transducer, chunks), chunk_positions), n_chunks
    )


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Add ``n_tokens``, the token count under the byte-level BPE tokenizer at ``tokenizer_path``.

    Also adds ``running_tokens``, the cumulative count of finalized tokens after every ``chunk_chars`` characters,
    which shows where to truncate a text to fit a token budget. BOS and EOS tokens are not added, and a special
    token in the text counts as one token. Texts are counted in full; null and empty texts have 0 tokens. Rows are
    counted independently, including duplicates. Existing columns with these two names are overwritten, and all
    other columns are preserved.
    """
    configure_arrow_batch_size(docs.sparkSession)
    source = read_tokenizer_json(tokenizer_path)
    CountingTransducer.require_supported(source)
    get_transducer = cache_per_worker(docs.sparkSession, source, CountingTransducer)

    @F.arrow_udf("array<long>")
    def running_tokens(texts: pa.Array) -> pa.Array:
        text_batches = (texts[rows].to_pylist() for rows in iter_text_slices(texts))
        return pa.concat_arrays(
            [
                running_token_counts(get_transducer(), batch, chunk_chars)
                for batch in text_batches
            ]
        )

    counted_df = docs.withColumn(
        "running_tokens", running_tokens(null_to_empty("text"))
    )
    return counted_df.withColumn("n_tokens", F.element_at("running_tokens", -1))
