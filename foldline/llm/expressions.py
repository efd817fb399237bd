"""Column expressions for words and text spans. Offsets are 0-based code point positions; ends are exclusive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldline.functions.columns import ColumnOrName, bind_once

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPANS_PER_BLOCK = 256


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: ColumnOrName) -> Column:
    """Split the text into an array of words; null yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: ColumnOrName) -> Column:
    """Return the number of words, or 0 for null."""
    return F.size(split_words(text)).cast("long")


def indices(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, which is empty if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count.cast("int") - 1)).otherwise(
        F.array_repeat(F.lit(0), 0)
    )


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract the substring for each span. ``spans`` holds structs of ``start`` and ``end`` in ascending order.

    Seeking to an offset in UTF-8 requires a scan from the start of the string. To avoid rescanning a long text
    for every span, the text is first split into one chunk per block of spans.
    """

    def extract_block(block: Column) -> Column:
        block_start = block[0]["start"]
        block_end = F.element_at(block, -1)["end"]
        return bind_once(
            F.substring(text, block_start + 1, block_end - block_start),
            lambda chunk: F.transform(
                block,
                lambda span: F.substring(
                    chunk, span["start"] - block_start + 1, span["end"] - span["start"]
                ),
            ),
        )

    block_indices = indices(F.ceil(F.size(spans) / _SPANS_PER_BLOCK))
    blocks = F.transform(
        block_indices,
        lambda index: F.slice(spans, index * _SPANS_PER_BLOCK + 1, _SPANS_PER_BLOCK),
    )
    return F.flatten(F.transform(blocks, extract_block))
