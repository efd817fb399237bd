"""Tokenization and token classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldline.functions.columns import ColumnOrName, as_column

# Possessive quantifiers prevent backtracking, so matching is linear and long tokens cannot overflow the stack.
_ALPHANUMERIC_PATTERN = r"[\p{L}\p{M}\p{N}]++"
_TOKEN_PATTERN = (
    rf"{_ALPHANUMERIC_PATTERN}(?:'{_ALPHANUMERIC_PATTERN})*+|\P{{IsWhite_Space}}"
)

# Part-of-speech tags for out-of-vocabulary words, keyed by suffix.
SUFFIX_TAGS = {"ing": "VBG", "ed": "VBD", "ly": "RB", "s": "NNS"}
PROPER_NOUN = "NNP"


def tokens(text: ColumnOrName) -> Column:
    """Tokenize the text, preserving order and case.

    A token is either a run of Unicode letters, marks and numbers, optionally with single internal apostrophes,
    or any other single non-whitespace character.
    """
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def is_word(token: ColumnOrName) -> Column:
    """Return true if the token contains a letter or a number."""
    return as_column(token).rlike(r"[\p{L}\p{N}]")


def has_lower_case(text: ColumnOrName) -> Column:
    """Return true if the text contains a lowercase letter."""
    return as_column(text).rlike(r"\p{Ll}")


def guess_pos_tag(token: ColumnOrName) -> Column:
    """Guess a Penn Treebank part-of-speech tag from the token's shape and suffix alone."""
    token = as_column(token)
    tag = (
        F.when(~is_word(token), "SYM")
        .when(token.rlike(r"\A[0-9]+\z"), "CD")
        .when(token.rlike(r"\A\p{Lu}"), PROPER_NOUN)
    )
    for suffix, suffix_tag in SUFFIX_TAGS.items():
        tag = tag.when(token.endswith(suffix), suffix_tag)
    return tag.otherwise("NN")
