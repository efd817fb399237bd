"""Small test corpora. All words, insults, chat turns and credentials are synthetic."""

from __future__ import annotations

import random
from itertools import product

SCHEMA = "doc_id long, text string"
SYLLABLES = ["ba", "ko", "mi", "tu", "ren", "sol", "é", "sch", "li", "on", "da", "ü"]
VOCABULARY = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(SYLLABLES, repeat=length)
]
TOXIC_WORDS = ["grubnik", "snarvel", "vexwort"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO\nthree",
    "É é İ ß ΣΑΣ é 中文 😀😀 a b c\x85d\x00",
    "it's we'll 'd ''re <|endoftext|>x <|endof 12 345",
    "x" * 3000,
]
# Internal and output column names used by the operators, plus a case variant and a dotted name.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "size",
    "count",
    "words",
    "hashes",
    "spans",
    "kept",
    "label",
    "weight",
    "copies",
    "Item",
    "a.b",
]


def prose(seed: int, n_words: int) -> str:
    """Generate random text with a Zipf-like word distribution."""
    weights = [1 / (rank + 5) for rank in range(len(VOCABULARY))]
    return " ".join(random.Random(seed).choices(VOCABULARY, weights, k=n_words))


def junk(seed: int, n_words: int) -> str:
    """Generate low-quality text: uppercase words separated by symbols."""
    return prose(seed, n_words).upper().replace(" ", ["!! ", " | ", "$$$ "][seed % 3])


def replace_words(text: str, replacements: list[str], seed: int) -> str:
    """Replace randomly chosen words in ``text`` with ``replacements``."""
    words = text.split()
    for index, word in zip(
        random.Random(seed).sample(range(len(words)), len(replacements)), replacements
    ):
        words[index] = word
    return " ".join(words)


def abusive(seed: int, n_words: int) -> str:
    """Generate text containing toxic words with random suffixes."""
    rng = random.Random(seed)
    insults = [
        rng.choice(TOXIC_WORDS) + rng.choice(SYLLABLES)
        for _ in range(2 + n_words // 100)
    ]
    return replace_words(prose(seed, n_words), insults, seed)
