"""Locate and load tokenizer JSON files for the ``tokenizers`` library."""

from __future__ import annotations

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Limit the file size because the tokenizer is sent to every executor.
MAX_TOKENIZER_BYTES = 64 * 1024 * 1024


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise RuntimeError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}."
        )
    return os.path.join(directory, name)


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON on the driver. Executors do not need a copy of the file."""
    if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes.")
    return Path(path).read_text(encoding="utf-8")


def byte_alphabet() -> list[str]:
    """Return the character that represents each byte in a byte-level vocabulary.

    Printable bytes map to themselves, and the rest map to code points starting at 256.
    """
    non_printable = [
        byte
        for byte in range(256)
        if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
    ]
    return [
        chr(256 + non_printable.index(byte)) if byte in non_printable else chr(byte)
        for byte in range(256)
    ]


def is_plain_bpe(config: dict) -> bool:
    """Return whether the tokenizer is byte-level BPE with no extra options and literal special-token matching."""
    model = config["model"]
    model_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    match_options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        model.get("type") == "BPE"
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in match_options
        )
        and all(character in model["vocab"] for character in byte_alphabet())
    )


def load_tokenizer(source: str):
    """Build a ``Tokenizer`` from a JSON string, with truncation and padding disabled."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
