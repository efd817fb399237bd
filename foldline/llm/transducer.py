"""Model a byte-level BPE tokenizer as a deterministic transducer that reads characters and emits token counts.

The tokenizer splits text into pre-tokens (words, numbers, punctuation, whitespace, special tokens) and applies
BPE merges to the bytes of each one. Both steps need only bounded lookahead, so the state space is finite. A state
consists of the current pre-token's class, the lookahead characters not yet assigned to a pre-token, and the
pending bytes whose tokens may still change. Each transition emits the number of tokens it finalizes.

The full state space is far too large to precompute. As in a lazy DFA regex engine, each transition is compiled
on first use and cached in a lookup table.
"""

from __future__ import annotations

import json

import numpy as np

from foldline.llm.batches import IntHashTable
from foldline.llm.tokenizer_files import byte_alphabet, is_plain_bpe, load_tokenizer

START_STATE = 0
# Sentinel symbol after a text's last character. It resets every state to the start state.
END_OF_TEXT = 0x110000

# Character and pre-token classes. _LEAD is a leading space that attaches to the following pre-token.
_LETTER, _NUMBER, _OTHER, _SPACE, _LEAD, _NONE = "LNOSB-"
# English contraction suffixes, which form separate pre-tokens.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_SYMBOL_BITS, _COUNT_BITS = 21, 20


def _proper_prefixes(strings) -> set[str]:
    """Return all non-empty proper prefixes of the given strings."""
    return {string[:length] for string in strings for length in range(1, len(string))}


class CountingTransducer:
    """A token-counting transducer built from tokenizer JSON. State ids are valid until ``trim`` is called."""

    def __init__(self, source: str, max_transitions: int = 1_000_000):
        self.require_supported(source)
        tokenizer = load_tokenizer(source)
        self._merge = tokenizer.model.tokenize
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._specials = tuple(sorted(special_tokens, key=len, reverse=True))
        self._unfinished_specials = _proper_prefixes(special_tokens)
        self._unfinished_contractions = _proper_prefixes(_CONTRACTIONS)
        self._unfinished_tokens = _proper_prefixes(
            tokenizer.get_vocab(with_added_tokens=False)
        )
        self._alphabet = byte_alphabet()
        self._max_transitions = max_transitions
        self._forget()

    @staticmethod
    def require_supported(source: str) -> None:
        """Raise ``ValueError`` unless the tokenizer is plain byte-level BPE with the standard pre-tokenizer."""
        config = json.loads(source)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if not (
            is_plain_bpe(config)
            and not config["normalizer"]
            and not config["model"].get("end_of_word_suffix")
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not any(
                token["content"][0].isalpha() for token in config["added_tokens"]
            )
        ):
            raise ValueError(
                "Only byte-level BPE without normalisation or other options can be compiled."
            )

    def _forget(self) -> None:
        self._transitions = IntHashTable()
        self._characters: dict[str, tuple[str, str]] = {}
        self._numbers: dict[bytes, int] = {}
        self._states: list[bytes] = []
        self._number_of(_NONE, "", "")

    def trim(self) -> None:
        """Clear the transition cache if it exceeds ``max_transitions``. This bounds memory without affecting counts."""
        if self._transitions.size > self._max_transitions:
            self._forget()

    def run(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all rows of ``symbols`` in lockstep from ``states`` and return the final states and token counts."""
        counts = np.zeros(len(states), np.int64)
        for column in np.ascontiguousarray(symbols.T):
            keys = states << _SYMBOL_BITS | column
            transitions = self._transitions.get(keys)
            cache_misses = np.flatnonzero(transitions < 0)
            if len(cache_misses):
                new_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
                compiled = np.array(
                    [
                        self._compile(*divmod(key, 1 << _SYMBOL_BITS))
                        for key in new_keys.tolist()
                    ]
                )
                self._transitions.add(new_keys, compiled)
                transitions[cache_misses] = compiled[inverse]
            states = transitions >> _COUNT_BITS
            counts += transitions & (1 << _COUNT_BITS) - 1
        return states, counts

    def _number_of(
        self, pretoken_class: str, lookahead: str, pending_bytes: str
    ) -> int:
        """Intern a state and return its id. States are stored as byte strings, using a third of a tuple's memory."""
        state = f"{pretoken_class}{pending_bytes} {lookahead}".encode()
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _character(self, character: str) -> tuple[str, str]:
        """Return a character's class and bytes. The class comes from the tokenizer, since Unicode versions differ."""
        if character not in self._characters:
            samples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
            char_class = next(
                (
                    char_class
                    for char_class, sample in samples.items()
                    if len(self._split(sample + character)) == 1
                ),
                _SPACE,
            )
            self._characters[character] = char_class, "".join(
                self._alphabet[byte] for byte in character.encode()
            )
        return self._characters[character]

    def _compile(self, state: int, symbol: int) -> int:
        """Compile one transition and return its next state and emitted token count packed into one integer."""
        head, _, lookahead = self._states[state].decode().partition(" ")
        pretoken_class = head[0]
        pending_bytes = head[1:]
        count = 0
        at_end = symbol == END_OF_TEXT
        lookahead += "" if at_end else chr(symbol)
        while lookahead and (at_end or lookahead not in self._unfinished_specials):
            if lookahead.startswith(self._specials):
                count += len(self._merge(pending_bytes)) + 1
                lookahead = lookahead.removeprefix(
                    next(filter(lookahead.startswith, self._specials))
                )
                pretoken_class, pending_bytes = _NONE, ""
                continue
            ends_pretoken, n_consumed, next_class = self._place(
                pretoken_class, lookahead, at_end
            )
            if ends_pretoken:
                count += len(self._merge(pending_bytes))
                pretoken_class, pending_bytes = _NONE, ""
            if not n_consumed:
                break
            pending_bytes += "".join(
                [self._character(character)[1] for character in lookahead[:n_consumed]]
            )
            pretoken_class, lookahead = next_class, lookahead[n_consumed:]
        if at_end:
            return START_STATE << _COUNT_BITS | count + len(self._merge(pending_bytes))
        n_finalized, pending_bytes = self._settle(pending_bytes)
        return (
            self._number_of(pretoken_class, lookahead, pending_bytes) << _COUNT_BITS
            | count + n_finalized
        )

    def _place(
        self, pretoken_class: str, lookahead: str, at_end: bool
    ) -> tuple[bool, int, str]:
        """Return whether the current pre-token ends, how many characters to consume, and the next pre-token class."""
        char_class = self._character(lookahead[0])[0]
        if char_class == _SPACE:
            rest = lookahead[1:]
            if not at_end and (not rest or rest in self._unfinished_specials):
                return pretoken_class != _SPACE, 0, pretoken_class
            # The last whitespace character before a non-whitespace character is split off from its run.
            if (
                rest
                and self._character(rest[0])[0] != _SPACE
                and not rest.startswith(self._specials)
            ):
                return True, 1, _LEAD if lookahead[0] == " " else _NONE
            return pretoken_class != _SPACE, 1, _SPACE
        ends_pretoken = pretoken_class not in (char_class, _LEAD)
        if ends_pretoken and lookahead.startswith(_CONTRACTIONS):
            return True, len(next(filter(lookahead.startswith, _CONTRACTIONS))), _NONE
        if ends_pretoken and not at_end and lookahead in self._unfinished_contractions:
            return True, 0, _NONE
        return ends_pretoken, 1, char_class

    def _settle(self, pending_bytes: str) -> tuple[int, str]:
        """Return the number of leading tokens that further input cannot change, and the remaining bytes.

        For any continuation, a token boundary falls either at the end of these bytes or where the remaining suffix
        is a prefix of a longer token. The bytes before a boundary merge as they would in isolation, so the leading
        tokens shared by all candidate boundaries are final.
        """
        if not pending_bytes or pending_bytes in self._unfinished_tokens:
            return 0, pending_bytes
        final_tokens = [token.value for token in self._merge(pending_bytes)]
        for boundary in range(1, len(pending_bytes)):
            if final_tokens and pending_bytes[boundary:] in self._unfinished_tokens:
                prefix_tokens = [
                    token.value for token in self._merge(pending_bytes[:boundary])
                ]
                while final_tokens != prefix_tokens[: len(final_tokens)]:
                    final_tokens.pop()
        return len(final_tokens), pending_bytes[sum(map(len, final_tokens)) :]
