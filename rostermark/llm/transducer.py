"""A word-level BPE tokenizer compiled into a deterministic transducer over code points.

Lower-casing, the split pattern, the byte mapping and the merges are composed into a single transducer whose
transitions are labelled with the number of tokens they emit. As in a lazy DFA for regular expressions, each
transition is compiled on first use and cached in a lookup table.
"""

from __future__ import annotations

import json
import re
from functools import cache

import numpy as np
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from rostermark.llm.merge_automaton import WORD_START, MergeAutomaton

START_STATE = 0

# The supported normaliser and pre-tokenizer configuration, as serialised in a tokenizer file.
_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_SPLIT_PATTERN = "|".join(
    [*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"]
)
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _SPLIT_PATTERN},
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

_SPACE = "space"
_LETTER = "letter"
_DIGIT = "digit"
_OTHER = "other"
_BETWEEN_WORDS = (_SPACE, *WORD_START)
# Placeholder for special tokens: a lone surrogate, which never occurs in decoded text.
_SPECIAL = "\ud800"
_MAY_COMPOSE = re.compile("[^\x00-\u02ff]")


class _TransitionTable:
    """A hash table from non-negative integers to integers, with vectorised linear probing."""

    def __init__(self, bits: int = 16) -> None:
        self._bits, self.size = bits, 0
        self._slots = np.full((1 << bits, 2), -1, np.int64)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if the key is missing."""
        indices = self._home(keys)
        stored_keys, values = self._slots.take(indices, axis=0).T
        pending = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(pending):
            indices[pending] += 1
            stored_keys, values[pending] = self._slots.take(
                indices[pending], axis=0, mode="wrap"
            ).T
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
        return values

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. The keys must be distinct and not already in the table."""
        self.size += len(keys)
        entries = np.stack([keys, values], axis=1)
        if 3 * self.size > len(self._slots):
            entries = np.concatenate([entries, self._slots[self._slots[:, 0] >= 0]])
            self._bits = (3 * self.size).bit_length()
            self._slots = np.full((1 << self._bits, 2), -1, np.int64)
        indices = self._home(entries[:, 0])
        while len(entries):
            is_free = self._slots[indices, 0] < 0
            self._slots[indices[is_free], 0] = entries[is_free, 0]
            inserted = self._slots[indices, 0] == entries[:, 0]
            self._slots[indices[inserted], 1] = entries[inserted, 1]
            entries = entries[~inserted]
            indices = (indices[~inserted] + 1) % len(self._slots)


class CountingTransducer:
    """Token-counting transducer built from a tokenizer's JSON. Raises :class:`ValueError` if it is unsupported.

    A state consists of the current word's character class, or the prefix of a possible contraction, followed by
    the state of the merge automaton.
    """

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        model = config["model"]
        added_tokens = config["added_tokens"]
        if (
            (config["normalizer"] or {}).get("normalizers") != _NORMALISERS
            or (config["pre_tokenizer"] or {}).get("pretokenizers") != _PRE_TOKENIZERS
            or not model.get("end_of_word_suffix")
            or any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip", "normalized")
            )
        ):
            raise ValueError(
                "only lower-casing byte-level BPE tokenizers with word ends can be compiled"
            )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = MergeAutomaton(
            pre_tokenizers.ByteLevel.alphabet(), merges, model["end_of_word_suffix"]
        )
        # The library is only used to look up single characters, so that results follow its Unicode version.
        self._library = Tokenizer.from_str(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._describe = cache(self._describe)
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._states = [_BETWEEN_WORDS]
        self._numbers = {_BETWEEN_WORDS: START_STATE}
        self._transitions = _TransitionTable()

    @property
    def size(self) -> tuple[int, int]:
        """The number of states and transitions compiled so far."""
        return len(self._states), self._transitions.size

    def input_for(self, text: str) -> str:
        """Replace special tokens with a placeholder, normalise to NFC and append a terminating space."""
        parts = self._specials.split(text)
        nfc_parts = (
            normalizers.NFC().normalize_str(part) if _MAY_COMPOSE.search(part) else part
            for part in parts
        )
        return _SPECIAL.join(parts if text.isascii() else nfc_parts) + " "

    def advance(
        self, states: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply one transition to each state and return the next states and emitted token counts."""
        keys = states << 21 | code_points
        values = self._transitions.get(keys)
        missing = np.flatnonzero(values < 0)
        if len(missing):
            new_keys, inverse = np.unique(keys[missing], return_inverse=True)
            compiled = np.array(
                [
                    self._compile(key >> 21, chr(key & 0x1FFFFF))
                    for key in new_keys.tolist()
                ]
            )
            self._transitions.add(new_keys, compiled)
            values[missing] = compiled[inverse]
        return values >> 16, values & 0xFFFF

    def _compile(self, state_id: int, char: str) -> int:
        state = self._states[state_id]
        token_count = int(char == _SPECIAL)
        for char_info in self._describe(" " if char == _SPECIAL else char):
            state, step_count = self._read(state, *char_info)
            token_count += step_count
        next_state_id = self._numbers.setdefault(state, len(self._states))
        if next_state_id == len(self._states):
            self._states.append(state)
        return next_state_id << 16 | token_count

    def _describe(self, char: str) -> list[tuple[str, str, str]]:
        """Lower-case ``char`` and return each resulting character with its class and byte-level symbols."""

        def split(text: str) -> list[str]:
            return [
                piece for piece, _ in self._library.pre_tokenizer.pre_tokenize_str(text)
            ]

        def classify(lowered: str) -> str:
            if not split(lowered):
                return _SPACE
            return (
                _LETTER
                if len(split("a" + lowered)) == 1
                else _OTHER if len(split("!" + lowered)) == 1 else _DIGIT
            )

        return [
            (c, classify(c), "".join(split(c)))
            for c in self._library.normalizer.normalize_str(char)
        ]

    def _extend(
        self, mode: str, merge_state: tuple, symbols: str, token_count: int = 0
    ) -> tuple[tuple, int]:
        for symbol in symbols:
            merge_state, step_count = self._merges.step(merge_state, symbol)
            token_count += step_count
        return (mode, *merge_state), token_count

    def _whole_word(self, symbols: str, token_count: int = 0) -> tuple[tuple, int]:
        state, token_count = self._extend(_OTHER, WORD_START, symbols, token_count)
        return _BETWEEN_WORDS, token_count + state[1]

    def _read(
        self, state: tuple, char: str, char_class: str, symbols: str
    ) -> tuple[tuple, int]:
        mode, word_end_count = state[:2]
        if mode == char_class:
            return self._extend(char_class, state[1:], symbols)
        if mode.startswith("'"):
            return self._read_after_apostrophe(mode + char)
        if char_class in (_SPACE, _DIGIT):
            return self._whole_word(symbols, word_end_count)
        if char == "'":
            return (char, *WORD_START), word_end_count
        return self._extend(char_class, WORD_START, symbols, word_end_count)

    def _read_after_apostrophe(self, buffer: str) -> tuple[tuple, int]:
        if buffer in _CONTRACTIONS:
            return self._whole_word(buffer)
        if any(contraction.startswith(buffer) for contraction in _CONTRACTIONS):
            return (buffer, *WORD_START), 0
        state, token_count = self._extend(_OTHER, WORD_START, "'")
        for char in buffer[1:]:
            state, step_count = self._read(state, *self._describe(char)[0])
            token_count += step_count
        return state, token_count
