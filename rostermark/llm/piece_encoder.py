"""Batch text encoding with the tokenizers library, with a cache to avoid re-encoding repeated words."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rostermark.llm.arrays import RaggedArray, lengths_to_offsets, lookup_indices

_REMEMBERED_BYTES = 48 * 1024 * 1024
_PIECES_PER_CALL = 512
_PUNCTUATION = ".,;:!?"
# A special token that delimits the pieces in one tokenizer call. It spans a word boundary, so no piece contains it.
_SEPARATOR = "\0a.\1"

_LETTER = 1
_STOP = 2
_BLANK = 3
_BEFORE_WIDE_BLANK = 4
_BYTE_KINDS = np.zeros(256, np.uint8)
_BYTE_KINDS[[byte for byte in range(128) if chr(byte).isalpha()]] = _LETTER
_BYTE_KINDS[list(_PUNCTUATION.encode())] = _STOP
_BYTE_KINDS[list(b" \t\n\v\f\r")] = _BLANK
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_BYTE_KINDS[[0xC2, 0x9A, 0x80, 0x81]] = _BEFORE_WIDE_BLANK


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer, whose tokens never cross the word boundaries used here."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(rf"[\s{_PUNCTUATION}]", token["content"])
            for token in definition["added_tokens"]
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the byte offsets where whitespace begins or punctuation follows a letter."""
    kinds = np.frombuffer(data.tobytes().translate(_BYTE_KINDS.tobytes()), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (kinds[1:] == _BLANK) & (kinds[:-1] != _BLANK)
    is_boundary[2:-1] &= (kinds[:-2] != _BEFORE_WIDE_BLANK) | (data[1:-1] < 0x80)
    is_boundary[1:-1] |= (kinds[1:] == _STOP) & (kinds[:-1] == _LETTER)
    return is_boundary


class PieceEncoder:
    """Encodes texts to the same ids as the tokenizers library, without added special tokens, padding or truncation.

    Texts are split into pieces at boundaries the tokenizer would use anyway. Piece ids are held in an LRU cache,
    so only about one word in twenty reaches the library. Texts are passed unsplit to any tokenizer that is not
    plain byte-level.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs a task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._cuts_words = _is_plain_byte_level(json.loads(definition))
        if self._cuts_words:
            self._tokenizer.add_special_tokens([_SEPARATOR])
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text, treating null as empty."""
        text_bytes = RaggedArray.of_bytes(texts)
        if not self._cuts_words:
            return self._ask_library(text_bytes.to_binary().to_pylist())
        boundaries = _find_word_boundaries(text_bytes.values)
        boundaries[text_bytes.bounds] = True
        boundaries = np.flatnonzero(boundaries)
        pieces = (
            RaggedArray(text_bytes.values, boundaries).to_binary().dictionary_encode()
        )
        ids = RaggedArray.of_lists(self._ids_of(pieces.dictionary).take(pieces.indices))
        return RaggedArray(
            ids.values, ids.bounds[np.searchsorted(boundaries, text_bytes.bounds)]
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        piece_indices = lookup_indices(self._pieces, pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[piece_indices >= 0]] = np.flatnonzero(
            piece_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._pieces) + np.arange(len(cache_misses))
        batches = np.array_split(
            cache_misses, len(cache_misses) // _PIECES_PER_CALL + 1
        )
        ids = pa.concat_arrays(
            [self._ids, *(self._encode_new(pieces.take(batch)) for batch in batches)]
        ).take(cache_indices)

        self._pieces = pa.concat_arrays(
            [pieces, self._pieces.filter(piece_indices < 0)]
        )
        self._ids = pa.concat_arrays([ids, self._ids.filter(piece_indices < 0)])
        max_entries = (
            len(self._pieces)
            * _REMEMBERED_BYTES
            // max(self._pieces.nbytes + self._ids.nbytes, 1)
        )
        self._pieces, self._ids = self._pieces[:max_entries], self._ids[:max_entries]
        return ids

    def _ask_library(self, texts: list[bytes]) -> RaggedArray:
        decoded = [text.decode(errors="replace") for text in texts]
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
        ]
        return RaggedArray(
            np.fromiter(chain.from_iterable(ids), np.uint32),
            lengths_to_offsets(list(map(len, ids))),
        )

    def _encode_new(self, pieces: pa.Array) -> pa.Array:
        ids = self._ask_library(
            [_SEPARATOR.encode().join([*pieces.to_pylist(), b""])]
        ).values
        is_separator = ids == self._tokenizer.token_to_id(_SEPARATOR)
        return (
            RaggedArray(ids, np.append(0, np.flatnonzero(is_separator) + 1))
            .keep(~is_separator)
            .to_lists()
        )


@lru_cache(maxsize=1)
def piece_encoder(definition: str) -> PieceEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached across tasks."""
    return PieceEncoder(definition)
