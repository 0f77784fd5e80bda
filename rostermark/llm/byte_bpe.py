"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

Every operation is a column expression, so there is no shuffle, each row (including duplicates) gets its own
result, and other columns are unaffected. A null text or id list is treated as empty.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column

from rostermark.functions.columns import ColumnOrName
from rostermark.llm.arrays import RaggedArray, lengths_to_offsets
from rostermark.llm.runtime import make_batch_udf

# The split pattern that the rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The Unicode White_Space characters, which \s matches in SPLIT_PATTERN.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Positions that are always a boundary between SPLIT_PATTERN matches, regardless of context.
_SAFE_SPLIT_PATTERN = re.compile(
    rf"(?<=[^{_WHITESPACE_CHARS}])(?=[{_WHITESPACE_CHARS}])|(?<=[A-Za-z])(?=[0-9.,;:])|(?<=[0-9])(?=[A-Za-z.,;:])"
)
_WHITESPACE_PATTERN = re.compile(rf"[{_WHITESPACE_CHARS}]*")


@lru_cache(maxsize=4)
def _load_encoding(rank_file: bytes, pattern: str) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in re.findall(rb"(\S+) (\d+)", rank_file)
    }
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def iter_safe_chunks(text: str, chunk_chars: int) -> Iterator[tuple[str, bool]]:
    """Yield ``(chunk, is_single_match)`` about every ``chunk_chars`` characters, at split pattern boundaries only.

    A long whitespace run would overflow the stack of tiktoken's regex engine. Since it is a single match, it is
    yielded as a separate chunk and flagged as needing no further splitting.
    """
    start = 0
    while len(text) - start > chunk_chars:
        boundary = _SAFE_SPLIT_PATTERN.search(text, start + chunk_chars)
        end = boundary.start() if boundary else len(text)
        whitespace_end = _WHITESPACE_PATTERN.match(text, start + chunk_chars, end).end()
        if whitespace_end - start > 2 * chunk_chars:
            whitespace_start = (
                start
                + chunk_chars
                - _WHITESPACE_PATTERN.match(
                    text[start : start + chunk_chars][::-1]
                ).end()
            )
            # The last whitespace character belongs to the next match, if there is one.
            end = whitespace_end - (whitespace_end < len(text))
            yield text[start:whitespace_start], False
            yield text[whitespace_start:end], True
        else:
            yield text[start:end], False
        start = end
    yield text[start:], False


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer without special tokens. Special-token strings are encoded as ordinary text.

    The rank file is serialized with the tasks, so executors need no local copy. Texts are encoded in chunks of
    about ``chunk_chars`` characters, which does not affect the token ids.
    """

    rank_file: bytes
    chunk_chars: int = 32_768

    @classmethod
    def load(cls, path: str, chunk_chars: int = chunk_chars) -> ByteBpe:
        """Read a file with one base64 token and its rank per line."""
        return cls(Path(path).read_bytes(), chunk_chars)

    def encode(self, text: ColumnOrName) -> Column:
        """Encode the full text as an array of token ids."""
        return make_batch_udf(
            lambda texts: self._encode(texts).to_lists(), "array<int>"
        )(text)

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to raw bytes, which may end mid-character. Return null if any id is null or unknown."""
        return make_batch_udf(
            lambda id_lists: self._decode(row.as_py() or [] for row in id_lists),
            "binary",
        )(ids)

    def round_trip(self, text: ColumnOrName) -> Column:
        """Encode and decode in one pass, returning ``ids`` (little-endian int32) and the ``decoded`` bytes."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._encode(texts)
            decoded = self._decode(ids[row].tolist() for row in range(len(ids)))
            return pa.StructArray.from_arrays(
                [ids.to_binary(), decoded], ["ids", "decoded"]
            )

        return make_batch_udf(
            encode_and_decode, "struct<ids: binary, decoded: binary>"
        )(text)

    def _encode(self, texts: pa.Array) -> RaggedArray:
        default_encoding = _load_encoding(self.rank_file, SPLIT_PATTERN)
        id_chunks = [np.empty(0, "<i4")]
        lengths = np.zeros(len(texts), np.int64)
        for row, text_bytes in enumerate(
            texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        ):
            for chunk, is_single_match in iter_safe_chunks(
                text_bytes.decode(errors="replace"), self.chunk_chars
            ):
                encoding = (
                    _load_encoding(self.rank_file, "(?s).+")
                    if is_single_match
                    else default_encoding
                )
                id_chunks.append(
                    encoding.encode_to_numpy(chunk, disallowed_special=()).astype("<i4")
                )
                lengths[row] += len(id_chunks[-1])
        return RaggedArray(np.concatenate(id_chunks), lengths_to_offsets(lengths))

    def _decode(self, id_lists: Iterator[list[int]]) -> pa.Array:
        encoding = _load_encoding(self.rank_file, SPLIT_PATTERN)

        def try_decode(ids: list[int]) -> bytes | None:
            try:
                return encoding.decode_bytes(ids)
            except (KeyError, OverflowError, TypeError):
                return None

        return pa.array([try_decode(ids) for ids in id_lists], pa.binary())
