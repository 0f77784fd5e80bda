"""Split batches of texts into words and word shingles. Only ASCII letters are lower-cased."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rostermark.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    sliding_uint64,
    splitmix64_mix,
    concat_ranges,
)

# Batch size in bytes. Intermediate arrays use over ten times as much memory as the text.
_SHINGLE_BATCH_SIZE = 512 * 1024


def _build_byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_SPACE = _build_byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _build_byte_class(rb"[0-9a-z\x80-\xFF]")


@dataclass(frozen=True)
class Words:
    """Tokenised texts. ``spellings`` has one row of bytes per word; text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    spellings: RaggedArray
    bounds: np.ndarray

    def hashes(self, leading_bytes: int | None = None) -> RaggedArray:
        """Return a 64-bit hash of each word, or of its first ``leading_bytes`` bytes, grouped by text."""
        lengths = self.spellings.lengths
        if leading_bytes:
            lengths = np.minimum(lengths, leading_bytes)
        windows = sliding_uint64(self.spellings.values)
        starts = self.spellings.bounds[:-1]

        def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            excess_bits = (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
            return splitmix64_mix(
                splitmix64_mix(windows[positions] << excess_bits)
                + remaining.astype(np.uint64)
            )

        hashes = hash_chunks(starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunks)
        offsets = 8 * concat_ranges(1, extra_chunks)
        hashes[long_words] += np.add.reduceat(
            hash_chunks(
                starts[word_indices] + offsets, lengths[word_indices] - offsets
            ),
            lengths_to_offsets(extra_chunks)[:-1],
        )
        return RaggedArray(hashes, self.bounds)


def split_words(texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> Words:
    """Split each text into maximal runs of ``word_bytes``. Null texts produce no words."""
    raw = RaggedArray.of_bytes(texts)
    lowered = raw.values.tobytes().lower()
    in_word = np.frombuffer(lowered.translate(word_bytes), bool)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[raw.bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    separators = bytes(byte for byte in range(256) if not word_bytes[byte])
    word_buffer = np.frombuffer(lowered.translate(None, separators), np.uint8)
    return Words(
        RaggedArray(word_buffer, lengths_to_offsets(inclusive_ends + 1 - starts)),
        np.searchsorted(starts, raw.bounds),
    )


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    A text with fewer words produces a single shingle, and a text with no words produces none.
    """
    batch_size = len(texts) * _SHINGLE_BATCH_SIZE // max(texts.nbytes, 1) + 1
    batches = [
        _build_shingle_sets(texts[start : start + batch_size], width)
        for start in range(0, max(len(texts), 1), batch_size)
    ]
    lengths = np.concatenate([batch.lengths for batch in batches])
    return RaggedArray(
        np.concatenate([batch.values for batch in batches]), lengths_to_offsets(lengths)
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    words = split_words(texts).hashes()
    shingle_hashes = np.zeros(len(words.values), np.uint64)
    for lag in range(width):
        shingle_hashes = splitmix64_mix(shingle_hashes ^ words.lagged(lag, 0))
    counts = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
    return RaggedArray(
        shingle_hashes[concat_ranges(words.bounds[1:] - counts, counts)],
        lengths_to_offsets(counts),
    ).as_sets()
