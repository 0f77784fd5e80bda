"""Wu-Manber search for multiple equal-length patterns in a sequence of integers (Wu and Manber, 1994)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from rostermark.llm.arrays import hash_columns, concat_ranges

_BLOCK_SIZE = 2
_LANE_SIZE = 512
_VERIFY_BATCH_SIZE = 65_536


class WuManber:
    """A matcher for ``patterns``, a matrix with one distinct pattern per row.

    The shift table maps the block of symbols at the end of the current window to the distance the window can
    advance without missing a match. When the shift is zero, candidate patterns with the same suffix hash are
    filtered by prefix hash and then verified symbol by symbol.
    """

    def __init__(self, patterns: np.ndarray) -> None:
        num_patterns, self.length = patterns.shape
        self._patterns = patterns
        self._block = min(_BLOCK_SIZE, self.length)
        self._shifts = np.full(
            1 << max(12, (16 * num_patterns).bit_length()),
            self.length - self._block + 1,
            np.int16,
        )
        symbols = patterns.reshape(-1)
        ends = self.length * np.arange(1, num_patterns + 1)
        for shift in reversed(range(self.length - self._block + 1)):
            self._shifts[self._hash(symbols, ends - shift)] = shift
        buckets = self._bucket(symbols, ends)
        self._members = np.argsort(buckets)
        self._buckets = buckets[self._members]

    def _hash(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        block = (symbols[ends - offset] for offset in range(1, self._block + 1))
        return (
            hash_columns(block, np.uint64(0)) & np.uint64(len(self._shifts) - 1)
        ).astype(np.int64)

    def _bucket(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._hash(symbols, ends) * len(self._shifts) + self._hash(
            symbols, ends - self.length + self._block
        )

    def stops(self, symbols: np.ndarray) -> np.ndarray:
        """Return the end positions of windows with a zero shift. The scan is vectorised over many cursors."""
        cursors = np.arange(self.length, len(symbols) + 1, _LANE_SIZE)
        limits = np.minimum(cursors + _LANE_SIZE, len(symbols) + 1)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._hash(symbols, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_ends)

    def search(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches, including overlapping ones, as arrays of start positions and pattern indices."""
        candidate_ends = self.stops(symbols)
        for ends in np.array_split(
            candidate_ends, len(candidate_ends) // _VERIFY_BATCH_SIZE + 1
        ):
            buckets = self._bucket(symbols, ends)
            bucket_starts = np.searchsorted(self._buckets, buckets)
            sizes = np.searchsorted(self._buckets, buckets, "right") - bucket_starts
            starts = np.repeat(ends - self.length, sizes)
            pattern_ids = self._members[concat_ranges(bucket_starts, sizes)]
            for offset in range(self.length):
                is_match = (
                    symbols[starts + offset] == self._patterns[pattern_ids, offset]
                )
                starts = starts[is_match]
                pattern_ids = pattern_ids[is_match]
            yield starts, pattern_ids
