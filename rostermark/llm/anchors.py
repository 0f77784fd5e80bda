"""A sparse suffix sample that is sufficient to find every duplicate byte window.

Each window is *anchored* at its minimizer: the seed (a substring about half the window length) with the smallest
hash (Schleimer, Wilkerson and Aiken, 2003). Equal windows have their anchors at the same offset, and adjacent
windows usually share an anchor, so about one suffix in fourteen is enough to cover all 50-byte windows.

An anchor's sort key is its suffix, truncated to the window length, followed by the preceding bytes in reverse,
back to the earliest start of a window containing the seed. Two windows that start ``j`` bytes before their anchors
are equal if their keys share a prefix of ``length - j`` bytes and the reversed parts share a prefix of ``j`` bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from rostermark.llm.arrays import (
    RaggedArray,
    sliding_uint64,
    hash_columns,
    concat_ranges,
)

# Sentinel for positions outside a text. This byte never occurs in UTF-8.
_OUT_OF_BOUNDS = 0xFF
_WINDOW_BATCH_SIZE = 32_768


@dataclass(frozen=True)
class AnchorSelector:
    """Selects anchors and builds sort keys for windows of ``length`` bytes."""

    length: int

    @property
    def seed(self) -> int:
        return max(self.length // 16, 1) * 8

    @property
    def slack(self) -> int:
        """The maximum offset of an anchor from the start of its window."""
        return self.length - self.seed

    @property
    def key_width(self) -> int:
        return self.length + self.slack

    def anchors(self, texts: RaggedArray) -> RaggedArray:
        """Return each text's anchor positions as byte offsets into the batch."""
        is_valid_start = np.ones(len(texts.values), bool)
        tail_lengths = np.minimum(texts.lengths, self.length - 1)
        is_valid_start[concat_ranges(texts.bounds[1:] - tail_lengths, tail_lengths)] = (
            False
        )
        words = sliding_uint64(texts.values)
        is_anchor = np.zeros_like(is_valid_start)
        n_windows = len(is_valid_start) - self.length + 1
        for start in range(0, n_windows, _WINDOW_BATCH_SIZE):
            n_seeds = min(_WINDOW_BATCH_SIZE, n_windows - start) + self.slack
            chunk = words[start : start + n_seeds + self.seed - 8].copy()
            hashes = np.uint64(0)
            for offset in range(0, self.seed, 8):
                hashes = (hashes ^ chunk[offset : offset + n_seeds]) * np.uint64(
                    0x9E3779B97F4A7C15
                )
            # Pack the position into the low bits so ties pick the leftmost seed. Take the sliding minimum by doubling.
            minima = (hashes >> 48).astype(np.uint32) << 16 | np.arange(
                n_seeds, dtype=np.uint32
            )
            width = 1
            while width <= self.slack:
                step = min(width, self.slack + 1 - width)
                minima = np.minimum(minima[:-step], minima[step:])
                width = width + step
            is_anchor[start:][
                minima[is_valid_start[start : start + len(minima)]] & 0xFFFF
            ] = True
        positions = np.flatnonzero(is_anchor)
        return RaggedArray(positions, np.searchsorted(positions, texts.bounds))

    def seed_hashes(self, texts: RaggedArray, anchors: RaggedArray) -> RaggedArray:
        return RaggedArray(
            hash_bytes(texts.values, anchors.values, self.seed), anchors.bounds
        )

    def keys(
        self,
        texts: RaggedArray,
        row_ids: np.ndarray,
        positions: np.ndarray,
        look_back: bool = True,
    ) -> np.ndarray:
        """Build the sort keys at ``positions``. Without ``look_back``, a key covers only the window starting there."""
        padded = np.pad(texts.values, (self.slack, self.length))
        context = np.lib.stride_tricks.sliding_window_view(padded, self.key_width)[
            positions
        ]
        suffixes = context[:, self.slack :]
        reversed_prefixes = context[:, : self.slack][:, ::-1]
        suffixes[
            np.arange(self.length) >= (texts.bounds[row_ids + 1] - positions)[:, None]
        ] = _OUT_OF_BOUNDS
        reversed_prefixes[
            np.arange(self.slack)
            >= look_back * (positions - texts.bounds[row_ids])[:, None]
        ] = _OUT_OF_BOUNDS
        return np.concatenate([suffixes, reversed_prefixes], axis=1)

    def offsets(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum anchor offsets for which the window lies entirely within the text."""
        out_of_bounds = keys == _OUT_OF_BOUNDS
        return out_of_bounds[:, : self.length].sum(axis=1), self.slack - out_of_bounds[
            :, self.length :
        ].sum(axis=1)

    def repeated_offsets(
        self, keys: np.ndarray, lcps: np.ndarray, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum anchor offsets of windows that also occur in a document with a lower id.

        Expects distinct sorted keys and the first document of each. If no window qualifies, minimum > maximum.
        """
        min_offsets = np.full(len(keys), self.length)
        max_offsets = np.full(len(keys), -1)
        candidate_rows = np.flatnonzero(
            (lcps >= self.seed) | np.append(lcps[1:] >= self.seed, False)
        )
        keys = keys[candidate_rows]
        lcps = lcps[candidate_rows]
        doc_ids = doc_ids[candidate_rows]
        min_valid, max_valid = self.offsets(keys)
        prefix_ids = np.zeros(len(candidate_rows), np.int64)
        for offset in range(self.slack + 1):
            if offset:
                prefix_ids = np.unique(
                    prefix_ids << 8 | keys[:, self.length + offset - 1],
                    return_inverse=True,
                )[1]
            suffix_ids = np.cumsum(lcps < self.length - offset)
            window_ids = np.unique(suffix_ids << 32 | prefix_ids, return_inverse=True)[
                1
            ]
            min_doc_ids = np.full(len(candidate_rows), np.iinfo(np.int64).max)
            np.minimum.at(min_doc_ids, window_ids, doc_ids)
            duplicate_rows = candidate_rows[
                (min_doc_ids[window_ids] < doc_ids)
                & (min_valid <= offset)
                & (offset <= max_valid)
            ]
            min_offsets[duplicate_rows], max_offsets[duplicate_rows] = (
                np.minimum(min_offsets[duplicate_rows], offset),
                offset,
            )
        return min_offsets, max_offsets


def hash_bytes(data: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of the ``length`` bytes starting at each position. ``length`` must be at least 8."""
    words = sliding_uint64(data)
    return hash_columns(
        (words[positions + min(offset, length - 8)] for offset in range(0, length, 8)),
        np.uint64(0),
    )
