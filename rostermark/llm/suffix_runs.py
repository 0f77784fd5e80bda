"""Front coding for sorted suffix runs, and k-way merging with an LCP-aware loser tree.

The tree follows Bingmann, Eberle and Sanders (2017). LCP is the length of the longest common prefix.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rostermark.llm.arrays import lengths_to_offsets, joined
from rostermark.llm.exchange import BytePlaneCodec

_SIZES = struct.Struct("<II")


def argsort_keys(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix lexicographically."""
    return np.argsort(
        np.ascontiguousarray(keys).view(f"S{keys.shape[1]}").reshape(-1), kind="stable"
    )


def compute_lcp_array(keys: np.ndarray) -> np.ndarray:
    """Return the LCP of each row of a byte matrix with the previous row, or 0 for the first row."""
    mismatches = np.ones((len(keys), keys.shape[1] + 1), bool)
    mismatches[1:, :-1] = keys[1:] != keys[:-1]
    return mismatches.argmax(axis=1)


@dataclass(frozen=True)
class FrontCoding:
    """Codec that sorts records by ``key`` and omits the ``lcp`` bytes each key shares with the previous one.

    ``payload`` is the dtype of the remaining fields.
    """

    width: int
    payload: np.dtype

    @property
    def dtype(self) -> np.dtype:
        return np.dtype([("key", "u1", (self.width,)), *self._fields.dtype.descr])

    @property
    def _fields(self) -> BytePlaneCodec:
        return BytePlaneCodec(np.dtype([("lcp", "<u2"), *self.payload.descr]))

    def pack(self, records: np.ndarray) -> bytes:
        run = records.take(argsort_keys(records["key"]))
        run["lcp"] = compute_lcp_array(run["key"])
        tails = run["key"][np.arange(self.width) >= run["lcp"][:, None]]
        fields = self._fields.pack(run[list(self._fields.dtype.names)])
        return (
            _SIZES.pack(len(fields), len(tails))
            + fields
            + pa.compress(tails, "zstd", asbytes=True)
        )

    def unpack(self, content: bytes) -> np.ndarray:
        fields_size, tails_size = _SIZES.unpack_from(content)
        fields = self._fields.unpack(content[_SIZES.size : _SIZES.size + fields_size])
        tails = np.frombuffer(
            pa.decompress(content[_SIZES.size + fields_size :], tails_size, "zstd"),
            np.uint8,
        )
        # Forward-fill each omitted byte from the most recent key that stored that position.
        source_indices = np.zeros((len(fields), self.width), np.int32)
        source_indices[np.arange(self.width) >= fields["lcp"][:, None]] = np.arange(
            tails_size
        )
        run = np.empty(len(fields), self.dtype)
        run["key"], run[list(fields.dtype.names)] = (
            tails[np.maximum.accumulate(source_indices, out=source_indices)],
            fields,
        )
        return run


def first_difference(left: bytes, right: bytes, known: int) -> int:
    """Return the LCP of two equal-length keys, skipping the first ``known`` bytes, which must match."""
    difference = int.from_bytes(left[known:], "big") ^ int.from_bytes(
        right[known:], "big"
    )
    return len(left) - (difference.bit_length() + 7) // 8


def merge_runs(runs: Sequence[np.ndarray]) -> np.ndarray:
    """Merge non-empty sorted runs into a single sorted run with updated LCPs.

    Each tree node stores the loser of its comparison and the loser's LCP with the winner. The next key of the
    winning run and every key on its path to the root therefore have LCPs relative to the key just output.
    The key with the longer LCP is the smaller one, so bytes only need to be compared when the LCPs are equal.
    """
    records = joined(runs)
    width = records["key"].shape[1]
    keys = np.ascontiguousarray(records["key"]).view(f"V{width}").reshape(-1).tolist()
    offsets = lengths_to_offsets([len(run) for run in runs])
    num_leaves = len(runs)
    parents = np.repeat(
        (num_leaves + np.arange(num_leaves)) // 2, np.diff(offsets)
    ).tolist()
    # An exhausted run gets a sentinel LCP of -1, which loses every comparison.
    next_lcps = np.roll(records["lcp"].astype(np.int64), -1)
    next_lcps[offsets[1:] - 1] = -1
    next_lcps = next_lcps.tolist()
    tree = [None] * num_leaves

    def sift_up(node: int, entry: int, lcp: int) -> tuple[int, int] | None:
        while node:
            if tree[node] is None:
                tree[node] = entry, lcp
                return None
            other, other_lcp = tree[node]
            if other_lcp > lcp:
                tree[node], entry, lcp = (entry, lcp), other, other_lcp
            elif other_lcp == lcp and 0 <= lcp < width:
                pair_lcp = first_difference(keys[entry], keys[other], lcp)
                if pair_lcp < width and keys[other][pair_lcp] < keys[entry][pair_lcp]:
                    entry, other = other, entry
                tree[node] = other, pair_lcp
            node >>= 1
        return entry, lcp

    entry, lcp = [sift_up(parents[start], start, 0) for start in offsets[:-1].tolist()][
        -1
    ]
    order, lcps = [], []
    while lcp >= 0:
        order.append(entry)
        lcps.append(lcp)
        entry, lcp = sift_up(parents[entry], entry + 1, next_lcps[entry])
    merged = records.take(order)
    merged["lcp"] = lcps
    return merged
