"""NumPy views of Arrow columns, and array utilities shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of 64-bit values per block, small enough to stay in the CPU cache between operations.
_CACHE_BLOCK_SIZE = 16_384


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of rows that are equal in all columns, followed by the row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def lookup_indices(
    keys: np.ndarray | pa.Array, value_set: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the index of each key in ``value_set``, or -1 if it is missing."""
    return (
        pc.index_in(pa.array(keys), value_set=pa.array(value_set))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def find(keys: np.ndarray, sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's insertion index in ``sorted_keys`` and whether it is present. Fast if ``keys`` is sorted."""
    indices = np.searchsorted(sorted_keys, keys)
    return indices, (
        sorted_keys.take(indices, mode="clip") == keys
        if len(sorted_keys)
        else np.zeros(len(keys), bool)
    )


def merge_spans(
    row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row. The result is sorted by row index and start."""
    if not len(row_ids):
        return row_ids, starts, ends
    row_prefixes = row_ids.astype(np.int64) << 32
    packed_starts = np.sort(row_prefixes + starts)
    packed_ends = np.sort(row_prefixes + ends)
    has_gap = packed_starts[1:] > packed_ends[:-1]
    packed_starts = packed_starts[np.append(True, has_gap)]
    packed_ends = packed_ends[np.append(has_gap, True)]
    return packed_starts >> 32, packed_starts & 0xFFFFFFFF, packed_ends & 0xFFFFFFFF


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    mixed = values.astype(np.uint64)
    for start in range(0, len(mixed), _CACHE_BLOCK_SIZE):
        block = mixed[start : start + _CACHE_BLOCK_SIZE]
        block += 0x9E3779B97F4A7C15
        block ^= block >> 30
        block *= 0xBF58476D1CE4E5B9
        block ^= block >> 27
        block *= 0x94D049BB133111EB
        block ^= block >> 31
    return mixed


def hash_columns(columns: Iterable[np.ndarray], hashes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash per row by mixing each column in turn into the initial ``hashes``."""
    for column in columns:
        hashes = splitmix64_mix(hashes ^ column.astype(np.uint64))
    return hashes


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes and their original indices.

    Sorting values is many times faster than an argsort, so the index is packed into the low bits.
    """
    index_mask = hashes.dtype.type((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=hashes.dtype)
    packed.sort()
    order = np.bitwise_and(packed, index_mask, out=packed).view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        fixup_order = np.argsort(sorted_hashes, kind="stable")
        return sorted_hashes[fixup_order], order[fixup_order]
    return sorted_hashes, order


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Expand run offsets into the run index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array whose length is that of the first field given."""
    result = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        result[name] = values
    return result


def joined(parts: Iterable[np.ndarray]) -> np.ndarray:
    """Concatenate contiguous arrays of one dtype. Copies records as bytes, which is much faster than by field."""
    parts = list(parts)
    return np.concatenate([part.view(np.uint8) for part in parts]).view(parts[0].dtype)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array) -> RaggedArray:
        """Build from the bytes of a string or binary column. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, column: pa.Array) -> RaggedArray:
        """Build from a numeric list column. Nulls become empty rows."""
        lengths = pc.list_value_length(column).fill_null(0).to_numpy()
        return cls(
            column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @classmethod
    def of_owners(
        cls, values: np.ndarray, row_ids: np.ndarray, n_rows: int
    ) -> RaggedArray:
        """Build from values and their row indices, which must be sorted by row."""
        return cls(values, np.searchsorted(row_ids, np.arange(n_rows + 1)))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return offsets_to_run_ids(self.bounds)

    def take(self, row_ids: np.ndarray) -> RaggedArray:
        lengths = self.bounds[row_ids + 1] - self.bounds[row_ids]
        return RaggedArray(
            self.values[concat_ranges(self.bounds[row_ids], lengths)],
            lengths_to_offsets(lengths),
        )

    def keep(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, preserving the number of rows."""
        return RaggedArray(self.values[mask], lengths_to_offsets(mask)[self.bounds])

    def as_sets(self) -> RaggedArray:
        """Sort and deduplicate the values within each row."""
        sorted_rows = RaggedArray(self.values.copy(), self.bounds)
        for row in range(len(sorted_rows)):
            sorted_rows[row].sort()
        is_first = sorted_rows.values != np.roll(sorted_rows.values, 1)
        is_first[self.bounds[:-1][self.lengths > 0]] = True
        return sorted_rows.keep(is_first)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` (one per value) by row."""
        return np.bincount(self.owners, weights, len(self)).astype(np.float64)

    def lagged(self, lag: int, fill_value: int) -> np.ndarray:
        """Return, for each value, the one ``lag`` positions earlier in its row, or ``fill_value`` if there is none."""
        shifted = np.roll(self.values, lag)
        shifted[concat_ranges(self.bounds[:-1], np.minimum(self.lengths, lag))] = (
            fill_value
        )
        return shifted

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        offsets = (self.bounds * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))
