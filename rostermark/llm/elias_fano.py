"""Elias-Fano encoding of a non-decreasing integer sequence, with random access (Vigna, 2013).

For ``n`` values spanning a range of ``u``, the low ``log2(u / n)`` bits are stored verbatim and the high bits in
unary, as one set bit per value. This takes at most ``2 + log2(u / n)`` bits per value, rounded up. A 32-bit rank
for each 512-bit block of the unary part lets *select* find the i-th set bit by reading a single block.
"""

from __future__ import annotations

import struct

import numpy as np

# Header fields: value count, first value, bit width of the low part, block count of the high part.
_HEADER = struct.Struct("<IqBI")
_BLOCK_BITS = 512
_SELECT_BATCH_SIZE = 8192


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of signed 64-bit integers."""
    values = np.asarray(values, np.int64)
    if np.any(values[1:] < values[:-1]):
        raise ValueError("Elias-Fano coding needs values in non-decreasing order")
    if not len(values):
        return _HEADER.pack(0, 0, 0, 0)
    offsets = (values - values[0]).view(np.uint64)
    n_low_bits = max((int(offsets[-1]) // len(values)).bit_length() - 1, 0)
    low_bits = (offsets[:, None] >> np.arange(n_low_bits, dtype=np.uint64)).astype(
        np.uint8
    ) & 1
    set_positions = (offsets >> n_low_bits).astype(np.int64) + np.arange(len(values))
    n_blocks = int(set_positions[-1]) // _BLOCK_BITS + 1
    high_bits = np.zeros(n_blocks * _BLOCK_BITS, bool)
    high_bits[set_positions] = True
    block_ranks = np.searchsorted(
        set_positions, _BLOCK_BITS * np.arange(n_blocks)
    ).astype("<u4")
    sections = (
        block_ranks,
        np.packbits(high_bits, bitorder="little"),
        np.packbits(low_bits, bitorder="little"),
    )
    return _HEADER.pack(len(values), values[0], n_low_bits, n_blocks) + b"".join(
        section.tobytes() for section in sections
    )


class EliasFano:
    """Random-access reader for an encoded sequence that starts at ``offset`` in ``data`` and ends at :attr:`end`."""

    def __init__(self, data: bytes, offset: int = 0) -> None:
        self._count, self._first, self._low_bits, n_blocks = _HEADER.unpack_from(
            data, offset
        )
        offset += _HEADER.size
        self._ones_before = np.frombuffer(data, "<u4", n_blocks, offset)
        offset += self._ones_before.nbytes
        self._highs = np.frombuffer(
            data, np.uint8, n_blocks * _BLOCK_BITS // 8, offset
        ).reshape(-1, _BLOCK_BITS // 8)
        offset += self._highs.nbytes
        self._lows = np.frombuffer(
            data, np.uint8, -(-self._count * self._low_bits // 8), offset
        )
        self.end = offset + self._lows.nbytes

    def __len__(self) -> int:
        return self._count

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self._count)):
            raise IndexError(f"the sequence has {self._count} values")
        batches = np.array_split(indices, len(indices) // _SELECT_BATCH_SIZE + 1)
        return (
            np.concatenate(
                [
                    self._high(batch) << self._low_bits | self._low(batch)
                    for batch in batches
                ]
            )
            + self._first
        )

    def _high(self, indices: np.ndarray) -> np.ndarray:
        block_indices = np.searchsorted(self._ones_before, indices, "right") - 1
        local_ranks = np.unpackbits(
            self._highs[block_indices], axis=1, bitorder="little"
        ).cumsum(axis=1, dtype=np.int16)
        bit_offsets = (
            local_ranks <= (indices - self._ones_before[block_indices])[:, None]
        ).sum(axis=1)
        return block_indices * _BLOCK_BITS + bit_offsets - indices

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = np.arange(self._low_bits)
        bit_positions = indices[:, None] * self._low_bits + bit_offsets
        return (
            (self._lows[bit_positions >> 3] >> (bit_positions & 7) & 1) << bit_offsets
        ).sum(axis=1)
