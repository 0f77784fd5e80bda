"""Bit-sliced index arithmetic and top-k selection (Rinfret, O'Neil and O'Neil, 2001).

Slice ``s`` of an attribute is a bitmap that holds bit ``s`` of every row's value, so a single machine-word
operation performs one step of an addition or comparison for 64 rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padded = np.pad(flags, [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=-1, bitorder="little")).view(
        "<u8"
    )


def _carry_save_add(addends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps of equal weight in place using carry-save adders. Return the sum bitmap and the carries."""
    carries = []
    while len(addends) > 2:
        n_adders = len(addends) // 3
        a = addends[:n_adders]
        b = addends[n_adders : 2 * n_adders]
        c = addends[2 * n_adders : 3 * n_adders]
        # The carry is the majority bit: the complement of the sum bit unless all three inputs are equal.
        b ^= a
        a ^= c
        c ^= b
        a |= b
        a ^= c
        carries.append(a)
        addends = addends[2 * n_adders :]
    if len(addends) == 2:
        carries.append(addends[:1] & addends[1:])
    return np.bitwise_xor.reduce(addends, axis=0), carries


@dataclass(frozen=True)
class BitSlicedBlock:
    """A bit-sliced index of integer vectors, sorted in ascending order of their unique ``ids``.

    ``slices[s, d]`` is the bitmap for bit ``s`` of attribute ``d`` after subtracting its minimum, ``lows[d]``.
    """

    ids: np.ndarray
    lows: np.ndarray
    slices: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> BitSlicedBlock:
        order = np.argsort(ids)
        min_values = vectors.min(axis=0)
        attributes = (vectors[order] - min_values).T
        bits = range(max(int(attributes.max()).bit_length(), 1))
        return cls(
            ids[order],
            min_values,
            np.stack(
                [_pack_bitmaps((attributes >> bit & 1).astype(bool)) for bit in bits]
            ),
        )

    @cached_property
    def _operands(self) -> np.ndarray:
        """The operands for each slice: the attribute bitmaps, their complements, and an all-zero bitmap."""
        return np.concatenate(
            [self.slices, ~self.slices, np.zeros_like(self.slices[:, :1])], axis=1
        )

    def weighted_sums(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all inner products for each row of ``weights``, as bit slices (LSB first) plus a constant offset.

        Each weight is recoded in minimal signed-digit form. A digit of 1 adds the attribute's slices shifted to
        that bit position. A -1 adds their complement, which differs from the negated attribute by a constant.
        """
        n_slices, n_dims, n_words = self.slices.shape
        pos_digits = (3 * weights & ~weights) >> 1
        neg_digits = (weights & ~(3 * weights)) >> 1
        terms = []
        for bit in range(int((pos_digits | neg_digits).max()).bit_length()):
            is_set = (pos_digits | neg_digits) >> bit & 1
            operand_indices = np.arange(n_dims) + n_dims * (neg_digits >> bit & 1)
            selected_indices = np.sort(
                np.where(is_set, operand_indices, 2 * n_dims), axis=1
            )
            terms.append(selected_indices[:, : is_set.sum(axis=1).max()].T)

        sum_slices = []
        carries = [np.zeros((1, len(weights), n_words), "<u8")]
        while carries or len(sum_slices) < n_slices + len(terms) - 1 and terms:
            output_bit = len(sum_slices)
            active_terms = [
                (output_bit - bit, term)
                for bit, term in enumerate(terms)
                if 0 <= output_bit - bit < n_slices
            ]
            addends = np.empty(
                (
                    sum(len(term) for _, term in active_terms) + sum(map(len, carries)),
                    len(weights),
                    n_words,
                ),
                "<u8",
            )
            unfilled = addends
            for slice_index, term in active_terms:
                self._operands[slice_index].take(
                    term, axis=0, out=unfilled[: len(term)], mode="clip"
                )
                unfilled = unfilled[len(term) :]
            np.concatenate([unfilled[:0], *carries], out=unfilled)
            sum_slice, carries = _carry_save_add(addends)
            sum_slices.append(sum_slice)
        return np.stack(sum_slices), weights @ self.lows - neg_digits.sum(axis=1) * (
            (1 << n_slices) - 1
        )

    def top_k(
        self, weights: np.ndarray, k: int, excluded_ids: np.ndarray | None
    ) -> tuple[np.ndarray, ...]:
        """Return the query index, id and score of the ``k`` highest-scoring rows for each row of ``weights``.

        Starting from the most significant slice, tied rows are split on the current bit. If all rows with the bit
        set fit in the top ``k``, they are selected; otherwise the rows without it are eliminated. Rows still tied
        at the end have equal scores and fill the remaining slots in ascending id order.
        """
        sum_slices, score_offsets = self.weighted_sums(weights)
        all_rows = np.ones((len(weights), len(self.ids)), bool)
        tied = _pack_bitmaps(
            all_rows if excluded_ids is None else self.ids != excluded_ids[:, None]
        )
        selected = np.zeros_like(tied)
        for bitmap in sum_slices[::-1]:
            candidates = selected | tied & bitmap
            within_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) <= k
            selected = np.where(within_k, candidates, selected)
            tied &= np.where(within_k, ~bitmap, bitmap)

        top_rows = []
        for selected_mask, tied_mask in zip(
            *(
                np.unpackbits(x.view(np.uint8), axis=1, bitorder="little")
                for x in (selected, tied)
            )
        ):
            top_rows.append(
                np.concatenate(
                    [
                        np.flatnonzero(selected_mask.view(bool)),
                        np.flatnonzero(tied_mask.view(bool)),
                    ]
                )[:k]
            )
        queries = np.repeat(np.arange(len(weights)), list(map(len, top_rows)))
        rows = np.concatenate(top_rows)
        bits = sum_slices[:64, queries, rows >> 6].view(np.int64) >> (rows & 63) & 1
        return (
            queries,
            self.ids[rows],
            (bits << np.arange(len(bits))[:, None]).sum(axis=0)
            + score_offsets[queries],
        )
