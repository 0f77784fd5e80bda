"""Set overlap kernels for one tile of bounded size, run on executors by :mod:`rostermark.operators.overlap`."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ITEM_BATCH_SIZE = 2_048


def _encode_member_items(members: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Flatten ``items`` into parallel arrays of member row indices and dictionary-encoded item ids."""
    item_lists = members["items"].combine_chunks()
    return (
        item_lists.value_parent_indices().to_numpy(),
        item_lists.flatten().dictionary_encode().indices.to_numpy(),
    )


class _Tile:
    """A tile's seekers and partners, each sorted by id, and their seeker-by-partner overlap matrix ``shared``."""

    def __init__(self, members: pa.Table) -> None:
        self.members = members.sort_by([("seeker", "descending"), ("id", "ascending")])
        self.seekers = pc.sum(members["seeker"]).as_py()
        member_indices, item_ids = _encode_member_items(self.members)
        common_items = np.intersect1d(
            item_ids[member_indices < self.seekers],
            item_ids[member_indices >= self.seekers],
        )
        overlap = np.zeros((self.seekers, len(members) - self.seekers), np.float32)
        for start in range(0, len(common_items), _ITEM_BATCH_SIZE):
            batch = common_items[start : start + _ITEM_BATCH_SIZE]
            incidence = np.zeros((len(members), len(batch)), np.float32)
            in_batch = np.isin(item_ids, batch)
            incidence[
                member_indices[in_batch], np.searchsorted(batch, item_ids[in_batch])
            ] = 1
            overlap += incidence[: self.seekers] @ incidence[self.seekers :].T
        self.shared = overlap.astype(np.int64)

    def pairs(self, rows: np.ndarray, columns: np.ndarray) -> pa.Table:
        """Return the given matrix cells as ``id``, ``partner_id`` and ``shared``, omitting zero overlaps."""
        ids = self.members["id"]
        overlap = self.shared[rows, columns].astype(np.int32)
        cells = {
            "id": ids.take(rows),
            "partner_id": ids.take(self.seekers + columns),
            "shared": overlap,
        }
        return pa.table(cells).filter(overlap > 0)


def _argmax_per_row(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's first maximum."""
    rows = np.arange(len(matrix) if matrix.size else 0)
    return rows, matrix.argmax(axis=1) if matrix.size else rows


def find_closest_in_tile(members: pa.Table, count: int) -> pa.Table:
    """Return each seeker's top ``count`` partners by overlap, breaking ties by smallest id."""
    tile = _Tile(members)
    remaining, cells = tile.shared.copy(), []
    for _ in range(max(min(count, remaining.shape[1]), 1)):
        cells.append(_argmax_per_row(remaining))
        remaining[cells[-1]] = -1
    return tile.pairs(*np.concatenate(cells, axis=1))


def _build_bitmap_lookup(
    cohorts: pa.Table, num_seekers: int
) -> Callable[[int], Iterable[int]]:
    """Build a lookup from a seeker's row index to one partner bitmap per item. The last row is the lowest bit."""
    cohort_indices, item_ids = _encode_member_items(cohorts)
    seeker_offsets = np.searchsorted(
        cohort_indices, np.arange(num_seekers + 1)
    ).tolist()
    item_order = seeker_offsets[-1] + np.argsort(item_ids[seeker_offsets[-1] :])
    bit_positions = len(cohorts) - 1 - cohort_indices[item_order]
    item_offsets = np.searchsorted(item_ids[item_order], np.arange(item_ids.max() + 2))

    @lru_cache(_ITEM_BATCH_SIZE)
    def build_bitmap(item_id: int) -> int:
        has_item = np.zeros(len(cohorts) - num_seekers, bool)
        has_item[bit_positions[item_offsets[item_id] : item_offsets[item_id + 1]]] = (
            True
        )
        return int.from_bytes(
            np.packbits(has_item, bitorder="little").tobytes(), "little"
        )

    return lambda seeker: map(
        build_bitmap,
        item_ids[seeker_offsets[seeker] : seeker_offsets[seeker + 1]].tolist(),
    )


def _find_most_frequent_bits(bitmaps: Iterable[int], mask: int) -> tuple[int, int]:
    """Return the highest frequency across ``bitmaps`` of any bit in ``mask``, and the bits with that frequency."""
    bit_slices, max_count = [], 0
    for carry in bitmaps:
        for i, bit_slice in enumerate(bit_slices):
            bit_slices[i], carry = bit_slice ^ carry, bit_slice & carry
        if carry:
            bit_slices.append(carry)
    for i in reversed(range(len(bit_slices))):
        if candidates := mask & bit_slices[i]:
            max_count, mask = max_count | 1 << i, candidates
    return max_count, mask


def match_in_tile(cohorts: pa.Table) -> pa.Table:
    """Greedily match ``free`` members in rank order while their overlap meets the tile's ``least`` threshold.

    Each row pairs ``count`` members of two cohorts, counting down from ``place`` and ``partner_place``.
    If candidates remain below the threshold, a final row with a count of 0 reports the best of them.
    """
    cohorts = cohorts.sort_by(
        [("seeker", "descending"), ("lot", "ascending"), ("id", "ascending")]
    )
    num_seekers = pc.sum(cohorts["seeker"]).as_py()
    min_overlap = cohorts["least"][0].as_py()
    capacity = cohorts["free"].to_pylist()
    get_bitmaps = _build_bitmap_lookup(cohorts, num_seekers)
    available_mask = (1 << len(capacity) - num_seekers) - 1
    matches = []
    # Evaluate lazily: seekers are keyed by an upper bound on their overlap and compared only at the top of the heap.
    heap = sorted(
        zip(
            (-pc.list_value_length(cohorts["items"]).to_numpy()).tolist(),
            range(num_seekers),
        )
    )
    while heap and available_mask:
        bound, seeker = heapq.heappop(heap)
        overlap, best_mask = _find_most_frequent_bits(
            get_bitmaps(seeker), available_mask
        )
        if overlap == -bound and overlap < min_overlap:
            matches.append(
                (seeker, len(capacity) - best_mask.bit_length(), overlap, 0, 0, 0)
            )
            break
        while overlap == -bound and best_mask and capacity[seeker]:
            partner = len(capacity) - best_mask.bit_length()
            partner_bit = 1 << best_mask.bit_length() - 1
            count = min(capacity[seeker], capacity[partner])
            matches.append(
                (seeker, partner, overlap, count, capacity[seeker], capacity[partner])
            )
            capacity[seeker], capacity[partner] = (
                capacity[seeker] - count,
                capacity[partner] - count,
            )
            if not capacity[partner]:
                best_mask = best_mask ^ partner_bit
                available_mask = available_mask ^ partner_bit
        if capacity[seeker] and (bound := min(overlap, -bound - 1)):
            heapq.heappush(heap, (-bound, seeker))
    seeker_indices, partner_indices, *numeric_columns = (
        np.array(matches, np.int32).reshape(-1, 6).T
    )
    key_columns = {
        name: cohorts[name].take(seeker_indices)
        for name in ("group", "row", "column", "id")
    }
    key_columns["partner_id"] = cohorts["id"].take(partner_indices)
    return pa.table(
        key_columns
        | dict(zip(["shared", "count", "place", "partner_place"], numeric_columns))
    )
