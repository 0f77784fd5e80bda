"""Recursive metric similarity join of two in-memory collections of sets (after Jacox and Samet, 2008).

Jaccard distance (one minus the similarity) is a metric. Let ``e`` be the maximum distance of a match and ``p``
the pivot nearest to a target. By the triangle inequality, a probe that matches the target is at most ``2e``
further from ``p`` than from its own nearest pivot, and at most ``e`` further from ``p`` than the target is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from rostermark.llm.arrays import RaggedArray

_NUM_PIVOTS = 8
_LEAF_PAIRS = 256
_PROBE_BATCH_SIZE = 512
_ELEMENT_BATCH_SIZE = 2_048


def compute_search_radius(threshold: Fraction) -> float:
    """Return the maximum match distance, plus a tolerance so that rounding never excludes a set from a window."""
    return float(1 - threshold) + 1e-9


@dataclass(frozen=True)
class SetCollection:
    """Sets of the given ``sizes``. ``shared`` holds zero-based ids of the elements that may occur in other sets."""

    shared: RaggedArray
    sizes: np.ndarray

    def overlaps(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise intersection and union sizes as matrices."""
        sides = self.shared.take(rows), self.shared.take(columns)
        universe_size = max(side.values.max(initial=0) for side in sides) + 1
        in_both = np.logical_and(
            *(np.bincount(side.values, minlength=universe_size) for side in sides)
        )
        dense_ids = np.where(in_both, np.cumsum(in_both, dtype=np.int32) - 1, -1)
        num_shared = int(in_both.sum())
        entries = [
            (side.owners.astype(np.int32), dense_ids[side.values]) for side in sides
        ]
        intersection_sizes = np.zeros((len(rows), len(columns)), np.int64)
        for start in range(0, num_shared, _ELEMENT_BATCH_SIZE):
            width = min(_ELEMENT_BATCH_SIZE, num_shared - start)
            left, right = (np.zeros((len(side), width), np.float32) for side in sides)
            for matrix, (set_indices, elements) in zip((left, right), entries):
                in_batch = (elements >= start) & (elements < start + width)
                matrix[set_indices[in_batch], elements[in_batch] - start] = 1
            intersection_sizes += (left @ right.T).astype(np.int64)
        return (
            intersection_sizes,
            self.sizes[rows, None] + self.sizes[columns] - intersection_sizes,
        )

    def distances(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return 1 - np.divide(*self.overlaps(rows, columns))


def split_region(
    sets: SetCollection, probes: np.ndarray, targets: np.ndarray, threshold: Fraction
) -> list[tuple]:
    """Partition the targets into Voronoi cells and pair each cell with its candidate probes."""
    pivots = targets[:: -(-len(targets) // _NUM_PIVOTS)]
    radius = compute_search_radius(threshold)
    target_distances = sets.distances(targets, pivots)
    probe_distances = sets.distances(probes, pivots)
    nearest_pivots = target_distances.argmin(axis=1)
    cells = []
    for pivot in np.unique(nearest_pivots):
        in_cell = nearest_pivots == pivot
        max_distances = np.minimum(
            probe_distances.min(axis=1) + 2 * radius,
            target_distances[in_cell, pivot].max() + radius,
        )
        cells.append(
            (probes[probe_distances[:, pivot] <= max_distances], targets[in_cell])
        )
    return cells


def links(
    sets: SetCollection, probes: np.ndarray, targets: np.ndarray, threshold: Fraction
) -> Iterator[tuple]:
    """Yield each probe-target pair with similarity of at least ``threshold`` once, in pairs of arrays.

    A region is split recursively while that prunes at least 10% of its pairs. The rest are compared exactly.
    """
    num_pairs = len(probes) * len(targets)
    cells = (
        split_region(sets, probes, targets, threshold)
        if num_pairs > _LEAF_PAIRS
        else []
    )
    if (
        cells
        and sum(
            len(cell_probes) * len(cell_targets) for cell_probes, cell_targets in cells
        )
        <= 0.9 * num_pairs
    ):
        for cell_probes, cell_targets in cells:
            yield from links(sets, cell_probes, cell_targets, threshold)
        return
    for start in range(0, len(probes), _PROBE_BATCH_SIZE):
        intersection_sizes, union_sizes = sets.overlaps(
            probes[start : start + _PROBE_BATCH_SIZE], targets
        )
        rows, columns = np.nonzero(
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )
        yield probes[start + rows], targets[columns]


def find_component_roots(
    num_nodes: int, edges: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the smallest node id in each node's connected component."""
    parents = np.arange(num_nodes)
    for endpoints in edges:
        while len(endpoints[0]):
            left = parents[endpoints[0]]
            right = parents[endpoints[1]]
            endpoints = left[left != right], right[left != right]
            np.minimum.at(parents, np.maximum(*endpoints), np.minimum(*endpoints))
            while (parents[parents] != parents).any():
                parents = parents[parents]
    return parents
