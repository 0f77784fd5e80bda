"""An interpolated Kneser-Ney n-gram model over a small alphabet of integers (Chen and Goodman, 1999)."""

from __future__ import annotations

import numpy as np

from rostermark.llm.arrays import lookup_indices

DISCOUNT = 0.75


def _lookup_or_zero(
    keys: np.ndarray, known_keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    return np.append(values, 0)[lookup_indices(keys, known_keys)]


class KneserNey:
    """A Kneser-Ney model built from the ``counts`` of distinct n-grams.

    Each n-gram is encoded as an integer in base ``len(shared)``, with one digit per symbol. ``shared`` is the
    base distribution over the alphabet, which receives the probability mass discounted from the unigrams.
    Lower orders use continuation counts: the number of distinct symbols that precede an n-gram.
    """

    def __init__(
        self, ngrams: np.ndarray, counts: np.ndarray, order: int, shared: np.ndarray
    ) -> None:
        self._shared, self._levels = shared, []
        for size in reversed(range(order)):
            contexts, context_ids = np.unique(
                ngrams // len(shared), return_inverse=True
            )
            self._levels.insert(
                0,
                (
                    ngrams,
                    counts,
                    contexts,
                    np.bincount(context_ids, counts),
                    np.bincount(context_ids),
                ),
            )
            ngrams, counts = np.unique(ngrams % len(shared) ** size, return_counts=True)

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each n-gram's last symbol given its context."""
        base = len(self._shared)
        probs = self._shared[ngrams % base]
        for size, (
            known_ngrams,
            counts,
            contexts,
            totals,
            successor_counts,
        ) in enumerate(self._levels, 1):
            suffixes = ngrams % base**size
            total, n_successors = (
                _lookup_or_zero(suffixes // base, contexts, values)
                for values in (totals, successor_counts)
            )
            discounted = np.maximum(
                _lookup_or_zero(suffixes, known_ngrams, counts) - DISCOUNT, 0
            )
            probs = np.where(
                total > 0,
                (discounted + DISCOUNT * n_successors * probs) / np.maximum(total, 1),
                probs,
            )
        return probs
