"""Per-order n-gram tables and estimation formulas for a Katz backoff model (Katz, 1987).

Let ``c`` denote counts and ``h'`` the context ``h`` without its first word::

    P(w | h) = discounted(c(h w)) / c(h)    if h w was seen
             = backoff(h) * P(w | h')       otherwise

``backoff(h)`` is the probability mass removed by discounting, divided by the mass that ``h'`` assigns to words
not seen after ``h``, so every distribution sums to one. It is 1 for an unseen context. The mass discounted from
unigrams is assigned to the unknown token.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from rostermark.llm.arrays import lengths_to_offsets, find, lookup_indices, sort_hashes
from rostermark.llm.exchange import BytePlaneCodec
from rostermark.llm.runtime import read_shard
from rostermark.llm.vocabulary import Vocabulary

# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

_ID_BITS = 38
_HASH_MULTIPLIER = 0x5851F42D4C957F2D
_ROUTING_BATCH_SIZE = 32_768


def compute_good_turing_discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Return the discount ratio (fraction retained) for each count from 0 to :data:`MAX_DISCOUNTED_COUNT` + 1.

    A count is not discounted if the corpus is too small to give an estimate between 0 and 1.
    """
    ratios = [1.0] * (MAX_DISCOUNTED_COUNT + 2)
    cutoff = MAX_DISCOUNTED_COUNT + 1
    if cutoff * counts_of_counts[cutoff] < counts_of_counts[1]:
        correction = cutoff * counts_of_counts[cutoff] / counts_of_counts[1]
        for count in range(1, cutoff):
            turing_ratio = (
                (count + 1)
                * counts_of_counts[count + 1]
                / max(count * counts_of_counts[count], 1)
            )
            if correction < turing_ratio < 1:
                ratios[count] = (turing_ratio - correction) / (1 - correction)
    return ratios


def compute_backoff_weights(
    total: np.ndarray, discount_mass: np.ndarray, lower_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each context's denominator and backoff weight from its total count, discount and lower-order mass.

    A context with no discount mass gets a pseudocount of one for unseen words.
    """
    pseudocount = discount_mass == 0
    return total + pseudocount, (discount_mass + pseudocount) / (
        total + pseudocount
    ) / np.maximum(1 - lower_mass, np.finfo(float).eps)


def compute_unigram_probabilities(
    vocabulary: Vocabulary, word_ids: np.ndarray
) -> np.ndarray:
    """Return unigram probabilities, the backoff base case. A word's id determines its count, so no table is read."""
    counts = vocabulary.counts
    words_per_count = vocabulary.many
    ratios = compute_good_turing_discounts(
        [
            words_per_count[counts == count].sum()
            for count in range(MAX_DISCOUNTED_COUNT + 2)
        ]
    )
    discounted = counts * np.take(ratios, counts, mode="clip")
    total, unknown_prob = compute_backoff_weights(
        counts @ words_per_count, (counts - discounted) @ words_per_count, np.float64(0)
    )
    return np.append(discounted / total, unknown_prob)[vocabulary.steps_of(word_ids)]


def hash_ngrams(word_ids: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of word ids. Only the high bits are well mixed."""
    hashes = np.zeros(len(word_ids), np.uint64)
    for column in word_ids.T:
        np.add(hashes, column, out=hashes, dtype=np.uint64, casting="unsafe")
        hashes *= _HASH_MULTIPLIER
    return hashes.view(np.int64)


def pack_entry_keys(context_indices: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    return context_indices.astype(np.int64) << _ID_BITS | word_ids.astype(np.int64)


@dataclass(frozen=True)
class NgramLevel:
    """The n-gram table for one ``order`` (2 or higher), partitioned into ``shards`` that each fit in one task.

    A shard is two packed arrays: contexts sorted by hash, and each context's ``size`` next words with their counts.
    Each context is stored in a single shard, except for the frequent ``split_contexts``. Those are salted across
    all shards by the next word, and their totals and backoff weights are available to every task.
    """

    uri: str
    order: int
    vocabulary: Vocabulary
    split_contexts: np.ndarray
    split_totals: Sequence[int] = ()
    split_backoffs: Sequence[float] = ()
    kept_shares: Sequence[float] = ()

    @property
    def shards(self) -> int:
        return self.vocabulary.shards

    @property
    def id_type(self) -> str:
        return self.vocabulary.id_type

    def contexts(self, *fields: tuple[str, str]) -> BytePlaneCodec:
        return BytePlaneCodec(
            np.dtype(
                [("words", self.id_type, (self.order - 1,)), ("size", "<u4"), *fields]
            )
        )

    def grams(self, *fields: tuple[str, str]) -> BytePlaneCodec:
        return BytePlaneCodec(
            np.dtype([("words", self.id_type, (self.order,)), *fields])
        )

    @property
    def weighted_contexts(self) -> BytePlaneCodec:
        return self.contexts(("total", "<i8"), ("backoff", "<f8"))

    @property
    def entries(self) -> BytePlaneCodec:
        return BytePlaneCodec(np.dtype([("word", self.id_type), ("count", "<i8")]))

    def shard_of(self, grams: np.ndarray) -> np.ndarray:
        """Return the shard id of the n-gram formed by the last ``order`` words of each row."""
        shard_ids = np.empty(len(grams), np.int32)
        batch_size = max(_ROUTING_BATCH_SIZE, len(self.split_contexts))
        for start in range(0, len(grams), batch_size):
            batch = grams[start : start + batch_size, -self.order :]
            keys = hash_ngrams(batch[:, :-1])
            is_split = lookup_indices(keys, self.split_contexts) >= 0
            keys += batch[:, -1].astype(np.int64) * is_split
            keys *= _HASH_MULTIPLIER
            shard_ids[start : start + batch_size] = (
                keys.view(np.uint64) >> 32
            ) * self.shards >> 32
        return shard_ids

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        return counts * np.take(self.kept_shares, counts, mode="clip")

    def totals(
        self, contexts: np.ndarray, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's total count within a shard, and the amount removed by discounting."""
        counts = entries["count"]
        offsets = lengths_to_offsets(contexts["size"])[:-1]
        return np.add.reduceat(counts, offsets), np.add.reduceat(
            counts - self.discounted(counts), offsets
        )


class NgramShard:
    """One partition of a level's table, loaded by the task that handles its n-gram lookups."""

    def __init__(self, level: NgramLevel, shard: int) -> None:
        self._level = level
        row = read_shard(level.uri, shard)
        self._contexts = level.weighted_contexts.unpack(row.get("contexts"))
        self._entries = level.entries.unpack(row.get("entries"))
        self._fingerprints = hash_ngrams(self._contexts["words"])
        context_indices = np.repeat(
            np.arange(len(self._contexts)), self._contexts["size"]
        )
        self._keys = pack_entry_keys(context_indices, self._entries["word"])

    def look_up(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of seen n-grams, and each one's probability if seen or its context's backoff weight if not."""
        query_hashes, sort_order = sort_hashes(hash_ngrams(grams[:, :-1]))
        context_indices, context_found = find(query_hashes, self._fingerprints)
        entry_indices, seen = find(
            pack_entry_keys(context_indices, grams[:, -1].take(sort_order)), self._keys
        )
        seen &= context_found
        factors = np.ones(len(grams))
        misses = np.flatnonzero(~seen)
        counts = self._level.discounted(self._entries["count"][entry_indices[seen]])
        factors[seen] = counts / self._contexts["total"][context_indices[seen]]
        factors[misses[context_found[misses]]] = self._contexts["backoff"][
            context_indices[misses[context_found[misses]]]
        ]
        # A split context may have no entries in this shard, so take its backoff weight from the level.
        split_indices = lookup_indices(query_hashes[misses], self._level.split_contexts)
        factors[misses[split_indices >= 0]] = np.take(
            self._level.split_backoffs, split_indices[split_indices >= 0]
        )
        seen[sort_order], factors[sort_order] = seen.copy(), factors.copy()
        return seen, factors
