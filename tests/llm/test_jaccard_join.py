import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from rostermark.llm import voronoi
from rostermark.llm.arrays import RaggedArray, lengths_to_offsets
from rostermark.llm.jaccard_join import JaccardJoin
from rostermark.llm.queries import near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    apply_random_edits,
    make_documents_df,
    prose,
    tokenize_words,
    write_corpus,
)


def shingles(text, width):
    words = tokenize_words(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def similarity(left, right):
    return Fraction(len(left & right), len(left | right))


def brute_force_jaccard_join(documents, width, threshold):
    """Return the expected component rows and the similarity edges between distinct shingle sets."""
    sets = [shingles(text, width) for _, text in documents]
    components = {shingle_set: {shingle_set} for shingle_set in sets if shingle_set}
    edges = [
        pair for pair in combinations(components, 2) if similarity(*pair) >= threshold
    ]
    for left, right in edges:
        components |= dict.fromkeys(
            components[left] | components[right], components[left] | components[right]
        )
    expected = Counter()
    for (doc_id, _), shingle_set in zip(documents, sets):
        ids = {
            other_id
            for (other_id, _), other_set in zip(documents, sets)
            if other_set in components.get(shingle_set, ())
        }
        expected[
            doc_id, len(shingle_set), min((ids | {doc_id}) - {None}, default=None)
        ] += 1
    return expected, edges


def generate_near_duplicate_corpus(rng):
    """Generate star-shaped and chained near-duplicates, texts sharing a passage, duplicates and unrelated texts."""
    texts = [prose(rng, 60) for _ in range(30)]
    passage = prose(rng, 70)
    for base in texts[:4]:
        texts += [apply_random_edits(rng, base, rng.randint(0, 3)) for _ in range(30)]
    for _ in range(60):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    texts += [f"{passage} {prose(rng, rng.randint(1, 25))}" for _ in range(30)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_recursive_partitioning_finds_all_edges_and_prunes_most_pairs(monkeypatch):
    rng, comparison_counts = random.Random(1), []
    starts = [200 * rng.randrange(12) + rng.randrange(25) for _ in range(400)]
    members = [frozenset(range(start, start + rng.randint(38, 42))) for start in starts]
    sizes = np.array([len(member) for member in members])
    sets = voronoi.SetCollection(
        RaggedArray(
            np.array([item for member in members for item in member]),
            lengths_to_offsets(sizes),
        ),
        sizes,
    )
    original_overlaps = voronoi.SetCollection.overlaps

    def overlaps_spy(self, rows, columns):
        comparison_counts.append(len(rows) * len(columns))
        return original_overlaps(self, rows, columns)

    monkeypatch.setattr(voronoi.SetCollection, "overlaps", overlaps_spy)
    indices = np.arange(400)
    threshold = Fraction(4, 5)
    actual = sorted(
        pair
        for batch in voronoi.links(sets, indices, indices, threshold)
        for pair in zip(*batch)
    )
    assert actual == [
        (a, b)
        for a in indices
        for b in indices
        if similarity(members[a], members[b]) >= threshold
    ]
    assert sum(comparison_counts) < 400 * 400 / 4


def test_components_and_edges_match_brute_force_with_tiled_regions(spark):
    documents = generate_near_duplicate_corpus(random.Random(1))
    join = JaccardJoin(
        make_documents_df(spark, documents), width=3, threshold=0.8, tile_shingles=3_000
    )
    expected, edges = brute_force_jaccard_join(documents, 3, Fraction(4, 5))
    assert to_multiset(join.components()) == expected

    first_id = {shingles(text, 3): doc_id for doc_id, text in reversed(documents)}
    assert to_multiset(join.classes()) == Counter(
        (doc_id, first_id[shingles(text, 3)]) for doc_id, text in documents
    )
    expected_edges = sorted(
        (*sorted(map(first_id.get, pair)), pytest.approx(float(similarity(*pair))))
        for pair in edges
    )
    assert sorted(map(tuple, join.links().collect())) == expected_edges


def test_threshold_is_inclusive_and_edge_case_rows_are_handled(spark, tmp_path):
    def make_number_sequence(start, count):
        return " ".join(map(str, range(start, start + count)))

    long_text = prose(random.Random(2), 30_000)
    documents = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS, 20),
        (40, long_text),
        (41, f"{long_text} more"),
    ]
    # Sharing 17 of 20 shingles is exactly at the 85 percent threshold; 16 of 19 is below it.
    documents += [
        (50, make_number_sequence(0, 23)),
        (51, make_number_sequence(0, 20)),
        (52, make_number_sequence(100, 22)),
        (53, make_number_sequence(100, 19)),
    ]
    documents += [
        (60, "Two\twords"),
        (61, "two WORDS"),
        (61, "two WORDS"),
        (61, "other"),
        (None, "two words"),
        (None, "x"),
    ]
    actual = to_multiset(
        near_duplicate_groups(spark, write_corpus(tmp_path, documents))
    )
    assert actual == brute_force_jaccard_join(documents, 4, Fraction(85, 100))[0]
    assert {
        (51, 17, 50),
        (53, 16, 53),
        (20, 0, 20),
        (None, 1, 60),
        (None, 1, None),
    } <= set(actual)


def test_empty_table(spark, tmp_path):
    assert near_duplicate_groups(spark, write_corpus(tmp_path, [])).collect() == []
