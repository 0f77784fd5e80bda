"""Check the queries on the sample tables against the brute-force implementations used by the other tests."""

import math
import os
from collections import Counter
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from rostermark.llm import queries
from tests.llm import (
    test_decontamination,
    test_jaccard_join,
    test_secret_scan,
    test_suffix_dedup,
    test_vector_search,
)
from tests.llm.corpora import to_multiset, sha256
from tests.support import rows

SAMPLE_DATA_DIR = f"{os.environ['TEST_DATA_DIR']}/sf0.001"


def pairs(table_name, *columns):
    return list(
        zip(
            *pq.read_table(
                f"{SAMPLE_DATA_DIR}/{table_name}.parquet", columns=list(columns)
            )
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def documents():
    return pairs("documents", "doc_id", "text")


def test_nearest_embeddings(spark):
    embeddings = pairs("embeddings", "vec_id", "embedding")
    vectors = {
        vec_id: [math.floor(64 * value) for value in vector]
        for vec_id, vector in embeddings
        if vector
    }
    expected = test_vector_search.brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert rows(queries.nearest_embeddings(spark, SAMPLE_DATA_DIR)) == expected


def test_near_duplicate_groups(spark, documents):
    expected, edges = test_jaccard_join.brute_force_jaccard_join(
        documents, 4, Fraction(85, 100)
    )
    assert (
        edges
        and to_multiset(queries.near_duplicate_groups(spark, SAMPLE_DATA_DIR))
        == expected
    )


def test_repeated_passages(spark, documents):
    assert to_multiset(
        queries.repeated_passages(spark, SAMPLE_DATA_DIR)
    ) == test_suffix_dedup.digests(documents)


def test_benchmark_contamination(spark, documents):
    items = pairs("benchmark", "item_id", "text")
    expected = Counter()
    for doc_id, text in documents:
        n_words, matches, item_ids = test_decontamination.brute_force_contamination(
            text, items, 10
        )
        expected[
            doc_id,
            n_words,
            len(matches),
            len(item_ids),
            sha256(",".join(item_ids)),
            bool(matches),
        ] += 1
    assert (
        to_multiset(queries.benchmark_contamination(spark, SAMPLE_DATA_DIR)) == expected
    )


def test_secret_findings(spark, documents):
    expected = Counter(
        row[:-1] for row in test_secret_scan.compute_expected_digests(documents)
    )
    assert (
        to_multiset(queries.secret_findings(spark, SAMPLE_DATA_DIR).drop("spans"))
        == expected
    )
