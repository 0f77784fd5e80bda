import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from rostermark.llm.bit_slices import BitSlicedBlock
from rostermark.llm.queries import nearest_embeddings
from rostermark.llm.vector_search import build_index, quantise, top_k
from tests.llm.corpora import write_corpus
from tests.support import rows


def brute_force_knn(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in vectors.keys() - {query_id}
        }
        nearest_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]
    return sorted(results)


def embeddings(pairs):
    ids, vectors = ([pair[column] for pair in pairs] for column in (0, 1))
    return pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )


@pytest.mark.parametrize("limit", [0, 1, 40, 2**29])
@pytest.mark.parametrize("count", [1, 64, 150])
def test_bit_sliced_top_k_matches_brute_force(count, limit):
    rng = np.random.default_rng(count)
    ids = rng.permutation(count)
    matrix = rng.integers(-limit, limit + 1, (count, 7))
    query_indices, nearest_ids, scores = BitSlicedBlock.build(ids, matrix).top_k(
        matrix[:9], 5, ids[:9]
    )
    expected = brute_force_knn(
        dict(zip(ids.tolist(), matrix.tolist())), ids[:9].tolist(), 5
    )
    assert sorted(zip(ids[query_indices], nearest_ids, scores)) == sorted(
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    )


def test_results_and_tie_breaking_are_independent_of_blocks_and_batches(spark):
    rng = np.random.default_rng(1)
    vectors = {
        n: rng.integers(-3, 4, rng.integers(0, 6)).tolist() for n in range(-50, 150)
    }
    vectors |= {n: [3, 3, 3] for n in range(150, 250)}
    embeddings_df = spark.createDataFrame(embeddings(list(vectors.items()) * 2))
    quantised_df = quantise(
        embeddings_df.withColumns(
            {name: lit("extra") for name in ("vector", "block", "score")}
        ),
        scale=1,
    )
    result_df = top_k(
        build_index(quantised_df, block_rows=70),
        quantised_df.where("vec_id % 7 = 0"),
        6,
        batch_queries=15,
    )
    assert rows(result_df) == brute_force_knn(
        vectors, [n for n in vectors if n % 7 == 0], 6
    )


def test_invalid_vectors_are_excluded(spark, tmp_path):
    valid_rows = [
        (0, [0.5, -0.01]),
        (1, [0.26, 1.0]),
        (1, [0.3, 0.0]),
        (2, [-0.26, 0.0]),
    ]
    invalid_rows = [
        (20, None),
        (3, [None, 1.0]),
        (40, [math.nan, 1.0]),
        (4, [-math.inf, 1.0]),
        (5, [1e30, 0.0]),
        (None, [1.0]),
    ]
    result_df = nearest_embeddings(
        spark,
        write_corpus(tmp_path, [], embeddings=embeddings(valid_rows + invalid_rows)),
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert rows(result_df) == [(0, 1, 1, 32 * 16 - 64), (0, 2, 2, 32 * -17)]


def test_empty_table(spark, tmp_path):
    assert (
        nearest_embeddings(
            spark, write_corpus(tmp_path, [], embeddings=embeddings([]))
        ).collect()
        == []
    )
