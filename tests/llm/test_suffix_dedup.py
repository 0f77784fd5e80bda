import random
import re
from collections import Counter

import numpy as np
import pytest

from rostermark.llm import suffix_runs
from rostermark.llm.arrays import records
from rostermark.llm.queries import repeated_passages
from rostermark.llm.suffix_dedup import deduplicate_substrings
from rostermark.llm.suffix_runs import FrontCoding, compute_lcp_array, merge_runs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    apply_random_edits,
    make_documents_df,
    prose,
    sha256,
    write_corpus,
)

CODEC = FrontCoding(12, np.dtype([("number", "<i4")]))


def brute_force_dedup(documents, length):
    """Yield each row's document ID, size in bytes, removed spans and remaining bytes."""
    texts = [
        (np.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in documents
    ]
    min_rank_by_substring = {}
    for rank, data in sorted(texts, reverse=True):
        min_rank_by_substring |= {
            data[start : start + length]: rank
            for start in range(len(data) - length + 1)
        }
    for (doc_id, _), (rank, data) in zip(documents, texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if min_rank_by_substring[data[start : start + length]] < rank:
                removal_mask[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def digests(documents):
    deduplicated = brute_force_dedup(documents, 50)
    return Counter(
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining))
        for doc_id, size, spans, remaining in deduplicated
    )


def make_sorted_runs(num_runs):
    rng = np.random.default_rng(num_runs)
    keys = rng.choice(
        np.array([0, 1, 255], np.uint8), (900, CODEC.width), p=[0.8, 0.1, 0.1]
    )
    split_points = np.sort(
        rng.choice(np.arange(1, len(keys)), num_runs - 1, replace=False)
    )
    parts = np.split(
        records(CODEC.dtype, key=keys, number=np.arange(len(keys))), split_points
    )
    return keys, [CODEC.unpack(CODEC.pack(part)) for part in parts]


@pytest.mark.parametrize("count", [1, 2, 3, 8, 37])
def test_merging_front_coded_runs_returns_sorted_keys_and_lcp_array(count):
    keys, runs = make_sorted_runs(count)
    merged = merge_runs(runs)
    assert (
        merged["key"].tolist()
        == sorted(keys.tolist())
        == keys[merged["number"]].tolist()
    )
    assert sorted(merged["number"]) == list(range(len(keys)))
    assert (merged["lcp"] == compute_lcp_array(merged["key"])).all()


def test_merge_does_not_recompare_common_prefix_bytes(monkeypatch):
    match_lengths = []
    compare = suffix_runs.first_difference

    def compare_and_record(left, right, known_lcp):
        match_lengths.append(compare(left, right, known_lcp) - known_lcp)
        return known_lcp + match_lengths[-1]

    monkeypatch.setattr(suffix_runs, "first_difference", compare_and_record)
    _, runs = make_sorted_runs(16)
    lcp_increase = int(merge_runs(runs)["lcp"].sum()) - sum(
        int(run["lcp"].sum()) for run in runs
    )
    assert sum(match_lengths) == lcp_increase


@pytest.mark.parametrize(
    ("length", "hot_seed"), [(50, 10_000), (50, 4), (8, 10_000), (21, 30)]
)
def test_dedup_matches_brute_force_with_many_runs_buckets_and_hot_seeds(
    spark, configure, length, hot_seed
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 25})
    rng = random.Random(length)
    texts = [prose(rng, 80) for _ in range(20)] + [
        "".join(rng.choices("ab", [9, 1], k=300)) for _ in range(20)
    ]
    for _ in range(120):
        slices = [
            (rng.choice(texts), rng.randrange(200), rng.randint(-2, 9))
            for _ in range(3)
        ]
        texts.append(
            "".join(
                text[start : start + length + extra] for text, start, extra in slices
            )
        )
    texts += (
        [apply_random_edits(rng, texts[0], 2) for _ in range(20)]
        + [texts[1]] * 20
        + ["a" * 500, "a" * length, "ab" * 99]
    )
    rng.shuffle(texts)
    documents = list(enumerate(texts, -50))
    actual = deduplicate_substrings(
        make_documents_df(spark, documents), length, hot_seed, bucket_suffixes=1_000
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(zip(row.starts, row.ends)), bytes(row.kept))
        for row in actual
    ]
    assert sorted(actual) == sorted(brute_force_dedup(documents, length))


def test_digests_for_edge_case_long_and_duplicate_rows(spark, tmp_path):
    rng = random.Random(1)
    long_text = prose(rng, 30_000)
    first_text = prose(rng, 30)
    second_text = prose(rng, 30)
    documents = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS, 20),
        (40, long_text),
        (41, apply_random_edits(rng, long_text, 5)),
    ]
    documents += [
        (51, first_text),
        (51, second_text),
        (None, second_text),
        *[(50, first_text * 2), (None, "é" * 40)] * 2,
    ]
    assert to_multiset(
        repeated_passages(spark, write_corpus(tmp_path, documents))
    ) == digests(documents)


def test_empty_table(spark, tmp_path):
    assert repeated_passages(spark, write_corpus(tmp_path, [])).collect() == []
