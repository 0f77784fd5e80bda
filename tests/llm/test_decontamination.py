import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rostermark.llm import decontamination
from rostermark.llm.decontamination import with_benchmark_overlap
from rostermark.llm.queries import benchmark_contamination
from rostermark.llm.wu_manber import WuManber
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    prose,
    sha256,
    tokenize_words,
    write_corpus,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_contamination(text, items, window):
    words = tokenize_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = tokenize_words(item, WORD_PATTERN)
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), hit_positions, sorted(map(str, matched_ids - {None}))


def benchmark(items):
    ids, texts = ([item[column] for item in items] for column in (0, 1))
    return pa.table(
        {"item_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )


@pytest.mark.parametrize("length", [1, 2, 3, 7])
def test_wu_manber_finds_each_occurrence_once(length):
    rng = np.random.default_rng(length)
    symbols = rng.integers(-1, 3, 3_000)
    patterns = np.unique(rng.integers(0, 3, (40, length)), axis=0)
    actual = sorted(
        pair for batch in WuManber(patterns).search(symbols) for pair in zip(*batch)
    )
    pattern_ids = {
        tuple(pattern): pattern_id for pattern_id, pattern in enumerate(patterns)
    }
    windows = (
        (start, tuple(symbols[start : start + length])) for start in range(len(symbols))
    )
    assert actual == [
        (start, pattern_ids[window])
        for start, window in windows
        if window in pattern_ids
    ]


def test_shift_table_skips_most_positions_in_unrelated_text():
    rng = np.random.default_rng(1)
    assert (
        len(
            WuManber(rng.integers(0, 5_000, (300, 10))).stops(
                rng.integers(0, 5_000, 50_000)
            )
        )
        < 1_000
    )


@pytest.mark.parametrize("block_bytes", [1_000_000, 500])
def test_overlap_matches_brute_force_for_single_and_multiple_blocks(spark, block_bytes):
    rng = random.Random(1)
    items = [(n, prose(rng, rng.choice([3, 4, 25]), 30)) for n in range(5, 25)]
    items += [
        (30, None),
        (31, "?!"),
        (None, "not listed at all"),
        (32, "STRASSE, Straße"),
        (5, "same id"),
        items[1],
    ]
    documents = [(n, prose(rng, 80, 30)) for n in range(60)] + [
        *enumerate(EDGE_CASE_TEXTS)
    ]
    documents += [
        (None, "Not listed at-all: same ID"),
        (70, "strasse"),
        (71, "straße"),
        *[(72, items[0][1].upper())] * 2,
    ]
    overlap_df = with_benchmark_overlap(
        make_documents_df(spark, documents),
        spark.createDataFrame(benchmark(items)),
        window=4,
        block_bytes=block_bytes,
    )
    assert overlap_df.columns == make_documents_df(spark, documents).columns
    rows = overlap_df.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(documents)
    assert sum(row.overlap.n_hit > 0 for row in rows) > 20
    for row in rows:
        n_words, n_hit, starts, ends, item_ids = row.overlap
        hit_positions = [
            position
            for start, end in zip(starts, ends)
            for position in range(start, end)
        ]
        assert (n_words, set(hit_positions), item_ids) == brute_force_contamination(
            row.text, items, 4
        )
        assert n_hit == len(hit_positions) == len(set(hit_positions))


def test_earlier_blocks_store_one_row_per_distinct_matching_text(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(decontamination, "scratch_folder", lambda *_: str(tmp_path))
    items = spark.createDataFrame(
        benchmark([(1, "red green"), (2, "green blue"), (3, "blue pink")])
    )
    documents = [(n, "a red green blue pink one") for n in range(20)] + [
        (20, "clean text"),
        (21, None),
    ]
    overlap_df = with_benchmark_overlap(
        make_documents_df(spark, documents), items, block_bytes=1
    )
    actual = {row.doc_id: tuple(row.overlap) for row in overlap_df.collect()}
    expected_contaminated = dict.fromkeys(range(20), (6, 4, [1], [5], ["1", "2", "3"]))
    assert actual == expected_contaminated | {
        20: (2, 0, [], [], []),
        21: (0, 0, [], [], []),
    }
    scratch_df = spark.read.parquet(str(tmp_path))
    assert scratch_df.count() == 2 and "text" not in scratch_df.columns


def test_flags_ten_word_overlap_but_not_nine(spark, tmp_path):
    item = "one two three four five six seven eight nine ten eleven"
    filler = prose(random.Random(1), 60_000)
    documents = [
        (1, f"{filler} {item}"),
        (2, item.removesuffix(" ten eleven")),
        (3, None),
    ]
    actual = benchmark_contamination(
        spark,
        write_corpus(tmp_path, documents, benchmark=benchmark([(9, item), (10, item)])),
    )
    assert to_multiset(actual) == Counter(
        [
            (1, 60_011, 11, 2, sha256("10,9"), True),
            (2, 9, 0, 0, sha256(""), False),
            (3, 0, 0, 0, sha256(""), False),
        ]
    )


@pytest.mark.parametrize("documents", [[], [(1, "some words")]])
def test_empty_tables(spark, tmp_path, documents):
    actual = benchmark_contamination(
        spark, write_corpus(tmp_path, documents, benchmark=benchmark([]))
    )
    assert to_multiset(actual) == Counter(
        [(1, 2, 0, 0, sha256(""), False)] * len(documents)
    )
