import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from rostermark.llm.kneser_ney import KneserNey
from rostermark.llm.queries import read_table, toxicity_scores
from rostermark.llm.toxicity import fit_toxicity
from tests.llm.corpora import (
    TOXIC_WORDS,
    EDGE_CASE_TEXTS,
    to_multiset,
    apply_random_edits,
    make_documents_df,
    insulting,
    generate_labelled_corpus,
    prose,
    write_corpus,
)
from tests.support import index_by_key


def test_lower_orders_use_continuation_counts_and_distributions_sum_to_one():
    # Symbol 3 is frequent but only follows 2, while the rarer 1 follows three different symbols.
    model = KneserNey(
        np.array([23, 1, 21, 31]), np.array([50, 1, 1, 1]), 2, np.full(10, 0.1)
    )
    probabilities = model.probabilities(np.arange(100)).reshape(10, 10)
    assert probabilities.sum(axis=1) == pytest.approx(np.ones(10))
    assert probabilities[9, [1, 3, 5]] == pytest.approx(
        [(2.25 + 0.15) / 4, (0.25 + 0.15) / 4, 0.15 / 4]
    )


def test_recall_and_false_positive_rate_on_held_out_documents(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    predictions_df = (
        toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    confusion_matrix = to_multiset(predictions_df, "toxic", "predicted")
    assert confusion_matrix[1, 1] >= 0.93 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_model_is_robust_to_edge_cases_text_length_and_toxic_near_duplicates(spark):
    rng = random.Random(1)
    documents, labels = generate_labelled_corpus(rng)
    benign_text = "quite ordinary words that one toxic page happens to hold " + prose(
        rng, 200
    )
    documents += [
        (n, apply_random_edits(rng, f"{benign_text} {TOXIC_WORDS[0]}", 1))
        for n in range(1_000, 1_060)
    ]
    labels += [(n, 1) for n in range(1_000, 1_060)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (0, 0),
        (9_999, 1),
    ]
    documents += [(3, None), (None, "no id"), documents[5]]
    model = fit_toxicity(
        make_documents_df(spark, documents),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )

    clean_texts = [
        *EDGE_CASE_TEXTS,
        benign_text,
        prose(rng, 50_000),
        f"{prose(rng, 50_000)} {TOXIC_WORDS[0]}",
    ]
    toxic_texts = [
        TOXIC_WORDS[1].upper(),
        insulting(rng, 50_000),
        f"{prose(rng, 20)} grumblewort's-kin grumbleworts",
    ]
    scored_df = make_documents_df(
        spark, list(enumerate(clean_texts + toxic_texts))
    ).withColumn("score", model.score("text"))
    scores = list(index_by_key(scored_df, "doc_id", "score").values())
    assert all(0 <= score < 0.5 for score in scores[: len(clean_texts)])
    assert all(0.5 <= score <= 1 for score in scores[len(clean_texts) :])


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    documents, labels = generate_labelled_corpus(random.Random(2))
    held_out_labels = [
        {"doc_id": n, "toxic": toxic}
        for n, toxic in labels
        if zlib.crc32(b"%d" % n) % 5 == 0
    ]
    scored_df = toxicity_scores(
        spark,
        write_corpus(tmp_path, documents, labels=pa.Table.from_pylist(held_out_labels)),
    )
    expected = {
        (True, 0.0, 0): len(held_out_labels),
        (False, 0.0, 0): len(labels) - len(held_out_labels),
    }
    assert to_multiset(scored_df, "held_out", "score", "predicted") == expected


def test_empty_tables(spark, tmp_path):
    labels = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}).empty_table()
    assert (
        toxicity_scores(spark, write_corpus(tmp_path, [], labels=labels)).collect()
        == []
    )
