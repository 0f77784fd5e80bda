import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from rostermark.llm.queries import read_table
from tests.llm.corpora import (
    apply_random_edits,
    make_documents_df,
    insulting,
    generate_labelled_corpus,
    prose,
    write_corpus,
)
from tests.support import rows

BENCHMARK_ITEM = "which of these ten or more words is the right answer to the question"


def tables(labels):
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    return {
        "labels": pa.Table.from_pylist(
            [dict(zip(schema.names, label)) for label in labels], schema
        ),
        "benchmark": pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
    }


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rng = random.Random(1)
    documents, labels = generate_labelled_corpus(rng)
    original = prose(rng, 20_000)
    documents += [
        (500, insulting(rng, 100)),
        (501, original),
        (502, original),
        (503, apply_random_edits(rng, original, 9)),
    ]
    # The password is a dummy value for this test.
    documents += [
        (504, f"{prose(rng, 30)} {BENCHMARK_ITEM}"),
        (505, "log in with password=made-up-1 today"),
    ]
    documents += [
        (506, None),
        (507, ""),
        (508, "repeated"),
        (508, "repeated"),
        (None, "no id"),
        (None, original),
    ]
    data_dir = write_corpus(tmp_path, [], **tables(labels))

    docs_df = (
        make_documents_df(spark, documents)
        .withColumn("n_chars", length("text"))
        .withColumn("doc", lit(None).cast("int"))
    )
    expected_dtypes, expected_rows = docs_df.dtypes, rows(docs_df, "doc_id", "text")
    dropped_ids_by_stage = {
        "toxicity": {500, *(n for n, toxic in labels if toxic)},
        "near_duplicates": {502, 503},
        "decontamination": {504},
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / f"{name}.parquet"))
        docs_df, expected_rows = read_table(spark, data_dir, name), [
            row
            for row in expected_rows
            if row[0] not in dropped_ids_by_stage.get(name, ())
        ]
        if name == "near_duplicates":
            expected_rows.remove((508, "repeated"))
            expected_rows.remove((None, original))
        if name == "secrets":
            expected_rows = [
                (505, "log in with [REDACTED] today") if row[0] == 505 else row
                for row in expected_rows
            ]
        assert (docs_df.dtypes, rows(docs_df, "doc_id", "text")) == (
            expected_dtypes,
            expected_rows,
        )
    assert docs_df.where(col("n_chars") != length("text")).isEmpty()

    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert rows(tokens_df, "doc_id", "round_trips") == [
        (doc_id, True) for doc_id, _ in expected_rows
    ]
    assert rows(tokens_df.where("n_tokens = 0"), "doc_id") == [(506,), (507,)]


def test_pipeline_handles_empty_corpus_and_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    def fail(*_):
        raise RuntimeError("stopped")

    data_dir = write_corpus(tmp_path, [], **tables([]))
    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:3], ("secrets", fail)])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, fail) for name, _ in stages[:3]), *stages[3:]],
    )
    result_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))
    assert (result_df.columns, result_df.collect()) == (
        ["doc_id", "n_tokens", "ids", "round_trips"],
        [],
    )
