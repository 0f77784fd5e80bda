import random
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import expr, lit

from rostermark.llm.queries import secret_findings
from rostermark.llm.secret_scan import (
    RULES,
    Rule,
    blob_id,
    read_ledger,
    redact,
    update_ledger,
    with_secrets,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    sha256,
    write_corpus,
)

# All credentials in this file are dummy test values.
ACCESS = "AKIA" + "MADEUP00" * 2
HEX = "0123456789abcdef" * 2
TEXT_FRAGMENTS = [
    "password",
    "ToKen",
    "api_key",
    "apiKey",
    "ſecret",
    "=",
    ": ",
    " ",
    "'",
    '"',
    "😀",
    "abc",
    "\n",
    "AKIA",
    "0" * 12,
]


def find_reference_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", match)
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    matches += [
        ("access", match)
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    matches += [
        ("hex", match)
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def compute_expected_digests(documents):
    expected = Counter()
    for doc_id, text in documents:
        spans = find_reference_spans(text or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        kind_counts = Counter(span[0] for span in spans)
        expected[
            doc_id,
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            sha256(serialized),
            serialized,
        ] += 1
    return expected


def collect_spans_by_id(scanned_df):
    return {
        row.doc_id: [span[:3] for span in row.secrets] for row in scanned_df.collect()
    }


def test_findings_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    documents = [
        (n, "".join(rng.choices([*TEXT_FRAGMENTS, ACCESS, HEX], k=60)))
        for n in range(100, 300)
    ]
    documents += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, HEX),
        *[(50, ACCESS)] * 3,
        (51, "token=token:hidden-by-a-failed-match"),
    ]
    documents.append((52, f"é {HEX} " * 20_000))
    assert to_multiset(
        secret_findings(spark, write_corpus(tmp_path, documents))
    ) == compute_expected_digests(documents)


def test_only_unseen_blobs_and_rule_versions_are_scanned(spark, tmp_path):
    ledger_path = str(tmp_path / "ledger")
    digits_rule = Rule("digits", "[0-9]+", 3)
    uppercase_rule = Rule("shout", "[A-Z]+")
    documents = [(1, "a 123"), (2, "a 123"), (3, None), (4, ""), (5, "B 12")]
    initial_spans = collect_spans_by_id(
        with_secrets(
            make_documents_df(spark, documents),
            ledger_path,
            [digits_rule, uppercase_rule],
        )
    )
    assert initial_spans == {
        1: [("digits", 2, 5)],
        2: [("digits", 2, 5)],
        3: [],
        4: [],
        5: [("shout", 0, 1)],
    }
    assert read_ledger(spark, ledger_path).count() == 3 * 2

    updated_spans = collect_spans_by_id(
        with_secrets(
            make_documents_df(spark, [*documents, (6, "45")]),
            ledger_path,
            [replace(digits_rule, min_length=2), uppercase_rule],
        )
    )
    assert updated_spans == initial_spans | {
        5: [("shout", 0, 1), ("digits", 2, 4)],
        6: [("digits", 0, 2)],
    }
    assert read_ledger(spark, ledger_path).count() == 3 * 2 + 3 + 2


@pytest.mark.parametrize("broadcast_blobs", [0, 10])
def test_incremental_run_appends_same_entries_with_or_without_broadcast(
    spark, tmp_path, broadcast_blobs
):
    ledger_path = str(tmp_path / "ledger")
    rules = [Rule("digits", "[0-9]+")]
    documents = [(1, "a 1"), (2, None)]
    update_ledger(
        make_documents_df(spark, documents), ledger_path, rules, broadcast_blobs
    )
    documents += [(3, "bb 22"), (4, "bb 22"), (5, "")]
    update_ledger(
        make_documents_df(spark, documents), ledger_path, rules, broadcast_blobs
    )
    entries = sorted(
        (row.blob_id.hex(), list(map(tuple, row.spans)))
        for row in read_ledger(spark, ledger_path).collect()
    )
    assert entries == sorted(
        [(sha256("a 1"), [(2, 3)]), (sha256(""), []), (sha256("bb 22"), [(3, 5)])]
    )

    files_before = set((tmp_path / "ledger").iterdir())
    update_ledger(
        make_documents_df(spark, documents), ledger_path, rules, broadcast_blobs
    )
    assert set((tmp_path / "ledger").iterdir()) == files_before


def test_incremental_run_does_not_shuffle_already_scanned_texts(spark, tmp_path):
    def get_shuffle_write_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    rng = random.Random(1)
    ledger_path = str(tmp_path / "ledger")
    documents = [
        (n, "".join(rng.choices("ghijklmnopqrstuvwxyz ", k=20_000))) for n in range(100)
    ]
    docs_df = spark.read.parquet(
        f"{write_corpus(tmp_path, documents)}/documents.parquet"
    )
    bytes_at_start = get_shuffle_write_bytes()
    update_ledger(docs_df.where("doc_id > 0"), ledger_path)
    bytes_after_first_run = get_shuffle_write_bytes()
    update_ledger(docs_df, ledger_path)
    assert (
        0
        < get_shuffle_write_bytes() - bytes_after_first_run
        < (bytes_after_first_run - bytes_at_start) / 10
    )
    assert read_ledger(spark, ledger_path).count() == len(documents) * len(RULES)


def test_existing_ledger_entries_are_reused_and_deduplicated(spark, tmp_path):
    rule = Rule("digits", "[0-9]+")
    spans = expr("array(named_struct('start', 0L, 'end', 2L))")
    ledger_df = spark.range(2).select(
        blob_id(lit("no digits")), lit(rule.version), spans
    )
    ledger_df.toDF("blob_id", "rule_version", "spans").write.parquet(
        str(tmp_path / "ledger")
    )
    scanned_df = with_secrets(
        make_documents_df(spark, [(1, "no digits")]), str(tmp_path / "ledger"), [rule]
    )
    assert collect_spans_by_id(scanned_df) == {1: [("digits", 0, 2)]}


def test_redaction_covers_overlapping_spans_and_preserves_other_text(spark, tmp_path):
    cases = {
        None: None,
        "nothing to hide": "nothing to hide",
        f"😀 token={HEX}-tail﻿ and {ACCESS}{HEX}é": "😀 *﻿ and *é",
        f"{HEX} {HEX}": "* *",
        "a -----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY----- b": "a * b",
        f"ghp_{'M' * 36}, eyJ{'a' * 9}.eyJ{'g' * 9}.{'h' * 9} db://me:pw@host": "*, * db*host",
    }
    docs_df = make_documents_df(spark, list(enumerate(cases)))
    scanned_df = with_secrets(docs_df, str(tmp_path / "ledger"))
    assert scanned_df.columns == docs_df.columns
    assert (
        dict(scanned_df.select("text", redact("text", "secrets", "*")).collect())
        == cases
    )
    assert {span.kind for row in scanned_df.collect() for span in row.secrets} == {
        rule.kind for rule in RULES
    }
    assert not re.search(
        "Python|Arrow|Pandas",
        scanned_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_empty_table(spark, tmp_path):
    assert secret_findings(spark, write_corpus(tmp_path, [])).collect() == []
