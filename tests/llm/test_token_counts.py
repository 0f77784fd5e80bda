import random
import string
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer, decoders

from rostermark.llm import token_counts
from rostermark.llm.queries import document_token_counts
from rostermark.llm.runtime import resolve_tokenizer_path
from rostermark.llm.token_counts import count_batch_tokens, prefix_scan, token_count
from rostermark.llm.transducer import CountingTransducer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    generate_fuzz_text,
    prose,
    write_corpus,
)

TOKENIZER_PATH = resolve_tokenizer_path("word_bpe_49k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


@pytest.fixture(scope="module")
def machine():
    return CountingTransducer(REFERENCE_TOKENIZER.to_str())


def expected(texts):
    return [
        len(encoding)
        for encoding in REFERENCE_TOKENIZER.encode_batch(
            texts, add_special_tokens=False
        )
    ]


@pytest.mark.parametrize("chunk_chars", [1, 3, 128])
def test_counts_are_independent_of_chunk_boundaries(machine, monkeypatch, chunk_chars):
    monkeypatch.setattr(token_counts, "_CHUNKS_AT_ONCE", 500)
    rng = random.Random(chunk_chars)
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        "",
        *(generate_fuzz_text(rng, 25) for _ in range(200)),
    ]
    texts += [
        unit * count
        for unit in ("a", "ha", "!", ".", "😂", "xo")
        for count in (299, 300)
    ]
    assert count_batch_tokens(machine, texts, chunk_chars).tolist() == expected(texts)


def test_counts_match_reference_for_concatenated_tokens_and_random_letters(machine):
    rng = random.Random(1)
    decoded_tokens = [
        decoders.ByteLevel().decode([token.removesuffix("</w>")])
        for token in sorted(REFERENCE_TOKENIZER.get_vocab())
    ]
    texts = [
        "".join(rng.choices(decoded_tokens, k=rng.randint(1, 3))) for _ in range(6_000)
    ]
    texts += ["".join(rng.choices(string.ascii_letters, k=12)) for _ in range(2_000)]
    assert count_batch_tokens(machine, texts, 16).tolist() == expected(texts)


def test_counts_match_reference_across_unicode_code_points(machine):
    code_points = [
        code_point
        for code_point in range(0, 0x1FFFF, 41)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [
        f"a{chr(code_point)}{chr(code_point)}1'{chr(code_point)}"
        for code_point in code_points
    ]
    assert count_batch_tokens(machine, texts, 8).tolist() == expected(texts)


def test_prefix_scan_accumulates_counts_along_state_transitions():
    entry_states = np.array([[0, -1], [8, 7], [5, 6], [4, -1]])
    exit_states = np.array([[7, -1], [5, 6], [4, 4], [3, -1]])
    emitted_counts = np.array([[1, -1], [100, 2], [100, 4], [8, -1]])
    cumulative_counts, final_state = prefix_scan(
        entry_states, exit_states, emitted_counts
    )
    assert (cumulative_counts.tolist(), final_state) == ([1, 3, 7, 15], 3)


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="can be compiled"):
        token_count("text", resolve_tokenizer_path("byte_bpe_50k.json"))


def test_other_columns_pass_through(spark):
    counts_df = make_documents_df(spark, [(1, "two words")]).withColumn(
        "tokens", token_count("text", TOKENIZER_PATH)
    )
    assert to_multiset(counts_df, "tokens", "count") == Counter([(2, "extra")])


def test_counts_and_token_limit_for_edge_case_long_and_duplicate_rows(spark, tmp_path):
    documents = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "a " * 2_048),
        (21, "a " * 2_049),
        (None, "x"),
        (None, "x"),
    ]
    documents.append((22, prose(random.Random(1), 50_000)))
    counts = expected([text or "" for _, text in documents])
    expected_rows = [
        (doc_id, len((text or "").encode()), n, n > 2_048)
        for (doc_id, text), n in zip(documents, counts)
    ]
    assert to_multiset(
        document_token_counts(spark, write_corpus(tmp_path, documents))
    ) == Counter(expected_rows)


def test_empty_table(spark, tmp_path):
    assert document_token_counts(spark, write_corpus(tmp_path, [])).collect() == []
