import base64
import random
import struct
from collections import Counter
from pathlib import Path

import pytest
import regex
import tiktoken

from rostermark.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, iter_safe_chunks
from rostermark.llm.queries import bpe_round_trip
from rostermark.llm.runtime import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    generate_fuzz_text,
    prose,
    sha256,
    write_corpus,
)

RANKS_PATH = resolve_tokenizer_path("byte_bpe_50k.tiktoken")


def load_reference_encoding(path=RANKS_PATH):
    lines = [line.split(b" ") for line in Path(path).read_bytes().splitlines()]
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "expected", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("size", [1, 2, 5, 40])
def test_chunks_end_on_regex_match_boundaries(size):
    rng = random.Random(size)
    for _ in range(300):
        text = (
            generate_fuzz_text(rng, 15)
            + " \n\xa0"[: rng.randrange(4)] * rng.randrange(40)
            + generate_fuzz_text(rng, 1)
        )
        chunks = list(iter_safe_chunks(text, size))
        pieces = [
            piece
            for chunk, is_piece in chunks
            for piece in ([chunk] if is_piece else regex.findall(SPLIT_PATTERN, chunk))
        ]
        assert pieces == regex.findall(SPLIT_PATTERN, text)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_regardless_of_chunking(spark, name):
    rng = random.Random(1)
    encoding = load_reference_encoding(resolve_tokenizer_path(name))
    texts = [*EDGE_CASE_TEXTS, *(generate_fuzz_text(rng, 60) for _ in range(50))]
    bpe = ByteBpe.load(resolve_tokenizer_path(name), chunk_chars=7)
    encoded = make_documents_df(spark, list(enumerate(texts))).withColumn(
        "ids", bpe.encode("text")
    )
    for row in encoded.withColumn("decoded", bpe.decode("ids")).collect():
        assert row.ids == encoding.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark):
    partial_emoji_ids = load_reference_encoding().encode_ordinary("😀")[:1]
    ids_df = spark.createDataFrame(
        [(partial_emoji_ids,), (None,), ([],), ([50_256],), ([-1],), ([None],)],
        "ids array<int>",
    )
    decoded = [
        row[0]
        for row in ids_df.coalesce(1)
        .select(ByteBpe.load(RANKS_PATH).decode("ids"))
        .collect()
    ]
    assert decoded == [b"\xf0\x9f\x98", b"", b"", None, None, None]


def test_round_trips_character_runs_exceeding_tiktoken_regex_limit(spark, tmp_path):
    texts = ["a" + " " * 1_200_000 + "b", "z" * 1_200_000, "\n" * 1_200_000]
    actual = to_multiset(
        bpe_round_trip(spark, write_corpus(tmp_path, list(enumerate(texts)))),
        "n_tokens",
        "decoded_sha256",
    )
    assert actual == Counter(zip([1_200_001, 600_000, 600_000], map(sha256, texts)))


def test_digests_of_edge_case_long_and_duplicate_rows(spark, tmp_path):
    documents = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, prose(random.Random(1), 30_000)),
        (None, "x"),
        (7, "twice"),
        (7, "twice"),
    ]
    encoding = load_reference_encoding()
    expected = Counter()
    for doc_id, text in documents:
        ids = encoding.encode_ordinary(text or "")
        expected[
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(text or ""),
        ] += 1
    assert (
        to_multiset(bpe_round_trip(spark, write_corpus(tmp_path, documents)))
        == expected
    )


def test_empty_table(spark, tmp_path):
    assert bpe_round_trip(spark, write_corpus(tmp_path, [])).collect() == []
