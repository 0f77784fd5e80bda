import math
import random
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rostermark.llm import elias_fano, piece_encoder
from rostermark.llm.queries import stored_token_ids
from rostermark.llm.runtime import resolve_tokenizer_path
from rostermark.llm.token_store import ShardReader, read_token_store, write_token_store
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_fuzz_text,
    prose,
    write_corpus,
)

TOKENIZER_PATH = resolve_tokenizer_path("byte_bpe_50k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


def encode_and_pack(text):
    ids = [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 50)).map(sorted))
def test_select_returns_every_value(values):
    sequence = elias_fano.EliasFano(elias_fano.encode(values))
    assert sequence.select(range(len(sequence))[::-1]).tolist() == values[::-1]


def test_encoded_offsets_use_near_optimal_space():
    offsets = np.cumsum(np.random.default_rng(1).integers(0, 2_000, 100_000))
    encoded = elias_fano.encode(offsets)
    assert (
        8 * len(encoded) / len(offsets) < math.log2(offsets[-1] / len(offsets)) + 2.25
    )
    assert (
        elias_fano.EliasFano(encoded).select(np.arange(len(offsets))) == offsets
    ).all()


def test_rejects_decreasing_values_and_out_of_range_indices():
    with pytest.raises(ValueError):
        elias_fano.encode([2, 1])
    with pytest.raises(IndexError):
        elias_fano.EliasFano(elias_fano.encode([1])).select([1])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piece_encoder_matches_reference_across_cache_hits_and_evictions(
    monkeypatch, name
):
    monkeypatch.setattr(piece_encoder, "_REMEMBERED_BYTES", 5_000)
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = piece_encoder.PieceEncoder(tokenizer.to_str())
    for texts in [
        [None],
        EDGE_CASE_TEXTS,
        *([generate_fuzz_text(rng, 30) for _ in range(40)] for _ in range(10)),
    ]:
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert (
            encoder.encode(pa.array(texts, pa.string())).to_lists().to_pylist()
            == expected
        )


def test_documents_are_stored_contiguously_in_id_order_across_shards(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    rng = random.Random(2)
    documents = [
        (-(2**63), "first"),
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, "again")] * 30,
    ]
    documents += [(n, prose(rng, 20)) for n in range(30, 70)] + [
        (2**63 - 1, "last"),
        (None, "without an id"),
    ]
    write_token_store(
        make_documents_df(spark, documents[::-1]),
        str(tmp_path / "a store"),
        TOKENIZER_PATH,
        shard_tokens=100,
    )
    # Simulate an orphaned partial shard left by a lost executor.
    (tmp_path / "a store/shards/abandoned.bin").write_bytes(b"partial")

    expected, offset = [], 0
    for doc_id, text in documents:
        expected.append(
            (doc_id, offset, len(encode_and_pack(text)) // 4, encode_and_pack(text))
        )
        offset += len(encode_and_pack(text)) // 4
    actual = read_token_store(spark, str(tmp_path / "a store")).collect()
    assert sorted(map(tuple, actual), key=lambda row: row[1]) == expected
    with pytest.raises(FileExistsError):
        write_token_store(
            make_documents_df(spark, documents),
            str(tmp_path / "a store"),
            TOKENIZER_PATH,
        )


def test_shard_is_flat_array_with_random_access(spark, tmp_path):
    write_token_store(
        make_documents_df(spark, [(5, "Hello world"), (9, "Hello")]),
        str(tmp_path),
        TOKENIZER_PATH,
        end_id=50_256,
    )
    [ids_file] = (tmp_path / "shards").glob("*.bin")
    assert np.fromfile(ids_file, "<u2").tolist() == [
        15_496,
        995,
        50_256,
        15_496,
        50_256,
    ]
    shard = ShardReader(ids_file.with_suffix("").as_uri())
    assert (shard.doc_ids(1, 2).to_pylist(), shard.tokens(1, 2)[0].tolist()) == (
        [9],
        [15_496, 50_256],
    )
    ids_file.write_bytes(ids_file.read_bytes()[:-2])
    with pytest.raises(ValueError, match="shorter"):
        shard.tokens(1, 2)


def test_checksums_for_long_and_null_texts(spark, tmp_path):
    long_text = prose(random.Random(3), 50_000)
    n_tokens = len(encode_and_pack(long_text)) // 4
    actual = sorted(
        map(
            tuple,
            stored_token_ids(
                spark, write_corpus(tmp_path, [(2, None), (1, long_text)])
            ).collect(),
        )
    )
    assert actual == [
        (1, 0, n_tokens, zlib.crc32(encode_and_pack(long_text))),
        (2, n_tokens, 1, zlib.crc32(bytes(4))),
    ]


def test_empty_table(spark, tmp_path):
    assert stored_token_ids(spark, write_corpus(tmp_path, [])).collect() == []
