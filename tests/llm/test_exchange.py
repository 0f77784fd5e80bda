import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from rostermark.llm.census import Corpus, is_singleton, profile_key_frequencies
from rostermark.llm.exchange import (
    INTEGERS,
    PACKET_SCHEMA,
    SHARDS_PER_TASK,
    Exchange,
    BytePlaneCodec,
)
from rostermark.llm.runtime import BATCH_BYTES, ScratchTable, map_batches
from rostermark.llm.words import ALPHANUMERIC, shingle_sets, split_words
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, tokenize_words


def run_exchange(spark, exchange, key_fn):
    def send(batch):
        yield exchange.send(batch["id"].to_numpy(), key_fn(batch["id"].to_numpy()))

    def describe_shard(shard, chunks):
        row = {
            "shard": shard,
            "task": TaskContext.get().partitionId(),
            "values": np.concatenate(list(chunks)),
        }
        yield pa.RecordBatch.from_pylist([row])

    packets = map_batches(spark.range(0, 6_000, 1, 3), send, PACKET_SCHEMA)
    return exchange.receive(
        packets, describe_shard, "shard long, task long, values array<long>"
    ).collect()


@pytest.mark.parametrize("fan_out", [1024, 3])
def test_routes_records_to_shards_in_single_and_multi_stage_shuffles(spark, fan_out):
    rows = run_exchange(
        spark, Exchange("numbers", INTEGERS, 20, fan_out=fan_out), lambda values: values
    )
    assert sorted((row.shard, sorted(row.values)) for row in rows) == [
        (n, [*range(n, 6_000, 20)]) for n in range(20)
    ]


def test_skewed_shard_is_split_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = run_exchange(
        spark,
        Exchange("numbers", INTEGERS, 50, lanes=1),
        lambda values: values * (values % 2),
    )
    assert sorted(value for row in rows for value in row.values) == list(range(6_000))
    assert len({row.task for row in rows if row.shard == 0}) > 2


@pytest.mark.parametrize("count", [0, 1, 1_000])
def test_byte_plane_codec_round_trip(count):
    dtype = np.dtype([("key", "<u4", (3,)), ("weight", "<f8")])
    records = np.frombuffer(
        np.random.default_rng(1).bytes(count * dtype.itemsize), dtype
    )
    assert (
        BytePlaneCodec(dtype).unpack(BytePlaneCodec(dtype).pack(records)).tobytes()
        == records.tobytes()
    )


def test_batches_are_bounded_in_bytes(spark):
    texts = spark.range(0, 40, 1, 1).selectExpr("repeat('x', 1000000) AS text")
    sizes = map_batches(
        texts, lambda batch: [pa.record_batch({"size": [batch.nbytes]})], "size long"
    ).collect()
    assert max(row.size for row in sizes) < BATCH_BYTES + 1_100_000


def test_scratch_table_is_readable_until_discarded(spark):
    scratch = ScratchTable(spark.range(5), "numbers")
    assert scratch.rows.count() == 5
    scratch.discard()
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        scratch.rows.collect()


def test_split_words_respects_document_boundaries():
    texts = ["ab", "cd", *EDGE_CASE_TEXTS]
    words = split_words(pa.array(texts).slice(0), ALPHANUMERIC)
    tokens = [word.decode() for word in words.spellings.to_binary().to_pylist()]
    actual = [tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])]
    assert actual == [
        tokenize_words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+") for text in texts
    ]


def test_distinct_words_have_distinct_hashes():
    words = ["a", "a\x00", "\x00a", "\x00", *("x" * n for n in range(1, 40))]
    words += [f"{'x' * n}y{'x' * (30 - n)}" for n in range(31)]
    hashes = split_words(
        pa.array([" ".join(words), " ".join(reversed(words)).upper()])
    ).hashes()
    assert len(set(hashes[0])) == len(words)
    assert list(hashes[0]) == list(hashes[1][::-1])


def test_short_texts_yield_one_shingle_and_shingles_are_deduplicated():
    sets = shingle_sets(
        pa.array([None, " ", "a", "A  b", "a b", "b a", "a b c", "a b a b a b a"]), 3
    )
    assert list(sets.lengths) == [0, 0, 1, 1, 1, 1, 1, 2]
    assert sets[3] == sets[4] != sets[5]


def test_key_frequency_profile_identifies_singleton_and_hot_keys(spark):
    def extract_keys(texts):
        return split_words(texts).hashes()

    documents = [
        (n, f"hot own{n} pair{n // 2} twice{n} twice{n} " + "hot " * 9)
        for n in range(6)
    ] + [(0, "other")]
    flagged_df, hot_keys = profile_key_frequencies(
        Corpus.of(make_documents_df(spark, documents)),
        extract_keys,
        expected_keys=4_000_000,
        hot_from=60,
    )
    texts, bitmaps = (
        column.combine_chunks()
        for column in flagged_df.orderBy("text").select("text", "lone").toArrow()
    )
    assert np.flatnonzero(is_singleton(extract_keys(texts), bitmaps)).tolist() == [
        1,
        15,
        29,
        43,
        57,
        71,
        84,
    ]
    assert hot_keys.among(
        extract_keys(pa.array(["hot pair0 own0 unseen"])).values
    ).tolist() == [True, False, False, False]


def test_task_count_scales_with_shards_beyond_shuffle_partitions(spark):
    exchange = Exchange("numbers", INTEGERS, 20 * SHARDS_PER_TASK)

    def send(batch):
        yield exchange.send(batch["id"].to_numpy(), batch["id"].to_numpy())

    def count_records(shard, chunks):
        yield pa.record_batch({"shard": [shard], "records": [sum(map(len, chunks))]})

    packets = map_batches(spark.range(3 * exchange.shards), send, PACKET_SCHEMA)
    counts_df = exchange.receive(
        packets, count_records, "shard long, records long"
    ).selectExpr("*", "spark_partition_id()")
    shards, sizes, tasks = zip(*sorted(counts_df.collect()))
    assert (shards, set(sizes), len(set(tasks))) == (
        tuple(range(exchange.shards)),
        {3},
        20,
    )
