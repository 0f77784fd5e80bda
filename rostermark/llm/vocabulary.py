"""Encode a corpus as word ids, using a vocabulary stored as a partitioned table of any size.

Documents are processed in blocks of a few megabytes. Each block lists its distinct words as 64-bit hashes, and
only those lists are shuffled to the vocabulary shards. Ids are assigned by descending count, so they compress
well and a word's count is a step function of its id, with at most sqrt(2 * total tokens) steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    inline,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from rostermark.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    find,
    joined,
    splitmix64_mix,
    concat_ranges,
    records,
    find_run_offsets,
    sort_hashes,
)
from rostermark.llm.exchange import (
    INTEGERS,
    PACKET_SCHEMA,
    Exchange,
    BytePlaneCodec,
    rebatch_records,
)
from rostermark.llm.runtime import (
    ScratchTable,
    qualify_uri,
    map_batches,
    read_shard,
    write_table,
)
from rostermark.llm.words import split_words

# Ids for out-of-vocabulary words, start-of-text padding, and the most frequent word.
UNKNOWN, START, _FIRST_WORD = 0, 1, 2
# Hash of the end-of-text token.
END_ID = 0

_SLOTS_CODEC = BytePlaneCodec(np.dtype("<u4"))
_COUNTS_CODEC = BytePlaneCodec(np.dtype([("word", "<i8"), ("count", "<i8")]))
_IDS_CODEC = BytePlaneCodec(np.dtype([("word", "<i8"), ("id", "<i8")]))
_LOOKUP_REQUEST_CODEC = BytePlaneCodec(
    np.dtype([("word", "<i8"), ("block", "<i8"), ("slot", "<u4")])
)
_LOOKUP_RESPONSE_CODEC = BytePlaneCodec(
    np.dtype([("id", "<i8"), ("block", "<i8"), ("slot", "<u4")])
)

_DOCUMENT_SCHEMA = (
    "block long, doc_ids array<long>, learn array<boolean>, lengths array<long>"
)
_BLOCK_SCHEMA = f"{_DOCUMENT_SCHEMA}, words binary, slots binary"
_ENCODED_SCHEMA = (
    f"{_DOCUMENT_SCHEMA}, n_known array<long>, log_counts array<double>, ids binary"
)


def _to_single_row(**columns: np.ndarray | pa.Array) -> dict[str, pa.Array]:
    return {
        name: pa.ListArray.from_arrays([0, len(values)], pa.array(values))
        for name, values in columns.items()
    }


def _block(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    words = split_words(batch["text"]).hashes()
    hashes, order = sort_hashes(
        np.insert(words.values.view(np.int64), words.bounds[1:], END_ID)
    )
    run_offsets = find_run_offsets(hashes)
    lengths = words.lengths + 1
    slots = np.empty(len(hashes), _SLOTS_CODEC.dtype)
    frequency_order = np.argsort(
        -np.minimum(np.diff(run_offsets), 30_000).astype(np.int16), kind="stable"
    )
    word_slots = np.empty(len(frequency_order), _SLOTS_CODEC.dtype)
    word_slots[frequency_order] = np.arange(len(word_slots))
    slots[order] = np.repeat(word_slots, np.diff(run_offsets))
    train_mask = np.repeat(batch["learn"].to_numpy(zero_copy_only=False), lengths)
    counts = np.bincount(slots[train_mask], minlength=len(word_slots))
    word_counts = records(
        _COUNTS_CODEC.dtype, word=hashes[run_offsets[frequency_order]], count=counts
    )
    yield pa.record_batch(
        {"block": batch["row"][:1]}
        | _to_single_row(doc_ids=batch["doc_id"], learn=batch["learn"], lengths=lengths)
        | {
            "words": [_COUNTS_CODEC.pack(word_counts)],
            "slots": [_SLOTS_CODEC.pack(slots)],
        }
    )


def tokenise(documents: DataFrame, is_train: Column) -> ScratchTable:
    """Tokenise into blocks, counting words where ``is_train``. A document's index is ``block`` plus its offset."""
    indexed_df = documents.select(
        monotonically_increasing_id().alias("row"),
        col("doc_id").cast("long"),
        is_train.eqNullSafe(True).alias("learn"),
        "text",
    )
    return ScratchTable(map_batches(indexed_df, _block, _BLOCK_SCHEMA), "word-blocks")


def _rank_shard(shard: int, parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Yield a shard's words by descending count, with the number of words (``many``) that have each count."""
    word_counts = np.empty(0, _COUNTS_CODEC.dtype)
    for chunk in rebatch_records(parts):
        word_counts = joined([word_counts, chunk])
        words, order = sort_hashes(word_counts["word"])
        run_starts = find_run_offsets(words)[:-1]
        word_counts = records(
            _COUNTS_CODEC.dtype,
            word=words[run_starts],
            count=np.add.reduceat(word_counts["count"][order], run_starts),
        )
    word_counts = word_counts.take(np.argsort(-word_counts["count"], kind="stable"))
    count_offsets = find_run_offsets(word_counts["count"])
    histogram = _to_single_row(
        counts=word_counts["count"][count_offsets[:-1]], many=np.diff(count_offsets)
    )
    yield pa.record_batch(
        {"shard": [shard], "words": [INTEGERS.pack(word_counts["word"])]} | histogram
    )


def _build_block_dictionaries(
    _: int, parts: Iterator[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's mapping from slot to word id."""
    responses = joined(parts)
    responses = responses.take(np.argsort(responses["block"], kind="stable"))
    for start, end in pairwise(find_run_offsets(responses["block"])):
        ids = np.empty(end - start, np.int64)
        ids[responses["slot"][start:end]] = responses["id"][start:end]
        yield pa.record_batch(
            {"block": [responses["block"][start]], "dictionary": [INTEGERS.pack(ids)]}
        )


@dataclass(frozen=True)
class Vocabulary:
    """A word-to-id table stored at ``uri``. ``many[i]`` consecutive ids have the count ``counts[i]``."""

    uri: str
    shards: int
    counts: np.ndarray
    many: np.ndarray

    @classmethod
    def build(cls, blocks: DataFrame, path: str, num_shards: int) -> Vocabulary:
        """Count the words in the training documents, assign their ids and write the table to ``path``."""
        exchange = Exchange("words", _COUNTS_CODEC, num_shards)

        def send_counts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            word_counts = joined(map(_COUNTS_CODEC.unpack, batch["words"].to_pylist()))
            word_counts = word_counts[word_counts["count"] > 0]
            yield exchange.send(word_counts, word_counts["word"])

        packets = map_batches(blocks.select("words"), send_counts, PACKET_SCHEMA)
        ranked = exchange.receive(
            packets,
            _rank_shard,
            "shard long, words binary, counts array<long>, many array<long>",
        )
        ranked = ScratchTable(ranked, "word-counts")
        shard_histograms = ranked.rows.select(
            "shard", inline(arrays_zip("counts", "many"))
        )
        histogram = (
            shard_histograms.groupBy("counts")
            .sum("many")
            .toArrow()
            .sort_by([("counts", "descending")])
        )
        vocabulary = cls(
            qualify_uri(blocks.sparkSession, path),
            num_shards,
            *(column.to_numpy() for column in histogram.columns),
        )

        offset = F.sum("many").over(
            Window.partitionBy("counts").orderBy("shard")
        ) - col("many")
        shard_offsets = sort_array(collect_list(struct("counts", "before")), asc=False)[
            "before"
        ].alias("before")
        shard_offsets = (
            shard_histograms.withColumn("before", offset)
            .groupBy("shard")
            .agg(shard_offsets)
        )
        word_ids = map_batches(
            ranked.rows.join(shard_offsets, "shard"),
            vocabulary._number,
            "shard long, ids binary",
        )
        write_table(word_ids, path, "shard")
        ranked.discard()
        return vocabulary

    @property
    def size(self) -> int:
        return int(self.many.sum())

    @property
    def tokens(self) -> int:
        return int(self.counts @ self.many)

    @property
    def id_type(self) -> str:
        return "<u4" if _FIRST_WORD + self.size <= 1 << 32 else "<u8"

    def ids_from(self, min_count: int) -> np.ndarray:
        """Return the ids of words that occur at least ``min_count`` times."""
        return _FIRST_WORD + np.arange(self.many[self.counts >= min_count].sum())

    def steps_of(self, ids: np.ndarray) -> np.ndarray:
        """Return each word's index into ``counts``, or -1 for an out-of-vocabulary word."""
        return (
            np.searchsorted(
                (_FIRST_WORD + lengths_to_offsets(self.many)).astype(ids.dtype),
                ids,
                "right",
            )
            - 1
        )

    def encode(self, blocks: ScratchTable) -> DataFrame:
        """Encode the blocks as token ``ids`` and discard the input scratch table.

        Per document, ``n_known`` counts the tokens in the vocabulary and ``log_counts`` sums log10(count + 1).
        """
        request_exchange = Exchange(
            "words", _LOOKUP_REQUEST_CODEC, self.shards, lanes=1
        )
        response_exchange = Exchange(
            "ids", _LOOKUP_RESPONSE_CODEC, blocks.rows.count() // 4 + 1
        )

        def request_ids(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            block_words = [
                _COUNTS_CODEC.unpack(words)["word"]
                for words in batch["words"].to_pylist()
            ]
            sizes = np.array([len(words) for words in block_words])
            words = np.concatenate(block_words)
            block_ids = np.repeat(batch["block"].to_numpy(), sizes)
            yield request_exchange.send(
                records(
                    _LOOKUP_REQUEST_CODEC.dtype,
                    word=words,
                    block=block_ids,
                    slot=concat_ranges(0, sizes),
                ),
                words,
            )

        def look_up_ids(
            shard: int, parts: Iterator[np.ndarray]
        ) -> Iterator[pa.RecordBatch]:
            entries = _IDS_CODEC.unpack(read_shard(self.uri, shard).get("ids"))
            for chunk in rebatch_records(parts):
                (words, order), ids = sort_hashes(chunk["word"]), np.full(
                    len(chunk), UNKNOWN
                )
                indices, found = find(words, entries["word"])
                ids[order[found]] = entries["id"][indices[found]]
                responses = records(
                    _LOOKUP_RESPONSE_CODEC.dtype,
                    id=ids,
                    block=chunk["block"],
                    slot=chunk["slot"],
                )
                yield response_exchange.send(responses, splitmix64_mix(chunk["block"]))

        packets = request_exchange.receive(
            map_batches(
                blocks.rows.select("block", "words"), request_ids, PACKET_SCHEMA
            ),
            look_up_ids,
            PACKET_SCHEMA,
        )
        dictionaries = response_exchange.receive(
            packets, _build_block_dictionaries, "block long, dictionary binary"
        )
        joined_df = blocks.rows.drop("words").join(dictionaries, "block")
        encoded = ScratchTable(
            map_batches(joined_df, self._translate, _ENCODED_SCHEMA), "token-ids"
        )
        blocks.discard()
        return encoded.rows

    def _number(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row in batch.to_pylist():
            start_ids = (
                _FIRST_WORD
                + lengths_to_offsets(self.many)[
                    np.searchsorted(-self.counts, np.negative(row["counts"]))
                ]
            )
            words, order = sort_hashes(INTEGERS.unpack(row["words"]))
            entries = records(
                _IDS_CODEC.dtype,
                word=words,
                id=concat_ranges(start_ids + row["before"], row["many"])[order],
            )
            yield pa.record_batch(
                {"shard": [row["shard"]], "ids": [_IDS_CODEC.pack(entries)]}
            )

    def _translate(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in (batch.slice(row, 1) for row in range(len(batch))):
            slots = _SLOTS_CODEC.unpack(block["slots"][0].as_py())
            ids = INTEGERS.unpack(block["dictionary"][0].as_py())
            tokens = ids.astype(self.id_type).take(slots)
            doc_starts = lengths_to_offsets(block["lengths"].flatten().to_numpy())[:-1]
            log_counts = np.log10(np.append(self.counts, 0) + 1)[self.steps_of(ids)]
            doc_stats = _to_single_row(
                n_known=np.add.reduceat(tokens != UNKNOWN, doc_starts, dtype=np.int64),
                log_counts=np.add.reduceat(log_counts.take(slots), doc_starts),
            )
            doc_columns = {
                name: block[name] for name in ("block", "doc_ids", "learn", "lengths")
            }
            yield pa.record_batch(
                doc_columns
                | doc_stats
                | {"ids": [BytePlaneCodec(tokens.dtype).pack(tokens)]}
            )


def ngrams(
    encoded: pa.RecordBatch, order: int, id_type: str
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield arrays per block: the n-gram ending at each token, its document index and its training flag."""
    for block, is_train, lengths, ids in zip(
        *encoded.select(["block", "learn", "lengths", "ids"]).columns
    ):
        tokens = RaggedArray(
            BytePlaneCodec(np.dtype(id_type)).unpack(ids.as_py()),
            lengths_to_offsets(lengths.values.to_numpy()),
        )
        grams = np.stack(
            [tokens.lagged(lag, START) for lag in reversed(range(order))], axis=1
        )
        doc_columns = block.as_py() + np.arange(len(tokens)), is_train.values.to_numpy(
            zero_copy_only=False
        )
        yield grams, *(np.repeat(values, tokens.lengths) for values in doc_columns)
