"""Key frequency profiling to find singletons: keys that occur exactly once in a corpus.

Most of a corpus is not duplicated, so both kinds of deduplication start by counting hashed keys, such as
shingles, at about six bytes each. A key reported as a *singleton* is guaranteed to occur nowhere else, so the
expensive stages can skip it without missing a match. A hash collision only adds a little work downstream.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    octet_length,
    xxhash64,
)

from rostermark.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    joined,
    splitmix64_mix,
    lookup_indices,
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
    compute_shard_count,
)
from rostermark.llm.runtime import ScratchTable, map_batches

DOCUMENT_KEY = ["doc", "tag"]
DOCUMENT_FIELDS = [("doc", "<i8"), ("tag", "<i8")]

_MAX_DOC_ID = 2**63 - 1
_OCCURRENCE_DTYPE = np.dtype([*DOCUMENT_FIELDS, ("ordinal", "<i4")])
# A key that repeats within its batch is sent once, with its negated count in the ordinal field.
_KEY_OCCURRENCE_DTYPE = np.dtype([("key", "<u4"), *_OCCURRENCE_DTYPE.descr])


@dataclass(frozen=True)
class Corpus:
    """Documents with their total size in bytes and a composite key that identifies each distinct document.

    The key consists of ``doc`` (the id, with null mapped to the maximum value) and ``tag`` (a hash of the text).
    When ids are unique the tag is constant, so it adds nothing to the shuffle size.
    """

    documents: DataFrame
    n_bytes: int
    ids_repeat: bool

    @classmethod
    def of(cls, documents: DataFrame) -> Corpus:
        aggregates = F.sum(octet_length("text")), count("*"), count_distinct(cls._doc())
        n_bytes, n_rows, n_distinct_ids = documents.agg(*aggregates).first()
        return cls(documents, n_bytes or 0, n_distinct_ids < n_rows)

    @staticmethod
    def _doc() -> Column:
        return coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))

    @property
    def key(self) -> list[Column]:
        return [
            self._doc(),
            xxhash64("text") if self.ids_repeat else lit(0).cast("long"),
        ]

    @property
    def texts(self) -> DataFrame:
        return self.documents.select("doc_id", "text", *self.key).toDF(
            "doc_id", "text", *DOCUMENT_KEY
        )


def hash_document_keys(rows: np.ndarray) -> np.ndarray:
    """Return partition keys that route all records of a document to the same shard."""
    return splitmix64_mix(rows["doc"] ^ rows["tag"])


def group_by_document(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the records sorted by document key, and the offsets of each document's group."""
    rows = rows.take(np.lexsort((rows["tag"], rows["doc"])))
    return rows, find_run_offsets(rows["doc"], rows["tag"])


@dataclass(frozen=True)
class HotKeys:
    """The high-frequency keys found by profiling. Equal keys always get the same membership result."""

    shards: int
    slots: np.ndarray

    def among(self, keys: np.ndarray) -> np.ndarray:
        return (
            lookup_indices(
                (keys >> 32 << 32 | (keys & 0xFFFFFFFF) % self.shards).view(np.int64),
                self.slots,
            )
            >= 0
        )


def _count_keys_sparse(keys: np.ndarray) -> np.ndarray:
    """Return each key's count at one of its positions, and zero at the others."""
    sorted_keys, order = sort_hashes(keys)
    run_offsets = find_run_offsets(sorted_keys)
    counts = np.zeros(len(keys), np.int32)
    counts[order[run_offsets[:-1]]] = np.diff(run_offsets)
    return counts


def _build_key_occurrences(
    batch: pa.RecordBatch, keys: RaggedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one record per distinct key, holding its high 32 bits, and the low 32 bits as partition keys."""
    counts = _count_keys_sparse(keys.values)
    ordinals = np.where(
        counts == 1, concat_ranges(0, keys.lengths).astype(np.int32), -counts
    )[counts > 0]
    distinct_keys = keys.keep(counts > 0)
    occurrences = records(
        _KEY_OCCURRENCE_DTYPE, key=distinct_keys.values >> 32, ordinal=ordinals
    )
    for name in DOCUMENT_KEY:
        occurrences[name] = np.repeat(batch[name].to_numpy(), distinct_keys.lengths)
    return occurrences, distinct_keys.values.astype(np.uint32)


def _find_singleton_and_hot_keys(
    occurrences: np.ndarray, hot_from: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's singleton occurrences and the keys that occur at least ``hot_from`` times."""
    order = occurrences["key"].astype(np.int64) << 32 | np.arange(len(occurrences))
    order.sort()
    run_starts = find_run_offsets(order >> 32)[:-1]
    order = order.astype(np.int32)
    counts = np.add.reduceat(
        np.maximum(-occurrences["ordinal"], 1)[order], run_starts, dtype=np.int64
    )
    singleton_indices = np.sort(order[run_starts[counts == 1]])
    hot_indices = order[run_starts[counts >= hot_from]]
    singletons = np.empty(len(singleton_indices), _OCCURRENCE_DTYPE)
    for name in _OCCURRENCE_DTYPE.names:
        singletons[name] = occurrences[name][singleton_indices]
    return singletons, occurrences["key"][hot_indices].astype(np.int64)


def profile_key_frequencies(
    corpus: Corpus,
    extract_keys: Callable[[pa.Array], RaggedArray],
    expected_keys: int,
    hot_from: int = _MAX_DOC_ID,
) -> tuple[DataFrame, HotKeys]:
    """Return ``corpus.texts`` with a ``lone`` bitmap column for :func:`is_singleton`, and the hot keys.

    A key is hot if it occurs at least ``hot_from`` times. ``extract_keys`` returns the 64-bit hashes for each text
    in a batch. Keys are pre-aggregated per batch, so hot keys do not skew the shuffle.
    """
    n_shards = compute_shard_count(expected_keys)
    occurrence_exchange = Exchange(
        "sightings", BytePlaneCodec(_KEY_OCCURRENCE_DTYPE), n_shards
    )
    singleton_exchange = Exchange("lone", BytePlaneCodec(_OCCURRENCE_DTYPE), n_shards)
    hot_key_exchange = Exchange("hot", INTEGERS, 1)

    def emit_occurrences(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield occurrence_exchange.send(
            *_build_key_occurrences(batch, extract_keys(batch["text"]))
        )

    def count_keys(shard: int, parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        singletons, hot_keys = _find_singleton_and_hot_keys(joined(parts), hot_from)
        yield singleton_exchange.send(singletons, hash_document_keys(singletons))
        yield hot_key_exchange.send(hot_keys << 32 | shard, hot_keys)

    def build_singleton_bitmaps(
        _: int, parts: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        singletons, doc_offsets = group_by_document(joined(parts))
        byte_offsets = lengths_to_offsets(
            np.maximum.reduceat(singletons["ordinal"], doc_offsets[:-1]) // 8 + 1
        )
        bits = np.zeros(8 * byte_offsets[-1], bool)
        bits[
            np.repeat(8 * byte_offsets[:-1], np.diff(doc_offsets))
            + singletons["ordinal"]
        ] = True
        key_columns = {
            name: singletons[name][doc_offsets[:-1]] for name in DOCUMENT_KEY
        }
        yield pa.record_batch(
            key_columns
            | {"lone": RaggedArray(np.packbits(bits), byte_offsets).to_binary()}
        )

    def emit_hot_slots(_: int, parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch({"slot": part}) for part in parts)

    profile_table = ScratchTable(
        occurrence_exchange.receive(
            map_batches(corpus.texts, emit_occurrences, PACKET_SCHEMA),
            count_keys,
            PACKET_SCHEMA,
        ),
        "tallies",
    )
    bitmaps_df = ScratchTable(
        singleton_exchange.receive(
            profile_table.rows,
            build_singleton_bitmaps,
            "doc long, tag long, lone binary",
        ),
        "lone-keys",
    ).rows
    hot_slots = (
        hot_key_exchange.receive(profile_table.rows, emit_hot_slots, "slot long")
        .toArrow()["slot"]
        .to_numpy()
    )
    profile_table.discard()
    return corpus.texts.join(bitmaps_df, DOCUMENT_KEY, "left"), HotKeys(
        n_shards, hot_slots
    )


def is_singleton(keys: RaggedArray, bitmaps: pa.Array) -> np.ndarray:
    """Return a boolean mask over a batch's keys, marking those known to occur only once in the corpus."""
    bitmap_bytes = RaggedArray.of_bytes(bitmaps)
    mask = RaggedArray(np.zeros(len(keys.values), bool), keys.bounds)
    for row in np.flatnonzero(bitmap_bytes.lengths):
        mask[row][:] = np.unpackbits(bitmap_bytes[row], count=len(mask[row]))
    return mask.values
