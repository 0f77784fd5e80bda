"""Shuffle NumPy records in batches, with many records per Spark row.

A corpus yields at least one record per word, and a Spark row for each would take several times the size of the
text. Tasks therefore serialize the records bound for the same shard into one compressed value, a *packet*, and
Spark shuffles the packets.
"""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Protocol

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rostermark.llm.arrays import lengths_to_offsets, joined
from rostermark.llm.runtime import get_repartition_args, prepare_executors

PACKET_SCHEMA = "channel string, stop long, lane long, checksum long, content binary, addresses binary"
RECORDS_PER_SHARD = 1_500_000
# Once compressed, this many shards are roughly the size of one input split.
SHARDS_PER_TASK = 16

_PACKET_ARROW_SCHEMA = pa.schema(
    {"channel": pa.string()}
    | dict.fromkeys(["stop", "lane", "checksum"], pa.int64())
    | dict.fromkeys(["content", "addresses"], pa.binary())
)
# Byte planes have skewed values and long runs but no other repetition, so keep match searching to a minimum.
_COMPRESSOR = zstandard.ZstdCompressor(
    compression_params=zstandard.ZstdCompressionParameters.from_level(
        1, min_match=7, hash_log=6
    )
)
_DECOMPRESSOR = zstandard.ZstdDecompressor()
_COUNT = struct.Struct("<I")
_PLANE = struct.Struct("<HI")


class Codec(Protocol):
    def pack(self, records: np.ndarray) -> bytes: ...

    def unpack(self, payload: bytes) -> np.ndarray: ...


@dataclass(frozen=True)
class BytePlaneCodec:
    """Stores the first record plus one compressed plane per varying byte, so small numbers encode compactly."""

    dtype: np.dtype

    def pack(self, records: np.ndarray) -> bytes:
        if not len(records):
            return b""
        byte_matrix = (
            np.ascontiguousarray(records, self.dtype)
            .view(np.uint8)
            .reshape(len(records), -1)
        )
        parts = [_COUNT.pack(len(byte_matrix)), byte_matrix[0].tobytes()]
        compress = _COMPRESSOR.compress
        for byte_index in _find_varying_columns(byte_matrix).tolist():
            plane = compress(byte_matrix[:, byte_index].copy())
            parts += _PLANE.pack(byte_index, len(plane)), plane
        return b"".join(parts)

    def unpack(self, payload: bytes | None) -> np.ndarray:
        if not payload:
            return np.empty(0, self.dtype)
        read = io.BytesIO(payload).read
        decompress = _DECOMPRESSOR.decompress
        (count,), first_record = _COUNT.unpack(read(_COUNT.size)), bytearray(
            read(self.dtype.itemsize)
        )
        byte_matrix = np.frombuffer(first_record * count, np.uint8).reshape(count, -1)
        while header := read(_PLANE.size):
            byte_index, size = _PLANE.unpack(header)
            byte_matrix[:, byte_index] = np.frombuffer(decompress(read(size)), np.uint8)
        return byte_matrix.reshape(-1).view(self.dtype)


def _find_varying_columns(byte_matrix: np.ndarray) -> np.ndarray:
    """Return the indices of the non-constant columns.

    Repeatedly OR-ing the two halves keeps NumPy's inner loops long, unlike a reduction over narrow rows.
    """
    diffs = byte_matrix[1:] ^ byte_matrix[:-1]
    while len(diffs) > 8:
        half = len(diffs) // 2
        diffs[:half] |= diffs[-half:]
        diffs = diffs[:-half]
    return np.flatnonzero(diffs.any(axis=0))


INTEGERS = BytePlaneCodec(np.dtype("<i8"))


def compute_shard_count(
    total_records: int, records_per_shard: int = RECORDS_PER_SHARD
) -> int:
    return total_records // records_per_shard + 1


def rebatch_records(
    arrays: Iterable[np.ndarray], batch_size: int = RECORDS_PER_SHARD
) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays into batches of roughly ``batch_size`` records."""
    for group in _grouped(arrays, len, batch_size):
        yield joined(group)


def _grouped(items: Iterable, size_fn: Callable, target_size: int) -> Iterator[list]:
    buffer, buffered_size = [], 0
    for item in items:
        buffer.append(item)
        buffered_size += size_fn(item)
        if buffered_size >= target_size:
            yield buffer
            buffer, buffered_size = [], 0
    if buffer:
        yield buffer


@dataclass(frozen=True)
class Exchange:
    """Shuffles records to numbered shards.

    A task may write to several exchanges at once, each identified by its ``channel``. By default, one task
    receives an entire shard. Setting ``lanes`` salts each shard across that many tasks, or more if it is skewed.

    A task writes to at most ``fan_out`` buckets (the ``stop`` column), so packets stay large at any shard count.
    With more shards than that, records are routed through intermediate buckets that each cover a shard range.
    """

    channel: str
    codec: Codec
    shards: int
    lanes: int | None = None
    fan_out: int = 1024

    @property
    def _first_span(self) -> int:
        span = 1
        while span * self.fan_out < self.shards:
            span *= self.fan_out
        return span

    def send(self, records: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        """Build :data:`PACKET_SCHEMA` rows that route each record to shard ``key % shards``."""
        return self._parcels(
            records,
            (keys - keys // self.shards * self.shards).astype(np.int64),
            self._first_span,
        )

    def receive(
        self,
        packets: DataFrame,
        handler: Callable[[int, Iterator[np.ndarray]], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Shuffle the packets and return the output of ``handler(shard_id, arrays)``, with one array per packet.

        Uses one task per :data:`SHARDS_PER_TASK` shards, or more if the session is configured for more
        partitions, so a larger corpus increases the task count rather than the task duration.
        """

        def process_shard(
            shard_id: int, rows: Iterator[tuple]
        ) -> Iterator[pa.RecordBatch]:
            return handler(shard_id, (self.codec.unpack(row[1]) for row in rows))

        packets = packets.where(col("channel") == self.channel)
        span = self._first_span
        min_tasks = -(-self.shards * (self.lanes or 1) // SHARDS_PER_TASK)
        while span > 1:
            span //= self.fan_out
            packets = _map_packet_partitions(
                packets, min_tasks, partial(self._forward, span), PACKET_SCHEMA
            )
        return _map_packet_partitions(packets, min_tasks, process_shard, schema)

    def _forward(
        self, span: int, _: int, rows: Iterator[tuple]
    ) -> Iterator[pa.RecordBatch]:
        decoded = (
            (self.codec.unpack(payload), INTEGERS.unpack(shard_ids))
            for _, payload, shard_ids in rows
        )
        for group in _grouped(
            decoded, lambda packet: len(packet[0]), RECORDS_PER_SHARD // 4
        ):
            yield self._parcels(*map(joined, zip(*group)), span)

    def _parcels(
        self, records: np.ndarray, shard_ids: np.ndarray, span: int
    ) -> pa.RecordBatch:
        bucket_ids = (shard_ids // span).astype(np.uint16)
        sort_order = np.argsort(bucket_ids, kind="stable")
        bucket_sizes = np.bincount(bucket_ids)
        offsets = lengths_to_offsets(bucket_sizes[bucket_sizes > 0]).tolist()
        avg_bucket_size = len(records) // min(self.fan_out, -(-self.shards // span))
        max_packet_size = 2 * avg_bucket_size + 64 if self.lanes else len(records)
        num_salts, rows = span * (self.lanes or 1), []
        for start, end in pairwise(offsets):
            for packet_index, packet_start in enumerate(
                range(start, end, max_packet_size)
            ):
                indices = sort_order[
                    packet_start : min(packet_start + max_packet_size, end)
                ]
                payload = self.codec.pack(records.take(indices))
                checksum = zlib.crc32(payload)
                packed_shard_ids = (
                    INTEGERS.pack(shard_ids[indices]) if span > 1 else None
                )
                salt = packet_index * num_salts + checksum % num_salts
                rows.append(
                    (
                        self.channel,
                        shard_ids[indices[0]] // span,
                        salt,
                        checksum,
                        payload,
                        packed_shard_ids,
                    )
                )
        return pa.RecordBatch.from_pylist(
            [dict(zip(_PACKET_ARROW_SCHEMA.names, row)) for row in rows],
            _PACKET_ARROW_SCHEMA,
        )


def _map_packet_partitions(
    packets: DataFrame, min_tasks: int, handler: Callable, schema: str
) -> DataFrame:
    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row in zip(*batch.columns):
                yield tuple(value.as_py() for value in row)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bucket_id, rows in groupby(iter_rows(batches), itemgetter(0)):
            yield from handler(bucket_id, rows)

    prepare_executors(packets.sparkSession)
    partitioned_df = packets.repartition(
        *get_repartition_args(packets.sparkSession, min_tasks), "stop", "lane"
    )
    # Sort by checksum to make the input order deterministic, so a retried task emits the same packets.
    sorted_df = partitioned_df.sortWithinPartitions(
        "stop", "checksum", "content", "addresses"
    )
    return sorted_df.select("stop", "content", "addresses").mapInArrow(
        process_partition, schema
    )
