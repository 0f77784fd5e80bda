"""Binary storage of token ids for training, with Elias-Fano encoded document boundaries.

A store is a directory with this layout::

    shards/NAME.bin   concatenated token ids of consecutive documents, little-endian, 16 or 32 bits each
    shards/NAME.idx   b"EFIX", the bytes per id, then two Elias-Fano sequences: the document start offsets
                      followed by the total token count, and the doc_ids
    manifest/         Parquet, one row per shard: name, position, start (token offset), n_documents, n_tokens

Each task attempt writes uniquely named files, and only those listed in the manifest belong to the store. The
manifest is written last, so a lost executor or a failed run never exposes inconsistent data to readers.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftright, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from rostermark.llm import elias_fano
from rostermark.llm.arrays import RaggedArray, lengths_to_offsets
from rostermark.llm.piece_encoder import piece_encoder
from rostermark.llm.runtime import (
    BATCH_BYTES,
    qualify_uri,
    map_batches,
    prepare_executors,
    get_task_filesystem,
)
from rostermark.operators.ordered import add_running_totals
from rostermark.sources.filesystem import exists

TOKENS_PER_SHARD = 64 * 1024 * 1024

_MAGIC = b"EFIX"
_DOCUMENTS_PER_SHARD = 1024 * 1024
_SHARD_SCHEMA = "name string, position long, n_documents long, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


class ShardReader:
    """Random-access reader for one shard. ``uri`` is the URI of its files without the extension."""

    def __init__(self, uri: str) -> None:
        self._filesystem, self._path = get_task_filesystem(uri)
        with self._filesystem.open_input_stream(f"{self._path}.idx") as file:
            index = file.read()
        if not index.startswith(_MAGIC):
            raise ValueError(f"{uri}.idx is not a token index")
        self._dtype = np.dtype(f"<u{index[len(_MAGIC)]}")
        self.boundaries = elias_fano.EliasFano(index, len(_MAGIC) + 1)
        self._doc_ids = elias_fano.EliasFano(index, self.boundaries.end)

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        """Return the ids of the documents at indices ``[start, stop)``. Null ids come last."""
        non_null_ids = self._doc_ids.select(
            np.arange(start, min(stop, len(self._doc_ids)))
        )
        return pa.concat_arrays(
            [
                pa.array(non_null_ids),
                pa.nulls(stop - start - len(non_null_ids), pa.int64()),
            ]
        )

    def tokens(self, start: int, stop: int) -> RaggedArray:
        """Return the token ids of the documents at indices ``[start, stop)``, reading only their byte range."""
        offsets = self.boundaries.select(np.arange(start, stop + 1))
        width = self._dtype.itemsize
        count = int(offsets[-1] - offsets[0])
        with self._filesystem.open_input_file(f"{self._path}.bin") as file:
            data = file.read_at(count * width, int(offsets[0]) * width)
        if len(data) != count * width:
            raise ValueError(f"{self._path}.bin is shorter than its index says")
        return RaggedArray(np.frombuffer(data, self._dtype), offsets - offsets[0])

    def offset(self, doc_index: int) -> int:
        """Return a document's token offset within the shard."""
        return int(self.boundaries.select([doc_index])[0])


def _write_shard(
    shards_uri: str,
    encoded_batches: Iterator[tuple[pa.Array, RaggedArray]],
    shard_tokens: int,
) -> dict:
    """Write batches until the shard is full or the input ends, and return the shard's metadata."""
    filesystem, path = get_task_filesystem(shards_uri)
    filesystem.create_dir(path)
    name = uuid.uuid4().hex
    doc_ids = []
    lengths = []
    n_tokens = 0
    with filesystem.open_output_stream(f"{path}/{name}.bin") as file:
        for batch_doc_ids, tokens in encoded_batches:
            file.write(tokens.values.tobytes())
            doc_ids.append(batch_doc_ids.drop_null().to_numpy().copy())
            lengths.append(tokens.lengths)
            n_tokens += len(tokens.values)
            if (
                n_tokens >= shard_tokens
                or sum(map(len, lengths)) >= _DOCUMENTS_PER_SHARD
            ):
                break
    with filesystem.open_output_stream(f"{path}/{name}.idx") as file:
        file.write(_MAGIC + bytes([tokens.values.itemsize]))
        file.write(elias_fano.encode(lengths_to_offsets(np.concatenate(lengths))))
        file.write(elias_fano.encode(np.concatenate(doc_ids)))
    return {"name": name, "n_documents": sum(map(len, lengths)), "n_tokens": n_tokens}


def write_token_store(
    documents: DataFrame,
    store_path: str,
    tokenizer_path: str,
    end_id: int = 0,
    shard_tokens: int = TOKENS_PER_SHARD,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id`` and write the token ids in ascending ``doc_id`` order.

    ``store_path`` must be on storage shared by the executors and must not already contain a store. All rows are
    written, including duplicates. Rows with the same id are ordered deterministically by content, and null ids
    sort last. A null or empty text is stored as just the end id. Other columns are ignored, and empty input
    produces an empty store.
    """
    spark = documents.sparkSession
    if exists(spark, f"{store_path}/manifest"):
        raise FileExistsError(f"{store_path} already holds a token store")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    shards_uri = qualify_uri(spark, f"{store_path}/shards")
    dtype = (
        "<u2"
        if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 1 << 16
        else "<u4"
    )

    def encode_batch(batch: pa.RecordBatch) -> tuple[pa.Array, RaggedArray]:
        ids = piece_encoder(definition).encode(batch["text"])
        terminated_ids = np.insert(ids.values.astype(dtype), ids.bounds[1:], end_id)
        return batch["doc_id"], RaggedArray(
            terminated_ids, lengths_to_offsets(ids.lengths + 1)
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = map(encode_batch, batches)
        for position, first_batch in enumerate(
            encoded_batches, TaskContext.get().partitionId() << 32
        ):
            shard = _write_shard(
                shards_uri, chain([first_batch], encoded_batches), shard_tokens
            ) | {"position": position}
            yield pa.RecordBatch.from_pylist([shard]).select(
                ["name", "position", "n_documents", "n_tokens"]
            )

    prepare_executors(spark)
    # The source partition id acts as a salt, spreading heavily duplicated rows across range partitions.
    sort_cols = ["no_id", "doc_id", "content", "origin"]
    keyed_df = documents.select(
        col("doc_id").isNull(),
        col("doc_id").cast("long"),
        xxhash64("text"),
        spark_partition_id(),
        "text",
    ).toDF(*sort_cols, "text")
    sorted_df = (
        keyed_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("doc_id", "text")
    )
    partition_bucket = shiftright("position", 42)
    shards_df = add_running_totals(
        sorted_df.mapInArrow(write_partition, _SHARD_SCHEMA),
        [],
        "position",
        partition_bucket,
        "n_tokens",
    )
    start = (col("running_n_tokens") - col("n_tokens")).alias("start")
    shards_df.select(
        "name", "position", start, "n_documents", "n_tokens"
    ).write.parquet(f"{store_path}/manifest")


def read_token_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    The ids include the end id and are encoded as little-endian unsigned 32-bit integers.
    """
    shards_uri = qualify_uri(spark, f"{store_path}/shards")

    def read_shards(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for entry in entries.to_pylist():
            shard = ShardReader(f"{shards_uri}/{entry['name']}")
            start = 0
            while start < len(shard):
                offset = shard.offset(start)
                stop = bisect_left(
                    range(len(shard)),
                    offset + BATCH_BYTES // 4,
                    start + 1,
                    key=shard.offset,
                )
                tokens = shard.tokens(start, stop)
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids(start, stop),
                        "start": entry["start"] + offset + tokens.bounds[:-1],
                        "n_tokens": tokens.lengths,
                        "ids": RaggedArray(
                            tokens.values.astype("<u4"), tokens.bounds
                        ).to_binary(),
                    }
                )
                start = stop

    manifest_df = spark.read.parquet(f"{store_path}/manifest").select("name", "start")
    return map_batches(
        manifest_df.repartition(max(manifest_df.count(), 1)),
        read_shards,
        _DOCUMENT_SCHEMA,
    )
