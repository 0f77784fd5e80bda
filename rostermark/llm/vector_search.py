"""Exact top-k search by integer inner product, over a bit-sliced index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from rostermark.llm.arrays import RaggedArray, concat_ranges
from rostermark.llm.bit_slices import BitSlicedBlock
from rostermark.llm.runtime import ScratchTable, map_batches, prepare_executors

BLOCK_ROWS = 16_384
QUERY_BATCH_SIZE = 1_024

# The inner product of two vectors with squared norms below this limit fits in 64 bits.
_MAX_SQUARED_LENGTH = 2.0**62
# Bitmap words per operand, chosen to keep the adders' working set in the CPU cache.
_WORD_BATCH_SIZE = 1_024


def quantise(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Quantise each ``embedding`` element-wise as ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Drops rows with a null id or embedding, a null or non-finite component, or a norm large enough for a score
    to overflow 64 bits. The remaining rows are deduplicated by id, keeping the lexicographically smallest
    vector. Other columns are ignored.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    scaled_df = embeddings.select(col("vec_id").cast("long"), scaled.alias("scaled"))
    squared_norm = aggregate("scaled", lit(0.0), lambda acc, x: acc + x * x)
    valid_df = scaled_df.where(
        col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_LENGTH)
    )
    return valid_df.groupBy("vec_id").agg(
        F.min(transform("scaled", lambda x: floor(x))).alias("vector")
    )


def _to_padded_matrix(vectors: pa.Array, dimensions: int | None = None) -> np.ndarray:
    """Convert the vectors to a zero-padded matrix with one row per vector."""
    rows = RaggedArray.of_lists(vectors)
    matrix = np.zeros((len(rows), max(rows.lengths.max(), dimensions or 1)), np.int64)
    matrix[rows.owners, concat_ranges(0, rows.lengths)] = rows.values
    return matrix[:, :dimensions]


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_buckets))


def _explode_buckets(num_buckets: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(num_buckets - 1)))


def build_index(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Build a bit-sliced index from :func:`quantise` output, one row per block of about ``block_rows`` vectors."""

    def build_block(rows: pa.Table) -> pa.Table:
        block = BitSlicedBlock.build(
            rows["vec_id"].to_numpy(),
            _to_padded_matrix(rows["vector"].combine_chunks()),
        )
        arrays = {"ids": block.ids, "lows": block.lows, "slices": block.slices}
        return pa.table(
            {"block": rows["block"][:1]}
            | {name: [array.tobytes()] for name, array in arrays.items()}
        )

    prepare_executors(vectors.sparkSession)
    bucketed_df = vectors.select(
        "vec_id",
        "vector",
        _hash_bucket(vectors.count() // block_rows + 1).alias("block"),
    )
    index_df = bucketed_df.groupBy("block").applyInArrow(
        build_block, "block long, ids binary, lows binary, slices binary"
    )
    return ScratchTable(index_df, "bit-slices").rows


def top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_self: bool = True,
    batch_queries: int = QUERY_BATCH_SIZE,
) -> DataFrame:
    """Find up to ``k`` vectors with the highest inner product for each query.

    ``queries`` must have the output schema of :func:`quantise`. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``, with ties broken by ascending ``vec_id``. With ``exclude_self``, a query never
    matches the vector with the same id. Vectors of different dimensions are zero-padded, and an empty index or
    query set returns no rows.

    Batches of about ``batch_queries`` queries are cross-joined with the index blocks, and each pair yields up to
    ``k`` rows per query, so task memory is independent of the size of either table.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_blocks(pairs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for ids, lows, slices, query_batch in zip(*pairs.columns):
            ids = np.frombuffer(ids.as_py(), np.int64)
            lows = np.frombuffer(lows.as_py(), np.int64)
            num_words = -(-len(ids) // 64)
            block = BitSlicedBlock(
                ids,
                lows,
                np.frombuffer(slices.as_py(), "<u8").reshape(-1, len(lows), num_words),
            )
            query_ids, vectors = query_batch.values.flatten()
            query_ids = query_ids.to_numpy()
            weights = _to_padded_matrix(vectors, len(lows))
            results = []
            step = max(_WORD_BATCH_SIZE // num_words, 1)
            for start in range(0, len(weights), step):
                chunk_query_ids = query_ids[start : start + step]
                query_indices, *hits = block.top_k(
                    weights[start : start + step],
                    k,
                    chunk_query_ids if exclude_self else None,
                )
                results.append((chunk_query_ids[query_indices], *hits))
            yield pa.record_batch(
                list(map(np.concatenate, zip(*results))),
                ["query_id", "vec_id", "score"],
            )

    num_batches = queries.count() // batch_queries + 1
    num_blocks = (index.agg(F.max("block")).first()[0] or 0) + 1
    batches_df = queries.groupBy(_hash_bucket(num_batches).alias("batch")).agg(
        collect_list(struct("vec_id", "vector")).alias("queries")
    )
    # Each block-batch pair is small but CPU-intensive, so Spark must not coalesce the partitions by size.
    num_partitions = min(
        4 * num_batches * num_blocks,
        int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    join_inputs = (
        index.withColumn("batch", _explode_buckets(num_batches)),
        batches_df.withColumn("block", _explode_buckets(num_blocks)),
    )
    left_df, right_df = (
        df.repartition(num_partitions, "block", "batch") for df in join_inputs
    )
    pairs_df = left_df.join(right_df, ["block", "batch"]).select(
        "ids", "lows", "slices", "queries"
    )
    candidates_df = map_batches(
        pairs_df, search_blocks, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(col("rank") <= k)
