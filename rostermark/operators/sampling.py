"""Deterministic fixed-size sampling, independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence, xxhash64

from rostermark.operators.joins import join_summary

_COPIES_PER_CHUNK = 100_000


def sample_deterministically(
    df: DataFrame, keys: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Return a uniform sample of ``size`` rows without replacement, or all rows if there are fewer.

    The ``keys`` must be non-null, and rows with equal keys must be exact duplicates. Each row is
    hashed on the seed, its keys and its duplicate index, and the lowest hashes are selected. Only
    the key columns are shuffled, and duplicates of a hot key are numbered in chunks across tasks.
    """
    key_counts = df.groupBy(*keys).agg(count("*").alias("copies"))
    chunk_starts = sequence(lit(1), "copies", lit(_COPIES_PER_CHUNK))
    chunks = key_counts.withColumn("start", explode(chunk_starts)).hint("rebalance")
    duplicate_indices = sequence(
        "start", least("copies", col("start") + (_COPIES_PER_CHUNK - 1))
    )
    candidates = chunks.select(*keys, explode(duplicate_indices).alias("copy"))
    sampled_keys = candidates.orderBy(
        xxhash64(lit(seed), *keys, "copy"), *keys, "copy"
    ).limit(size)
    sample_counts = sampled_keys.groupBy(*keys).agg(count("*").alias("times"))
    sampled_rows = join_summary(df, sample_counts, keys, "inner").distinct()
    return sampled_rows.withColumn("draw", explode(sequence(lit(1), "times"))).select(
        *df.columns
    )
