"""Join and union helpers.

Tables are only broadcast after a size check. Spark broadcasts a side whose file or shuffle size is
below its threshold, and otherwise runs a shuffle join and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

MAX_BROADCAST_ROWS = 100_000
_NUM_SALT_BUCKETS = 64


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``summary`` aggregated by the join keys.

    Spark cannot split a skewed partition when the other side's aggregation is in the same stage as the join.
    The rebalance hint adds a stage boundary and provides size statistics for a possible broadcast.
    """
    return rows.join(summary.hint("rebalance"), list(keys), how)


def join_per_member(
    rows: DataFrame, summary: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    """Left join a ``summary`` that has at most one narrow row per ``dimension`` member.

    The dimension's row count bounds the summary's size without computing it. A small summary is
    broadcast to avoid shuffling ``rows``; otherwise this falls back to :func:`join_summary`.
    """
    if dimension.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(summary), key, "left")
    return join_summary(rows, summary, [key])


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join a batch or streaming DataFrame to a narrow, static lookup table.

    AQE does not apply to stateful streams, so Spark would not split their skewed partitions. For a
    stream, the lookup is therefore counted and joined on salted keys if it is too large to broadcast.
    """
    if not rows.isStreaming:
        return rows.join(lookup, list(keys), how)
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(keys), how)
    salted_lookup = lookup.withColumn(
        "salt", explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))
    )
    return (
        rows.withColumn("salt", spark_partition_id() % _NUM_SALT_BUCKETS)
        .join(salted_lookup, [*keys, "salt"], how)
        .drop("salt")
    )


def flag_known(rows: DataFrame, dimension: DataFrame, key: str, flag: str) -> DataFrame:
    """Add a boolean ``flag`` column marking rows whose ``key`` exists in ``dimension``. Dimension keys must be unique."""
    dimension_keys = dimension.select(key, lit(True).alias(flag))
    return join_lookup(rows, dimension_keys, [key], "left").select(
        *rows.columns, col(flag).isNotNull().alias(flag)
    )


def filter_known_keys(rows: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` exists in ``dimension``."""
    return join_lookup(rows, dimension.select(key), [key], "left_semi").select(
        *rows.columns
    )


def filter_by_keys_null_safe(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Apply a ``left_semi`` or ``left_anti`` join with null-safe equality on the join keys."""
    other_keys = other_df.select(*(col(key).alias(f"other_{key}") for key in keys))
    return rows.join(
        other_keys, [col(key).eqNullSafe(col(f"other_{key}")) for key in keys], how
    )


def cross_join_dimension(
    rows: DataFrame, dimension: DataFrame, block_size: int = 1_000
) -> DataFrame:
    """Cross join ``rows`` with ``dimension``, for results that require the full Cartesian product.

    The dimension is hashed into blocks of about ``block_size`` rows and equi-joined on block ID, so no
    task has to hold the whole dimension.
    """
    num_blocks = dimension.count() // block_size + 1
    block_id = pmod(xxhash64(*dimension.columns), lit(num_blocks)).alias("block")
    dimension_blocks = dimension.groupBy(block_id).agg(
        collect_list(struct(*dimension.columns)).alias("members")
    )
    replicated_df = rows.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    return replicated_df.join(dimension_blocks, "block").select(
        *rows.columns, inline("members")
    )
