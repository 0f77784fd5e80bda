"""Deduplicate rows, keeping the latest per key."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct


def get_latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    columns: Sequence[str] | None = None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return ``columns`` (all by default) from the latest row per key, as sorted by ``order``.

    ``also`` adds aggregates over all rows for the key. Using an aggregation instead of a window reduces
    each task's output to one row per key before the shuffle, regardless of the number of duplicates.
    """
    if columns is None:
        columns = [name for name in rows.columns if name not in keys]
    latest_row = max_by(struct(*columns), struct(*order)).alias("winner")
    aggregated_df = rows.groupBy(*keys).agg(latest_row, *also)
    return aggregated_df.select(
        *keys, "winner.*", *aggregated_df.columns[len(keys) + 1 :]
    )


def latest_in_batches(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate within each Arrow batch, keeping the latest row per key as sorted by ``order``.

    Stateful streams have no map-side combine, so this stateless step reduces skew before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by([(name, "ascending") for name in order])
            indexed_keys = pa.table(sorted_batch.select(keys)).append_column(
                "place", pa.array(np.arange(len(batch)))
            )
            yield sorted_batch.take(
                indexed_keys.group_by(keys)
                .aggregate([("place", "max")])["place_max"]
                .to_numpy()
            )

    return rows.mapInArrow(deduplicate_batches, rows.schema)
