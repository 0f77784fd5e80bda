"""Explode array columns and count item frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count_if,
    posexplode_outer,
    size,
)

from rostermark.functions.columns import ColumnOrName


def with_each_item(rows: DataFrame, items: ColumnOrName, name: str) -> DataFrame:
    """Explode an array into one row per non-null element, with the element as ``name`` and its index as ``at``.

    Uses an outer explode because plain ``explode`` makes Spark filter out empty arrays first, which
    evaluates the array expression twice.
    """
    return rows.select("*", posexplode_outer(items).alias("at", name)).where(
        col(name).isNotNull()
    )


def item_frequencies(documents: DataFrame, items: str, *by: str) -> DataFrame:
    """Compute the document frequency (``documents``) and total ``occurrences`` of each ``item`` in the array ``items``.

    Each array is concatenated with a deduplicated copy before exploding. Both counts are then plain
    sums that can be partially aggregated before the shuffle, without needing document IDs.
    """
    is_occurrence = col("at") < col("length")
    return (
        documents.withColumn("length", size(items))
        .transform(with_each_item, concat(items, array_distinct(items)), "item")
        .groupBy("item", *by)
        .agg(
            count_if(~is_occurrence).alias("documents"),
            count_if(is_occurrence).alias("occurrences"),
        )
    )
