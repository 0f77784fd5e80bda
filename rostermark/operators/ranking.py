"""Top-N ranking, overall and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from rostermark.functions.columns import ColumnOrName


def top(rows: DataFrame, count: int, *order: ColumnOrName) -> DataFrame:
    """Return the top ``count`` rows with their ``rank``. Only each partition's top rows are shuffled."""
    top_rows = rows.orderBy(*order).limit(count)
    return top_rows.select(row_number().over(Window.orderBy(*order)).alias("rank"), "*")


def top_per_group(
    rows: DataFrame, groups: Sequence[str], count: int, *order: ColumnOrName
) -> DataFrame:
    """Return the top ``count`` rows of each group with their ``rank``.

    Spark also applies the limit before the shuffle, so each task sends at most
    ``count`` rows for a hot key.
    """
    rank = row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return rows.withColumn("rank", rank).where(col("rank") <= count)
