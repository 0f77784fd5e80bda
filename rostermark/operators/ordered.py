"""Running totals, exact medians and as-of joins that avoid sorting a skewed group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, greatest, last, lit, log2, struct

from rostermark.operators.joins import union_by_name
from rostermark.sources.scratch import materialise_to_scratch

_BANDS_PER_DOUBLING = 16


def magnitude_band(value_column: str) -> Column:
    """Return a non-decreasing, log-scale band index. Above 1, each band is about 4% wide."""
    return floor(
        log2(greatest(col(value_column).cast("double"), lit(1.0))) * _BANDS_PER_DOUBLING
    )


def add_running_totals(
    df: DataFrame,
    group_keys: Sequence[str],
    order_column: str,
    band: Column,
    *sum_columns: str,
) -> DataFrame:
    """Add each group's inclusive running sum (``running_<name>``) and total (``total_<name>``) for ``sum_columns``.

    ``band`` splits each group into ranges, and rows are ordered by band and then ``order_column``. Each
    band is summed independently and offset by the preceding bands' totals. Group keys must not be null.
    """
    band_keys = [*group_keys, "band"]
    banded_df = materialise_to_scratch(df.withColumn("band", band), "stretches")
    group_window = Window.partitionBy(*group_keys)
    band_window = Window.partitionBy(*band_keys).orderBy(order_column)
    band_totals = banded_df.groupBy(*band_keys).agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )
    offsets = band_totals.select(
        *band_keys,
        *(
            (F.sum(name).over(group_window.orderBy("band")) - col(name)).alias(
                f"before_{name}"
            )
            for name in sum_columns
        ),
        *(
            F.sum(name).over(group_window).alias(f"total_{name}")
            for name in sum_columns
        ),
    )
    band_running_totals = banded_df.withColumns(
        {f"within_{name}": F.sum(name).over(band_window) for name in sum_columns}
    )
    return band_running_totals.join(offsets, band_keys).select(
        *df.columns,
        *(
            (col(f"before_{name}") + col(f"within_{name}")).alias(f"running_{name}")
            for name in sum_columns
        ),
        *(f"total_{name}" for name in sum_columns),
    )


def compute_exact_medians(
    df: DataFrame, group_keys: Sequence[str], value_column: str
) -> DataFrame:
    """Compute the count (``size``) and exact ``median`` of each group's non-null values from their histogram."""
    histogram = (
        df.where(col(value_column).isNotNull())
        .groupBy(*group_keys, value_column)
        .count()
    )
    cumulative_df = add_running_totals(
        histogram, group_keys, value_column, magnitude_band(value_column), "count"
    )
    running_count = col("running_count")
    total_count = col("total_count")
    median_rows = cumulative_df.where(
        ((running_count - col("count")) * 2 <= total_count)
        & (running_count * 2 >= total_count)
    )
    return median_rows.groupBy(*group_keys).agg(
        F.max(total_count).alias("size"), avg(value_column).alias("median")
    )


def join_as_of(
    df: DataFrame, history: DataFrame, key: str, date_column: str, valid_from: str
) -> DataFrame:
    """Left join each row to its key's latest ``history`` record with ``valid_from`` on or before ``date_column``.

    The match is computed once per distinct key and date, then joined back to ``df``.
    """
    history_columns = [name for name in history.columns if name != key]
    versions = history.select(
        key, col(valid_from).alias(date_column), struct(*history_columns).alias("entry")
    )
    timeline = union_by_name(
        [
            versions,
            df.select(key, date_column).distinct().withColumn("asked", lit(True)),
        ]
    )
    as_of_window = Window.partitionBy(key).orderBy(date_column)
    effective_versions = timeline.withColumn(
        "entry", last("entry", ignorenulls=True).over(as_of_window)
    ).where("asked")
    return df.join(effective_versions, [key, date_column], "left").select(
        *df.columns, "entry.*"
    )
