"""Multi-level aggregation in a single pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from rostermark.operators.joins import union_by_name
from rostermark.sources.scratch import materialise_to_scratch


def rollup_levels(
    df: DataFrame, hierarchy: Sequence[str], levels: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate at every depth of ``hierarchy`` in one pass; ``levels`` names them, finest first.

    ``level`` distinguishes a null key from a subtotal. An all-null placeholder row ensures that the
    grand total exists even for empty input, so the aggregates must ignore nulls.
    """
    max_depth = len(hierarchy)
    exploded = df.withColumn("depth", explode(sequence(lit(0), lit(max_depth))))
    with_placeholder = union_by_name(
        [
            exploded,
            df.sparkSession.range(1, numPartitions=1).select(lit(0).alias("depth")),
        ]
    )
    level = array(*map(lit, levels))[max_depth - col("depth")].alias("level")
    group_keys = [
        when(col("depth") > i, col(name)).alias(name)
        for i, name in enumerate(hierarchy)
    ]
    return with_placeholder.groupBy(level, *group_keys).agg(*aggregates)


def item_totals(
    df: DataFrame, group_keys: Sequence[str], items_column: str, **aggregates: Column
) -> DataFrame:
    """Aggregate per group and ``item`` of the array ``items_column``, adding group totals as ``group_<name>``.

    A null item is appended to every row so that one aggregation computes both levels. The result is
    materialised, so the input is scanned once. Groups with null keys are retained.
    """
    exploded = df.withColumn(
        "item", explode(array_append(items_column, None))
    ).withColumn("group", struct(*group_keys))
    totals = exploded.groupBy("group", "item").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    totals = materialise_to_scratch(totals, "item-totals")
    is_group_total = col("item").isNull()
    group_totals = totals.where(is_group_total).select(
        "group", *(col(name).alias(f"group_{name}") for name in aggregates)
    )
    return (
        totals.where(~is_group_total)
        .join(group_totals, "group")
        .select("group.*", "*")
        .drop("group")
    )
