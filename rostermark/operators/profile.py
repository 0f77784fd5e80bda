"""Exact profiling statistics for tables and columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    length,
    lit,
    posexplode,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import StringType, StructField, TimestampType

from rostermark.functions.numbers import coalesce_zero
from rostermark.operators.joins import union_by_name


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of ``table_name`` and ``row_count`` per table."""
    return union_by_name(
        df.agg(F.count("*").alias("row_count")).select(
            lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    )


def create_row_counts_df(
    spark: SparkSession, counts: Mapping[str, int | None]
) -> DataFrame:
    """Create a DataFrame of ``table_name`` and ``row_count`` from precomputed counts."""
    entries = (
        struct(lit(name), lit(count).cast("bigint")) for name, count in counts.items()
    )
    typed_entries = array(*entries).cast(
        "array<struct<table_name: string, row_count: bigint>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_entries))


def _cast_to_string(field: StructField) -> Column:
    # Distinct timestamps can format identically when daylight saving time ends, so compare epoch microseconds.
    is_timestamp = isinstance(field.dataType, TimestampType)
    return (unix_micros(field.name) if is_timestamp else col(field.name)).cast("string")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return row, null and distinct counts per column, plus the total length of string columns.

    The table is scanned once, and equal values are partially aggregated before the shuffle.
    """
    fields = df.schema.fields
    unpivoted = df.select(
        posexplode(array(*map(_cast_to_string, fields))).alias("at", "value")
    )
    value_counts = unpivoted.groupBy("at", "value").agg(F.count("*").alias("copies"))
    all_columns = df.sparkSession.range(len(fields), numPartitions=1).select(
        col("id").cast("int").alias("at")
    )

    column_index = col("at")
    value = col("value")
    frequency = col("copies")
    is_string = column_index.isin(
        [index for index, field in enumerate(fields) if field.dataType == StringType()]
    )
    stats = (
        union_by_name([value_counts, all_columns])
        .groupBy("at")
        .agg(
            lit(df.columns)[column_index].alias("column_name"),
            coalesce_zero(F.sum(frequency)).alias("row_count"),
            coalesce_zero(F.sum(when(value.isNull(), frequency))).alias("null_count"),
            F.count(value).alias("distinct_count"),
            when(is_string, coalesce_zero(F.sum(length(value) * frequency))).alias(
                "total_chars"
            ),
        )
    )
    return stats.drop("at")
