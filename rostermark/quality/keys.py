"""Key diagnostics for failed checks: orphan foreign keys and duplicate keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from rostermark.catalog import query
from rostermark.domain import NATIONAL
from rostermark.functions.columns import map_values
from rostermark.functions.text import normalise_text
from rostermark.operators.joins import union_by_name
from rostermark.sources.inputs import Inputs

_TABLES_WITH_MARKET = (
    "employees",
    "job_postings",
    "salary_benchmarks",
    "labour_supply",
)

# Lowercase aliases that source feeds use for known regions.
REGION_ALIASES = {"uk": NATIONAL.lower()}


def _members(dimensions: Mapping[str, DataFrame], value_col: str) -> DataFrame:
    return union_by_name(
        df.select(lit(key), key).toDF("column_name", value_col)
        for key, df in dimensions.items()
    )


def find_orphan_keys(
    tables: Mapping[str, DataFrame], dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return key values missing from their dimension, including nulls, per table and key column.

    ``dimensions`` maps each key column to its dimension. Each table is scanned once for all keys.
    """
    join_keys = ["column_name", "orphan_value"]
    foreign_keys = union_by_name(
        df.select(lit(name).alias("table_name"), *dimensions)
        for name, df in tables.items()
    )
    counts = (
        foreign_keys.unpivot("table_name", None, *join_keys)
        .groupBy("table_name", *join_keys)
        .agg(count("*").alias("row_count"))
    )
    return counts.join(
        _members(dimensions, "orphan_value"), join_keys, "left_anti"
    ).select(*counts.columns)


def _normalise_key(key: str) -> Column:
    """Normalise region aliases and data entry or spreadsheet artefacts: case, spaces, trailing ``.0``, leading zeros."""
    return coalesce(
        map_values(normalise_text(key), REGION_ALIASES),
        regexp_replace(normalise_text(key), r"^0+|\.0+$", ""),
    )


def add_suggested_values(
    orphans_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``suggested_value`` to :func:`find_orphan_keys` output where exactly one dimension key matches after normalisation."""
    grouped_members = _members(dimensions, "member").groupBy(
        "column_name", _normalise_key("member").alias("form")
    )
    suggestions = grouped_members.agg(
        when(count("*") == 1, F.min("member")).alias("suggested_value")
    )
    joined_df = orphans_df.withColumn("form", _normalise_key("orphan_value")).join(
        suggestions, ["column_name", "form"], "left"
    )
    return joined_df.select(*orphans_df.columns, "suggested_value")


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys with their total and distinct row counts.

    Rows are compared by their SHA-256 digest to avoid shuffling long text.
    """
    digest = unhex(sha2(to_json(struct(*df.columns)), 256))
    return (
        df.groupBy(col(key).alias("key_value"), digest)
        .count()
        .groupBy("key_value")
        .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_versions"))
        .where(col("row_count") > 1)
    )


def _get_dimensions(inputs: Inputs) -> dict[str, DataFrame]:
    return {"soc_code": inputs.occupations, "region": inputs.region_factors}


@query
def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occupation codes and regions used in facts and benchmarks but missing from the dimensions."""
    inputs = Inputs(spark, data_dir)
    return find_orphan_keys(
        {name: inputs.read(name) for name in _TABLES_WITH_MARKET},
        _get_dimensions(inputs),
    )


@query
def orphan_key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan occupation codes and regions with suggested corrections."""
    return add_suggested_values(
        orphan_keys(spark, data_dir), _get_dimensions(Inputs(spark, data_dir))
    )


@query
def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate employee and advert IDs, distinguishing exact duplicates from conflicting versions."""
    inputs = Inputs(spark, data_dir)
    duplicates = {
        "employees": find_duplicate_keys(inputs.employees, "employee_id"),
        "job_postings": find_duplicate_keys(
            inputs.job_postings.drop("fetched_at"), "job_id"
        ),
    }
    return union_by_name(
        df.select(lit(name).alias("table_name"), "*") for name, df in duplicates.items()
    )
