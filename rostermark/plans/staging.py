"""Staging tables and their views. Staged inputs are typed but otherwise unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rostermark.catalog import query
from rostermark.operators.joins import union_by_name
from rostermark.operators.profile import (
    profile_columns,
    create_row_counts_df,
    count_table_rows,
)
from rostermark.pay.gap import compute_rounded_salary_gap
from rostermark.plans.parallel import run_in_parallel
from rostermark.plans.warehouse import Tables, Warehouse
from rostermark.sources import schemas
from rostermark.sources.inputs import Inputs
from rostermark.succession.risk import compute_market_succession_risk

STAGED_INPUTS = (
    "employees",
    "job_postings",
    "salary_benchmarks",
    "vacancy_benchmarks",
    "labour_supply",
)


def get_staging_sources(inputs: Inputs) -> dict[str, DataFrame]:
    """Return inputs keyed by staging table name. A missing input fails here, before anything is overwritten."""
    return {f"stg_{name}": inputs.read(name) for name in STAGED_INPUTS}


def build_staging_views(staging_tables: Tables) -> dict[str, DataFrame]:
    """Build the salary gap and succession risk views over the staging tables."""
    employees_df = staging_tables["stg_employees"]
    return {
        "salary_gap_view": compute_rounded_salary_gap(
            employees_df, staging_tables["stg_salary_benchmarks"]
        ),
        "succession_risk_view": compute_market_succession_risk(
            employees_df, staging_tables["stg_vacancy_benchmarks"]
        ),
    }


def register_views(staging_tables: Tables) -> dict[str, DataFrame]:
    """Create or replace both temporary views and return them by name."""
    views = build_staging_views(staging_tables)
    for name, view_df in views.items():
        view_df.createOrReplaceTempView(name)
    return views


def stage(sources: Tables, warehouse: Warehouse) -> tuple[Tables, Tables]:
    """Overwrite the staging tables, register their views, and return ``(tables, views)``."""
    staging_tables = run_in_parallel(
        warehouse.spark, sources, lambda name: warehouse.store(name, sources[name])
    )
    return staging_tables, register_views(staging_tables)


@query
def load_staging(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw files into the staging tables and profile each column."""
    staging_tables, _ = stage(
        get_staging_sources(Inputs(spark, data_dir)), Warehouse.at(spark, output_dir)
    )
    return union_by_name(
        profile_columns(df).select(lit(name).alias("table_name"), "*")
        for name, df in staging_tables.items()
    )


@query
def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input table's row count (null if the table is missing) as a pre-load check."""
    inputs = Inputs(spark, data_dir)
    return union_by_name(
        (
            count_table_rows({name: inputs.read(name)})
            if inputs.find(name)
            else create_row_counts_df(spark, {name: None})
        )
        for name in schemas.INPUTS
    )
