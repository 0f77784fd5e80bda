"""The star schema: two facts and five dimensions, exported as CSV for dashboards and loaded as tables."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, nullif

from rostermark.catalog import query
from rostermark.dimensions.taxonomy import region_dimension, soc_taxonomy
from rostermark.domain import MARKET_KEYS
from rostermark.functions.numbers import coalesce_zero
from rostermark.operators.joins import union_by_name
from rostermark.plans.parallel import run_in_parallel
from rostermark.plans.warehouse import Tables, Warehouse
from rostermark.skills.mining import extract_skills, read_descriptions
from rostermark.sources import schemas
from rostermark.sources.files import read_csv, write_csv
from rostermark.sources.filesystem import is_complete
from rostermark.sources.inputs import Inputs

log = logging.getLogger(__name__)

STAR_SCHEMAS = {
    "fact_employees": schemas.EMPLOYEES,
    "fact_market_vacancies": schemas.JOB_POSTINGS,
    "dim_salary_benchmark": schemas.SALARY_BENCHMARKS,
    "dim_labor_supply": schemas.LABOUR_SUPPLY,
    "dim_soc_taxonomy": schemas.SOC_TAXONOMY,
    "dim_regions": schemas.REGIONS,
    "dim_extracted_skills": schemas.EXTRACTED_SKILLS,
}

# Star schema tables copied unchanged from an input, mapped to their source table.
COPIED_INPUTS = {
    "fact_employees": "employees",
    "fact_market_vacancies": "job_postings",
    "dim_salary_benchmark": "salary_benchmarks",
    "dim_labor_supply": "labour_supply",
}


def build_derived_dimensions(
    inputs: Inputs, extracted_skills_df: DataFrame
) -> dict[str, DataFrame]:
    """Return the three dimensions that are derived rather than copied from an input."""
    return {
        "dim_soc_taxonomy": soc_taxonomy(inputs.occupations),
        "dim_regions": region_dimension(inputs.region_factors),
        "dim_extracted_skills": extracted_skills_df,
    }


def get_star_table_path(warehouse: Warehouse, name: str) -> str:
    """Return the CSV export path for a star schema table."""
    return f"{warehouse.folder}/star/{name}.csv"


def export_star(star_tables: Tables, warehouse: Warehouse) -> None:
    """Overwrite each table's CSV export."""
    run_in_parallel(
        warehouse.spark,
        star_tables,
        lambda name: write_csv(star_tables[name], get_star_table_path(warehouse, name)),
    )


def export_inputs(inputs: Inputs, warehouse: Warehouse) -> None:
    """Build the full star schema from raw inputs and overwrite its CSV exports."""
    copied_tables = {
        name: inputs.spread(source) for name, source in COPIED_INPUTS.items()
    }
    extracted_skills_df = extract_skills(read_descriptions(inputs), inputs.skill_terms)
    export_star(
        copied_tables | build_derived_dimensions(inputs, extracted_skills_df), warehouse
    )


def load_star(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Overwrite each star schema table from its CSV, skipping tables whose export is missing or incomplete."""
    spark, exports = warehouse.spark, {}
    for name, schema in STAR_SCHEMAS.items():
        path = get_star_table_path(warehouse, name)
        if is_complete(spark, path):
            exports[name] = read_csv(spark, path, schema, keep_empty_text=True)
        else:
            log.warning("No complete export at %s; leaving %s as it is", path, name)
    return run_in_parallel(
        spark, exports, lambda name: warehouse.store(name, exports[name])
    )


def _summarise_keys(name: str, df: DataFrame) -> DataFrame:
    key_cols = [key for key in MARKET_KEYS if key in df.columns]

    def count_distinct_values(key: str) -> Column:
        return (
            count_distinct(nullif(key, lit("")))
            if key in key_cols
            else lit(None).cast("bigint")
        )

    key_counts_df = df.groupBy(*key_cols).count()
    return key_counts_df.agg(
        lit(name).alias("table_name"),
        coalesce_zero(F.sum("count")).alias("row_count"),
        count_distinct_values("soc_code").alias("soc_codes"),
        count_distinct_values("region").alias("regions"),
    )


@query
def export_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the star schema as CSV, load it back as tables, and count each table's rows and distinct keys."""
    warehouse = Warehouse.at(spark, output_dir)
    export_inputs(Inputs(spark, data_dir), warehouse)
    return union_by_name(
        _summarise_keys(name, df) for name, df in load_star(warehouse).items()
    )
