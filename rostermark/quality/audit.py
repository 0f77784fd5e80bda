"""Data quality audit of an exported star schema before a dashboard loads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rostermark.catalog import query
from rostermark.operators.joins import union_by_name
from rostermark.plans.star_schema import (
    STAR_SCHEMAS,
    export_inputs,
    get_star_table_path,
)
from rostermark.plans.warehouse import Warehouse
from rostermark.quality.suites import (
    build_dimension_suites,
    build_postings_suite,
    build_roster_suite,
)
from rostermark.sources.files import read_csv
from rostermark.sources.filesystem import is_complete
from rostermark.sources.inputs import Inputs


def audit_export(warehouse: Warehouse) -> DataFrame:
    """Return the exported CSV values that fail a quality check. Read-only; empty strings are treated as null.

    Raises :class:`FileNotFoundError` if an audited table is missing or partially written.
    """

    def read_export(name: str) -> DataFrame:
        path = get_star_table_path(warehouse, name)
        if not is_complete(warehouse.spark, path):
            raise FileNotFoundError(f"There is no complete export of {name} at {path}")
        return read_csv(warehouse.spark, path, STAR_SCHEMAS[name])

    taxonomy = read_export("dim_soc_taxonomy")
    regions = read_export("dim_regions")
    # Duplicate dimension keys are a separate finding; deduplicate so the joins do not fan out fact rows.
    soc_keys = taxonomy.select("soc_code").distinct()
    region_keys = regions.select("region").distinct()
    suites = [
        ("fact_employees", build_roster_suite(read_export("fact_employees"), soc_keys)),
        (
            "fact_market_vacancies",
            build_postings_suite(
                read_export("fact_market_vacancies"), soc_keys, region_keys
            ),
        ),
        *build_dimension_suites(
            taxonomy,
            regions,
            read_export("dim_salary_benchmark"),
            read_export("dim_labor_supply"),
        ),
    ]
    return union_by_name(
        suite.findings().select(lit(name).alias("table_name"), "*")
        for name, suite in suites
    )


@query
def audit_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the star schema and return the offending values for each failed quality check."""
    warehouse = Warehouse.at(spark, output_dir)
    export_inputs(Inputs(spark, data_dir), warehouse)
    return audit_export(warehouse)
