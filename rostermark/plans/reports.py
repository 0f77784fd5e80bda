"""Build the five star schema reports and export them as CSV."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rostermark.catalog import query
from rostermark.dimensions.taxonomy import soc_taxonomy
from rostermark.domain import ROLE_KEYS
from rostermark.functions.columns import map_values
from rostermark.market.demand import vacancy_demand
from rostermark.operators.profile import create_row_counts_df
from rostermark.pay.gap import salary_gap
from rostermark.plans.parallel import run_in_parallel
from rostermark.plans.warehouse import Tables, Warehouse
from rostermark.skills.gaps import (
    compute_key_skill_coverage,
    explode_required_skills,
    compute_skills_gap,
)
from rostermark.skills.mining import read_descriptions, extract_unranked_skills
from rostermark.sources.files import read_csv_header, write_csv
from rostermark.sources.inputs import Inputs
from rostermark.succession.risk import succession_risk

log = logging.getLogger(__name__)

REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    "salary_gap_report": lambda tables: salary_gap(
        tables["fact_employees"],
        tables["dim_soc_taxonomy"],
        tables["dim_salary_benchmark"],
    ),
    "succession_risk_report": lambda tables: succession_risk(
        tables["fact_employees"], tables["dim_soc_taxonomy"]
    ),
    "vacancy_demand_report": lambda tables: vacancy_demand(
        tables["fact_market_vacancies"], tables["dim_soc_taxonomy"]
    ),
    "skills_mismatch_report": lambda tables: compute_key_skill_coverage(
        tables["fact_employees"]
    ).orderBy(*ROLE_KEYS),
    "skills_gap_report": lambda tables: compute_skills_gap(
        tables["fact_employees"],
        explode_required_skills(tables["dim_extracted_skills"]),
    ),
}


def get_report_path(warehouse: Warehouse, name: str) -> str:
    """Return a report's CSV directory. Reading its part files in filename order preserves the row order."""
    return f"{warehouse.folder}/reports/{name}.csv"


def write_reports(
    star_tables: Tables, warehouse: Warehouse, names: Iterable[str] = REPORTS
) -> dict[str, int]:
    """Overwrite each named report's CSV and return the row counts. Unknown names are skipped."""
    valid_names = []
    for name in dict.fromkeys(names):
        if name in REPORTS:
            valid_names.append(name)
        else:
            log.warning(
                "Skipping unknown report %s; there are %s", name, ", ".join(REPORTS)
            )
    return run_in_parallel(
        warehouse.spark,
        valid_names,
        lambda name: write_csv(
            REPORTS[name](star_tables), get_report_path(warehouse, name)
        ),
    )


@query
def export_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all five reports as CSV and return each report's row count and header."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    star_tables = {
        "fact_employees": inputs.employees,
        "fact_market_vacancies": inputs.job_postings,
        "dim_salary_benchmark": inputs.salary_benchmarks,
        "dim_soc_taxonomy": soc_taxonomy(inputs.occupations),
        "dim_extracted_skills": extract_unranked_skills(
            read_descriptions(inputs), inputs.skill_terms
        ),
    }
    row_counts = write_reports(star_tables, warehouse)
    headers = run_in_parallel(
        spark,
        row_counts,
        lambda name: ",".join(read_csv_header(spark, get_report_path(warehouse, name))),
    )
    return create_row_counts_df(spark, row_counts).select(
        col("table_name").alias("report_name"),
        "row_count",
        map_values("table_name", headers).alias("header"),
    )
