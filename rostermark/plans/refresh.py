"""Full refresh pipeline, from raw inputs to reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rostermark.catalog import query
from rostermark.operators.joins import union_by_name
from rostermark.operators.profile import create_row_counts_df, count_table_rows
from rostermark.plans.reports import write_reports
from rostermark.plans.staging import STAGED_INPUTS, stage, get_staging_sources
from rostermark.plans.star_schema import (
    COPIED_INPUTS,
    build_derived_dimensions,
    export_star,
    load_star,
)
from rostermark.plans.verification import verify
from rostermark.plans.warehouse import Warehouse
from rostermark.skills.mining import extract_skills, read_descriptions
from rostermark.sources.inputs import Inputs

log = logging.getLogger(__name__)


def refresh(inputs: Inputs, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Extract skills, stage inputs, build the star schema, verify and write reports. Return row counts by stage.

    Each step overwrites its outputs and never reads those of a previous run, so an interrupted run
    can be recovered by rerunning. A missing input raises before anything is overwritten. A hard
    verification failure raises before reports are written, leaving the previous reports intact.
    """
    inputs.require(
        *STAGED_INPUTS,
        "job_descriptions",
        "skill_terms",
        "occupations",
        "region_factors",
    )

    log.info("Mining skills and staging the inputs of %s", inputs.folder)
    sources = get_staging_sources(inputs)
    sources["stg_extracted_skills"] = extract_skills(
        read_descriptions(inputs), inputs.skill_terms
    )
    staging_tables, views = stage(sources, warehouse)

    log.info("Exporting and loading the star schema")
    copied_tables = {
        name: staging_tables[f"stg_{source}"] for name, source in COPIED_INPUTS.items()
    }
    export_star(
        copied_tables
        | build_derived_dimensions(inputs, staging_tables["stg_extracted_skills"]),
        warehouse,
    )
    star_tables = load_star(warehouse)

    log.info("Verifying the warehouse")
    verify(staging_tables, views).raise_for_failures()

    log.info("Writing the reports to %s", warehouse.folder)
    report_counts_df = create_row_counts_df(
        warehouse.spark, write_reports(star_tables, warehouse)
    )
    return {
        "staging": count_table_rows(staging_tables),
        "view": count_table_rows(views),
        "star": count_table_rows(star_tables),
        "report": report_counts_df,
    }


@query
def full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline from raw inputs to the five reports and return each output's row count."""
    counts_by_stage = refresh(Inputs(spark, data_dir), Warehouse.at(spark, output_dir))
    return union_by_name(
        counts_df.select(
            col("table_name").alias("output_name"),
            lit(stage_name).alias("stage"),
            "row_count",
        )
        for stage_name, counts_df in counts_by_stage.items()
    )
