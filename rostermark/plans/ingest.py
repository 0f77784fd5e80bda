"""Ingest raw responses and extracts into typed tables. Invalid input is quarantined without failing the job."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rostermark.catalog import query
from rostermark.operators.joins import union_by_name
from rostermark.plans.warehouse import Warehouse
from rostermark.sources.api_pages import (
    select_adverts,
    parse_pages,
    select_unreadable_pages,
)
from rostermark.sources.files import publish_csv, publish_json
from rostermark.sources.inputs import Inputs
from rostermark.sources.roster_lines import (
    OK,
    select_accepted_lines,
    parse_roster_lines,
    select_rejected_lines,
)
from rostermark.sources.schemas import EMPLOYEES
from rostermark.sources.scratch import cached
from rostermark.sources.wage_responses import wage_observations

log = logging.getLogger(__name__)


def ingest_pages(pages_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace ``api_postings.csv`` with the pages' adverts, and quarantine and report unreadable pages."""
    with cached(parse_pages(pages_df)) as parsed_df:
        malformed_count = warehouse.quarantine(
            "api_postings", select_unreadable_pages(parsed_df)
        ).count()
        if malformed_count:
            log.warning(
                "%d unreadable API pages are in the quarantine of %s",
                malformed_count,
                warehouse.folder,
            )
        return publish_csv(
            select_adverts(parsed_df).drop("search_term", "fetched_at"),
            f"{warehouse.folder}/api_postings.csv",
        )


def ingest_lines(lines_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Stage valid roster lines, quarantine invalid ones, and return each line's status and parsed record."""
    with cached(parse_roster_lines(lines_df)) as parsed_df:
        accepted_df = warehouse.store(
            "stg_roster_updates", select_accepted_lines(parsed_df)
        ).withColumn("status", lit(OK))
        rejected_df = warehouse.quarantine(
            "stg_roster_updates", select_rejected_lines(parsed_df)
        ).withColumnRenamed("reason", "status")
    return union_by_name([accepted_df, rejected_df]).select(
        "line_id", "status", *EMPLOYEES.names
    )


def land_observations(responses_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the ``wage_observations`` directory with one JSON record per observation and read it back."""
    return publish_json(
        wage_observations(responses_df).drop("fetched_at"),
        f"{warehouse.folder}/wage_observations",
    )


@query
def ingest_api_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten raw search API pages into posting rows and overwrite the postings CSV."""
    return ingest_pages(
        Inputs(spark, data_dir).spread("posting_pages"), Warehouse.at(spark, output_dir)
    )


@query
def ingest_roster_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw roster lines into a typed staging table and quarantine invalid lines with a reason."""
    return ingest_lines(
        Inputs(spark, data_dir).spread("roster_lines"), Warehouse.at(spark, output_dir)
    )


@query
def land_wage_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract wage observations from raw statistics responses and write them as JSON records."""
    return land_observations(
        Inputs(spark, data_dir).wage_responses, Warehouse.at(spark, output_dir)
    )
