"""Validation checks that run between loading and reporting.

Hard checks detect entirely missing data and fail the refresh. Soft checks compare the headline KPIs
with their expected values; new data can legitimately change those, so they only log a warning.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from rostermark.catalog import query
from rostermark.functions.columns import holds
from rostermark.operators.joins import union_by_name
from rostermark.operators.profile import count_table_rows
from rostermark.plans.staging import build_staging_views
from rostermark.plans.warehouse import Tables
from rostermark.quality import kpis
from rostermark.skills.mining import (
    read_descriptions,
    get_top_descriptions_by_skill_count,
    count_skills,
)
from rostermark.sources.inputs import Inputs
from rostermark.sources.scratch import materialise_to_scratch
from rostermark.succession.risk import get_riskiest_roles

log = logging.getLogger(__name__)

HARD = "hard"
SOFT = "soft"

REQUIRED_INPUTS = (
    "employees",
    "salary_benchmarks",
    "vacancy_benchmarks",
    "labour_supply",
)
VERIFIED_TABLES = tuple(
    f"stg_{name}" for name in (*REQUIRED_INPUTS, "extracted_skills")
)

# Allowed drift in the developer pay gap, in percentage points, before a warning is logged.
GAP_TOLERANCE = 1


class VerificationError(RuntimeError):
    """Raised when a hard check fails and the warehouse should not be used for reporting."""


@dataclass(frozen=True)
class VerificationResult:
    """All check results, plus one error message per failed hard check."""

    outcomes: DataFrame
    hard_failures: list[str]

    def raise_for_failures(self) -> None:
        """Raise :class:`VerificationError` if any hard check failed."""
        if self.hard_failures:
            raise VerificationError("; ".join(self.hard_failures))


def _build_check_results(
    df: DataFrame,
    name: str,
    subject_col: str,
    observed_col: str,
    severity: str,
    condition: Column,
) -> DataFrame:
    return df.select(
        lit(name).alias("check_name"),
        col(subject_col).cast("string").alias("subject"),
        lit(severity).alias("severity"),
        col(observed_col).cast("double").alias("observed"),
    ).withColumn("passed", holds(condition))


def run_warehouse_checks(staging_tables: Tables, views: Tables) -> DataFrame:
    """Return one row per check and subject, with the observed value and whether it passed."""
    gaps_df = views["salary_gap_view"]
    risk_df = views["succession_risk_view"]
    row_counts = count_table_rows(
        {name: staging_tables[f"stg_{name}"] for name in REQUIRED_INPUTS}
    )
    top_descriptions = get_top_descriptions_by_skill_count(
        staging_tables["stg_extracted_skills"]
    )
    developers = gaps_df.where(kpis.is_london_developer())
    engineers = risk_df.where(kpis.is_battery_engineer())

    observed = col("observed")
    is_positive = observed > 0
    meets_minimum = observed >= kpis.BATTERY_MIN_UNCOVERED
    within_tolerance = kpis.is_near_developer_gap(observed, GAP_TOLERANCE)
    return union_by_name(
        [
            _build_check_results(
                row_counts, "table_rows", "table_name", "row_count", HARD, is_positive
            ),
            _build_check_results(
                gaps_df.groupBy("category").count(),
                "category_groups",
                "category",
                "count",
                HARD,
                is_positive,
            ),
            _build_check_results(
                get_riskiest_roles(risk_df),
                "top_risk_staff",
                "rank",
                "total_employees",
                HARD,
                is_positive,
            ),
            _build_check_results(
                top_descriptions,
                "top_skill_count",
                "rank",
                "skills_count",
                HARD,
                is_positive,
            ),
            _build_check_results(
                developers,
                "developer_gap",
                "soc_code",
                "salary_gap_percentage",
                SOFT,
                within_tolerance,
            ),
            _build_check_results(
                engineers,
                "battery_no_successor",
                "soc_code",
                "critical_no_successor_count",
                SOFT,
                meets_minimum,
            ),
        ]
    )


def verify(staging_tables: Tables, views: Tables) -> VerificationResult:
    """Run the checks, logging hard failures as errors and soft failures as warnings."""
    outcomes = materialise_to_scratch(
        run_warehouse_checks(staging_tables, views), "verification"
    )
    failures_by_check = outcomes.where(~col("passed")).groupBy("check_name", "severity")
    # Collect only one row per check, regardless of how many subjects failed.
    summaries = failures_by_check.agg(
        F.count("*"), F.min(struct("subject", "observed"))
    ).collect()
    hard_failures = []
    for name, severity, count, example in sorted(summaries):
        message = f"{name} failed for {count} subject(s), such as {example.subject} with {example.observed}"
        log.log(logging.ERROR if severity == HARD else logging.WARNING, message)
        if severity == HARD:
            hard_failures.append(message)
    return VerificationResult(outcomes, hard_failures)


def verify_inputs(inputs: Inputs) -> VerificationResult:
    """Run the warehouse checks directly on the inputs, without loading the warehouse."""
    staging_tables = {f"stg_{name}": inputs.read(name) for name in REQUIRED_INPUTS}
    staging_tables["stg_extracted_skills"] = count_skills(
        read_descriptions(inputs), inputs.skill_terms
    )
    return verify(staging_tables, build_staging_views(staging_tables))


@query
def verify_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all hard completeness checks and soft KPI checks."""
    return verify_inputs(Inputs(spark, data_dir)).outcomes
