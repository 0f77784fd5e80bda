"""Data quality suites for the fact and dimension tables. Every check reports a result even if others fail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rostermark.catalog import query
from rostermark.dimensions.taxonomy import soc_taxonomy
from rostermark.domain import CATEGORIES, NATIONAL, NO_SUCCESSOR
from rostermark.operators import checks
from rostermark.operators.checks import CheckSuite
from rostermark.operators.joins import flag_known, union_by_name
from rostermark.sources.inputs import Inputs

# Expected ranges and values for the roster and region list.
HEADCOUNT_RANGE = (700, 900)
WORKING_AGE_RANGE = (18, 67)
DEPARTMENTS = (
    "Digital Services",
    "Green Energy Projects",
    "Clinical Operations",
    "Corporate Services",
)
RISK_BANDS = ("Low", "Medium", "High")
READINESS_LABELS = (
    "Not Applicable",
    NO_SUCCESSOR,
    "Ready Now",
    "Ready 1-2 Years",
    "Ready 3+ Years",
)
MIN_REGIONS = 9


def build_roster_suite(
    employees: DataFrame,
    taxonomy: DataFrame,
    headcount_range: tuple[int, int] = HEADCOUNT_RANGE,
) -> CheckSuite:
    """Build a single-pass suite checking the roster's row count, completeness, value ranges and occupation codes."""
    return CheckSuite(
        flag_known(employees, taxonomy, "soc_code", "soc_known"),
        row_count=checks.row_count(*headcount_range),
        departments_present=checks.includes("department", DEPARTMENTS),
        employee_id_not_null=checks.not_null("employee_id"),
        age_range=checks.within("age", *WORKING_AGE_RANGE),
        salary_positive=checks.positive("salary"),
        retirement_risk_valid=checks.one_of("retirement_risk", RISK_BANDS),
        succession_readiness_valid=checks.one_of(
            "succession_readiness", READINESS_LABELS
        ),
        soc_code_known=checks.RowCheck("soc_code", col("soc_known")),
    )


def add_known_key_flags(
    postings: DataFrame, taxonomy: DataFrame, regions: DataFrame
) -> DataFrame:
    """Add ``soc_known`` and ``region_known`` flags. Also supports streaming DataFrames."""
    return flag_known(
        flag_known(postings, taxonomy, "soc_code", "soc_known"),
        regions,
        "region",
        "region_known",
    )


def build_postings_suite(
    postings: DataFrame, taxonomy: DataFrame, regions: DataFrame
) -> CheckSuite:
    """Build a single-pass suite checking that the postings have rows, salary data and valid foreign keys."""
    return CheckSuite(
        add_known_key_flags(postings, taxonomy, regions),
        has_rows=checks.row_count(at_least=1),
        salary_min_present=checks.has_any_value("salary_min"),
        salary_max_present=checks.has_any_value("salary_max"),
        soc_code_known=checks.RowCheck("soc_code", col("soc_known")),
        region_known=checks.RowCheck("region", col("region_known")),
    )


def build_dimension_suites(
    taxonomy: DataFrame, regions: DataFrame, benchmarks: DataFrame, supply: DataFrame
) -> list[tuple[str, CheckSuite]]:
    """Return (star schema table name, suite) pairs checking the keys, categories and measures of the four dimensions."""
    salary_suite = CheckSuite(
        benchmarks,
        median_not_null=checks.not_null("median_salary"),
        median_positive=checks.positive("median_salary"),
        hourly_positive=checks.positive("hourly_median"),
    )
    supply_suite = CheckSuite(
        supply,
        employed_not_null=checks.not_null("employed_count"),
        employed_positive=checks.positive("employed_count"),
    )
    region_suite = CheckSuite(
        regions,
        national_region_present=checks.includes("region", [NATIONAL]),
        region_count=checks.row_count(at_least=MIN_REGIONS),
    )
    return [
        ("dim_soc_taxonomy", CheckSuite.unique(taxonomy, "soc_code")),
        (
            "dim_soc_taxonomy",
            CheckSuite(taxonomy, category_valid=checks.one_of("category", CATEGORIES)),
        ),
        ("dim_salary_benchmark", salary_suite),
        ("dim_labor_supply", supply_suite),
        ("dim_regions", region_suite),
    ]


@query
def quality_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all data quality checks on the roster."""
    inputs = Inputs(spark, data_dir)
    return build_roster_suite(inputs.employees, inputs.occupations).outcomes()


@query
def quality_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all data quality checks on the postings."""
    inputs = Inputs(spark, data_dir)
    return build_postings_suite(
        inputs.job_postings, inputs.occupations, inputs.region_factors
    ).outcomes()


@query
def quality_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all data quality checks on the taxonomy, region, pay and supply dimensions."""
    inputs = Inputs(spark, data_dir)
    taxonomy = soc_taxonomy(inputs.occupations)
    suites = build_dimension_suites(
        taxonomy, inputs.region_factors, inputs.salary_benchmarks, inputs.labour_supply
    )
    return union_by_name(suite.outcomes() for _, suite in suites)
