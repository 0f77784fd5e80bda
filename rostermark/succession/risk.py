"""Succession risk per role.

The report's score uses internal data only: it is the mean of two percentages, staff near retirement
and older staff without a successor. The view's score weights each of those at 40 percent and national
vacancy pressure, a proxy for how hard a replacement would be to hire, at 20 percent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    desc,
    desc_nulls_last,
    when,
)

from rostermark.catalog import query
from rostermark.dimensions.taxonomy import soc_taxonomy
from rostermark.domain import NATIONAL, ROLE_KEYS
from rostermark.functions.numbers import exact, percentage, divide_and_round
from rostermark.functions.staff import lacks_successor, is_near_retirement
from rostermark.operators.ranking import top
from rostermark.sources.inputs import Inputs

ROLE_COUNT_COLUMNS = [
    "total_employees",
    "age_55_plus_count",
    "critical_no_successor_count",
]

# Component weights of the market-weighted score, in percent.
RETIREMENT_WEIGHT = 40
NO_SUCCESSOR_WEIGHT = 40
PRESSURE_WEIGHT = 20

# National vacancies per pressure point, and the cap on pressure points.
VACANCIES_PER_POINT = 150
MAX_PRESSURE = 100


def compute_role_counts(employees: DataFrame) -> DataFrame:
    """Count all employees, those near retirement and those without a successor for each role."""
    counts = [F.count("*"), count_if(is_near_retirement()), count_if(lacks_successor())]
    return employees.groupBy(*ROLE_KEYS).agg(
        *(count.alias(name) for count, name in zip(counts, ROLE_COUNT_COLUMNS))
    )


def internal_risk_score() -> Column:
    """Return the internal risk score expression for the output of :func:`compute_role_counts`."""
    total, retiring, no_successor = map(col, ROLE_COUNT_COLUMNS)
    return percentage(retiring + no_successor, total * 2)


def _market_risk_score() -> Column:
    """Sum the three weighted components over a common denominator so that only the result is rounded."""
    total, retiring, no_successor = map(exact, ROLE_COUNT_COLUMNS)
    vacancies = col("national_vacancies_2024")
    cap = VACANCIES_PER_POINT * MAX_PRESSURE
    retirement_pct_tenths = exact(F.round(percentage(retiring, total) * 10))
    capped_vacancies = when(vacancies > cap, cap).otherwise(vacancies)
    weighted_sum = (
        retirement_pct_tenths * total * (RETIREMENT_WEIGHT * VACANCIES_PER_POINT)
        + no_successor * (100 * NO_SUCCESSOR_WEIGHT * 10 * VACANCIES_PER_POINT)
        + capped_vacancies * total * (PRESSURE_WEIGHT * 10)
    )
    return divide_and_round(
        weighted_sum, total * (100 * 10 * VACANCIES_PER_POINT), places=1
    )


def succession_risk(employees: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return the internal risk score of each role in the taxonomy, in descending order."""
    scored = (
        compute_role_counts(employees)
        .join(taxonomy, "soc_code")
        .select(
            *ROLE_KEYS,
            "category",
            "total_employees",
            col("age_55_plus_count").alias("retirement_risk_count_5yr"),
            percentage("age_55_plus_count", "total_employees").alias(
                "retirement_risk_pct"
            ),
            "critical_no_successor_count",
            internal_risk_score().alias("composite_succession_risk_score"),
        )
    )
    return scored.orderBy(desc("composite_succession_risk_score"), *ROLE_KEYS)


def get_national_vacancies(vacancy_benchmarks: DataFrame) -> DataFrame:
    """Return each occupation's national vacancy count and annual growth percentage."""
    return vacancy_benchmarks.where(col("region") == NATIONAL).select(
        "soc_code",
        col("vacancies_2024").alias("national_vacancies_2024"),
        F.round(col("growth_rate") * 100, 1).cast("double").alias("vacancy_growth_pct"),
    )


def compute_market_succession_risk(
    employees: DataFrame, vacancy_benchmarks: DataFrame
) -> DataFrame:
    """Compute each role's market-weighted risk score, which is null without a national vacancy count."""
    roles = compute_role_counts(employees).join(
        get_national_vacancies(vacancy_benchmarks), "soc_code", "left"
    )
    return roles.select(
        *ROLE_KEYS,
        "total_employees",
        "age_55_plus_count",
        percentage("age_55_plus_count", "total_employees").alias(
            "pct_retirement_risk_5yr"
        ),
        "critical_no_successor_count",
        "national_vacancies_2024",
        "vacancy_growth_pct",
        _market_risk_score().alias("composite_risk_score"),
    )


def get_riskiest_roles(market_risk: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top ``limit`` rows of :func:`compute_market_succession_risk` by score."""
    metric_cols = [
        "total_employees",
        "pct_retirement_risk_5yr",
        "critical_no_successor_count",
        "composite_risk_score",
    ]
    sort_order = [
        desc_nulls_last("composite_risk_score"),
        *map(asc_nulls_last, ROLE_KEYS),
    ]
    return top(market_risk.select(*ROLE_KEYS, *metric_cols), limit, *sort_order)


@query
def succession_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each role by its share of staff near retirement and without a successor, highest risk first."""
    inputs = Inputs(spark, data_dir)
    return succession_risk(inputs.employees, soc_taxonomy(inputs.occupations))


@query
def succession_risk_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return succession risk weighted by national vacancies and register it as a temp view of the same name."""
    inputs = Inputs(spark, data_dir)
    risk = compute_market_succession_risk(inputs.employees, inputs.vacancy_benchmarks)
    risk.createOrReplaceTempView("succession_risk_view")
    return risk


@query
def top_succession_risk_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five roles with the highest market-weighted succession risk."""
    inputs = Inputs(spark, data_dir)
    return get_riskiest_roles(
        compute_market_succession_risk(inputs.employees, inputs.vacancy_benchmarks)
    )
