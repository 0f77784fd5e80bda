"""Weighted scorecard for employee turnover risk.

The score is a weighted mean of five factors, each scaled from 0 to 1. All factors are returned for
explainability. No historical attrition data is required. The score ranks employees; it is not a probability.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, coalesce, col, lit, struct, when

from rostermark.catalog import query
from rostermark.domain import MARKET_KEYS, NATIONAL
from rostermark.functions.numbers import clamp, coalesce_zero, ratio
from rostermark.pay.position import add_market_counts
from rostermark.sources.entities import distinct_staff
from rostermark.sources.inputs import Inputs

WEIGHTS = {
    "pay_lag": 0.35,
    "better_offers": 0.25,
    "tenure": 0.2,
    "vacancy_growth": 0.1,
    "openings": 0.1,
}

# Minimum scores for the High and Medium risk bands.
HIGH_FROM = 60
MEDIUM_FROM = 40

# Annual salaries below this threshold are treated as hourly or daily rates entered in the wrong field.
MIN_YEARLY_SALARY = 1_000
# Shortfall against the median salary and annual vacancy growth at which those factors saturate at 1.
FULL_PAY_LAG = 0.3
FULL_VACANCY_GROWTH = 0.3
# Job mobility peaks at this tenure, then decays exponentially with this half-life (both in years).
PEAK_TENURE = 2.0
TENURE_HALF_LIFE = 6.0
# Pseudocount for additive smoothing. Half count as better paid, pulling markets with few adverts towards 0.5.
PRIOR_ADVERTS = 4


def _join_with_national_fallback(
    staff: DataFrame, published: DataFrame, figure: str
) -> DataFrame:
    """Join the ``figure`` column by market, falling back to the occupation's national value."""
    national_df = published.where(col("region") == NATIONAL).select(
        "soc_code", col(figure).alias("national")
    )
    joined_df = staff.join(
        published.select(*MARKET_KEYS, figure), MARKET_KEYS, "left"
    ).join(national_df, "soc_code", "left")
    return joined_df.withColumn(figure, coalesce(figure, "national")).drop("national")


def _build_risk_factors() -> dict[str, Column]:
    tenure_years = col("tenure_years").cast("double")
    advert_count = col("market_adverts")
    tenure_ramp = 0.5 + 0.5 * tenure_years / PEAK_TENURE
    tenure_decay = F.pow(0.5, (tenure_years - PEAK_TENURE) / TENURE_HALF_LIFE)
    better_paid_share = (col("better_paid_adverts") + PRIOR_ADVERTS / 2) / (
        advert_count + PRIOR_ADVERTS
    )
    return {
        "pay_lag": clamp(
            (1 - ratio("salary", "median_salary")) / FULL_PAY_LAG, 0.0, 1.0
        ),
        "better_offers": when(advert_count > 0, better_paid_share),
        "tenure": when(tenure_years >= PEAK_TENURE, tenure_decay).when(
            tenure_years >= 0, tenure_ramp
        ),
        "vacancy_growth": clamp(
            0.5 + 0.5 * col("growth_rate").cast("double") / FULL_VACANCY_GROWTH,
            0.0,
            1.0,
        ),
        "openings": ratio(advert_count, advert_count + col("market_staff")),
    }


def turnover_risk(
    employees_df: DataFrame,
    postings_df: DataFrame,
    salary_benchmarks_df: DataFrame,
    vacancy_benchmarks_df: DataFrame,
    weights: Mapping[str, float] = WEIGHTS,
) -> DataFrame:
    """Return one row per employee with risk factors, ``risk_score`` (0 to 100), risk band and main factor.

    Factors that cannot be computed are null and excluded from the mean. ``evidence`` is the fraction
    of the total weight covered by non-null factors.
    """
    valid_salary = when(col("salary") >= MIN_YEARLY_SALARY, col("salary")).alias(
        "salary"
    )
    attribute_cols = ["department", "job_title", *MARKET_KEYS]
    factors_df = (
        add_market_counts(
            distinct_staff(employees_df, *attribute_cols, valid_salary, "tenure_years"),
            postings_df,
        )
        .transform(
            _join_with_national_fallback,
            salary_benchmarks_df.where(col("median_salary") > 0),
            "median_salary",
        )
        .transform(_join_with_national_fallback, vacancy_benchmarks_df, "growth_rate")
        .select(
            "employee_id",
            *attribute_cols,
            *(factor.alias(name) for name, factor in _build_risk_factors().items()),
        )
    )

    contributions = {
        name: coalesce_zero(col(name) * weight) for name, weight in weights.items()
    }
    non_null_weight = sum(
        col(name).isNotNull().cast("int") * weight for name, weight in weights.items()
    )
    main_factor = array_max(
        array(
            *(
                struct(value, lit(name).alias("name"))
                for name, value in contributions.items()
            )
        )
    )
    score = col("risk_score")
    band = (
        when(score >= HIGH_FROM, "High")
        .when(score >= MEDIUM_FROM, "Medium")
        .when(score >= 0, "Low")
    )
    return factors_df.withColumn(
        "risk_score", ratio(sum(contributions.values()) * 100, non_null_weight)
    ).withColumns(
        {
            "risk_band": band,
            "main_factor": when(score > 0, main_factor["name"]),
            "evidence": non_null_weight / sum(weights.values()),
        }
    )


@query
def score_turnover_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each employee's turnover risk from pay lag, better offers, tenure and market demand."""
    inputs = Inputs(spark, data_dir)
    return turnover_risk(
        inputs.employees,
        inputs.job_postings,
        inputs.salary_benchmarks,
        inputs.vacancy_benchmarks,
    )
