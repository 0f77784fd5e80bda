"""Regional benchmarks modelled from national planning figures, for use where none are published.

All arithmetic uses decimals. Annual salaries, vacancy counts and headcounts are truncated to integers.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function, coalesce, col, greatest, lit, when

from rostermark.catalog import query
from rostermark.dimensions.taxonomy import occupation_category
from rostermark.domain import GREEN_ENERGY, HEALTHCARE, NATIONAL, TECH
from rostermark.functions.columns import map_values
from rostermark.functions.numbers import divide_and_round
from rostermark.operators.joins import cross_join_dimension
from rostermark.sources.files import publish_csv
from rostermark.sources.inputs import Inputs
from rostermark.sources.scratch import create_scratch_path

# Defaults used to fill null occupation and region values.
DEFAULT_ASSUMPTIONS = {
    "base_salary": 40_000,
    "base_vacancies": 2_000,
    "national_employment": 50_000,
    "annual_graduates": 1_000,
    "retirement_rate": Decimal("0.15"),
    "pay_multiplier": Decimal("1.0"),
    "vacancy_weight": Decimal("0.1"),
    "employment_share": Decimal("0.08"),
}

# Year-on-year vacancy growth and jobseekers per employed person, by sector.
VACANCY_TREND = {
    TECH: Decimal("-0.12"),
    GREEN_ENERGY: Decimal("0.18"),
    HEALTHCARE: Decimal("0.05"),
}
UNEMPLOYMENT_RATE = {
    TECH: Decimal("0.024"),
    GREEN_ENERGY: Decimal("0.018"),
    HEALTHCARE: Decimal("0.012"),
}

MEAN_TO_MEDIAN_RATIO = Decimal("1.12")
HOURS_PER_YEAR = int(52 * 37.5)
MIN_REGIONAL_VACANCIES = 5

_GRAIN_COLUMNS = ["soc_code", "soc_title", "category", "region"]


def _build_occupation_region_grid(
    occupations: DataFrame, region_factors: DataFrame
) -> DataFrame:
    """Cross join specialist occupations with regions and fill nulls from :data:`DEFAULT_ASSUMPTIONS`."""
    specialists = occupations.where(~col("is_corporate")).withColumn(
        "category", occupation_category()
    )
    grid = cross_join_dimension(specialists, region_factors)
    return grid.withColumns(
        {
            name: coalesce(name, lit(value))
            for name, value in DEFAULT_ASSUMPTIONS.items()
        }
    )


def _truncate_to_bigint(value: Column) -> Column:
    return value.cast("bigint")


def estimate_salaries(occupations: DataFrame, region_factors: DataFrame) -> DataFrame:
    """Estimate median, mean and hourly pay from the national base salary and the regional multiplier."""
    median = _truncate_to_bigint(col("base_salary") * col("pay_multiplier"))
    return _build_occupation_region_grid(occupations, region_factors).select(
        *_GRAIN_COLUMNS,
        median.alias("median_salary"),
        _truncate_to_bigint(median * MEAN_TO_MEDIAN_RATIO).alias("mean_salary"),
        divide_and_round(median, lit(HOURS_PER_YEAR), places=2).alias("hourly_median"),
    )


def estimate_vacancies(occupations: DataFrame, region_factors: DataFrame) -> DataFrame:
    """Allocate national vacancies to regions and derive the prior year from the sector's growth rate."""
    national_count = col("base_vacancies")
    regional_count = greatest(
        _truncate_to_bigint(national_count * col("vacancy_weight")),
        lit(MIN_REGIONAL_VACANCIES),
    )
    current_count = when(col("region") == NATIONAL, national_count).otherwise(
        regional_count
    )
    growth_rate = map_values("category", VACANCY_TREND)
    return _build_occupation_region_grid(occupations, region_factors).select(
        *_GRAIN_COLUMNS,
        call_function(
            "div", current_count.cast("decimal(20,0)"), growth_rate + 1
        ).alias("vacancies_2023"),
        current_count.alias("vacancies_2024"),
        growth_rate.cast("double").alias("growth_rate"),
    )


def estimate_supply(occupations: DataFrame, region_factors: DataFrame) -> DataFrame:
    """Allocate national employment and graduates to regions and estimate jobseekers from the sector's rate."""
    share = when(col("region") == NATIONAL, 1).otherwise(col("employment_share"))
    employed_count = _truncate_to_bigint(col("national_employment") * share)
    return _build_occupation_region_grid(occupations, region_factors).select(
        *_GRAIN_COLUMNS,
        employed_count.alias("employed_count"),
        _truncate_to_bigint(
            employed_count * map_values("category", UNEMPLOYMENT_RATE)
        ).alias("unemployed_count"),
        col("retirement_rate").alias("retirement_risk_rate"),
        _truncate_to_bigint(col("annual_graduates") * share).alias(
            "annual_grad_supply"
        ),
    )


@query
def model_salary_benchmarks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Model regional pay benchmarks and overwrite the output CSV."""
    inputs = Inputs(spark, data_dir)
    target_dir = output_dir or create_scratch_path(spark, "modelled")
    salaries = estimate_salaries(inputs.occupations, inputs.region_factors)
    return publish_csv(salaries, f"{target_dir}/salary_benchmarks.csv")


@query
def model_vacancy_benchmarks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Model regional vacancy volumes and overwrite the output CSV."""
    inputs = Inputs(spark, data_dir)
    target_dir = output_dir or create_scratch_path(spark, "modelled")
    vacancies = estimate_vacancies(inputs.occupations, inputs.region_factors)
    return publish_csv(vacancies, f"{target_dir}/vacancy_benchmarks.csv")


@query
def model_labour_supply(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Model regional labour supply and overwrite the output CSV."""
    inputs = Inputs(spark, data_dir)
    target_dir = output_dir or create_scratch_path(spark, "modelled")
    supply = estimate_supply(inputs.occupations, inputs.region_factors)
    return publish_csv(supply, f"{target_dir}/labour_supply.csv")
