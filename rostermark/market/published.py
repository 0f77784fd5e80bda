"""Compare published vacancy and labour supply statistics with the adverts and the roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    lit,
    signum,
    when,
)

from rostermark.catalog import query
from rostermark.domain import MARKET_KEYS, NATIONAL
from rostermark.functions.adverts import posted_on
from rostermark.functions.numbers import coalesce_zero, ratio
from rostermark.functions.staff import is_near_retirement
from rostermark.market.demand import is_regional
from rostermark.operators.raking import rake
from rostermark.sources.entities import current_adverts, distinct_staff
from rostermark.sources.inputs import Inputs

PUBLISHED_YEARS = (2023, 2024)
PLANNING_YEARS = 5


def _join_market_counts(published: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join per-market counts onto published rows. National rows get their occupation's total over all regions."""
    count_columns = counts.drop(*MARKET_KEYS).columns
    regions = explode(array_distinct(array("region", lit(NATIONAL))))
    totals = (
        counts.withColumn("region", regions)
        .groupBy(*MARKET_KEYS)
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    return published.join(totals, MARKET_KEYS, "left").withColumns(
        {name: coalesce_zero(name) for name in count_columns}
    )


def compute_market_tightness(
    vacancies: DataFrame, supply: DataFrame, employees: DataFrame
) -> DataFrame:
    """Compute each published market's vacancies per jobseeker, regional rank, net supply and staff near retirement."""
    near_retirement = distinct_staff(
        employees.where(is_near_retirement()), *MARKET_KEYS
    )
    retirement_exposure = near_retirement.groupBy(*MARKET_KEYS).agg(
        count("*").alias("staff_55_plus")
    )
    graduates = col("annual_grad_supply").cast("decimal(20,0)") * PLANNING_YEARS
    retirements = col("employed_count") * col("retirement_risk_rate")
    markets = _join_market_counts(
        vacancies.join(supply, MARKET_KEYS, "full"), retirement_exposure
    ).select(
        *MARKET_KEYS,
        when(
            col("unemployed_count") > 0, ratio("vacancies_2024", "unemployed_count")
        ).alias("tightness"),
        (graduates - retirements).cast("decimal(25,3)").alias("net_supply_5yr"),
        "staff_55_plus",
    )
    rank = F.rank().over(
        Window.partitionBy("region").orderBy(desc_nulls_last("tightness"))
    )
    return markets.withColumn("shortage_rank", when(col("tightness").isNotNull(), rank))


def observed_growth(postings: DataFrame, vacancies: DataFrame) -> DataFrame:
    """Compute year-on-year advert growth per published market and flag whether its sign matches the published rate."""
    previous_col, current_col = (f"adverts_{year}" for year in PUBLISHED_YEARS)
    yearly_counts = (
        current_adverts(postings, *MARKET_KEYS, F.year(posted_on()).alias("year"))
        .groupBy(*MARKET_KEYS)
        .agg(
            *(
                count_if(col("year") == year).alias(f"adverts_{year}")
                for year in PUBLISHED_YEARS
            )
        )
    )
    growth = ratio(col(current_col) - col(previous_col), previous_col)
    return _join_market_counts(vacancies, yearly_counts).select(
        *MARKET_KEYS,
        previous_col,
        current_col,
        growth.alias("observed_growth"),
        col("growth_rate").alias("published_growth"),
        (signum(growth) == signum("growth_rate")).alias("same_direction"),
    )


def compute_calibration_weights(postings: DataFrame, vacancies: DataFrame) -> DataFrame:
    """Compute per-market raking weights that correct the feeds' coverage bias by occupation and region."""
    advert_counts = (
        current_adverts(postings, *MARKET_KEYS)
        .groupBy(*MARKET_KEYS)
        .agg(count("*").alias("advert_count"))
    )
    cells = advert_counts.join(
        vacancies.where(is_regional() & (col("vacancies_2024") > 0)), MARKET_KEYS
    )
    weights = rake(
        cells,
        row="soc_code",
        column="region",
        count="advert_count",
        target="vacancies_2024",
    )
    return weights.withColumn("weighted_adverts", col("weight") * col("advert_count"))


@query
def labour_market_tightness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each region's occupations by vacancies per jobseeker, with net supply and staff near retirement."""
    inputs = Inputs(spark, data_dir)
    return compute_market_tightness(
        inputs.vacancy_benchmarks, inputs.labour_supply, inputs.employees
    )


@query
def posting_growth_vs_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the published vacancy trend with the growth in collected adverts."""
    inputs = Inputs(spark, data_dir)
    return observed_growth(inputs.job_postings, inputs.vacancy_benchmarks)


@query
def calibrate_posting_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weights that calibrate advert counts to the published vacancy totals by occupation and by region."""
    inputs = Inputs(spark, data_dir)
    return compute_calibration_weights(inputs.job_postings, inputs.vacancy_benchmarks)
