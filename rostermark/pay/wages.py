"""Regional weekly wages and ratios of advertised pay to those wages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from rostermark.catalog import query
from rostermark.domain import NATIONAL
from rostermark.functions.adverts import salary_midpoint, posted_on
from rostermark.operators.joins import join_summary
from rostermark.operators.latest import get_latest_per_key
from rostermark.operators.ordered import join_as_of
from rostermark.sources.entities import current_adverts
from rostermark.sources.inputs import Inputs
from rostermark.sources.wage_responses import wage_observations

WEEKS_PER_YEAR = 52


def get_latest_wages(responses_df: DataFrame) -> DataFrame:
    """Return the latest valid wage and the count of valid observations per geography and period."""
    weekly_pay = col("weekly_pay")
    has_keys = col("geography").isNotNull() & col("period_start").isNotNull()
    valid_df = wage_observations(responses_df).where(
        has_keys & (weekly_pay > 0) & (weekly_pay < float("inf"))
    )
    return get_latest_per_key(
        valid_df,
        ["geography", "period_start"],
        ["fetched_at", "response_id", "position"],
        columns=["weekly_pay"],
        also=[count("*").alias("observation_count")],
    )


def wage_index(wages_df: DataFrame) -> DataFrame:
    """Add ``wage_index``, the ratio of each wage after revisions to the national wage for the same period."""
    national_df = wages_df.where(col("geography") == NATIONAL).select(
        "period_start", col("weekly_pay").alias("base")
    )
    index_expr = (col("weekly_pay") / col("base")).alias("wage_index")
    return join_summary(wages_df, national_df, ["period_start"]).select(
        *wages_df.columns, index_expr
    )


def compute_pay_to_wage_ratios(
    postings_df: DataFrame, wages_df: DataFrame
) -> DataFrame:
    """Compute each dated advert's pay as a multiple of the annualised regional wage as of its posting date."""
    adverts_df = current_adverts(
        postings_df, "region", posted_on().alias("day"), salary_midpoint().alias("pay")
    )
    wage_history_df = wages_df.select(
        col("geography").alias("region"), "period_start", "weekly_pay"
    )
    joined_df = join_as_of(
        adverts_df.dropna(subset=["day", "pay"]),
        wage_history_df,
        "region",
        "day",
        "period_start",
    )
    wage_multiple = col("pay") / (col("weekly_pay") * WEEKS_PER_YEAR)
    return joined_df.select(
        "job_id",
        "pay",
        "period_start",
        "weekly_pay",
        wage_multiple.alias("wage_multiple"),
    )


@query
def regional_wage_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regional-to-national wage ratio per region and month, using the latest revisions."""
    return wage_index(get_latest_wages(Inputs(spark, data_dir).wage_responses))


@query
def wage_adjusted_posting_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each advert's pay as a multiple of the regional wage as of its posting date."""
    inputs = Inputs(spark, data_dir)
    return compute_pay_to_wage_ratios(
        inputs.job_postings, get_latest_wages(inputs.wage_responses)
    )
