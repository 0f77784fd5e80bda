"""Demand metrics for each occupation, computed from the collected adverts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lead, lit, sequence, when

from rostermark.catalog import query
from rostermark.dimensions.taxonomy import soc_taxonomy
from rostermark.domain import MARKET_KEYS, NATIONAL
from rostermark.functions.adverts import salary_midpoint, posted_on
from rostermark.functions.numbers import coalesce_zero, ratio, rounded_mean
from rostermark.operators.joins import filter_known_keys
from rostermark.sources.entities import current_adverts
from rostermark.sources.inputs import Inputs

ACTIVE_DAYS = 90


def is_regional() -> Column:
    """Return a predicate matching rows whose region is set and is not national."""
    return col("region") != NATIONAL


def salary_range_aggregates() -> list[Column]:
    """Return aggregates for the mean minimum and maximum advertised salary, rounded to whole pounds."""
    return [
        rounded_mean(f"salary_{bound}").alias(f"avg_market_{bound}_salary")
        for bound in ("min", "max")
    ]


def vacancy_demand(postings: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return the posting row count and mean salary range per catalogued occupation and region, by descending count."""
    aggregates = [count("*").alias("active_postings_count"), *salary_range_aggregates()]
    markets = postings.where(is_regional()).groupBy(*MARKET_KEYS).agg(*aggregates)
    return taxonomy.join(markets, "soc_code").orderBy(
        desc("active_postings_count"), *MARKET_KEYS
    )


def active_adverts(
    postings: DataFrame, occupations: DataFrame, lookback_days: int = ACTIVE_DAYS
) -> DataFrame:
    """Return the daily advert count and mean pay per occupation, over each day and the preceding ``lookback_days``.

    Each day's adverts contribute a positive delta when they open and a negative one when they expire. The
    running sum of those deltas has at most one row per calendar day, regardless of the number of adverts.
    """
    adverts = current_adverts(
        postings, "soc_code", posted_on().alias("day"), salary_midpoint().alias("pay")
    )
    aggregates = {
        "adverts": count("*"),
        "paid": count("pay"),
        "pay": F.sum("pay").cast("decimal(30,1)"),
    }
    is_open_event, day = col("opens"), col("day")
    deltas = (
        filter_known_keys(adverts.dropna(subset="day"), occupations, "soc_code")
        .groupBy("soc_code", "day")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .withColumn("opens", explode(lit([True, False])))
        .groupBy(
            "soc_code",
            when(is_open_event, day)
            .otherwise(day + (lookback_days + 1))
            .alias("since"),
        )
        .agg(
            F.sum(when(is_open_event, col("adverts"))).alias("new"),
            *(
                F.sum(when(is_open_event, col(name)).otherwise(-col(name))).alias(name)
                for name in aggregates
            ),
        )
    )
    window = Window.partitionBy("soc_code").orderBy("since")
    running_totals = deltas.withColumns(
        {
            "until": lead("since").over(window) - 1,
            **{name: F.sum(name).over(window) for name in aggregates},
        }
    )
    return (
        running_totals.where(col("adverts") > 0)
        .withColumn("day", explode(sequence("since", "until")))
        .select(
            "soc_code",
            "day",
            col("adverts").alias("active_adverts"),
            coalesce_zero(when(day == col("since"), col("new"))).alias("new_adverts"),
            ratio("pay", "paid").alias("avg_active_pay"),
        )
    )


@query
def vacancy_demand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the posting count and average pay for each occupation and region, by descending count."""
    inputs = Inputs(spark, data_dir)
    return vacancy_demand(inputs.job_postings, soc_taxonomy(inputs.occupations))


@query
def active_postings_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily advert count and mean pay per occupation, with a 90-day lookback."""
    inputs = Inputs(spark, data_dir)
    return active_adverts(inputs.job_postings, inputs.occupations)
