"""Employer hiring activity and hard-to-fill vacancies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lag,
    lit,
    substring,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from rostermark.catalog import query
from rostermark.domain import MARKET_KEYS
from rostermark.functions.adverts import salary_midpoint, normalised_employer, posted_on
from rostermark.functions.dates import to_utc_date
from rostermark.functions.text import normalise_text
from rostermark.operators.ranking import top_per_group
from rostermark.sources.entities import current_adverts
from rostermark.sources.inputs import Inputs

ALL_MONTHS = "All"

# A sketch keeps the 2^14 smallest hashes. It is exact up to that many distinct values, and above that has
# a standard error of 0.8 percent.
_SKETCH_BITS = 14


def get_top_employers(postings: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` named employers by advert count in each market, with their market share and mean pay."""
    adverts = current_adverts(
        postings,
        *MARKET_KEYS,
        normalised_employer().alias("employer"),
        salary_midpoint().alias("pay"),
    )
    employer_stats = (
        adverts.dropna(subset=[*MARKET_KEYS, "employer"])
        .groupBy(*MARKET_KEYS, "employer")
        .agg(count("*").alias("advert_count"), avg("pay").alias("avg_pay"))
    )
    market_totals = employer_stats.groupBy(*MARKET_KEYS).agg(
        F.sum("advert_count").alias("market_adverts")
    )
    top_employers = top_per_group(
        employer_stats, MARKET_KEYS, top_n, desc("advert_count"), "employer"
    ).join(market_totals, MARKET_KEYS)
    share = (col("advert_count") / col("market_adverts")).alias("market_share")
    return top_employers.select(
        *MARKET_KEYS, "rank", "employer", "advert_count", share, "avg_pay"
    )


def find_readvertised_runs(postings: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Find runs of two or more adverts for one employer, title and region, with gaps of at most ``max_gap_days``.

    Adverts are pre-aggregated by day, so the window sorts one row per day even for high-volume agency titles.
    """
    vacancy_keys = ["employer", "post_title", "region"]
    key_columns = [
        normalised_employer().alias("employer"),
        normalise_text("title").alias("post_title"),
        "region",
    ]
    adverts = current_adverts(postings, *key_columns, posted_on().alias("day")).dropna()
    daily_counts = (
        adverts.where((col("post_title") != "") & (col("region") != ""))
        .groupBy(*vacancy_keys, "day")
        .count()
    )
    window = Window.partitionBy(*vacancy_keys).orderBy("day")
    return (
        daily_counts.withColumn("gap", datediff("day", lag("day").over(window)))
        .withColumn("run", count_if(col("gap") > max_gap_days).over(window))
        .groupBy(*vacancy_keys, "run")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.sum("count").alias("advert_count"),
        )
        .where(col("advert_count") > 1)
        .drop("run")
    )


def _build_theta_sketch(column: str) -> Column:
    # Hash the values first because sketches ignore empty strings.
    return theta_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), _SKETCH_BITS
    )


def estimate_feed_reach(postings: DataFrame) -> DataFrame:
    """Estimate distinct advert and employer counts per occupation, by fetch month and across all months.

    Monthly theta sketches of bounded size are merged for the overall row. An estimate depends only on
    the set of values, so it is unaffected by duplicates or row order.
    """
    month = substring(to_utc_date("fetched_at").cast("string"), 1, 7).alias("month")
    monthly_sketches = (
        postings.select(
            "soc_code", month, "job_id", normalised_employer().alias("employer")
        )
        .groupBy("soc_code", "month")
        .agg(
            count("*").alias("rows"),
            _build_theta_sketch("job_id").alias("adverts"),
            _build_theta_sketch("employer").alias("employers"),
        )
    )
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, _SKETCH_BITS)).alias(name)
        for name in ("adverts", "employers")
    ]
    period_sketches = monthly_sketches.withColumn(
        "month", explode(array("month", lit(ALL_MONTHS)))
    )
    return period_sketches.groupBy("soc_code", "month").agg(
        F.sum("rows").alias("row_count"), *estimates
    )


@query
def top_hiring_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five employers by advert count for each occupation and region."""
    return get_top_employers(Inputs(spark, data_dir).job_postings)


@query
def readvertised_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hard-to-fill vacancies, where an employer repeatedly advertises the same title in the same region."""
    return find_readvertised_runs(Inputs(spark, data_dir).job_postings)


@query
def approx_distinct_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct advert and employer counts in the fetched rows, per occupation and month."""
    return estimate_feed_reach(Inputs(spark, data_dir).job_postings)
