"""Market pay bands estimated from adverts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, percentile_approx

from rostermark.catalog import query
from rostermark.domain import MARKET_KEYS
from rostermark.functions.adverts import salary_midpoint
from rostermark.operators.subtotals import rollup_levels
from rostermark.sources.entities import current_adverts
from rostermark.sources.inputs import Inputs

PERCENTILES = (10, 25, 50, 75, 90)


def compute_pay_bands(postings: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Compute approximate percentiles of advertised pay per market, per occupation and overall.

    Uses mergeable quantile sketches of bounded size, with a relative rank error of about ``1 / accuracy``.
    """
    adverts = current_adverts(
        postings, *MARKET_KEYS, salary_midpoint().alias("pay")
    ).dropna(subset="pay")
    quantiles = percentile_approx(
        "pay", [percentile / 100 for percentile in PERCENTILES], accuracy
    )
    estimates = [
        quantiles[i].alias(f"p{percentile}") for i, percentile in enumerate(PERCENTILES)
    ]
    levels = ["market", "occupation", "total"]
    return rollup_levels(
        adverts, MARKET_KEYS, levels, count("pay").alias("advert_count"), *estimates
    )


@query
def approx_pay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate advertised pay percentiles per occupation and region, per occupation and overall."""
    return compute_pay_bands(Inputs(spark, data_dir).job_postings)
