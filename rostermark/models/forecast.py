"""Forecast monthly advert counts per occupation.

A forecast is the historical daily rate multiplied by compounded year-over-year growth and a seasonal
factor for the same month in prior years. Both factors are noisy for small occupations, so each is
shrunk toward its category's factor, which is in turn shrunk toward 1.

All historical months are used, with weights that decay by year. A month with unusually low advert
volume is treated as partially collected, and its day count is scaled down proportionally.

Months are indexed relative to the first forecast month, so all negative offsets are history.
"""

from __future__ import annotations

import calendar
from collections import defaultdict
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from rostermark.catalog import query
from rostermark.dimensions.taxonomy import soc_taxonomy
from rostermark.functions.adverts import posted_on
from rostermark.functions.numbers import coalesce_zero
from rostermark.sources.entities import current_adverts
from rostermark.sources.inputs import Inputs
from rostermark.sources.scratch import materialise_to_scratch

FIRST_MONTH = date(2024, 10, 1)

# Prior strength: at this advert count, the occupation and category factors have equal weight.
PRIOR_ADVERTS = 500
# Decay factor: the weight of each year of history relative to the following year.
YEAR_WEIGHT = 0.25
# Seasonal factor weights for the same month in a prior year (0) and its adjacent months.
SEASON_WEIGHTS = {-1: 0.5, 0: 1.0, 1: 0.5}
# A month with at least this fraction of the typical monthly volume is treated as fully collected.
FULL_COVERAGE = 0.5


def _get_year_and_month(first_month: date, month_offset: int) -> tuple[int, int]:
    year, month_index = divmod(
        first_month.year * 12 + first_month.month - 1 + month_offset, 12
    )
    return year, month_index + 1


def _days_in_month(first_month: date, month_offset: int) -> int:
    return calendar.monthrange(*_get_year_and_month(first_month, month_offset))[1]


def _years_back(month_offset: int) -> int:
    return (-month_offset - 1) // 12


def _compute_smoothed_factor(observed: Column, expected: Column) -> Column:
    category_window = Window.partitionBy("category")
    category_factor = (F.sum(observed).over(category_window) + PRIOR_ADVERTS) / (
        F.sum(expected).over(category_window) + PRIOR_ADVERTS
    )
    return (observed + category_factor * PRIOR_ADVERTS) / (expected + PRIOR_ADVERTS)


def _compute_monthly_coverage(monthly_counts: DataFrame) -> dict[int, float]:
    """Estimate data coverage (0 to 1) per historical month. Collects only one row per month to the driver."""
    volumes = dict(
        monthly_counts.where(col("month") < 0).groupBy("month").sum("count").collect()
    )
    sorted_volumes = np.sort([*volumes.values(), 0])
    weighted_median = sorted_volumes[
        np.searchsorted(sorted_volumes.cumsum(), sorted_volumes.sum() / 2)
    ]
    return {
        month: min(float(volume / weighted_median) / FULL_COVERAGE, 1.0)
        for month, volume in sorted(volumes.items())
    }


def _compute_month_weights(
    coverage: dict[int, float], months: int
) -> dict[str, dict[int, float]]:
    """Compute month weights for the base rate, the growth numerator and denominator, and each seasonal factor."""
    weights = defaultdict(dict)
    for month in coverage:
        recency_weight = YEAR_WEIGHT ** _years_back(month)
        weights["level"][month] = recency_weight
        weights["later"][month] = recency_weight * coverage.get(month - 12, 0)
        weights["earlier"][month] = (
            recency_weight / YEAR_WEIGHT * coverage.get(month + 12, 0)
        )
        for horizon in range(months):
            lag_years, season_index = divmod(horizon - month + 1, 12)
            season_weight = SEASON_WEIGHTS.get(season_index - 1, 0) if lag_years else 0
            weights[f"season_{horizon}"][month] = season_weight * YEAR_WEIGHT ** (
                lag_years - 1
            )
    return weights


def forecast_demand(
    postings: DataFrame,
    taxonomy: DataFrame,
    first_month: date = FIRST_MONTH,
    months: int = 3,
) -> DataFrame:
    """Return forecast and actual advert counts per occupation with history, for ``months`` months from ``first_month``."""
    month_offset = (
        (F.year("day") - first_month.year) * 12 + F.month("day") - first_month.month
    )
    adverts = (
        current_adverts(postings, "soc_code", posted_on().alias("day"))
        .dropna()
        .join(taxonomy, "soc_code")
    )
    monthly_counts = materialise_to_scratch(
        adverts.groupBy("soc_code", "category", month_offset.alias("month")).count(),
        "monthly-adverts",
    )
    coverage = _compute_monthly_coverage(monthly_counts)
    weights, weight_columns = _compute_month_weights(coverage, months), [
        "level",
        "later",
        "earlier",
    ]
    weight_columns += [f"season_{horizon}" for horizon in range(months)]

    def get_weighted_days(name: str) -> list[float]:
        return [
            weight * coverage[month] * _days_in_month(first_month, month)
            for month, weight in weights[name].items()
        ]

    weights_df = monthly_counts.sparkSession.createDataFrame(
        [
            (month, *(weights[name][month] for name in weight_columns))
            for month in coverage
        ],
        ", ".join(["month int", *(f"{name} double" for name in weight_columns)]),
    )
    total_days = sum(get_weighted_days("level")) or 1
    growth_years = (
        1
        + sum(
            _years_back(month) * days
            for month, days in zip(coverage, get_weighted_days("level"))
        )
        / total_days
    )
    advert_count = col("count")
    occupation_stats = (
        monthly_counts.join(weights_df, "month", "left")
        .groupBy("soc_code", "category")
        .agg(
            *(F.sum(advert_count * col(name)).alias(name) for name in weight_columns),
            *(
                F.sum(when(col("month") == horizon, advert_count)).alias(
                    f"actual_{horizon}"
                )
                for horizon in range(months)
            ),
        )
        .where(col("level").isNotNull())
        .withColumn("rate", col("level") / total_days)
        .withColumn(
            "growth",
            F.pow(_compute_smoothed_factor(col("later"), col("earlier")), growth_years),
        )
    )

    def build_forecast_struct(horizon: int) -> Column:
        seasonal_factor = _compute_smoothed_factor(
            col(f"season_{horizon}"),
            col("rate") * sum(get_weighted_days(f"season_{horizon}")),
        )
        return struct(
            lit(date(*_get_year_and_month(first_month, horizon), 1)).alias(
                "month_start"
            ),
            coalesce_zero(f"actual_{horizon}").alias("actual_adverts"),
            (
                col("rate")
                * _days_in_month(first_month, horizon)
                * col("growth")
                * seasonal_factor
            ).alias("forecast_adverts"),
        )

    forecasts = occupation_stats.withColumn(
        "outlooks", array(*map(build_forecast_struct, range(months)))
    )
    return forecasts.select("soc_code", inline("outlooks"))


@query
def forecast_posting_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly advert counts per occupation one quarter ahead, alongside the actual counts."""
    inputs = Inputs(spark, data_dir)
    return forecast_demand(inputs.job_postings, soc_taxonomy(inputs.occupations))
