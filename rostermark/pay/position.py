"""Market position of internal pay relative to adverts for the same occupation and region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from rostermark.catalog import query
from rostermark.domain import MARKET_KEYS
from rostermark.functions.adverts import salary_midpoint
from rostermark.functions.numbers import coalesce_zero, ratio
from rostermark.operators.joins import union_by_name
from rostermark.operators.ordered import (
    compute_exact_medians,
    magnitude_band,
    add_running_totals,
)
from rostermark.pay.uplift import get_paid_employees
from rostermark.sources.entities import current_adverts, distinct_staff
from rostermark.sources.inputs import Inputs


def _select_advertised_pay(postings: DataFrame) -> DataFrame:
    """Select the market keys and pay of current adverts, dropping rows with nulls."""
    return (
        current_adverts(postings, *MARKET_KEYS, salary_midpoint().alias("pay"))
        .drop("job_id")
        .dropna()
    )


def add_market_counts(staff: DataFrame, postings: DataFrame) -> DataFrame:
    """Add ``market_staff``, ``market_adverts`` and ``better_paid_adverts`` for each employee's market.

    To avoid joining employees to adverts, internal and advertised salaries are unioned and grouped by
    market and pay. A running count of adverts, ordered by pay, then gives the result for every salary.
    """
    market = struct(*MARKET_KEYS)
    keyed_staff = staff.withColumns(
        {"market": market, "pay": coalesce_zero("salary").cast("double")}
    )
    combined = union_by_name(
        [keyed_staff, _select_advertised_pay(postings).withColumn("market", market)]
    )
    is_advert = col("employee_id").isNull()
    pay_counts = combined.groupBy("market", "pay").agg(
        count_if(is_advert).alias("offers"), count_if(~is_advert).alias("own")
    )
    running_totals = add_running_totals(
        pay_counts, ["market"], "pay", magnitude_band("pay"), "offers", "own"
    )
    better_paid_count = when(
        col("salary").isNotNull(), col("total_offers") - col("running_offers")
    )
    return keyed_staff.join(running_totals, ["market", "pay"]).select(
        *staff.columns,
        col("total_own").alias("market_staff"),
        col("total_offers").alias("market_adverts"),
        better_paid_count.alias("better_paid_adverts"),
    )


def compute_market_position(
    employees: DataFrame, postings: DataFrame, benchmarks: DataFrame
) -> DataFrame:
    """Return each employee's count of better-paid adverts in their market and compa-ratio (salary / published median)."""
    staff = add_market_counts(
        distinct_staff(employees, *MARKET_KEYS, "salary"), postings
    )
    return staff.join(
        benchmarks.where(col("median_salary") > 0), MARKET_KEYS, "left"
    ).select(
        "employee_id",
        "market_adverts",
        "better_paid_adverts",
        ratio("better_paid_adverts", "market_adverts").alias("better_paid_ratio"),
        ratio("salary", "median_salary").alias("compa_ratio"),
    )


def compare_medians(
    employees: DataFrame, postings: DataFrame, benchmarks: DataFrame
) -> DataFrame:
    """Return the exact internal and advertised medians and the published median for markets with at least one."""
    salaries = (
        get_paid_employees(employees)
        .select(*MARKET_KEYS, col("salary").cast("double").alias("pay"))
        .dropna()
    )
    combined = union_by_name(
        [
            salaries.withColumn("internal", lit(True)),
            _select_advertised_pay(postings).withColumn("internal", lit(False)),
        ]
    )
    medians = compute_exact_medians(combined, [*MARKET_KEYS, "internal"], "pay")
    is_internal = col("internal")
    size = col("size")
    median = col("median")
    return (
        union_by_name([medians, benchmarks.select(*MARKET_KEYS, "median_salary")])
        .groupBy(*MARKET_KEYS)
        .agg(
            coalesce_zero(F.max(when(is_internal, size))).alias("staff_count"),
            coalesce_zero(F.max(when(~is_internal, size))).alias("advert_count"),
            F.max(when(is_internal, median)).alias("internal_median"),
            F.max(when(~is_internal, median)).alias("advertised_median"),
            F.max("median_salary").alias("benchmark_median"),
        )
    )


@query
def employee_market_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each employee's pay with the median and count better-paid local adverts for their occupation."""
    inputs = Inputs(spark, data_dir)
    return compute_market_position(
        inputs.employees, inputs.job_postings, inputs.salary_benchmarks
    )


@query
def three_way_pay_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare internal, advertised and published median pay for each occupation and region."""
    inputs = Inputs(spark, data_dir)
    return compare_medians(
        inputs.employees, inputs.job_postings, inputs.salary_benchmarks
    )
