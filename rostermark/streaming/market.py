"""Streaming jobs that track labour market demand and pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from rostermark.catalog import query
from rostermark.domain import MARKET_KEYS
from rostermark.functions.adverts import posted_on
from rostermark.functions.dates import truncate_to_week
from rostermark.functions.numbers import exact, exact_sum, ratio
from rostermark.market.demand import is_regional, salary_range_aggregates
from rostermark.operators.joins import join_lookup, filter_known_keys
from rostermark.operators.latest import latest_in_batches
from rostermark.pay.uplift import exceeds_uplifted_pay, get_paid_employees
from rostermark.sources.inputs import Inputs
from rostermark.sources.scratch import materialise_to_scratch
from rostermark.streaming.jobs import (
    StreamJob,
    build_append_job,
    read_input_stream,
    resolve_job_folder,
    build_upsert_job,
)


def compute_weekly_demand(postings: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Compute the row count and mean salary range per posting week, known occupation and region."""
    regional_postings = filter_known_keys(
        postings.where(is_regional()), taxonomy, "soc_code"
    )
    week_start = truncate_to_week(posted_on()).alias("week_start")
    return regional_postings.groupBy(week_start, *MARKET_KEYS).agg(
        count("*").alias("postings_count"), *salary_range_aggregates()
    )


def build_vacancy_demand_job(
    postings: DataFrame, taxonomy: DataFrame, folder: str
) -> StreamJob:
    """Build a job that upserts the output of :func:`compute_weekly_demand`."""
    return build_upsert_job(
        compute_weekly_demand(postings, taxonomy), ["week_start", *MARKET_KEYS], folder
    )


def pay_alerts(postings: DataFrame, employees: DataFrame) -> DataFrame:
    """Return fetches whose minimum salary exceeds the market's mean internal pay after the high uplift.

    The roster is aggregated and materialised once rather than per micro-batch, and deduplication
    state is kept only for fetches that raise an alert.
    """
    employees_by_market = get_paid_employees(employees).groupBy(*MARKET_KEYS)
    internal_pay = employees_by_market.agg(
        count("*").alias("staff_count"), exact_sum("salary").alias("payroll")
    )
    dedup_keys = ["job_id", "fetched_at"]
    mean_salary = ratio("payroll", "staff_count").alias("avg_internal_salary")
    return (
        join_lookup(
            postings,
            materialise_to_scratch(internal_pay, "internal-pay"),
            MARKET_KEYS,
            "inner",
        )
        .where(
            exceeds_uplifted_pay(
                exact("salary_min") * col("staff_count"), col("payroll")
            )
        )
        .select(*dedup_keys, *MARKET_KEYS, "salary_min", "staff_count", mean_salary)
        .transform(latest_in_batches, dedup_keys, dedup_keys)
        .dropDuplicates(dedup_keys)
    )


def pay_alerts_job(postings: DataFrame, employees: DataFrame, folder: str) -> StreamJob:
    """Build a job that appends each :func:`pay_alerts` row exactly once to the ``alerts`` folder."""
    return build_append_job(pay_alerts(postings, employees), folder, "alerts")


@query
def stream_vacancy_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update vacancy demand per posting week as rows arrive."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_job_folder(spark, output_dir, "vacancy_demand")
    return build_vacancy_demand_job(
        read_input_stream(inputs, "job_postings"), inputs.occupations, folder
    ).catch_up()


@query
def stream_pay_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise an alert when an incoming advert's minimum salary exceeds internal pay plus 15 percent."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_job_folder(spark, output_dir, "pay_alerts")
    return pay_alerts_job(
        read_input_stream(inputs, "job_postings"), inputs.employees, folder
    ).catch_up()
