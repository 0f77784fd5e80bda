"""Gaps between internal pay and the published median.

The report and the view differ intentionally. The report includes only catalogued occupations and
rounds last. The view includes every benchmarked code with the publisher's category, and rounds the
average first so that its displayed columns reconcile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rostermark.catalog import query
from rostermark.dimensions.taxonomy import soc_taxonomy
from rostermark.domain import MARKET_KEYS, ROLE_REGION_KEYS
from rostermark.functions.numbers import (
    exact,
    exact_sum,
    percentage,
    divide_and_round,
    rounded_mean,
    divide_to_bigint,
)
from rostermark.sources.inputs import Inputs


def _aggregate_pay_by_role(employees: DataFrame) -> DataFrame:
    """Pre-aggregate pay so that later joins process one row per role and region."""
    return employees.groupBy(*ROLE_REGION_KEYS).agg(
        count("*").alias("employee_count"),
        count("salary").alias("salaries"),
        exact_sum("salary").alias("payroll"),
        rounded_mean("salary").alias("avg_internal_salary"),
    )


def _select_gap_columns(
    roles: DataFrame, difference: Column, gap_pct: Column
) -> DataFrame:
    return roles.select(
        "soc_code",
        "job_title",
        "category",
        "region",
        "employee_count",
        "avg_internal_salary",
        col("median_salary").alias("benchmark_median_salary"),
        difference.alias("salary_difference"),
        gap_pct.alias("salary_gap_percentage"),
    )


def salary_gap(
    employees: DataFrame, taxonomy: DataFrame, benchmarks: DataFrame
) -> DataFrame:
    """Compare mean pay with the median per catalogued role and benchmarked region, largest shortfall first."""
    roles = (
        _aggregate_pay_by_role(employees)
        .join(taxonomy, "soc_code")
        .join(benchmarks.select(*MARKET_KEYS, "median_salary"), MARKET_KEYS)
    )
    payroll_at_median = exact("median_salary") * col("salaries")
    payroll_difference = col("payroll") - payroll_at_median
    gaps = _select_gap_columns(
        roles,
        divide_to_bigint(payroll_difference, "salaries"),
        percentage(payroll_difference, payroll_at_median),
    )
    return gaps.orderBy("salary_gap_percentage", *ROLE_REGION_KEYS)


def compute_rounded_salary_gap(
    employees: DataFrame, benchmarks: DataFrame
) -> DataFrame:
    """Compare mean pay, rounded to whole pounds, with the median per role and benchmarked region."""
    roles = _aggregate_pay_by_role(employees).join(benchmarks, MARKET_KEYS)
    difference = exact("avg_internal_salary") - col("median_salary")
    return _select_gap_columns(
        roles, difference.cast("bigint"), percentage(difference, "median_salary")
    )


def summarise_gap_by_category(gaps: DataFrame) -> DataFrame:
    """Average the gap rows per category, largest shortfall first. Averages are not weighted by headcount."""
    gap_in_tenths = F.round(col("salary_gap_percentage") * 10)
    categories = gaps.groupBy("category").agg(
        count("*").alias("group_count"),
        rounded_mean("avg_internal_salary").alias("avg_internal"),
        rounded_mean("benchmark_median_salary").alias("avg_benchmark_median"),
        rounded_mean("salary_difference").alias("avg_difference"),
        divide_and_round(
            exact_sum(gap_in_tenths), count(gap_in_tenths) * 10, places=1
        ).alias("avg_gap_pct"),
    )
    return categories.orderBy("avg_gap_pct", "category")


@query
def salary_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average internal pay with the published median per role and region, largest shortfall first."""
    inputs = Inputs(spark, data_dir)
    return salary_gap(
        inputs.employees, soc_taxonomy(inputs.occupations), inputs.salary_benchmarks
    )


@query
def salary_gap_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pay gaps from whole-pound averages and register them as a temp view of the same name."""
    inputs = Inputs(spark, data_dir)
    gaps = compute_rounded_salary_gap(inputs.employees, inputs.salary_benchmarks)
    gaps.createOrReplaceTempView("salary_gap_view")
    return gaps


@query
def category_pay_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pay gap of each sector, averaged over its roles and regions."""
    inputs = Inputs(spark, data_dir)
    return summarise_gap_by_category(
        compute_rounded_salary_gap(inputs.employees, inputs.salary_benchmarks)
    )
