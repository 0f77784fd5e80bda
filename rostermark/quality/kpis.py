"""Load validation against the expected values of the two headline KPIs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from rostermark.catalog import query
from rostermark.domain import LONDON
from rostermark.functions.columns import holds
from rostermark.functions.numbers import exact, exact_sum, ratio
from rostermark.functions.staff import lacks_successor
from rostermark.sources.inputs import Inputs

# The expected pay gap of London developers in percent, and the minimum expected number of battery
# engineers without a successor.
DEVELOPER_TITLE = "Software Developer"
DEVELOPER_CODE = "2136"
DEVELOPER_GAP = Decimal("-26.3")
BATTERY_TITLE = "Battery Design Engineer"
BATTERY_MIN_UNCOVERED = 5


def is_london_developer() -> Column:
    """Return a predicate matching the role tracked by the pay gap KPI."""
    return (col("job_title") == DEVELOPER_TITLE) & (col("region") == LONDON)


def is_battery_engineer() -> Column:
    """Return a predicate matching the role tracked by the succession KPI."""
    return col("job_title") == BATTERY_TITLE


def is_near_developer_gap(gap: Column, tolerance: int) -> Column:
    """Return whether ``gap`` is less than ``tolerance`` percentage points from the expected value."""
    return (gap > float(DEVELOPER_GAP - tolerance)) & (
        gap < float(DEVELOPER_GAP + tolerance)
    )


def _evaluate_kpi(
    metrics_df: DataFrame, name: str, observed: Column, condition: Column
) -> DataFrame:
    kpi_df = metrics_df.select(
        lit(name).alias("check_name"),
        "staff_count",
        observed.cast("double").alias("observed"),
    )
    return kpi_df.withColumn("passed", holds(condition))


def check_kpis(
    employees: DataFrame, benchmarks: DataFrame, tolerance: int = 2
) -> DataFrame:
    """Recompute and check both KPIs from the source rows, without using the views or rounding."""
    staff_count = count("*").alias("staff_count")
    observed = col("observed")
    developers = employees.where(is_london_developer()).agg(
        staff_count,
        exact_sum("salary").alias("payroll"),
        count("salary").alias("salaries"),
    )
    benchmark = benchmarks.where(
        (col("soc_code") == DEVELOPER_CODE) & (col("region") == LONDON)
    )
    payroll_at_median = exact(benchmark.select("median_salary").scalar()) * col(
        "salaries"
    )
    gap = ratio((col("payroll") - payroll_at_median) * 100, payroll_at_median)

    engineers = employees.where(is_battery_engineer()).agg(
        staff_count, count_if(lacks_successor()).alias("uncovered")
    )
    return _evaluate_kpi(
        developers,
        "developer_london_gap",
        gap,
        is_near_developer_gap(observed, tolerance),
    ).unionByName(
        _evaluate_kpi(
            engineers,
            "battery_succession_gap",
            col("uncovered"),
            observed >= BATTERY_MIN_UNCOVERED,
        )
    )


@query
def kpi_target_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the two headline KPIs from the fact data and check them against their targets."""
    inputs = Inputs(spark, data_dir)
    return check_kpis(inputs.employees, inputs.salary_benchmarks)
