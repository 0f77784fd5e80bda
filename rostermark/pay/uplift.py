"""Cost estimates for closing the pay gap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from rostermark.catalog import query
from rostermark.domain import MARKET_KEYS, ROLE_REGION_KEYS
from rostermark.functions.numbers import exact
from rostermark.sources.entities import distinct_staff
from rostermark.sources.inputs import Inputs

# The range of the recommended pay rise, in percent.
LOW_UPLIFT = 12
HIGH_UPLIFT = 15


def get_paid_employees(employees_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated employees with a positive salary, selecting market keys, salary and ``extra_cols``."""
    return distinct_staff(
        employees_df.where(col("salary") > 0), *MARKET_KEYS, "salary", *extra_cols
    )


def exceeds_uplifted_pay(market_pay: Column, current_pay: Column) -> Column:
    """Check whether ``market_pay`` exceeds ``current_pay`` plus the high uplift, using exact arithmetic."""
    return exact(market_pay) * 100 > exact(current_pay) * (100 + HIGH_UPLIFT)


def uplift_cost(employees_df: DataFrame, benchmarks_df: DataFrame) -> DataFrame:
    """Compute the cost of both uplifts and of raising salaries to the median, per benchmarked role and region."""
    salary = col("salary")
    median = col("median_salary")
    benchmarked_df = get_paid_employees(employees_df, "job_title").join(
        benchmarks_df.where(median > 0), MARKET_KEYS
    )
    cost_exprs = [
        (F.sum(salary).cast("decimal(20,0)") * percent / 100)
        .cast("decimal(22,2)")
        .alias(f"cost_{percent}_pct")
        for percent in (LOW_UPLIFT, HIGH_UPLIFT)
    ]
    return benchmarked_df.groupBy(*ROLE_REGION_KEYS).agg(
        count("*").alias("staff_count"),
        F.sum(salary).alias("payroll"),
        *cost_exprs,
        count_if(salary < median).alias("below_median"),
        F.sum(greatest(median - salary, lit(0))).alias("parity_cost"),
        count_if(exceeds_uplifted_pay(median, salary)).alias(
            f"still_below_after_{HIGH_UPLIFT}"
        ),
    )


@query
def pay_uplift_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of a 12 or 15 percent rise, and of parity with the median, per role and region."""
    inputs = Inputs(spark, data_dir)
    return uplift_cost(inputs.employees, inputs.salary_benchmarks)
