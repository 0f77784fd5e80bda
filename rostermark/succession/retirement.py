"""Retirement exposure: forecasts, and comparisons with HR records and the labour market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from rostermark.catalog import query
from rostermark.domain import MARKET_KEYS, RETIREMENT_AGE, SUCCESSION_AGE
from rostermark.functions.columns import holds
from rostermark.functions.numbers import ratio
from rostermark.functions.staff import (
    lacks_successor,
    is_near_retirement,
    needs_successor,
    retirement_band,
)
from rostermark.sources.entities import distinct_staff
from rostermark.sources.inputs import Inputs

# The age at which staff are expected to leave: five years after they count as near retirement.
LEAVING_AGE = RETIREMENT_AGE + 5
# Ages above this are data entry errors, such as a year of birth.
OLDEST_AGE = 100


def compare_risk_bands(employees: DataFrame) -> DataFrame:
    """Count employees by department, HR-recorded risk band and age-derived band, and flag whether the bands match."""
    band_columns = [
        col("retirement_risk").alias("recorded_band"),
        retirement_band().alias("derived_band"),
    ]
    return (
        distinct_staff(employees, "department", *band_columns)
        .groupBy("department", "recorded_band", "derived_band")
        .agg(count("*").alias("employee_count"))
        .withColumn("agrees", holds(col("recorded_band") == col("derived_band")))
    )


def excess_retirements(employees: DataFrame, labour_supply: DataFrame) -> DataFrame:
    """Compute each market's near-retirement headcount minus the count expected at the market rate."""
    market_counts = (
        distinct_staff(employees.where(col("age").isNotNull()), *MARKET_KEYS, "age")
        .groupBy(*MARKET_KEYS)
        .agg(
            count("*").alias("staff_count"),
            count_if(is_near_retirement()).alias("aged_55_plus"),
        )
    )
    expected_count = col("staff_count") * col("retirement_risk_rate")
    return market_counts.join(labour_supply, MARKET_KEYS).select(
        *market_counts.columns,
        ratio("aged_55_plus", "staff_count").alias("internal_rate"),
        col("retirement_risk_rate").alias("market_rate"),
        (col("aged_55_plus") - expected_count)
        .cast("decimal(20,3)")
        .alias("excess_retirements"),
    )


def forecast_leavers(employees: DataFrame) -> DataFrame:
    """Count employees reaching the leaving age per occupation and year, with their cumulative share of current staff.

    Includes every year from 0 (already at or past the leaving age) to the succession planning horizon.
    Employees with a null or invalid age count towards headcount but never as leavers.
    """
    is_in_scope = needs_successor() & (col("age") <= OLDEST_AGE)
    years_to_exit = when(is_in_scope, greatest(LEAVING_AGE - col("age"), lit(0))).alias(
        "due"
    )
    yearly_aggregates = [
        struct(
            lit(year).alias("years_ahead"),
            count_if(col("due") == year).alias("leavers"),
            count_if((col("due") == year) & col("uncovered")).alias(
                "without_successor"
            ),
            (count_if(col("due") <= year) / count("*")).alias("cumulative_share"),
        )
        for year in range(LEAVING_AGE - SUCCESSION_AGE + 1)
    ]
    staff = distinct_staff(
        employees, "soc_code", years_to_exit, lacks_successor().alias("uncovered")
    )
    return (
        staff.groupBy("soc_code")
        .agg(array(*yearly_aggregates).alias("years"))
        .select("soc_code", inline("years"))
    )


@query
def retirement_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast annual retirements per occupation for the next ten years, with and without a successor."""
    return forecast_leavers(Inputs(spark, data_dir).employees)


@query
def retirement_band_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit HR-recorded retirement risk bands against the bands derived from age."""
    return compare_risk_bands(Inputs(spark, data_dir).employees)


@query
def retirement_vs_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the share of staff near retirement with the labour market rate, per occupation and region."""
    inputs = Inputs(spark, data_dir)
    return excess_retirements(inputs.employees, inputs.labour_supply)
