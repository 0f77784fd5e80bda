"""Dashboard measures, defined once and valid at any grain.

Each table is pre-aggregated to sums and counts. The results are unioned rather than joined to
avoid join fan-out, and each measure is an aggregate over the union::

    totals = aggregate_fact_tables(employees, benchmarks, postings, "region")
    totals.groupBy("region").agg(*get_measure_columns("employee_count", "salary_gap_ratio"))

Ratios are thus ratios of totals at every level, never averages of ratios.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from rostermark.functions.numbers import exact_sum, coalesce_zero, ratio
from rostermark.functions.staff import (
    lacks_successor,
    is_near_retirement,
    needs_successor,
)
from rostermark.operators.joins import filter_known_keys, union_by_name


def aggregate_employees(employees: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the sums and counts used by the employee measures."""
    return employees.groupBy(*group_cols).agg(
        count("*").alias("staff"),
        exact_sum("salary").alias("salary_sum"),
        count("salary").alias("salaries"),
        F.sum("age").alias("age_sum"),
        count("age").alias("ages"),
        count_if(is_near_retirement()).alias("retiring"),
        count_if(needs_successor()).alias("senior"),
        count_if(lacks_successor()).alias("uncovered"),
    )


def aggregate_benchmarks(benchmarks: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the sum and count of published median salaries, including national rows."""
    return benchmarks.groupBy(*group_cols).agg(
        exact_sum("median_salary").alias("median_sum"),
        count("median_salary").alias("medians"),
    )


def aggregate_postings(postings: DataFrame, *group_cols: str) -> DataFrame:
    """Count the posting rows in each group."""
    return postings.groupBy(*group_cols).agg(count("*").alias("postings"))


def aggregate_fact_tables(
    employees: DataFrame, benchmarks: DataFrame, postings: DataFrame, *group_cols: str
) -> DataFrame:
    """Aggregate the three fact tables by ``soc_code``, ``region`` or both, and union them as input for any measure."""
    return union_by_name(
        [
            aggregate_employees(employees, *group_cols),
            aggregate_benchmarks(benchmarks, *group_cols),
            aggregate_postings(postings, *group_cols),
        ]
    )


def _count(count_col: str) -> Column:
    return coalesce_zero(F.sum(count_col))


def _mean_from_totals(sum_col: str, count_col: str) -> Column:
    return ratio(F.sum(sum_col), F.sum(count_col))


def _salary_gap() -> Column:
    return _mean_from_totals("salary_sum", "salaries") - _mean_from_totals(
        "median_sum", "medians"
    )


MEASURES: dict[str, Callable[[], Column]] = {
    "employee_count": lambda: _count("staff"),
    "avg_age": lambda: _mean_from_totals("age_sum", "ages"),
    "avg_salary_internal": lambda: _mean_from_totals("salary_sum", "salaries"),
    "avg_salary_benchmark": lambda: _mean_from_totals("median_sum", "medians"),
    "salary_gap": _salary_gap,
    "salary_gap_ratio": lambda: coalesce_zero(
        ratio(_salary_gap(), _mean_from_totals("median_sum", "medians"))
    ),
    "retirement_risk_count": lambda: _count("retiring"),
    "retirement_risk_ratio": lambda: coalesce_zero(
        _mean_from_totals("retiring", "staff")
    ),
    "staff_50_plus": lambda: _count("senior"),
    "no_successor_count": lambda: _count("uncovered"),
    "succession_gap_ratio": lambda: coalesce_zero(
        _mean_from_totals("uncovered", "senior")
    ),
    "market_vacancy_count": lambda: F.sum("postings"),
}


def get_measure_columns(*names: str) -> list[Column]:
    """Return the named aggregate expressions from :data:`MEASURES`, each aliased to its name."""
    return [MEASURES[name]().alias(name) for name in names]


def apply_slicers(
    df: DataFrame,
    taxonomy: DataFrame,
    regions: Collection[str] | None = None,
    categories: Collection[str] | None = None,
) -> DataFrame:
    """Filter a fact table or its aggregates to the given regions and categories. ``None`` disables that filter."""
    if regions is not None:
        df = df.where(col("region").isin(list(regions)))
    if categories is not None:
        df = filter_known_keys(
            df, taxonomy.where(col("category").isin(list(categories))), "soc_code"
        )
    return df
