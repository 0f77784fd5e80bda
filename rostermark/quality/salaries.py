"""Salary outlier detection. Reports average salaries as stored, so one outlier can skew a role's average."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from rostermark.catalog import query
from rostermark.operators.ordered import compute_exact_medians
from rostermark.pay.uplift import get_paid_employees
from rostermark.sources.inputs import Inputs
from rostermark.sources.scratch import materialise_to_scratch

# Maximum factor by which a salary may be above or below its occupation's median.
MAX_FACTOR = 4


def find_salary_outliers(
    employees: DataFrame, max_factor: float = MAX_FACTOR
) -> DataFrame:
    """Return employees whose salary is non-positive or far from their occupation's median, with the ``reason``."""
    medians = compute_exact_medians(
        get_paid_employees(employees).dropna(subset="soc_code"), ["soc_code"], "salary"
    )
    salary, median = col("salary"), col("median")
    reason = (
        when(salary <= 0, "not_positive")
        .when(salary < median / max_factor, "too_low")
        .when(salary > median * max_factor, "too_high")
    )
    return (
        employees.join(materialise_to_scratch(medians, "medians"), "soc_code", "left")
        .select(
            "employee_id",
            "soc_code",
            "salary",
            median.alias("occupation_median"),
            reason.alias("reason"),
        )
        .dropna(subset="reason")
        .distinct()
    )


@query
def implausible_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees whose salary looks like a data entry error, such as an hourly rate or an extra zero."""
    return find_salary_outliers(Inputs(spark, data_dir).employees)
