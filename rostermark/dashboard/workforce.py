"""Source tables for the overview and succession pages, which use the roster as their only fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, count, desc

from rostermark.catalog import query
from rostermark.dashboard.measures import get_measure_columns, aggregate_employees
from rostermark.dimensions.taxonomy import soc_taxonomy
from rostermark.functions.numbers import coalesce_zero, ratio
from rostermark.functions.staff import age_bracket, lacks_successor
from rostermark.operators.ranking import top
from rostermark.operators.subtotals import rollup_levels
from rostermark.sources.inputs import Inputs


def compute_headline_kpis(employees: DataFrame) -> DataFrame:
    """Compute a single row of KPIs for the whole roster."""
    return aggregate_employees(employees).agg(
        *get_measure_columns(
            "employee_count",
            "avg_salary_internal",
            "retirement_risk_count",
            "staff_50_plus",
        ),
        *get_measure_columns(
            "no_successor_count", "retirement_risk_ratio", "succession_gap_ratio"
        ),
    )


def compute_headcount_by_category(
    employees: DataFrame, taxonomy: DataFrame
) -> DataFrame:
    """Compute headcount and share of total per category. Employees with no taxonomy match get a null category."""
    totals = aggregate_employees(employees, "soc_code").join(
        taxonomy, "soc_code", "full"
    )
    share = coalesce_zero(
        ratio("employee_count", employees.select(count("*")).scalar())
    )
    return (
        totals.groupBy("category")
        .agg(*get_measure_columns("employee_count"))
        .withColumn("headcount_ratio", share)
    )


def compute_headcount_by_age(employees: DataFrame) -> DataFrame:
    """Compute headcount per age bracket."""
    return employees.groupBy(age_bracket().alias("age_bracket")).agg(
        count("*").alias("employee_count")
    )


def summarise_departments(employees: DataFrame) -> DataFrame:
    """Compute headcount, mean age and succession gap per department."""
    measure_cols = get_measure_columns(
        "employee_count", "avg_age", "succession_gap_ratio"
    )
    return (
        aggregate_employees(employees, "department")
        .groupBy("department")
        .agg(*measure_cols)
    )


def build_risk_matrix(employees: DataFrame) -> DataFrame:
    """Roll up headcount and both risk ratios by department and job title, with subtotals and a grand total."""
    hierarchy = ["department", "job_title"]
    measure_cols = get_measure_columns(
        "employee_count", "retirement_risk_ratio", "succession_gap_ratio"
    )
    return rollup_levels(
        aggregate_employees(employees, *hierarchy),
        hierarchy,
        ["role", "department", "total"],
        *measure_cols,
    )


def get_top_succession_gap_titles(employees: DataFrame, limit: int = 10) -> DataFrame:
    """Return the job titles with the most employees who lack a successor."""
    title_counts = (
        employees.where(lacks_successor())
        .groupBy("job_title")
        .agg(count("*").alias("no_successor_count"))
    )
    return top(
        title_counts, limit, desc("no_successor_count"), asc_nulls_last("job_title")
    )


@query
def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs: headcount, average pay, retirement risk and succession gap."""
    return compute_headline_kpis(Inputs(spark, data_dir).employees)


@query
def headcount_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headcount breakdown by occupation category."""
    inputs = Inputs(spark, data_dir)
    return compute_headcount_by_category(
        inputs.employees, soc_taxonomy(inputs.occupations)
    )


@query
def age_bracket_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount by ten-year age bracket."""
    return compute_headcount_by_age(Inputs(spark, data_dir).employees)


@query
def department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's headcount, average age and succession gap."""
    return summarise_departments(Inputs(spark, data_dir).employees)


@query
def risk_matrix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retirement risk and succession gap by department and job title, with subtotals."""
    return build_risk_matrix(Inputs(spark, data_dir).employees)


@query
def top_no_successor_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten job titles with the most older employees who have no successor."""
    return get_top_succession_gap_titles(Inputs(spark, data_dir).employees)
