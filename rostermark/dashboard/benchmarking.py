"""Source tables for the benchmarking page, combining multiple fact tables over shared dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_distinct, col, explode, lit

from rostermark.catalog import query
from rostermark.dashboard.measures import (
    aggregate_benchmarks,
    get_measure_columns,
    aggregate_employees,
    aggregate_fact_tables,
)
from rostermark.dimensions.taxonomy import region_dimension, soc_taxonomy
from rostermark.domain import MARKET_KEYS
from rostermark.market.demand import is_regional
from rostermark.operators.joins import cross_join_dimension, union_by_name
from rostermark.sources.inputs import Inputs

# Slicer value that applies no filter.
ALL = "All"

_PAY_MEASURES = (
    "avg_salary_internal",
    "avg_salary_benchmark",
    "salary_gap",
    "salary_gap_ratio",
)
_RISK_MEASURES = ("retirement_risk_ratio", "succession_gap_ratio")
_PAGE_MEASURES = (
    "employee_count",
    "market_vacancy_count",
    *_PAY_MEASURES,
    *_RISK_MEASURES,
)


def compare_regions(totals: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute vacancies, headcount and pay gap for every region in ``regions`` from :func:`aggregate_fact_tables`."""
    measure_cols = get_measure_columns(
        "market_vacancy_count", "employee_count", *_PAY_MEASURES
    )
    return regions.join(totals, "region", "left").groupBy("region").agg(*measure_cols)


def compare_countries(
    totals: DataFrame, taxonomy: DataFrame, regions: DataFrame
) -> DataFrame:
    """Compute the page's measures per country and category. National rows span countries, so they are excluded."""
    regional_totals = totals.join(regions.where(is_regional()), "region").join(
        taxonomy, "soc_code"
    )
    return regional_totals.groupBy("country", "category").agg(
        *get_measure_columns(*_PAGE_MEASURES)
    )


def compute_pay_parity(
    employees: DataFrame, benchmarks: DataFrame, taxonomy: DataFrame
) -> DataFrame:
    """Compare mean pay with the mean benchmark for every occupation title and flag those below parity."""
    totals = union_by_name(
        [
            aggregate_employees(employees, "soc_code"),
            aggregate_benchmarks(benchmarks, "soc_code"),
        ]
    )
    return (
        taxonomy.join(totals, "soc_code", "left")
        .groupBy("soc_title")
        .agg(
            *get_measure_columns(
                "employee_count", "avg_salary_internal", "avg_salary_benchmark"
            )
        )
        .withColumn(
            "below_parity", col("avg_salary_internal") < col("avg_salary_benchmark")
        )
    )


def _add_all_slicer_rows(df: DataFrame, slicer_col: str) -> DataFrame:
    return df.withColumn(
        slicer_col, explode(array_distinct(array(slicer_col, lit(ALL))))
    )


def _get_slicer_values(dimension: DataFrame, slicer_col: str) -> DataFrame:
    all_option_df = dimension.sparkSession.range(1, numPartitions=1).select(lit(ALL))
    return dimension.select(slicer_col).union(all_option_df).distinct()


def build_slicer_cube(
    totals: DataFrame, taxonomy: DataFrame, regions: DataFrame
) -> DataFrame:
    """Compute the page's measures for every slicer combination from :func:`aggregate_fact_tables` at market grain."""
    slicer_cols = ["region", "category"]
    slicer_grid = cross_join_dimension(
        _get_slicer_values(regions, "region"), _get_slicer_values(taxonomy, "category")
    )
    exploded_df = _add_all_slicer_rows(
        _add_all_slicer_rows(totals.join(taxonomy, "soc_code", "left"), "region"),
        "category",
    )
    return (
        slicer_grid.join(exploded_df, slicer_cols, "left")
        .groupBy(*slicer_cols)
        .agg(*get_measure_columns(*_PAGE_MEASURES))
    )


def _aggregate_inputs(inputs: Inputs, *group_cols: str) -> DataFrame:
    return aggregate_fact_tables(
        inputs.employees, inputs.salary_benchmarks, inputs.job_postings, *group_cols
    )


@query
def regional_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market vacancy count and internal pay gap for each region."""
    inputs = Inputs(spark, data_dir)
    return compare_regions(_aggregate_inputs(inputs, "region"), inputs.region_factors)


@query
def country_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount, vacancies, pay gap and succession measures for each country and category."""
    inputs = Inputs(spark, data_dir)
    regions = region_dimension(inputs.region_factors)
    return compare_countries(
        _aggregate_inputs(inputs, *MARKET_KEYS),
        soc_taxonomy(inputs.occupations),
        regions,
    )


@query
def role_pay_vs_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each occupation's average pay with its average benchmark and flag those below parity."""
    inputs = Inputs(spark, data_dir)
    return compute_pay_parity(
        inputs.employees, inputs.salary_benchmarks, soc_taxonomy(inputs.occupations)
    )


@query
def slicer_measure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the dashboard measures for every combination of region and category slicer values."""
    inputs = Inputs(spark, data_dir)
    return build_slicer_cube(
        _aggregate_inputs(inputs, *MARKET_KEYS),
        soc_taxonomy(inputs.occupations),
        inputs.region_factors,
    )
