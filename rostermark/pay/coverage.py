"""Benchmark coverage of employees in the pay gap report, with the reasons for missing coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from rostermark.catalog import query
from rostermark.domain import MARKET_KEYS
from rostermark.functions.numbers import exact_sum, coalesce_zero
from rostermark.operators.joins import flag_known
from rostermark.sources.inputs import Inputs


def compute_coverage_by_department(
    employees: DataFrame, occupations: DataFrame, benchmarks: DataFrame
) -> DataFrame:
    """Return headcount and payroll per department and ``status``. Every roster row is counted exactly once."""
    staff_totals = employees.groupBy("department", *MARKET_KEYS).agg(
        count("*").alias("staff"), exact_sum("salary").alias("pay")
    )
    enriched = (
        staff_totals.transform(flag_known, occupations, "soc_code", "catalogued")
        .transform(
            flag_known,
            benchmarks.select("soc_code").distinct(),
            "soc_code",
            "benchmarked",
        )
        .join(
            benchmarks.select(
                *MARKET_KEYS, coalesce_zero("median_salary").alias("median")
            ),
            MARKET_KEYS,
            "left",
        )
    )
    status = (
        when(~col("catalogued"), "unknown_occupation")
        .when(~col("benchmarked"), "occupation_not_benchmarked")
        .when(col("median").isNull(), "region_not_benchmarked")
        .when(col("median") == 0, "no_median")
        .otherwise("covered")
    )
    return enriched.groupBy("department", status.alias("status")).agg(
        F.sum("staff").alias("employee_count"),
        coalesce_zero(F.sum("pay")).cast("bigint").alias("payroll"),
    )


@query
def benchmark_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report headcount and payroll by department and benchmark coverage status."""
    inputs = Inputs(spark, data_dir)
    return compute_coverage_by_department(
        inputs.employees, inputs.occupations, inputs.salary_benchmarks
    )
