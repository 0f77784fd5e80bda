"""Ordinary least squares regression of salary on tenure, rating and a London indicator, per occupation.

A single aggregation computes each occupation's means and covariances. The three normal equations are
then solved per row with Cramer's rule, so an occupation's employees never have to fit in one task.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, when

from rostermark.catalog import query
from rostermark.domain import LONDON
from rostermark.functions.numbers import ratio
from rostermark.pay.uplift import get_paid_employees
from rostermark.sources.inputs import Inputs

MIN_STAFF = 30

# If the correlation matrix determinant is below this, the regressors are collinear up to rounding error.
_COLLINEARITY_TOLERANCE = 1e-12
_COEFFICIENT_COLUMNS = {
    "tenure": "per_tenure_year",
    "rating": "per_rating_point",
    "london": "london_premium",
}


def _determinant(matrix: list[list[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def _compute_moments(employees: DataFrame) -> DataFrame:
    variables = {
        "tenure": col("tenure_years"),
        "rating": col("performance_rating"),
        "london": col("region").eqNullSafe(LONDON),
        "salary": col("salary"),
    }
    valid_employees = employees.dropna(subset=["soc_code", "tenure_years"]).where(
        variables["rating"].between(1, 5)
    )
    return (
        get_paid_employees(valid_employees, "tenure_years", "performance_rating")
        .withColumns({name: value.cast("double") for name, value in variables.items()})
        .groupBy("soc_code")
        .agg(
            count("*").alias("staff_count"),
            *(avg(name).alias(f"mean_{name}") for name in variables),
            *(
                (F.min(name) < F.max(name)).alias(f"{name}_varies")
                for name in variables
            ),
            *(
                covar_pop(a, b).alias(f"{a}_{b}")
                for a in variables
                for b in variables
                if a <= b
            ),
        )
    )


def _covariance(*variables: str) -> Column:
    return col("_".join(sorted(variables)))


def fit_pay_regression(employees: DataFrame, min_staff: int = MIN_STAFF) -> DataFrame:
    """Return coefficients and R-squared per occupation; null if there are too few staff or no unique solution."""
    regressors = list(_COEFFICIENT_COLUMNS)
    determinant = _determinant(
        [[_covariance(a, b) for b in regressors] for a in regressors]
    )
    is_full_rank = determinant > _COLLINEARITY_TOLERANCE * reduce(
        operator.mul, (_covariance(name, name) for name in regressors)
    )
    is_solvable = reduce(
        operator.and_, (col(f"{name}_varies") for name in regressors), is_full_rank
    )

    def solve_coefficient(name: str) -> Column:
        numerator_matrix = [
            [_covariance(a, "salary" if b == name else b) for b in regressors]
            for a in regressors
        ]
        return ratio(_determinant(numerator_matrix), "determinant")

    coefficients_df = (
        _compute_moments(employees)
        .withColumn(
            "determinant",
            when(is_solvable & (col("staff_count") >= min_staff), determinant),
        )
        .withColumns({name: solve_coefficient(name) for name in regressors})
    )
    explained_variance = sum(
        col(name) * _covariance(name, "salary") for name in regressors
    )
    return coefficients_df.select(
        "soc_code",
        "staff_count",
        (
            col("mean_salary")
            - sum(col(name) * col(f"mean_{name}") for name in regressors)
        ).alias("intercept"),
        *(
            col(name).alias(coefficient)
            for name, coefficient in _COEFFICIENT_COLUMNS.items()
        ),
        when(
            col("salary_varies"),
            ratio(explained_variance, _covariance("salary", "salary")),
        ).alias("r_squared"),
    )


@query
def fit_pay_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pay effect of a year of tenure, a rating point and working in London, per occupation."""
    return fit_pay_regression(Inputs(spark, data_dir).employees)
