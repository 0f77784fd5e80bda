"""Raking: fit weights so that a two-way contingency table matches target row and column totals."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    from_json,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)

from rostermark.sources.scratch import materialise_to_scratch

_MAX_ITERATIONS = 200
# Relative residual tolerance for the conjugate gradient solve in each Newton step.
_CG_TOLERANCE = 0.01
# Factors are identified only up to a constant per connected component; a small ridge term removes the singularity.
_RIDGE = 1e-12


def _array_literal(values: np.ndarray) -> Column:
    return from_json(lit(json.dumps(values.tolist())), "array<double>")


def _array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _add_cell_shares(table_rows: DataFrame, log_factors: np.ndarray) -> DataFrame:
    """Add ``shares``, each cell's fraction of its row total under the given column factors."""
    factors = _array_literal(np.exp(log_factors - log_factors.max()))
    scaled = table_rows.withColumn(
        "scaled", transform("cells", lambda cell: cell["count"] * factors[cell["at"]])
    )
    summed = scaled.withColumn("sum", _array_sum("scaled"))
    return summed.withColumn(
        "shares", transform("scaled", lambda value: value / col("sum"))
    )


def _compute_column_sums(shared: DataFrame, *terms: Column) -> list[np.ndarray]:
    """Sum each term per table column, weighted by fitted count. Terms may reference a cell's ``at`` and ``share``."""
    cells = shared.select(
        "*", inline(arrays_zip("cells.at", "shares")).alias("at", "share")
    )
    sums = cells.groupBy("at").agg(
        *(F.sum(col("total") * col("share") * term) for term in terms)
    )
    return [column.to_numpy() for column in sums.toArrow().sort_by("at").columns[1:]]


def _hessian_vector_product(shared: DataFrame, direction: np.ndarray) -> np.ndarray:
    """Return the directional derivative of the fitted column totals with respect to the log factors."""
    direction_array = _array_literal(direction)
    weighted_mean = _array_sum(
        zip_with(
            "cells", "shares", lambda cell, share: share * direction_array[cell["at"]]
        )
    )
    return _compute_column_sums(
        shared.withColumn("mean", weighted_mean),
        direction_array[col("at")] * (1 + _RIDGE) - col("mean"),
    )[0]


def _solve_conjugate_gradient(
    matvec: Callable, diagonal: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by matrix-free conjugate gradient with a diagonal preconditioner."""
    solution = np.zeros_like(target)
    residual = target
    direction = target / diagonal
    error = initial_error = residual @ direction
    for _ in range(2 * len(target)):
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        previous_error = error
        error = residual @ (residual / diagonal)
        if error <= _CG_TOLERANCE**2 * initial_error:
            break
        direction = residual / diagonal + error / previous_error * direction
    return solution


def _fit_column_factors(
    table_rows: DataFrame,
    target_totals: np.ndarray,
    log_factors: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Fit the log column factors with Newton's method, damped so that every step improves the fit."""
    for _ in range(_MAX_ITERATIONS):
        with_shares = _add_cell_shares(table_rows, log_factors)
        fitted_totals, diagonal = _compute_column_sums(
            with_shares, lit(1), 1 + _RIDGE - col("share")
        )
        if np.allclose(fitted_totals, target_totals, rtol=tolerance, atol=0):
            return log_factors
        step = _solve_conjugate_gradient(
            partial(_hessian_vector_product, with_shares),
            diagonal,
            target_totals - fitted_totals,
        )
        step_range = np.ptp(step)
        log_factors = log_factors + step * (
            np.log1p(step_range) / step_range if step_range > 0.5 else 1.0
        )
    raise ArithmeticError(f"Raking did not converge in {_MAX_ITERATIONS} steps")


def rake(
    cells: DataFrame,
    row: str,
    column: str,
    count: str,
    target: str,
    tolerance: float = 1e-11,
) -> DataFrame:
    """Compute a ``weight`` per cell, a row factor times a column factor, that reproduces ``target``'s margins.

    Counts and targets must be positive. The row factors follow from the column factors, so only
    the latter are fitted. The solver is matrix-free: each pass collects one or two values per
    column, however wide the table is. It reaches ``tolerance`` in a few iterations, whereas
    iterative proportional fitting takes hundreds on a sparse table.
    """
    cells = materialise_to_scratch(
        cells.select(row, column, count, col(target).cast("double")), "cells"
    )
    labels, target_totals, observed_totals = (
        cells.groupBy(column)
        .agg(F.sum(target), F.sum(count))
        .toArrow()
        .sort_by(column)
        .columns
    )
    if not len(labels):
        return cells.select(row, column, count, lit(1.0).alias("weight"))

    column_indices = cells.sparkSession.createDataFrame(
        pa.table({column: labels, "at": np.arange(len(labels), dtype=np.int32)})
    )
    cell = struct("at", col(column).alias("name"), col(count).alias("count"))
    by_row = cells.join(column_indices, column).groupBy(row)
    table_rows = by_row.agg(
        F.sum(target).alias("total"), sort_array(collect_list(cell)).alias("cells")
    )
    table_rows = materialise_to_scratch(table_rows, "table-rows")
    log_factors = _fit_column_factors(
        table_rows,
        target_totals.to_numpy(),
        np.log(np.divide(target_totals, observed_totals)),
        tolerance,
    )

    fitted = _add_cell_shares(table_rows, log_factors).select(
        row, "total", inline(arrays_zip("cells", "shares"))
    )
    return fitted.select(
        row,
        col("cells.name").alias(column),
        col("cells.count").alias(count),
        (col("total") * col("shares") / col("cells.count")).alias("weight"),
    )
