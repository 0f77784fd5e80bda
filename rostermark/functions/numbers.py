"""Exact sums, rounding and safe division.

Published results must not depend on partitioning, so monetary values are summed as decimals
and quotients are rounded using integer arithmetic rather than floating point.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide, try_mod, when

from rostermark.functions.columns import ColumnOrName, as_column


def exact(value: ColumnOrName) -> Column:
    """Cast an integer to ``decimal(38,0)`` to avoid overflow in sums and products."""
    return as_column(value).cast("decimal(38,0)")


def exact_sum(value: ColumnOrName) -> Column:
    """Sum the non-null integers as decimals, returning null if there are none."""
    return F.sum(exact(value))


def divide_half_up(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two integers, rounding half away from zero. Return a decimal, or null for a zero divisor.

    The quotient is first truncated to a multiple of 0.5, which decimal division computes exactly.
    """
    doubled = exact(numerator) * 2
    divisor = exact(denominator)
    return F.round(try_divide(doubled - try_mod(doubled, divisor), divisor * 2))


def divide_to_bigint(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the result of :func:`divide_half_up` as a bigint."""
    return divide_half_up(numerator, denominator).cast("bigint")


def divide_and_round(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int
) -> Column:
    """Divide two integers, rounding half away from zero to ``places`` decimal places."""
    scale = 10**places
    return divide_half_up(exact(numerator) * scale, denominator).cast("double") / scale


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to one decimal place."""
    return divide_and_round(exact(part) * 100, total, places=1)


def rounded_mean(value: ColumnOrName) -> Column:
    """Aggregate the non-null integers to their mean, rounded half away from zero."""
    return divide_to_bigint(exact_sum(value), count(value))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null for a null input or zero denominator."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def meets_share_threshold(
    part: ColumnOrName, total: ColumnOrName, at_least: Fraction
) -> Column:
    """Return whether ``part`` is at least the given fraction of ``total``, using exact arithmetic."""
    return (
        as_column(part) * at_least.denominator >= as_column(total) * at_least.numerator
    )


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp the value to ``[lower, upper]``. Unlike ``least``, this preserves nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)
