"""Column expressions for employee age and succession rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, when

from rostermark.domain import (
    HIGH_RISK_AGE,
    NO_SUCCESSOR,
    RETIREMENT_AGE,
    SUCCESSION_AGE,
)


def is_near_retirement() -> Column:
    """Return whether the employee may retire within five years."""
    return col("age") >= RETIREMENT_AGE


def needs_successor() -> Column:
    """Return whether the employee has reached the age threshold for succession planning."""
    return col("age") >= SUCCESSION_AGE


def lacks_successor() -> Column:
    """Return whether the employee needs a successor and HR has recorded that there is none."""
    return needs_successor() & (col("succession_readiness") == NO_SUCCESSOR)


def retirement_band() -> Column:
    """Map age to a retirement risk band (Low, Medium or High), or null if age is null."""
    age = col("age")
    return (
        when(age >= HIGH_RISK_AGE, "High")
        .when(needs_successor(), "Medium")
        .when(age.isNotNull(), "Low")
    )


def age_bracket() -> Column:
    """Bucket age into ten-year brackets, with open-ended ``<20`` and ``60+`` brackets."""
    age = col("age")
    decade = age - age % 10
    return (
        when(age.isNull(), "Unknown")
        .when(age < 20, "<20")
        .when(age >= 60, "60+")
        .otherwise(concat_ws("-", decade, decade + 9))
    )
