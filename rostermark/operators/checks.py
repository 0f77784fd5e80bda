"""Data quality checks defined as column expressions, so all checks on a table run in a single pass.

Each check can report a failure count or the failing values. Null values fail every row-level check.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    size,
    struct,
    when,
)

from rostermark.functions.columns import holds
from rostermark.operators.joins import union_by_name


@dataclass(frozen=True)
class RowCheck:
    """Row-level check. Rows where ``condition`` is false or null fail and are reported by their ``column`` value."""

    column: str
    condition: Column

    @property
    def failures(self) -> Column:
        return count_if(~holds(self.condition))


@dataclass(frozen=True)
class TableCheck:
    """Table-level check. ``offending`` is an aggregate expression returning an array with one string per failure."""

    offending: Column

    @property
    def failures(self) -> Column:
        return size(self.offending).cast("bigint")


Check = RowCheck | TableCheck


def _fail_unless(condition: Column, value: Column) -> Column:
    return when(condition, array()).otherwise(array(value.cast("string")))


def not_null(column: str) -> Check:
    """Check that every value is non-null."""
    return RowCheck(column, col(column).isNotNull())


def positive(column: str) -> Check:
    """Check that every value is greater than 0."""
    return RowCheck(column, col(column) > 0)


def within(column: str, min_value: float, max_value: float) -> Check:
    """Check that every value is between ``min_value`` and ``max_value``, inclusive."""
    return RowCheck(column, col(column).between(min_value, max_value))


def one_of(column: str, accepted_values: Iterable[str]) -> Check:
    """Check that every value is in ``accepted_values``."""
    return RowCheck(column, col(column).isin(*accepted_values))


def includes(column: str, expected_values: Iterable[str]) -> Check:
    """Check that every expected value is present, reporting one failure per missing value."""
    return TableCheck(
        concat(
            *(
                _fail_unless(bool_or(col(column) == value), lit(value))
                for value in expected_values
            )
        )
    )


def has_any_value(column: str) -> Check:
    """Check that the column has at least one non-null value, reporting a single failure otherwise."""
    return TableCheck(_fail_unless(count(column) > 0, lit(None)))


def row_count(at_least: int, at_most: int | None = None) -> Check:
    """Check that the row count is in range, reporting the count as a single failure otherwise."""
    num_rows = count("*")
    return TableCheck(
        _fail_unless(
            (
                num_rows >= at_least
                if at_most is None
                else num_rows.between(at_least, at_most)
            ),
            num_rows,
        )
    )


def _build_failure_struct(check_name: str, value: Column) -> Column:
    return struct(lit(check_name).alias("check_name"), value.alias("offending_value"))


class CheckSuite:
    """A set of named checks to run against one DataFrame."""

    def __init__(self, df: DataFrame, **checks: Check) -> None:
        self._rows, self._checks = df, checks

    @classmethod
    def unique(cls, df: DataFrame, key: str) -> CheckSuite:
        """Build a suite with a ``<key>_unique`` check that reports one failure per duplicated key value."""
        return cls(
            df.groupBy(key).count(),
            **{f"{key}_unique": RowCheck(key, col("count") == 1)},
        )

    def outcomes(self) -> DataFrame:
        """Return one row per check with ``check_name``, ``failing_count`` and ``passed``."""
        failure_counts = self._rows.agg(
            *(check.failures.alias(name) for name, check in self._checks.items())
        )
        results = failure_counts.unpivot(
            [], list(self._checks), "check_name", "failing_count"
        )
        return results.withColumn("passed", col("failing_count") == 0)

    def findings(self) -> DataFrame:
        """Return the ``failing_count`` per ``check_name`` and ``offending_value`` (cast to string)."""
        row_exprs, table_exprs, failure_dfs = [], [], []
        for name, check in self._checks.items():
            if isinstance(check, RowCheck):
                row_exprs.append(
                    when(
                        ~holds(check.condition),
                        _build_failure_struct(name, col(check.column).cast("string")),
                    )
                )
            else:
                table_exprs.append(_build_failure_struct(name, check.offending))
        if row_exprs:
            failure_dfs.append(
                self._rows.select(inline(array(*row_exprs))).dropna(subset="check_name")
            )
        if table_exprs:
            table_failures = self._rows.agg(array(*table_exprs).alias("lists")).select(
                inline("lists")
            )
            failure_dfs.append(
                table_failures.withColumn("offending_value", explode("offending_value"))
            )
        return (
            union_by_name(failure_dfs)
            .groupBy("check_name", "offending_value")
            .agg(count("*").alias("failing_count"))
        )
