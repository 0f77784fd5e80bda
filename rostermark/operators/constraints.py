"""Column type constraints for a relational schema, evaluated per row.

Each constraint provides ``breach`` to detect violations, ``cast`` to convert a valid value to the
declared type, and ``literal`` to format the result as a SQL literal.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, replace, when

from rostermark.functions.dates import parse_date_prefix


@dataclass(frozen=True)
class TextConstraint:
    """A string of at most ``length`` code points. Empty strings are treated as missing."""

    length: int
    required: bool = False

    @property
    def sql_type(self) -> str:
        return f"VARCHAR({self.length})"

    def breach(self, value: Column) -> Column:
        return ~coalesce(F.length(value), lit(0)).between(
            int(self.required), self.length
        )

    def cast(self, value: Column) -> Column:
        return value

    def literal(self, value: Column) -> Column:
        return concat(lit("'"), replace(value, lit("'"), lit("''")), lit("'"))


@dataclass(frozen=True)
class NumberConstraint:
    """A decimal with precision ``digits`` and ``scale`` decimal places."""

    digits: int
    scale: int = 0
    required: bool = False

    @property
    def sql_type(self) -> str:
        return f"DECIMAL({self.digits},{self.scale})"

    def breach(self, value: Column) -> Column:
        limit = 10 ** (self.digits - self.scale)
        return coalesce((value >= limit) | (value <= -limit), lit(self.required))

    def cast(self, value: Column) -> Column:
        return value.try_cast(self.sql_type)

    def literal(self, value: Column) -> Column:
        return value.cast("string")


@dataclass(frozen=True)
class DateConstraint:
    """A string that starts with a yyyy-MM-dd date. Empty strings are treated as missing."""

    required: bool = False

    @property
    def sql_type(self) -> str:
        return "DATE"

    def breach(self, value: Column) -> Column:
        return when(value != "", parse_date_prefix(value).isNull()).otherwise(
            self.required
        )

    def cast(self, value: Column) -> Column:
        return parse_date_prefix(value)

    def literal(self, value: Column) -> Column:
        return concat(lit("DATE '"), value.cast("string"), lit("'"))


TableConstraints = Mapping[str, TextConstraint | NumberConstraint | DateConstraint]


def validate_constraints(
    df: DataFrame, constraints: TableConstraints, **extra_violations: Column
) -> DataFrame:
    """Add ``violations`` (invalid column names in schema order, separated by ``;``) and an ``accepted`` flag.

    ``extra_violations`` maps column names to additional failure conditions, such as a foreign key violation.
    """
    violation_exprs = [
        when(constraint.breach(col(name)) | extra_violations.get(name, False), name)
        for name, constraint in constraints.items()
    ]
    validated_df = df.withColumn("violations", concat_ws(";", *violation_exprs))
    return validated_df.withColumn("accepted", col("violations") == "")


def cast_to_declared_types(df: DataFrame, constraints: TableConstraints) -> DataFrame:
    """Select the columns in ``constraints`` and cast each to its declared type."""
    return df.select(
        *(
            constraint.cast(col(name)).alias(name)
            for name, constraint in constraints.items()
        )
    )
