"""Parse and validate raw roster extract lines against the roster schema.

Spark's CSV reader tolerates stray quotes and parses ``1e3`` or ``+5`` as numbers. A roster update
replaces an employee's entire record, so this module applies stricter validation.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    explode_outer,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    transform,
    when,
)

from rostermark.operators.latest import get_latest_per_key
from rostermark.sources.schemas import EMPLOYEES, ROSTER_LINES

OK = "ok"

# Ordering columns that determine an employee's latest update.
UPDATE_ORDER = ["extracted_at", "line_id"]

# Strings that represent null in the extracts.
NULL_MARKERS = ("", "N/A", "NA", "NaN", "NULL", "null")

_HEADER_PREFIX = "employee_id,"
_INTEGER_PATTERN = r"\A-?[0-9]{1,9}\z"
_NUMBER_PATTERNS = {
    "age": _INTEGER_PATTERN,
    "salary": _INTEGER_PATTERN,
    "tenure_years": r"\A[0-9]{1,3}(\.[0-9])?\z",
    "performance_rating": _INTEGER_PATTERN,
}

# Matches a quoted or unquoted field and its trailing comma, anchored to the previous match. The
# quantifiers are possessive, so a field of any length is matched without backtracking or recursion.
_CSV_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^,"]*+),'


def _parse_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    is_null_marker = field.isin(
        *NULL_MARKERS, *(f'"{marker}"' for marker in NULL_MARKERS)
    )
    return (
        when(is_null_marker, None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_roster_lines(lines: DataFrame) -> DataFrame:
    """Drop blank and header lines, then add ``status`` and the typed roster columns.

    The status is ``malformed``, ``missing_id``, ``bad_number`` or ``ok``, whichever applies first;
    the roster columns are null unless it is ``ok``. Supports batch and streaming DataFrames.
    """
    text = col("line_text")
    fields = regexp_extract_all(concat(text, lit(",")), lit(_CSV_FIELD_PATTERN), 1)
    is_well_formed = (size("fields") == len(EMPLOYEES)) & (
        array_join("fields", ",") == text
    )
    # The explode prevents each downstream filter from re-parsing the line.
    values = explode_outer(
        array(when(is_well_formed, transform("fields", _parse_field)))
    )

    value_by_name = {
        name: get("values", index) for index, name in enumerate(EMPLOYEES.names)
    }
    has_invalid_number = reduce(
        operator.or_,
        (
            ~value_by_name[name].rlike(pattern)
            for name, pattern in _NUMBER_PATTERNS.items()
        ),
    )
    status = (
        when(col("values").isNull(), "malformed")
        .when(value_by_name["employee_id"].isNull(), "missing_id")
        .when(has_invalid_number, "bad_number")
        .otherwise(OK)
    )
    is_ok = col("status") == OK
    typed_columns = [
        when(is_ok, value_by_name[field.name].try_cast(field.dataType)).alias(
            field.name
        )
        for field in EMPLOYEES
    ]
    return (
        lines.where((text != "") & ~text.startswith(_HEADER_PREFIX))
        .withColumn("fields", fields)
        .withColumn("values", values)
        .withColumn("status", status)
        .select(*lines.columns, "status", *typed_columns)
    )


def select_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid roster records with their ordering columns."""
    return parsed_df.where(col("status") == OK).select(*EMPLOYEES.names, *UPDATE_ORDER)


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their source file, raw text and rejection ``reason``."""
    rejected_df = parsed_df.where(col("status") != OK)
    return rejected_df.select(
        "line_id",
        "file_name",
        "extracted_at",
        "line_text",
        col("status").alias("reason"),
    )


def build_baseline_records(employees: DataFrame) -> DataFrame:
    """Deduplicate the roster and add null ordering columns, so any extract supersedes these records."""
    null_order_columns = {
        name: lit(None).cast(ROSTER_LINES[name].dataType) for name in UPDATE_ORDER
    }
    return employees.distinct().withColumns(null_order_columns)


def newest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each employee. A null ``extracted_at`` sorts as oldest."""
    return get_latest_per_key(records, ["employee_id"], UPDATE_ORDER)
