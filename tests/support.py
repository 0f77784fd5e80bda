"""Helpers for comparing Spark results with DuckDB results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from rostermark.catalog import expand_sql, get_sql_definition
from rostermark.sources.schemas import INPUTS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in ``data_dir``, expanding any ``{{definitions}}``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in INPUTS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return connection.sql(expand_sql(sql)).to_arrow_table()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return _to_tuples(run_sql(data_dir, sql))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    return _sort_rows([tuple(row) for row in df.select(*columns or "*").collect()])


def index_by_key(df: DataFrame, key_col: str, value_col: str) -> dict:
    pairs = rows(df, key_col, value_col)
    assert len(dict(pairs)) == len(pairs), f"{key_col} is not unique"
    return dict(pairs)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(records: list[tuple]) -> list[tuple]:
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def assert_same_table(got: pa.Table, wanted: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    schemas = [
        [(field.name, field.type) for field in table.schema] for table in (got, wanted)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert (
        got.num_rows == wanted.num_rows
    ), f"{got.num_rows} rows, not {wanted.num_rows}"
    sort_columns = sorted(
        got.column_names, key=lambda name: pa.types.is_floating(got[name].type)
    )
    for got_row, wanted_row in zip(
        *(_sort_rows(_to_tuples(table.select(sort_columns))) for table in (got, wanted))
    ):
        assert all(
            map(_values_match, got_row, wanted_row)
        ), f"{sort_columns}: {got_row} != {wanted_row}"


def assert_matches_definition(result_df: DataFrame, name: str, data_dir: str) -> None:
    assert_same_table(result_df.toArrow(), run_sql(data_dir, get_sql_definition(name)))
