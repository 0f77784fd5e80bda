"""Read CSV input tables exported by other tools, whose columns may differ from the declared schema."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, DecimalType

from rostermark.sources import schemas
from rostermark.sources.files import read_csv_header, read_csv

_SALARY_COLUMNS = ("salary_min", "salary_max")
_OPTIONAL_POSTING_COLUMNS = ("soc_code", "category", "skills_required")


def _read_csv_by_header(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, DataType],
    optional: Collection[str],
) -> DataFrame:
    header = read_csv_header(spark, path)
    if missing_columns := [
        name for name in column_types if name not in header and name not in optional
    ]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return read_csv(
        spark,
        path,
        schemas.record(
            **{name: column_types.get(name, schemas.TEXT) for name in header}
        ),
    )


def _read_postings_csv(
    spark: SparkSession, path: str, column_types: dict[str, DataType]
) -> DataFrame:
    defaults = dict.fromkeys(_OPTIONAL_POSTING_COLUMNS, lit(None).cast("string"))
    defaults["fetched_at"] = col("_metadata.file_modification_time")
    df = _read_csv_by_header(
        spark,
        path,
        column_types | dict.fromkeys(_SALARY_COLUMNS, DecimalType(38, 18)),
        optional=defaults,
    )
    missing_columns = {
        name: value for name, value in defaults.items() if name not in df.columns
    }
    return df.withColumns(
        missing_columns
        | {name: F.round(name).cast("bigint") for name in _SALARY_COLUMNS}
    )


def read_delivered_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read an input table from CSV, matching columns by header name and ignoring unknown columns.

    Postings may also be in search feed format: the code, category and skills columns are optional,
    salaries are rounded to whole pounds, and a missing ``fetched_at`` column defaults to the file's modification time.
    """
    column_types = {field.name: field.dataType for field in schemas.INPUTS[table]}
    df = (
        _read_postings_csv(spark, path, column_types)
        if table == "job_postings"
        else _read_csv_by_header(spark, path, column_types, optional=())
    )
    return df.select(*column_types)
