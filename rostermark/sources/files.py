"""File readers and writers that round-trip data losslessly and replace outputs only after a successful write."""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from rostermark.sources.filesystem import exists, rename

log = logging.getLogger(__name__)

# RFC 4180: include a header, escape quotes by doubling them, and preserve whitespace in values.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Cap the file size, because a multiline CSV file is not splittable and is read by a single task.
_CSV_ROWS_PER_FILE = 500_000

# Readers use the _SUCCESS marker to detect a complete table, but some clusters disable it by default.
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def replace(df: DataFrame, path: str, file_format: str, **options: object) -> None:
    """Write ``df`` to ``path``, leaving any existing output intact if the write fails.

    Existing output is replaced only once the new output is complete. It is moved to the sibling
    ``_replaced`` directory to allow rollback; deleting these backups is left to a retention policy.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    writer = (
        df.write.format(file_format)
        .options(**options)
        .option(_SUCCESS_MARKER_OPTION, True)
    )
    if not exists(spark, path):
        writer.save(path)
        return
    parent, separator, name = path.rpartition("/")
    backup_path = f"{parent}{separator}_replaced/{name}-{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    writer.save(f"{backup_path}-next")
    rename(spark, path, backup_path)
    rename(spark, f"{backup_path}-next", path)


def write_csv(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` with CSV files with headers, in partition order, and return the row count.

    Nulls are written as empty fields and empty strings as ``""``.
    """
    observation = Observation()
    options = {
        **_CSV_DIALECT,
        "timestampFormat": _TIMESTAMP_FORMAT,
        "maxRecordsPerFile": _CSV_ROWS_PER_FILE,
    }
    replace(df.observe(observation, count("*").alias("rows")), path, "csv", **options)
    return observation.get["rows"]


def read_csv(
    spark: SparkSession, path: str, schema: StructType, *, keep_empty_text: bool = False
) -> DataFrame:
    """Read CSV with a header, failing if the header or a value does not match the schema.

    Empty fields are read as null, as is ``""`` unless ``keep_empty_text`` is set. Multiline values
    are supported, so files are not splittable: supply large tables as multiple files.
    """
    reader = spark.read.schema(schema).options(
        **_CSV_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    if keep_empty_text:
        # Spark reads an unquoted empty field as nullValue; a unique sentinel keeps "" from becoming null too.
        reader = reader.option("nullValue", uuid.uuid4().hex)
    return reader.csv(path)


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of the CSV at ``path``."""
    return spark.read.options(**_CSV_DIALECT).csv(path).columns


def publish_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV at ``path`` and read it back."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema, keep_empty_text=True)


def publish_json(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with JSON Lines output and read it back."""
    replace(df, path, "json")
    return df.sparkSession.read.schema(df.schema).json(path, mode="FAILFAST")


def publish_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    replace(df, path, "parquet")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_json_array(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files that each contain one JSON array of records, returning an empty DataFrame if the path is missing."""
    if not exists(spark, path):
        log.warning("No JSON input at %s; continuing without rows", path)
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).json(path, multiLine=True, mode="FAILFAST")
