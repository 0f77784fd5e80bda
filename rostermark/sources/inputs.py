"""Locate and read the input tables in a data directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rostermark.sources import schemas
from rostermark.sources.deliveries import read_delivered_csv
from rostermark.sources.files import read_json_array
from rostermark.sources.filesystem import exists, get_total_size

_FORMATS = ("parquet", "csv", "json")

# Target minimum and maximum input size per task.
_MIN_TASK_BYTES = 64 * 1024
_ROW_GROUP_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class Inputs:
    """Reads ``<folder>/<table>.parquet``, ``.csv`` or ``.json`` with the table's declared schema.

    Each table may be a single file or a directory of files. Every table in :data:`schemas.INPUTS`
    is also available as an attribute, e.g. ``Inputs(spark, folder).employees``.
    """

    spark: SparkSession
    folder: str

    def find(self, table: str) -> str | None:
        """Return the table's path, or None if the table is missing."""
        paths = (f"{self.folder}/{table}.{extension}" for extension in _FORMATS)
        return next((path for path in paths if exists(self.spark, path)), None)

    def path(self, table: str) -> str:
        """Return the table's path. Raises :class:`FileNotFoundError` if the table is missing."""
        path = self.find(table)
        if path is None:
            raise FileNotFoundError(
                f"{self.folder} holds no {table} table as any of {', '.join(_FORMATS)}"
            )
        return path

    def require(self, *tables: str) -> None:
        """Raise :class:`FileNotFoundError` if any of the given tables is missing."""
        for table in tables:
            self.path(table)

    def read(self, table: str) -> DataFrame:
        """Read the table with its declared schema."""
        path = self.path(table)
        schema = schemas.INPUTS[table]
        if path.endswith(".csv"):
            return read_delivered_csv(self.spark, path, table)
        if path.endswith(".json"):
            return read_json_array(self.spark, path, schema)
        return self.spark.read.schema(schema).parquet(path)

    def spread(self, table: str) -> DataFrame:
        """Read the table and repartition it for expensive per-row work such as parsing.

        CSV and JSON files are not splittable (one task reads each file), so they are always repartitioned.
        Parquet is read one row group per task and is repartitioned only if that would leave cores idle.
        """
        df, path = self.read(table), self.path(table)
        size_bytes = get_total_size(self.spark, path)
        estimated_row_groups = size_bytes // _ROW_GROUP_BYTES + 1
        num_partitions = max(
            min(
                self.spark.sparkContext.defaultParallelism,
                size_bytes // _MIN_TASK_BYTES,
            ),
            estimated_row_groups,
        )
        if path.endswith(".parquet") and (
            estimated_row_groups >= num_partitions
            or len(df.inputFiles()) >= num_partitions
        ):
            return df
        return df.repartition(num_partitions)

    def __getattr__(self, table: str) -> DataFrame:
        if table not in schemas.INPUTS:
            raise AttributeError(table)
        return self.read(table)
