"""File-based warehouse for batch job output."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rostermark.sources.files import publish_parquet
from rostermark.sources.filesystem import list_completed_outputs
from rostermark.sources.scratch import create_scratch_path

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Warehouse:
    """Parquet tables under ``<folder>/tables``, each registered as a temp view for ``spark.sql``.

    The folder is self-contained: no metastore is needed, and any session can :meth:`attach` it.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> Warehouse:
        """Return the warehouse at ``folder``, defaulting to a new one in the shared scratch directory."""
        return cls(spark, folder or create_scratch_path(spark, "warehouse"))

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table, register it as a temp view and return the stored data."""
        stored_df = publish_parquet(df, f"{self.folder}/tables/{name}")
        stored_df.createOrReplaceTempView(name)
        return stored_df

    def quarantine(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the quarantined rows for table ``name``."""
        return publish_parquet(df, f"{self.folder}/quarantine/{name}")

    def attach(self, required: Iterable[str] = ()) -> dict[str, DataFrame]:
        """Register and return all tables whose last write completed. Raise if a ``required`` table is missing."""
        names = list_completed_outputs(self.spark, f"{self.folder}/tables")
        tables = {}
        if missing := [name for name in required if name not in names]:
            raise FileNotFoundError(
                f"{self.folder} lacks the tables {', '.join(missing)}; run a refresh first"
            )
        for name in names:
            tables[name] = self.spark.read.parquet(f"{self.folder}/tables/{name}")
            tables[name].createOrReplaceTempView(name)
        return tables
