"""Intermediate tables in a scratch directory shared by all executors.

The directory is set by ``spark.checkpoint.dir``. On exit, an application deletes only the
intermediate tables it wrote there.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rostermark.sources.filesystem import remove_at_exit

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rostermark-"))
    return sc.getCheckpointDir()


def create_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_checkpoint_dir(spark)}/rostermark/{label}-{uuid.uuid4().hex}"


def materialise_to_scratch(
    rows: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to the scratch directory and read it back.

    This truncates lineage, survives executor loss, and gives the planner accurate size statistics, so it
    broadcasts the result if and only if it is small. ``compression`` overrides the session's Parquet codec.
    """
    spark = rows.sparkSession
    path = create_scratch_path(spark, label)
    rows.write.parquet(path, compression=compression)
    remove_at_exit(spark, path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
