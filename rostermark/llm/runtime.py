"""Spark runtime helpers for the corpus operators: executor setup and intermediate tables."""

from __future__ import annotations

import os
import uuid
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from rostermark.sources.filesystem import resolve_path
from rostermark.sources.scratch import create_scratch_path

BATCH_BYTES = 8 * 1024 * 1024

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A single value can be megabytes in size, so the writer must check the page size after every row.
_PARQUET_OPTIONS = {"parquet.page.size.row.check.min": "1"}
# By default malloc returns every large freed array to the OS, so the next allocation page-faults again.
_WORKER_ENVIRONMENT = {
    "MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    "MALLOC_TRIM_THRESHOLD_": str(128 << 20),
}


@cache
def _ship_package(context: SparkContext) -> None:
    package_dir = Path(__file__).parents[1]
    archive = Path(
        SparkFiles.getRootDirectory(),
        uuid.uuid4().hex,
        f"{package_dir.name}-{uuid.uuid4().hex}.zip",
    )
    archive.parent.mkdir()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    context.addPyFile(str(archive))


def prepare_executors(spark: SparkSession) -> None:
    """Ship this package to the executors and tune their Python workers, without overriding existing settings."""
    _ship_package(spark.sparkContext)
    for name, value in _WORKER_ENVIRONMENT.items():
        spark.sparkContext.environment.setdefault(name, value)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def make_batch_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Wrap ``function`` in a vectorised Arrow UDF that evaluates each row only once."""
    prepare_executors(SparkSession.active())

    def apply(values: pa.Array) -> pa.Array:
        return function(values)

    # Mark the UDF nondeterministic so the optimiser does not repeat the call for each use of its result.
    return arrow_udf(apply, result_type).asNondeterministic()


def map_batches(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Flat-map ``function`` over the Arrow batches of ``df``."""
    prepare_executors(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (result for batch in batches for result in function(batch)),
        schema,
    )


def get_repartition_args(spark: SparkSession, n_partitions: int) -> tuple[int, ...]:
    """Return the count argument for ``repartition``, omitted if the session default suffices so AQE can coalesce."""
    return (
        (n_partitions,)
        if n_partitions > int(spark.conf.get("spark.sql.shuffle.partitions"))
        else ()
    )


def write_table(df: DataFrame, path: str, *partition_by: str) -> None:
    """Append ``df`` to a Parquet table, then clean up the query's shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.options(**_PARQUET_OPTIONS).parquet(
            path, mode="append", partitionBy=list(partition_by) or None
        )
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary directory under ``spark.checkpoint.dir`` that is deleted when the application exits."""
    path = create_scratch_path(spark, label)
    filesystem, hadoop_path = resolve_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return path


class ScratchTable:
    """An intermediate DataFrame, materialised in a new shared directory so that it survives executor loss."""

    def __init__(self, df: DataFrame, label: str) -> None:
        spark = df.sparkSession
        self._folder = scratch_folder(spark, label)
        write_table(df, self._folder)
        self.rows = spark.read.schema(df.schema).parquet(self._folder)

    def discard(self) -> None:
        """Delete the table early to free storage. Call only after all downstream results are materialised."""
        filesystem, hadoop_path = resolve_path(self.rows.sparkSession, self._folder)
        filesystem.delete(hadoop_path, True)


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, with the scheme and host that Spark would use."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def get_task_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for accessing a URI from :func:`qualify_uri` inside a task."""
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def read_shard(uri: str, shard: int) -> dict:
    """Read the single row of a table's ``shard`` partition inside a task. Return ``{}`` if the partition is missing."""
    filesystem, path = get_task_filesystem(uri)
    table_info, partition_info = filesystem.get_file_info(
        [path, f"{path}/shard={shard}"]
    )
    if (
        table_info.type == pyarrow.fs.FileType.Directory
        and partition_info.type == pyarrow.fs.FileType.NotFound
    ):
        return {}
    [row] = pq.read_table(
        partition_info.path, filesystem=filesystem, use_threads=False
    ).to_pylist()
    # Arrow would otherwise retain the file's buffers for the lifetime of the worker.
    pa.default_memory_pool().release_unused()
    return row


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
