"""Path utilities for any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def get_file_size(spark: SparkSession, path: str) -> int | None:
    """Return the size in bytes of the file at ``path``, or None if it is a directory."""
    filesystem, hadoop_path = resolve_path(spark, path)
    status = filesystem.getFileStatus(hadoop_path)
    return status.getLen() if status.isFile() else None


def get_total_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the file or directory at ``path``."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, hadoop_path = resolve_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. Raises :class:`OSError` if the destination exists or the rename fails."""
    (filesystem, source), (_, destination) = resolve_path(spark, path), resolve_path(
        spark, new_path
    )
    if filesystem.exists(destination) or not filesystem.rename(source, destination):
        raise OSError(f"Cannot rename {path} to {new_path}")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file or a directory with a ``_SUCCESS`` marker."""
    return exists(spark, path) and (
        get_file_size(spark, path) is not None or exists(spark, f"{path}/_SUCCESS")
    )


def list_completed_outputs(spark: SparkSession, parent_dir: str) -> list[str]:
    """Return the sorted names of the subdirectories that have a ``_SUCCESS`` marker."""
    filesystem, pattern = resolve_path(spark, f"{parent_dir}/*/_SUCCESS")
    return sorted(
        marker.getPath().getParent().getName()
        for marker in filesystem.globStatus(pattern) or []
    )


def remove_at_exit(spark: SparkSession, temp_dir: str) -> None:
    """Mark a directory for deletion on exit. Use only for directories this application has just created."""
    filesystem, hadoop_path = resolve_path(spark, temp_dir)
    filesystem.deleteOnExit(hadoop_path)
