"""A Parquet table that supports upserts, for clusters without a transactional table format."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from rostermark.operators.joins import filter_by_keys_null_safe, union_by_name
from rostermark.operators.latest import get_latest_per_key
from rostermark.sources.files import create_empty_df, publish_parquet
from rostermark.sources.filesystem import (
    list_completed_outputs,
    resolve_path,
    get_total_size,
)

_FULL = "full"
_CHANGES = "changes"
_SINCE = "since"
# Compaction includes an older version unless it exceeds this multiple of the newer versions' total size.
_SIZE_RATIO = 2


class Version(NamedTuple):
    """A committed write: a full snapshot, a single delta, or the compacted deltas since an earlier version."""

    number: int
    kind: str
    label: str

    @property
    def folder(self) -> str:
        return f"{self.number:010d}-{self.kind}-{self.label}"

    @property
    def since(self) -> int:
        """The earliest version number this version covers, or -1 for a full snapshot."""
        if self.kind.startswith(_SINCE):
            return int(self.kind.removeprefix(_SINCE))
        return -1 if self.kind == _FULL else self.number


def _select_active_versions(
    versions: list[Version], before: int | None = None
) -> list[Version]:
    """Return the minimal set of versions needed to reconstruct the table, oldest first."""
    active = []
    for version in sorted(
        versions, key=lambda version: (-version.number, version.since)
    ):
        if before is None or version.number < before:
            active.append(version)
            before = version.since
    return active[::-1]


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, stored as versioned folders under ``path``.

    An upsert writes only the incoming rows to a new folder and is committed once Spark marks that
    folder complete. Partial writes are therefore never visible, and readers see the last committed
    state. When there are more than ``compact_every`` active versions, the latest are compacted
    with those of similar size, so small upserts never cause a large table to be rewritten.
    Assumes a single writer at a time.

    The last write wins for each key, unless ``merge`` is provided to reduce a key's rows to one.
    Both modes are merge-on-read, so an upsert never scans the table.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: list[str]
    merge: Callable[[DataFrame], DataFrame] | None = None
    compact_every: int = 16
    _written: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def versions(self) -> list[Version]:
        """List the committed versions, oldest first."""
        name_parts = (
            name.split("-", 2) for name in list_completed_outputs(self.spark, self.path)
        )
        return [Version(int(number), kind, label) for number, kind, label in name_parts]

    def next_number(self) -> int:
        """Return the version number for the next write."""
        return max((version.number + 1 for version in self.versions()), default=0)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or the state prior to version ``before``."""
        return self._combine(_select_active_versions(self.versions(), before))

    def upsert(self, df: DataFrame, number: int, label: str = "batch") -> None:
        """Upsert ``df``, which must have unique keys. Retrying the last write is idempotent."""
        active = _select_active_versions(self.versions(), before=number)
        version = Version(number, _CHANGES if active else _FULL, label)
        self._write(df, version)
        if len(active) >= self.compact_every:
            self._compact([*active, version])

    def replace(self, df: DataFrame, number: int, label: str = "batch") -> None:
        """Replace the table contents by writing ``df`` as a full snapshot."""
        self._write(df, Version(number, _FULL, label))

    def superseded_folders(self) -> list[str]:
        """List the folders not needed to read either the current or the previous table state."""
        versions = self.versions()
        retained = (
            _select_active_versions(versions)
            + _select_active_versions(versions, before=versions[-1].number)
            if versions
            else []
        )
        return [
            f"{self.path}/{version.folder}"
            for version in versions
            if version not in retained
        ]

    def expire(self) -> None:
        """Delete superseded folders written by this instance. Folders from earlier runs are left in place."""
        for folder in self._written.intersection(self.superseded_folders()):
            filesystem, hadoop_path = resolve_path(self.spark, folder)
            filesystem.delete(hadoop_path, True)
            self._written.remove(folder)

    def _compact(self, versions: list[Version]) -> None:
        sizes = [
            get_total_size(self.spark, f"{self.path}/{version.folder}")
            for version in versions
        ]
        start = len(versions) - 2
        while start and sizes[start - 1] <= _SIZE_RATIO * sum(sizes[start:]):
            start -= 1
        kind = f"{_SINCE}{versions[start].since}" if start else _FULL
        self._write(self._combine(versions[start:]), versions[-1]._replace(kind=kind))

    def _combine(self, versions: list[Version]) -> DataFrame:
        if not versions:
            return create_empty_df(self.spark, self.schema)
        base_df = self._rows(versions[0])
        deltas = versions[1:]
        if not deltas:
            return base_df
        changes_df = union_by_name(
            self._rows(version).withColumn("version", lit(version.number))
            for version in deltas
        )
        if self.merge:
            merged_df = self.merge(
                filter_by_keys_null_safe(
                    base_df, changes_df, self.keys, "left_semi"
                ).unionByName(changes_df.drop("version"))
            )
        else:
            merged_df = get_latest_per_key(changes_df, self.keys, ["version"]).drop(
                "version"
            )
        return filter_by_keys_null_safe(
            base_df, changes_df, self.keys, "left_anti"
        ).unionByName(merged_df)

    def _rows(self, version: Version) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            f"{self.path}/{version.folder}"
        )

    def _write(self, df: DataFrame, version: Version) -> None:
        if not re.fullmatch(r"[\w.-]+", version.label):
            raise ValueError(
                f"The label {version.label!r} cannot be part of a folder name"
            )
        if version.number < self.next_number() - 1:
            raise ValueError(
                f"{self.path} is past write {version.number}; was a stream's progress reset?"
            )
        publish_parquet(df.select(*self.schema.names), f"{self.path}/{version.folder}")
        self._written.add(f"{self.path}/{version.folder}")
