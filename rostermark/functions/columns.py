"""Helpers for arguments that accept a Column or a column name."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, create_map, lit, try_element_at

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def holds(condition: Column) -> Column:
    """Return whether the condition is true, treating null as false."""
    return coalesce(condition, lit(False))


def map_values(key: ColumnOrName, mapping: Mapping[str, object]) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is not found."""
    lookup_map = create_map(
        *(lit(item) for item in chain.from_iterable(mapping.items()))
    )
    return try_element_at(lookup_map, as_column(key))
