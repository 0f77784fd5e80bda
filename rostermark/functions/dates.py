"""Date expressions that are independent of the session time zone and parser policy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    regexp_extract,
    trunc,
    unix_seconds,
)

from rostermark.functions.columns import ColumnOrName

_LEADING_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_SECONDS_PER_DAY = 86_400


def parse_date_prefix(text: ColumnOrName) -> Column:
    """Parse the first ten characters as a yyyy-MM-dd date, returning null if invalid."""
    return regexp_extract(text, _LEADING_ISO_DATE, 0).try_cast("date")


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def truncate_to_week(date: ColumnOrName) -> Column:
    """Truncate a date to the Monday that starts its week."""
    return trunc(date, "week")
