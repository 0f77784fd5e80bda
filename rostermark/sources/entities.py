"""Deduplicate employee and advert records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rostermark.functions.columns import ColumnOrName
from rostermark.operators.latest import get_latest_per_key


def distinct_staff(employees: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return ``employee_id`` and the given columns once per employee. Assumes rows sharing an ID are exact duplicates."""
    return employees.select("employee_id", *columns).distinct()


def current_adverts(postings: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return ``job_id`` and the given columns from each advert's latest fetch.

    Columns are projected before deduplication, so advert text is shuffled only if it is selected.
    """
    projected = postings.select("job_id", "fetched_at", *columns)
    return get_latest_per_key(
        projected, ["job_id"], ["fetched_at"], columns=projected.columns[2:]
    )
