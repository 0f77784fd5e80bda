"""Incremental batch upserts into the advert and roster tables.

Upsert cost scales with batch size rather than table size. The latest record per key is kept regardless
of arrival order, so batches can safely be replayed or applied out of order.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from rostermark.catalog import query
from rostermark.functions.numbers import exact_sum
from rostermark.operators.latest import get_latest_per_key
from rostermark.plans.warehouse import Warehouse
from rostermark.sources import roster_lines, schemas
from rostermark.sources.inputs import Inputs
from rostermark.sources.keyed_table import KeyedTable
from rostermark.sources.scratch import cached

log = logging.getLogger(__name__)

ADVERT_TABLE_SCHEMA = StructType(
    [*schemas.JOB_POSTINGS, *schemas.record(first_fetched_at=schemas.TIMESTAMP)]
)
ROSTER_TABLE_SCHEMA = StructType(
    [
        *schemas.EMPLOYEES,
        *(schemas.ROSTER_LINES[name] for name in roster_lines.UPDATE_ORDER),
    ]
)


def _deduplicate_adverts(fetches: DataFrame) -> DataFrame:
    first_fetched_at = F.min("first_fetched_at").alias("first_fetched_at")
    value_cols = fetches.drop("job_id", "first_fetched_at").columns
    return get_latest_per_key(
        fetches, ["job_id"], ["fetched_at"], columns=value_cols, also=[first_fetched_at]
    )


def open_advert_table(warehouse: Warehouse) -> KeyedTable:
    """Open the table holding each advert's latest record and first fetch timestamp."""
    path = f"{warehouse.folder}/current/adverts"
    return KeyedTable(
        warehouse.spark, path, ADVERT_TABLE_SCHEMA, ["job_id"], _deduplicate_adverts
    )


def apply_postings(
    table: KeyedTable, postings_df: DataFrame, label: str = "batch"
) -> None:
    """Deduplicate a batch of postings and upsert it into the advert table."""
    adverts_df = _deduplicate_adverts(
        postings_df.withColumn("first_fetched_at", col("fetched_at"))
    )
    table.upsert(adverts_df, table.next_number(), label)


def upsert_posting_batches(table: KeyedTable, batches: Mapping[str, DataFrame]) -> None:
    """Upsert batches, skipping labels that are already committed so a restart only processes the remainder."""
    committed_labels = {version.label for version in table.versions()}
    for label, postings_df in batches.items():
        if label in committed_labels:
            log.info("Batch %s is already in %s", label, table.path)
        else:
            apply_postings(table, postings_df, label)


def split_by_fetch_period(postings_df: DataFrame, periods: int) -> dict[str, DataFrame]:
    """Split postings into batches covering equal ``fetched_at`` intervals for a resumable backfill.

    Labels contain the interval and an order-independent checksum of all fetches, so they only match for the same input.
    """
    fetched_micros = unix_micros("fetched_at")
    summary = postings_df.agg(
        exact_sum(xxhash64("job_id", "fetched_at")),
        F.min(fetched_micros),
        F.max(fetched_micros),
    ).first()
    checksum, min_micros, max_micros = (int(value or 0) for value in summary)
    period_micros = (max_micros - min_micros) // periods + 1
    batches = {}
    for start in range(min_micros, min_micros + periods * period_micros, period_micros):
        bounds = (
            timestamp_micros(lit(bound)) for bound in (start, start + period_micros - 1)
        )
        label = f"from{start}_for{period_micros}_of{checksum % 2**64:016x}"
        batches[label] = postings_df.where(col("fetched_at").between(*bounds))
    return batches


def open_roster_table(warehouse: Warehouse, employees_df: DataFrame) -> KeyedTable:
    """Open the roster table, initialising it with deduplicated employees if it has no versions yet."""
    path = f"{warehouse.folder}/current/roster"
    table = KeyedTable(
        warehouse.spark,
        path,
        ROSTER_TABLE_SCHEMA,
        ["employee_id"],
        roster_lines.newest_records,
    )
    if not table.versions():
        table.replace(roster_lines.build_baseline_records(employees_df), 0, "roster")
    return table


def upsert_roster_extracts(
    table: KeyedTable, lines_df: DataFrame, warehouse: Warehouse
) -> None:
    """Upsert valid lines into the roster table and quarantine invalid ones under the write's version number."""
    version_number = table.next_number()
    with cached(roster_lines.parse_roster_lines(lines_df)) as parsed_df:
        warehouse.quarantine(
            f"roster/write={version_number}",
            roster_lines.select_rejected_lines(parsed_df),
        )
        table.upsert(
            roster_lines.newest_records(roster_lines.select_accepted_lines(parsed_df)),
            version_number,
            "extracts",
        )


def detect_roster_changes(current_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Return the current roster with each record's source line ID and change type relative to a previous snapshot."""
    record = struct(*schemas.EMPLOYEES.names)
    change_kind = when(col("earlier").isNull(), "inserted").when(
        col("earlier") != record, "updated"
    )
    return current_df.join(
        previous_df.select("employee_id", record.alias("earlier")),
        "employee_id",
        "left",
    ).select(
        *schemas.EMPLOYEES.names,
        col("line_id").alias("source_line_id"),
        change_kind.otherwise("unchanged").alias("change_kind"),
    )


@query
def upsert_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert fetched postings into the current adverts table in three resumable batches."""
    table = open_advert_table(Warehouse.at(spark, output_dir))
    upsert_posting_batches(
        table, split_by_fetch_period(Inputs(spark, data_dir).job_postings, periods=3)
    )
    return table.read()


@query
def merge_roster_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the monthly extracts into the roster table, inserting new employees and updating changed records."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    table = open_roster_table(warehouse, inputs.employees)
    upsert_roster_extracts(table, inputs.spread("roster_lines"), warehouse)
    return detect_roster_changes(table.read(), inputs.employees.distinct())
