"""Succession risk per role, updated incrementally as roster extracts arrive.

Each employee's latest record is kept in Spark's state store, in small hash buckets. The roster seeds the state
once, as the stream's first rows. After that, a micro-batch updates only the buckets of the employees it contains,
decrementing the counts of their old roles and incrementing those of their new ones.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    pmod,
    struct,
    to_json,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rostermark.catalog import query
from rostermark.domain import ROLE_KEYS
from rostermark.functions.columns import holds
from rostermark.functions.staff import lacks_successor, is_near_retirement
from rostermark.operators.latest import latest_in_batches
from rostermark.sources.files import publish_parquet
from rostermark.sources.filesystem import is_complete
from rostermark.sources.inputs import Inputs
from rostermark.sources.keyed_table import KeyedTable
from rostermark.sources.roster_lines import (
    UPDATE_ORDER,
    select_accepted_lines,
    build_baseline_records,
    parse_roster_lines,
)
from rostermark.streaming.jobs import (
    StreamJob,
    read_input_stream,
    build_foreach_batch_writer,
    resolve_job_folder,
)
from rostermark.succession.risk import ROLE_COUNT_COLUMNS, internal_risk_score

EMPLOYEES_PER_BUCKET = 64

# Leaves room for an initially small roster to grow.
_MIN_BUCKETS = 1_024
_MIN_EXTRACT_TIME = -(2**63)


def compute_role_count_deltas(records: DataFrame, num_buckets: int) -> DataFrame:
    """Compute each micro-batch's role count deltas from a stream of roster records."""
    flags = [
        holds(flag).cast("bigint")
        for flag in (lit(True), is_near_retirement(), lacks_successor())
    ]
    role_struct = struct(
        *ROLE_KEYS, *(flag.alias(name) for flag, name in zip(flags, ROLE_COUNT_COLUMNS))
    )

    def update_bucket_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest_records = json.loads(state.get[0]) if state.exists else {}
        deltas = Counter()
        for batch in batches:
            for employee_id, *record in zip(
                *(
                    batch[name].tolist()
                    for name in ("employee_id", *UPDATE_ORDER, "standing")
                )
            ):
                if employee_id in latest_records:
                    deltas[latest_records[employee_id][-1]] -= 1
                latest_records[employee_id] = max(
                    latest_records.get(employee_id, record), record
                )
                deltas[latest_records[employee_id][-1]] += 1
        state.update((json.dumps(latest_records),))
        yield pd.DataFrame({"standing": list(deltas), "people": list(deltas.values())})

    projected_df = records.select(
        "employee_id", unix_micros("extracted_at"), "line_id", to_json(role_struct)
    )
    projected_df = projected_df.toDF("employee_id", *UPDATE_ORDER, "standing").fillna(
        _MIN_EXTRACT_TIME
    )
    deltas_df = (
        latest_in_batches(projected_df, ["employee_id"], UPDATE_ORDER)
        .withColumn("bucket", pmod(xxhash64("employee_id"), lit(num_buckets)))
        .groupBy("bucket")
        .applyInPandasWithState(
            update_bucket_state,
            "standing string, people long",
            "json string",
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .select(
            "people",
            from_json("standing", records.select(role_struct).schema[0].dataType).alias(
                "standing"
            ),
        )
        .select("people", "standing.*")
    )
    return deltas_df.select(
        *ROLE_KEYS,
        *((col(name) * col("people")).alias(name) for name in ROLE_COUNT_COLUMNS),
    )


def _score_roles(role_counts: DataFrame) -> DataFrame:
    """Sum the counts per role, drop roles with no employees, and add the risk score."""
    role_totals = role_counts.groupBy(*ROLE_KEYS).agg(
        *(F.sum(name).alias(name) for name in ROLE_COUNT_COLUMNS)
    )
    return role_totals.where(col("total_employees") > 0).withColumn(
        "risk_score", internal_risk_score()
    )


def succession_risk_job(
    lines: DataFrame, employees: DataFrame, folder: str
) -> StreamJob:
    """Build a job that maintains each role's risk score, seeded from a first-run snapshot of ``employees``.

    Each micro-batch is applied to the table version that precedes it, so retries after a restart are idempotent.
    """
    spark = lines.sparkSession
    roster_path = f"{folder}/roster"
    baseline = build_baseline_records(
        employees.select("employee_id", *ROLE_KEYS, "age", "succession_readiness")
    )
    if not is_complete(spark, roster_path):
        publish_parquet(baseline, roster_path)
    updates = select_accepted_lines(parse_roster_lines(lines)).select(*baseline.columns)
    records = (
        spark.readStream.schema(baseline.schema)
        .parquet(roster_path)
        .unionByName(updates)
    )
    deltas_df = compute_role_count_deltas(
        records,
        max(
            spark.read.parquet(roster_path).count() // EMPLOYEES_PER_BUCKET,
            _MIN_BUCKETS,
        ),
    )
    risk_table = KeyedTable(
        spark, f"{folder}/result", _score_roles(deltas_df).schema, ROLE_KEYS
    )

    def apply_deltas(batch_df: DataFrame, batch_id: int) -> None:
        risk_table.replace(
            _score_roles(
                risk_table.read(batch_id).drop("risk_score").unionByName(batch_df)
            ),
            batch_id,
        )
        risk_table.expire()

    return StreamJob(
        [build_foreach_batch_writer(deltas_df, folder, apply_deltas)], risk_table.read
    )


@query
def stream_succession_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each role's succession risk as roster extracts move employees between roles."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_job_folder(spark, output_dir, "succession_risk")
    return succession_risk_job(
        read_input_stream(inputs, "roster_lines"), inputs.employees, folder
    ).catch_up()
