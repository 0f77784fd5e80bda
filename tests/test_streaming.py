"""Tests that streaming results match their batch definitions regardless of arrival order or restarts."""

import random

import pytest

from rostermark.catalog import get_registered_queries
from rostermark.operators import joins
from rostermark.sources.api_pages import parse_pages, select_unreadable_pages
from rostermark.streaming.feeds import stream_api_ingest
from rostermark.streaming.jobs import read_input_stream
from rostermark.streaming.lifecycle import build_lifecycle_job
from rostermark.streaming.market import pay_alerts_job
from rostermark.streaming.succession import stream_succession_risk, succession_risk_job
from tests.awkward import generate_edge_case_tables
from tests.builders import employee, parse_utc_timestamp, line, posting, write_tables
from tests.support import assert_matches_definition, rows

STREAMED_TABLES = {
    "stream_api_ingest": "posting_pages",
    "stream_feed_quality": "job_postings",
    "stream_pay_alerts": "job_postings",
    "stream_posting_lifecycle": "job_postings",
    "stream_succession_risk": "roster_lines",
    "stream_vacancy_demand": "job_postings",
}


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in output_dir.glob("streams/*/progress/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in [
            commits_dir / str(last_batch_id),
            *commits_dir.glob(f".{last_batch_id}.crc"),
        ]:
            path.unlink()


@pytest.mark.parametrize(("name", "streamed"), STREAMED_TABLES.items())
def test_result_is_unaffected_by_out_of_order_data_restarts_and_batch_replay(
    spark, tmp_path, name, streamed
):
    tables = generate_edge_case_tables(seed=2)
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    records = tables.pop(streamed)
    random.Random(1).shuffle(records)
    write_tables(spark, input_dir, **tables)
    for batch_index in range(3):
        write_tables(spark, input_dir, **{streamed: records[batch_index::3]})
        result_df = get_registered_queries()[name](
            spark, str(input_dir), str(output_dir)
        )
        delete_last_commit(output_dir)
    assert_matches_definition(result_df, name, str(input_dir))


@pytest.mark.parametrize(("name", "streamed"), STREAMED_TABLES.items())
def test_stream_starts_with_empty_source_dir(spark, tmp_path, name, streamed):
    tables = {
        table: records
        for table, records in generate_edge_case_tables(seed=2).items()
        if table != streamed
    }
    (tmp_path / f"{streamed}.parquet").mkdir()
    result_df = get_registered_queries()[name](
        spark, write_tables(spark, tmp_path, **tables).folder
    )
    assert_matches_definition(
        result_df, name, write_tables(spark, tmp_path, **{streamed: []}).folder
    )


@pytest.mark.parametrize(
    "name", ["stream_feed_quality", "stream_pay_alerts", "stream_vacancy_demand"]
)
def test_static_tables_too_large_to_broadcast_give_the_same_result(
    spark, awkward, monkeypatch, configure, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert_matches_definition(
        get_registered_queries()[name](spark, awkward.folder), name, awkward.folder
    )


def test_running_stream_orders_late_data_by_event_time(spark, tmp_path):
    def write_posting(fetch_date, salary_max):
        record = posting(
            job_id="J",
            fetched_at=parse_utc_timestamp(fetch_date),
            salary_max=salary_max,
        )
        return write_tables(spark, tmp_path, job_postings=[record, record])

    write_posting("2024-01-01", 40_000)
    job = build_lifecycle_job(
        read_input_stream(write_posting("2024-09-01", 40_000), "job_postings", 1),
        str(tmp_path / "out"),
    )
    [query] = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert rows(job.result(), "fetch_count", "raises") == [(2, 0)]
        write_posting("2024-02-01", 35_000)
        query.processAllAvailable()
        assert rows(job.result(), "fetch_count", "raises") == [(3, 1)]
    finally:
        query.stop()


def test_role_is_dropped_when_its_last_employee_changes_role(spark, tmp_path):
    employees = [employee(employee_id="E1", job_title="Old", age=30)]
    inputs = write_tables(
        spark,
        tmp_path,
        employees=employees,
        roster_lines=[line("E1,,56,,New,,,2231,,,,,")],
    )
    assert rows(stream_succession_risk(spark, inputs.folder)) == [
        ("2231", "New", 1, 1, 0, 50.0)
    ]


def test_unreadable_pages_are_quarantined_exactly_once(spark, awkward, tmp_path):
    for _ in range(2):
        stream_api_ingest(spark, awkward.folder, str(tmp_path))
    quarantined_df = spark.read.parquet(
        str(tmp_path / "streams" / "api_ingest" / "parsed")
    ).where("NOT readable")
    assert (
        rows(select_unreadable_pages(quarantined_df))
        == rows(select_unreadable_pages(parse_pages(awkward.posting_pages)))
        != []
    )


@pytest.mark.parametrize(
    ("streamed", "job", "record"),
    [
        (
            "job_postings",
            lambda stream_df, _, output_dir: build_lifecycle_job(stream_df, output_dir),
            posting(),
        ),
        ("job_postings", pay_alerts_job, posting(salary_min=10**12)),
        ("roster_lines", succession_risk_job, line("E1,,56,,New,,,2231,,,,,")),
    ],
)
def test_single_row_batch_updates_one_row_in_one_state_operator(
    spark, tmp_path, streamed, job, record
):
    inputs = write_tables(spark, tmp_path, **generate_edge_case_tables(seed=2))
    [query] = job(
        read_input_stream(inputs, streamed), inputs.employees, str(tmp_path / "out")
    ).start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        write_tables(spark, tmp_path, **{streamed: [record]})
        query.processAllAvailable()
    finally:
        query.stop()
    progress = [batch for batch in query.recentProgress if batch.numInputRows][-1]
    assert (
        progress.numInputRows,
        [state.numRowsUpdated for state in progress.stateOperators],
    ) == (1, [1])
