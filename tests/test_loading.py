"""Tests for the data that ingestion, migration and upserts persist, beyond the rows they return."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import lit, raise_error

from rostermark.plans import ingest, migration, sql_script, upserts
from rostermark.sources.schemas import INPUTS
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    employee,
    parse_utc_timestamp,
    line,
    occupation,
    posting,
    table,
    write_tables,
)
from tests.support import assert_matches_definition, assert_same_table, rows


def read_quarantine(warehouse, name):
    return warehouse.spark.read.parquet(f"{warehouse.folder}/quarantine/{name}")


def test_malformed_api_pages_are_logged_and_quarantined(
    spark, awkward, warehouse, caplog
):
    postings_df = ingest.ingest_api_postings(spark, awkward.folder, warehouse.folder)
    quarantined_df = read_quarantine(warehouse, "api_postings")
    assert f"{quarantined_df.count()} unreadable API pages" in caplog.text
    assert quarantined_df.join(postings_df, "page_id").isEmpty()
    assert quarantined_df.drop("reason").exceptAll(awkward.posting_pages).isEmpty()


def test_ingest_stages_valid_lines_and_quarantines_malformed_lines_with_file_name(
    spark, warehouse
):
    lines_df = table(
        spark,
        "roster_lines",
        [line("E1,,41,,,,,,,,,,"), line("E2,short", file_name="late.csv")],
    )
    ingest.ingest_lines(lines_df, warehouse)
    assert rows(spark.table("stg_roster_updates"), "employee_id", "age") == [("E1", 41)]
    quarantined_df = read_quarantine(warehouse, "stg_roster_updates")
    assert rows(quarantined_df, "file_name", "line_text", "reason") == [
        ("late.csv", "E2,short", "malformed")
    ]


@pytest.mark.parametrize(
    ("job", "name", "key", "types"),
    [
        (
            migration.conform_employees,
            "conformed_fact_employees",
            "employee_id",
            {"salary": "decimal(10,0)"},
        ),
        (
            migration.conform_postings,
            "conformed_fact_market_vacancies",
            "job_id",
            {"created_date": "date"},
        ),
    ],
)
def test_migration_splits_rows_between_table_and_quarantine(
    spark, small, warehouse, job, name, key, types
):
    validated_df = job(spark, small.folder, warehouse.folder)
    stored_df = warehouse.attach()[name]
    assert rows(stored_df, key) == rows(validated_df.where("accepted"), key) != []
    assert types.items() <= dict(stored_df.dtypes).items()
    rejected_rows = rows(read_quarantine(warehouse, name), key, "violations")
    assert (
        rejected_rows
        == rows(validated_df.where("NOT accepted"), key, "violations")
        != []
    )


def test_sql_script_loads_exactly_the_accepted_rows(spark, warehouse, tmp_path):
    tables = generate_edge_case_tables(seed=3)
    # Synthetic SQL injection payload that would terminate the statement if left unescaped.
    unsafe_name = "O'Example'); DROP TABLE fact_employees; --\n\\"
    tables["employees"] = [
        record | {"name": unsafe_name} for record in tables["employees"]
    ]
    input_dir = write_tables(spark, tmp_path / "in", **tables).folder
    counts = rows(sql_script.export_sql_script(spark, input_dir, warehouse.folder))

    with duckdb.connect() as conn:
        for path in sorted(Path(warehouse.folder).glob("sql_script/*/part-*")):
            conn.execute(path.read_bytes().decode())
        for target_table, inserted_count, rejected_count in counts:
            assert len(conn.table(target_table).fetchall()) == inserted_count > 0
            assert (
                read_quarantine(warehouse, f"sql_script/{target_table}").count()
                == rejected_count
            )
        migration.conform_employees(spark, input_dir, warehouse.folder)
        migration.conform_postings(spark, input_dir, warehouse.folder)
        assert conn.sql(
            "FROM fact_market_vacancies WHERE length(description) > 600"
        ).fetchall()
        conn.execute(
            "UPDATE fact_market_vacancies SET description = left(description, 450)"
        )
        for table_name, stored_df in warehouse.attach().items():
            assert_same_table(
                stored_df.toArrow(),
                conn.table(table_name.removeprefix("conformed_")).to_arrow_table(),
            )


def test_sql_script_quarantines_oversized_descriptions_instead_of_truncating(
    spark, warehouse, tmp_path
):
    postings = [
        posting(title="t", category="c", source="s", description="é" * length)
        for length in (480, 4_001)
    ]
    tables = dict.fromkeys(INPUTS, []) | {
        "job_postings": postings,
        "occupations": [occupation("2136")],
    }
    sql_script.export_sql_script(
        spark, write_tables(spark, tmp_path / "in", **tables).folder, warehouse.folder
    )
    [(statement,)] = rows(
        spark.read.text(f"{warehouse.folder}/sql_script/6-fact_market_vacancies")
    )
    assert statement.count("é") == 480
    assert rows(
        read_quarantine(warehouse, "sql_script/fact_market_vacancies"), "description"
    ) == [("é" * 4_001,)]


@pytest.mark.parametrize(
    ("options", "statements"), [({}, 3), ({"rows_per_insert": 1}, 250)]
)
def test_rows_are_batched_into_multi_row_inserts(spark, options, statements):
    # Synthetic titles that mimic the row separator in a VALUES clause.
    expected = [(f"{i:04d}", f"'),\n('{i}", "Tech") for i in range(250)]
    df = spark.createDataFrame(
        expected, ["soc_code", "soc_title", "category"]
    ).withColumn("accepted", lit(True))
    script = rows(
        sql_script.build_insert_statements(
            "dim_soc_taxonomy", df.coalesce(1), **options
        )
    )
    assert len(script) == statements
    with duckdb.connect() as conn:
        conn.execute(sql_script.create_statement("dim_soc_taxonomy"))
        for (statement,) in script:
            conn.execute(statement)
        assert sorted(conn.table("dim_soc_taxonomy").fetchall()) == expected


def test_upsert_applies_distinct_batches_with_same_size_and_timestamp_and_skips_replays(
    spark, warehouse, tmp_path
):
    for i, job_ids in enumerate([("A1", "A2"), ("B1", "B2"), ("A2", "A1")]):
        inputs = write_tables(
            spark,
            tmp_path / str(i),
            job_postings=[posting(job_id=job_id) for job_id in job_ids],
        )
        stored_df = upserts.upsert_postings(spark, inputs.folder, warehouse.folder)
    assert rows(stored_df, "job_id") == [("A1",), ("A2",), ("B1",), ("B2",)]
    assert upserts.open_advert_table(warehouse).next_number() == 6


def test_posting_upserts_are_idempotent_and_order_independent(awkward, warehouse):
    target_table = upserts.open_advert_table(warehouse)
    batches = awkward.job_postings.randomSplit([1.0] * 4, seed=1)
    for i in (3, 1, 1, 0, 2, 3):
        upserts.apply_postings(target_table, batches[i])
    assert_matches_definition(target_table.read(), "upsert_postings", awkward.folder)


def test_failed_backfill_leaves_table_readable_and_resumes_on_restart(small, warehouse):
    target_table = upserts.open_advert_table(warehouse)
    batches = upserts.split_by_fetch_period(small.job_postings, periods=3)
    first_label, second_label, _ = batches
    failing_df = batches[second_label].withColumn(
        "title", raise_error("executor lost").cast("string")
    )
    with pytest.raises(Exception, match="executor lost"):
        upserts.upsert_posting_batches(
            target_table, batches | {second_label: failing_df}
        )
    assert rows(target_table.read(), "job_id") == rows(
        batches[first_label].select("job_id").distinct()
    )

    upserts.upsert_posting_batches(target_table, batches)
    assert [version.label for version in target_table.versions()] == list(batches)
    assert_matches_definition(target_table.read(), "upsert_postings", small.folder)


def test_late_or_replayed_extract_does_not_overwrite_newer_records(spark, warehouse):
    roster = upserts.open_roster_table(
        warehouse,
        table(spark, "employees", [employee(employee_id="E1", name="Ada")] * 2),
    )
    june = [
        line("E1,,42,,,,,,,,,,", extracted_at=parse_utc_timestamp("2024-06-01")),
        line("E3,short"),
    ]
    march = [
        line(f"{key},Bo,41,,,,,,,,,,", extracted_at=parse_utc_timestamp("2024-03-01"))
        for key in ("E1", "E2")
    ]
    snapshots = []
    for extract in (june, march, june, march):
        upserts.upsert_roster_extracts(
            roster, table(spark, "roster_lines", extract), warehouse
        )
        snapshots.append(rows(roster.read()))
    assert snapshots[1] == snapshots[2] == snapshots[3]
    assert [record[:3] for record in snapshots[3]] == [
        ("E1", None, 42),
        ("E2", "Bo", 41),
    ]
    assert set(rows(read_quarantine(warehouse, "roster"), "line_text", "reason")) == {
        ("E3,short", "malformed")
    }
