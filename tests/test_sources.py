import json
import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import (
    col,
    lit,
    md5,
    raise_error,
    spark_partition_id,
    unix_seconds,
    when,
)

from rostermark.sources import files, scratch
from rostermark.sources.api_pages import (
    parse_page_adverts,
    parse_pages,
    select_unreadable_pages,
)
from rostermark.sources.inputs import Inputs
from rostermark.sources.keyed_table import KeyedTable
from rostermark.sources.roster_lines import parse_roster_lines
from rostermark.sources.schemas import INT, JOB_POSTINGS, TEXT, record
from tests.builders import line, page, table
from tests.support import index_by_key, rows

# Synthetic values that a misconfigured CSV dialect would corrupt.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " a ",
    "007",
    "NA",
    "a,b",
    '"',
    'a"b',
    "\\",
    'a\\"',
    "#a",
    "a\nb",
    "a\r\nb",
    "\r",
    "🌱",
]
KEY_VALUE_SCHEMA = record(key=TEXT, value=INT)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    source_df = spark.createDataFrame(
        [(text, i, text) for i, text in enumerate(EDGE_CASE_TEXTS)],
        ["first", "at", "last"],
    )
    assert rows(files.publish_csv(source_df, str(tmp_path / "out"))) == rows(source_df)
    default_read_df = files.read_csv(spark, str(tmp_path / "out"), source_df.schema)
    assert list(index_by_key(default_read_df, "at", "last").values()) == [
        text or None for text in EDGE_CASE_TEXTS
    ]


@pytest.mark.parametrize("name", ["employees", "job_postings", "labour_supply"])
def test_csv_round_trip_supports_all_column_types(awkward, tmp_path, name):
    assert rows(files.publish_csv(awkward.read(name), str(tmp_path / name))) == rows(
        awkward.read(name)
    )


@pytest.mark.parametrize("content", ["value,key\n1,2\n", "key,value\na,many\n"])
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "in.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        files.read_csv(spark, str(tmp_path / "in.csv"), KEY_VALUE_SCHEMA).collect()


def test_inputs_support_csv_and_json(spark, tmp_path):
    (tmp_path / "skill_terms.csv").write_bytes(b'term_id,term\r\n1,"a, b"\r\n')
    (tmp_path / "occupations.json").write_text(
        json.dumps([{"soc_code": "0419", "extra": 1}], indent=2)
    )
    inputs = Inputs(spark, str(tmp_path))
    assert rows(inputs.skill_terms) == [(1, "a, b")]
    assert rows(inputs.occupations, "soc_code", "base_salary") == [("0419", None)]
    with pytest.raises(FileNotFoundError, match="employees"):
        inputs.read("employees")


def test_input_csv_columns_are_resolved_by_name(spark, tmp_path):
    csv_path = tmp_path / "job_postings.csv"
    header = "source,hours,job_id,title,description,created,company,region,salary_min,salary_max"
    csv_path.write_text(f"{header}\napi,8,J,,,,,,,8.5")
    os.utime(csv_path, (86_400, 86_400))
    (tmp_path / "skill_terms.csv").write_text("term\nsql")
    inputs = Inputs(spark, str(tmp_path))
    assert inputs.job_postings.columns == JOB_POSTINGS.names
    assert rows(inputs.job_postings, "job_id", "soc_code", "salary_max", "source") == [
        ("J", None, 9, "api")
    ]
    assert rows(inputs.job_postings.select(unix_seconds("fetched_at"))) == [(86_400,)]
    with pytest.raises(ValueError, match="lacks the columns term_id"):
        inputs.read("skill_terms")


def test_unreadable_pages_have_failure_reason(spark):
    # Synthetic responses, deliberately malformed.
    reasons = {
        None: "empty_body",
        "<html>Try later</html>": "not_json",
        '{"results": [{"id": "1"}': "broken_json",
        '{"error": "quota"}': "no_results",
    }
    pages_df = table(spark, "posting_pages", map(page, [*reasons, '{"results": []}']))
    assert (
        index_by_key(select_unreadable_pages(parse_pages(pages_df)), "body", "reason")
        == reasons
    )
    assert parse_page_adverts(pages_df).isEmpty()


def test_advert_parsing_applies_defaults_and_nulls_invalid_salary(spark):
    body = json.dumps(
        {"results": [None, {"salary_min": "41000", "salary_max": 4.25e4}]}
    )
    [advert] = rows(
        parse_page_adverts(table(spark, "posting_pages", [page(body)])).drop(
            "page_id", "fetched_at"
        )
    )
    assert advert == (
        1,
        "",
        "",
        "",
        "2024-03-01",
        "Confidential",
        "United Kingdom",
        None,
        42_500,
        "job_api",
        "nurse",
    )


def test_advert_parsing_skips_string_results_regardless_of_content(spark):
    body = r'{"results": ["{oops", {"id": "real"}, "{\"id\": \"quoted\"}", "\u007b}"]}'
    assert rows(
        parse_page_adverts(table(spark, "posting_pages", [page(body)])),
        "position",
        "job_id",
    ) == [(1, "real")]


def test_single_csv_file_in_folder_is_repartitioned(spark, small, tmp_path):
    files.write_csv(small.job_postings.coalesce(1), str(tmp_path / "job_postings.csv"))
    partition_ids_df = (
        Inputs(spark, str(tmp_path)).spread("job_postings").select(spark_partition_id())
    )
    assert partition_ids_df.distinct().count() > 1


def test_roster_line_statuses(spark):
    # Synthetic roster extract lines, most of them deliberately invalid.
    statuses = {
        "E1,,,,,,,,,,,,": "ok",
        '"NULL",,forty,,,,,,,,,,': "missing_id",
        "E1,,+5,,,,,,,,,,": "bad_number",
        "E1,,,,,1234567890,,,,,,,": "bad_number",
        "E1,,,,,,,,,1.25,,,": "bad_number",
        'E1,a"b,,,,,,,,,,,': "malformed",
        'E1,,,,,,,,,,,,,"': "malformed",
        "E1,,,,,,,,,,,": "malformed",
    }
    parsed_df = parse_roster_lines(
        table(spark, "roster_lines", map(line, [*statuses, "", "employee_id,name"]))
    )
    assert index_by_key(parsed_df, "line_text", "status") == statuses


def test_very_long_quoted_field_is_not_truncated(spark):
    name = 'a "b", ' * 100_000
    text = 'E1,"' + name.replace('"', '""') + '",-3,,,,,0419,,,,,"N/A"'
    parsed_df = parse_roster_lines(table(spark, "roster_lines", [line(text)]))
    assert rows(parsed_df, "name", "age", "soc_code", "succession_readiness") == [
        (name, -3, "0419", None)
    ]


def test_intermediate_tables_are_written_to_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(scratch.CHECKPOINT_SETTING, str(tmp_path))
    materialised_df = scratch.materialise_to_scratch(session.range(3), "numbers")
    assert all(str(tmp_path) in path for path in materialised_df.inputFiles())
    assert rows(materialised_df) == [(0,), (1,), (2,)]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_keyed_table_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_every=2
    )
    snapshots = [{}]
    for batch_id, batch in enumerate(
        [{"a": 0, None: 0}, {"b": 1}, {None: 2, "a": None}, {}, {"b": 4}, {"c": 5}]
    ):
        for _ in range(2):
            keyed_table.upsert(
                spark.createDataFrame(list(batch.items()), KEY_VALUE_SCHEMA), batch_id
            )
        snapshots.append(snapshots[-1] | batch)
        assert index_by_key(keyed_table.read(), "key", "value") == snapshots[-1]
    assert [
        index_by_key(keyed_table.read(before=batch_id), "key", "value")
        for batch_id in (0, 3)
    ] == [snapshots[0], snapshots[3]]

    in_use = {
        str(Path(path).parent.name)
        for path in keyed_table.read().inputFiles()
        + keyed_table.read(before=5).inputFiles()
    }
    superseded = {Path(folder).name for folder in keyed_table.superseded_folders()}
    assert len(in_use) == 2
    assert superseded == {folder.name for folder in tmp_path.glob("[0-9]*")} - in_use


def test_small_upserts_avoid_full_rewrite_and_writer_expires_only_its_own_superseded_versions(
    spark, tmp_path
):
    def open_table():
        return KeyedTable(
            spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_every=2
        )

    open_table().upsert(
        spark.range(20_000).select(
            md5(col("id").cast("string")).alias("key"), lit(0).alias("value")
        ),
        0,
    )
    open_table().upsert(spark.createDataFrame([("a", 1)], KEY_VALUE_SCHEMA), 1)
    keyed_table = open_table()
    for batch_id in range(2, 6):
        keyed_table.upsert(
            spark.createDataFrame([("b", batch_id)], KEY_VALUE_SCHEMA), batch_id
        )
        keyed_table.expire()
    assert [version[:2] for version in keyed_table.versions()] == [
        (0, "full"),
        (1, "changes"),
        (4, "since1"),
        (5, "since1"),
    ]
    assert rows(keyed_table.read().where("value > 0")) == [("a", 1), ("b", 5)]
    assert keyed_table.read(before=5).count() == 20_002


def test_keyed_table_ignores_failed_write(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    keyed_table.upsert(spark.createDataFrame([("a", 1)], KEY_VALUE_SCHEMA), 0)
    failing_col = when(col("id") < 7, 2).otherwise(raise_error("lost")).alias("value")
    with pytest.raises(Exception, match="lost"):
        keyed_table.upsert(
            spark.range(8).select(col("id").cast("string").alias("key"), failing_col), 1
        )
    assert rows(keyed_table.read()) == [("a", 1)]
    assert keyed_table.next_number() == 1


def test_keyed_table_works_with_success_markers_disabled(spark, configure, tmp_path):
    configure({"mapreduce.fileoutputcommitter.marksuccessfuljobs": False})
    keyed_table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    keyed_table.upsert(spark.createDataFrame([("a", 1)], KEY_VALUE_SCHEMA), 0)
    assert rows(keyed_table.read()) == [("a", 1)]


def test_keyed_table_rejects_out_of_order_writes_and_path_traversal(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    empty_df = files.create_empty_df(spark, KEY_VALUE_SCHEMA)
    assert keyed_table.superseded_folders() == []
    keyed_table.upsert(empty_df, 5)
    with pytest.raises(ValueError, match="past write 4"):
        keyed_table.upsert(empty_df, 4)
    with pytest.raises(ValueError, match="folder name"):
        keyed_table.upsert(empty_df, 6, label="x/../..")
