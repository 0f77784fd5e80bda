"""Tests for the refresh pipeline and its steps: warehouse outputs and failure handling."""

import csv
import logging
import shutil
from pathlib import Path

import pytest

from rostermark.catalog import get_registered_queries
from rostermark.cli import main
from rostermark.plans import refresh
from rostermark.plans.reports import REPORTS, get_report_path, write_reports
from rostermark.plans.staging import STAGED_INPUTS, load_staging
from rostermark.plans.star_schema import (
    COPIED_INPUTS,
    export_star,
    load_star,
    get_star_table_path,
)
from rostermark.plans.verification import VerificationError, verify_inputs
from rostermark.plans.warehouse import Warehouse
from rostermark.quality.suites import DEPARTMENTS
from rostermark.sources.files import read_csv, write_csv
from rostermark.sources.schemas import INPUTS, REGIONS, SOC_TAXONOMY
from tests.builders import employee, posting, published, table, write_tables
from tests.support import assert_matches_definition, index_by_key, rows


def read_csv_records(folder):
    """Read all records from a CSV folder in file name order, without using Spark."""
    records = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


@pytest.fixture(scope="module")
def refreshed(spark, small, awkward, tmp_path_factory):
    """Return a warehouse refreshed from the edge-case tables after an interrupted run on different inputs."""
    folder = str(tmp_path_factory.mktemp("refreshed"))

    def failing_load_star(_):
        raise OSError("stopped")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(refresh, "load_star", failing_load_star)
        assert main(["refresh", "--input", small.folder, "--output", folder]) == 1
    assert main(["refresh", "--input", awkward.folder, "--output", folder]) == 0
    return Warehouse(spark, folder)


def test_copied_star_tables_match_their_inputs(refreshed, awkward):
    tables = refreshed.attach()
    for name, source in COPIED_INPUTS.items():
        assert rows(tables[name]) == rows(awkward.read(source))


@pytest.mark.parametrize("name", REPORTS)
def test_report_files_match_their_definition(spark, refreshed, awkward, name):
    schema = get_registered_queries()[name](spark, awkward.folder).schema
    report_df = read_csv(
        spark, get_report_path(refreshed, name), schema, keep_empty_text=True
    )
    assert_matches_definition(report_df, name, awkward.folder)


@pytest.mark.parametrize(
    ("name", "order"),
    [
        (
            "salary_gap_report",
            lambda row: float(row["salary_gap_percentage"] or "-inf"),
        ),
        (
            "succession_risk_report",
            lambda row: -float(row["composite_succession_risk_score"]),
        ),
        ("vacancy_demand_report", lambda row: -int(row["active_postings_count"])),
        (
            "skills_gap_report",
            lambda row: (float(row["skills_match_pct"]), row["employee_id"]),
        ),
    ],
)
def test_reports_preserve_sort_order_across_files(
    refreshed, warehouse, configure, name, order
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    write_reports(refreshed.attach(), warehouse, [name])
    assert len(list(Path(get_report_path(warehouse, name)).glob("*.csv"))) > 1
    sort_keys = [
        order(record) for record in read_csv_records(get_report_path(warehouse, name))
    ]
    assert sort_keys == sorted(sort_keys)


def test_refresh_accepts_ingested_and_modelled_csv(spark, small, warehouse, tmp_path):
    raw_dir = tmp_path / "raw"
    queries = get_registered_queries()
    for name in (
        "model_salary_benchmarks",
        "model_vacancy_benchmarks",
        "model_labour_supply",
    ):
        queries[name](spark, small.folder, str(raw_dir))
    advert_count = queries["ingest_api_postings"](
        spark, small.folder, str(raw_dir)
    ).count()
    shutil.copytree(raw_dir / "api_postings.csv", raw_dir / "job_postings.csv")
    for name in (
        "employees",
        "job_descriptions",
        "occupations",
        "region_factors",
        "skill_terms",
    ):
        write_csv(small.read(name), f"{raw_dir}/{name}.csv")

    counts = index_by_key(
        refresh.full_refresh(spark, str(raw_dir), warehouse.folder),
        "output_name",
        "row_count",
    )
    assert counts["fact_market_vacancies"] == advert_count > 0
    assert counts["salary_gap_report"] > 0
    assert (
        counts["skills_gap_report"]
        == queries["skills_gap_report"](spark, small.folder).count()
    )


def test_unknown_report_is_skipped_with_warning(refreshed, caplog):
    assert (
        main(
            [
                "reports",
                "--warehouse",
                refreshed.folder,
                "no_such_report",
                "skills_mismatch_report",
            ]
        )
        == 0
    )
    assert "Skipping unknown report no_such_report" in caplog.text
    assert "Refreshed 1 reports" in caplog.text


def test_soft_failures_only_warn(refreshed, caplog):
    assert main(["verify", "--warehouse", refreshed.folder]) == 0
    assert [
        record.levelno for record in caplog.records if "developer_gap" in record.message
    ] == [logging.WARNING]


def test_hard_failures_abort_refresh_before_writing_reports(empty, warehouse):
    with pytest.raises(VerificationError, match="table_rows failed for 4"):
        verify_inputs(empty).raise_for_failures()
    assert main(["refresh", "--input", empty.folder, "--output", warehouse.folder]) == 1
    assert {path.name for path in Path(warehouse.folder).iterdir()} == {
        "tables",
        "star",
    }


def test_refresh_with_missing_input_writes_nothing(spark, warehouse, tmp_path, caplog):
    inputs = write_tables(
        spark,
        tmp_path / "in",
        **{name: [] for name in INPUTS if name != "job_descriptions"},
    )
    assert (
        main(["refresh", "--input", inputs.folder, "--output", warehouse.folder]) == 1
    )
    assert "holds no job_descriptions table" in caplog.text
    assert not Path(warehouse.folder).exists()


@pytest.mark.parametrize("command", ["verify", "reports"])
def test_commands_fail_on_uninitialised_warehouse(warehouse, caplog, command):
    assert main([command, "--warehouse", warehouse.folder]) == 1
    assert "run a refresh first" in caplog.text


def test_custom_sql_can_query_tables_and_views(spark, refreshed, tmp_path):
    for name in ("dim_regions", "salary_gap_view"):
        spark.catalog.dropTempView(name)
    sql_path = tmp_path / "countries.sql"
    sql_path.write_text(
        "SELECT DISTINCT country FROM salary_gap_view JOIN dim_regions USING (region) ORDER BY 1;"
    )
    assert (
        main(
            [
                "sql",
                str(sql_path),
                "--warehouse",
                refreshed.folder,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    countries = [
        record["country"]
        for record in read_csv_records(tmp_path / "results" / "countries.csv")
    ]
    assert countries == ["England", "Scotland", "Wales"]


def test_cli_lists_and_runs_registered_queries(small, tmp_path, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(get_registered_queries())
    for name in ("build_region_dimension", "model_labour_supply"):
        assert (
            main(["run", name, "--input", small.folder, "--output", str(tmp_path)]) == 0
        )
    assert (
        len(read_csv_records(tmp_path / "results" / "build_region_dimension.csv"))
        == small.region_factors.count()
    )
    assert read_csv_records(tmp_path / "labour_supply.csv")


def test_csv_staging_replaces_tables_and_views_only_when_all_inputs_exist(
    spark, awkward, warehouse, tmp_path
):
    raw_dir, (*initial_inputs, last_input) = str(tmp_path / "raw"), STAGED_INPUTS
    for name in initial_inputs:
        write_csv(awkward.read(name), f"{raw_dir}/{name}.csv")
    warehouse.store("stg_employees", spark.range(1))
    with pytest.raises(FileNotFoundError, match=last_input):
        load_staging(spark, raw_dir, warehouse.folder)
    assert rows(spark.table("stg_employees")) == [(0,)]

    write_csv(awkward.read(last_input), f"{raw_dir}/{last_input}.csv")
    profile_df = load_staging(spark, raw_dir, warehouse.folder).where(
        "table_name = 'stg_employees' AND column_name = 'name'"
    )
    assert rows(spark.table("stg_employees")) == rows(
        awkward.employees.replace("", None)
    )
    names = [name for (name,) in rows(awkward.employees, "name")]
    non_empty = list(filter(None, names))
    assert rows(profile_df)[0][2:] == (
        len(names),
        len(names) - len(non_empty),
        len(set(non_empty)),
        sum(map(len, non_empty)),
    )
    assert spark.sql("SELECT sum(total_employees) FROM succession_risk_view").first()[
        0
    ] == len(names)


def test_star_load_skips_tables_with_missing_or_incomplete_exports(spark, warehouse):
    for name in ("dim_regions", "dim_soc_taxonomy", "dim_labor_supply"):
        warehouse.store(name, spark.range(1))
    export_star(
        {"dim_regions": spark.createDataFrame([("Wales", "Wales")], REGIONS)}, warehouse
    )
    Path(get_star_table_path(warehouse, "dim_labor_supply"), "_temporary").mkdir(
        parents=True
    )
    Path(get_star_table_path(warehouse, "dim_soc_taxonomy")).mkdir()
    Path(get_star_table_path(warehouse, "dim_soc_taxonomy"), "part-0.csv").write_text(
        "soc_code,soc_title,category\n"
    )
    assert list(load_star(warehouse)) == ["dim_regions"]
    tables = {name: rows(df) for name, df in warehouse.attach().items()}
    assert tables == {
        "dim_regions": [("Wales", "Wales")],
        "dim_soc_taxonomy": [(0,)],
        "dim_labor_supply": [(0,)],
    }


def test_malformed_export_row_leaves_loaded_table_unchanged(spark, warehouse):
    warehouse.store("dim_regions", spark.range(1))
    export_star(
        {"dim_regions": spark.createDataFrame([("Wales", "Wales")], REGIONS)}, warehouse
    )
    Path(get_star_table_path(warehouse, "dim_regions"), "part-9.csv").write_text(
        "region,country\none,field,too many\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_star(warehouse)
    assert rows(warehouse.attach()["dim_regions"]) == [(0,)]


@pytest.mark.parametrize("name", ["export_reports", "export_star_schema"])
def test_exports_without_job_descriptions_write_nothing(
    spark, warehouse, tmp_path, name
):
    inputs = write_tables(
        spark,
        tmp_path / "in",
        **{name: [] for name in INPUTS if name != "job_descriptions"},
    )
    with pytest.raises(FileNotFoundError, match="job_descriptions"):
        get_registered_queries()[name](spark, inputs.folder, warehouse.folder)
    assert not Path(warehouse.folder).exists()


def test_missing_table_has_null_row_count(spark, tmp_path):
    counts_df = get_registered_queries()["table_counts"](
        spark, write_tables(spark, tmp_path, employees=[employee()]).folder
    )
    assert index_by_key(counts_df, "table_name", "row_count") == dict.fromkeys(
        INPUTS
    ) | {"employees": 1}


def test_audit_requires_all_tables_accepts_valid_export_and_reports_all_violations(
    spark, warehouse, capsys
):
    valid_fields = dict(
        age=18, salary=1, retirement_risk="Low", succession_readiness="Ready Now"
    )
    employees = [
        employee(department=DEPARTMENTS[i % 4], **valid_fields) for i in range(700)
    ]
    star_tables = {
        "fact_market_vacancies": table(
            spark, "job_postings", [posting(salary_min=1, salary_max=1)]
        ),
        "dim_salary_benchmark": table(spark, "salary_benchmarks", []),
        "dim_labor_supply": table(
            spark, "labour_supply", [published(employed_count=1)]
        ),
        "dim_soc_taxonomy": spark.createDataFrame([("2136", "", "Tech")], SOC_TAXONOMY),
        "dim_regions": spark.createDataFrame(
            [(name, "") for name in ["United Kingdom", "London", *"abcdefg"]], REGIONS
        ),
    }
    audit_args = ["audit", "--warehouse", warehouse.folder]
    export_star(star_tables, warehouse)
    assert main(audit_args) == 1
    export_star({"fact_employees": table(spark, "employees", employees)}, warehouse)
    assert main(audit_args) == 0

    invalid_rows = [
        employee(**valid_fields | {"age": 68, "retirement_risk": risk})
        for risk in ("", None, "Low ")
    ]
    taxonomy_df = spark.createDataFrame(
        [("2136", "", "Tech"), ("2136", "", "Other")], SOC_TAXONOMY
    )
    export_star(
        {
            "fact_employees": table(spark, "employees", employees[:3] + invalid_rows),
            "dim_soc_taxonomy": taxonomy_df,
        },
        warehouse,
    )
    assert main(audit_args) == 1
    assert capsys.readouterr().out.splitlines() == [
        "dim_soc_taxonomy category_valid: 'Other' (1)",
        "dim_soc_taxonomy soc_code_unique: '2136' (1)",
        "fact_employees age_range: '68' (3)",
        "fact_employees departments_present: 'Corporate Services' (1)",
        "fact_employees retirement_risk_valid: None (2)",
        "fact_employees retirement_risk_valid: 'Low ' (1)",
        "fact_employees row_count: '6' (1)",
    ]
