"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest
from pyspark.sql.functions import col, greatest, lit

from rostermark.catalog import get_registered_queries
from rostermark.operators.joins import join_summary
from rostermark.sources.entities import current_adverts
from tests.builders import employee, write_tables
from tests.support import assert_matches_definition


@pytest.fixture
def executed_plan(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 1_000})

    def get_final_plan(df):
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]

    return get_final_plan


def find_file_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


def test_report_uses_column_pruning_and_predicate_pushdown(spark, small, executed_plan):
    [scan] = find_file_scans(
        executed_plan(
            get_registered_queries()["vacancy_demand_report"](spark, small.folder)
        ),
        "job_postings",
    )
    assert "Not(EqualTo(region,United Kingdom))" in scan
    assert scan.endswith(
        "struct<region:string,soc_code:string,salary_min:bigint,salary_max:bigint>"
    )


@pytest.mark.parametrize(
    ("name", "table", "column"),
    [
        ("quality_employees", "employees", "salary"),
        ("risk_matrix_rollup", "employees", "age"),
        ("slicer_measure_cube", "employees", "salary"),
        ("skills_gap_report", "employees", "skills"),
        ("orphan_keys", "job_postings", "region"),
        ("skill_tfidf_weights", "job_descriptions", "description_text"),
        ("keyword_scan_skills", "job_descriptions", "description_text"),
        ("vocabulary_candidates", "job_descriptions", "description_text"),
        ("code_postings_by_title", "job_postings", "title"),
        ("top_hiring_competitors", "job_postings", "company"),
        ("wage_adjusted_posting_pay", "job_postings", "created"),
    ],
)
def test_large_table_is_scanned_once_and_all_joins_are_equi_joins(
    spark, small, executed_plan, name, table, column
):
    plan = executed_plan(get_registered_queries()[name](spark, small.folder))
    assert (
        len([scan for scan in find_file_scans(plan, table) if f"{column}:" in scan])
        == 1
    )
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_skill_mining_shuffles_posting_text_once(spark, small, executed_plan):
    plan = executed_plan(
        get_registered_queries()["mine_posting_skills"](spark, small.folder)
    )
    assert plan.count("Exchange hashpartitioning") == 1


def test_deduplication_and_top_n_reduce_rows_before_shuffle(
    spark, small, executed_plan
):
    assert "partial_max_by" in executed_plan(
        current_adverts(small.job_postings, "title")
    )
    plan = executed_plan(
        get_registered_queries()["top_hiring_competitors"](spark, small.folder)
    )
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan)


def test_workforce_flows_avoid_shuffling_one_row_per_employee_month(
    spark, tmp_path, capsys
):
    employees = [employee() for _ in range(2_000)]
    input_dir = write_tables(
        spark, tmp_path, employees=employees, roster_lines=[], leavers=[]
    ).folder
    flows_df = get_registered_queries()["monthly_workforce_flows"](spark, input_dir)
    assert [row.closing_staff for row in flows_df.collect()] == [len(employees)] * 12
    flows_df.explain("formatted")
    sizes = re.findall(
        r"ShuffleQueryStage .*sizeInBytes=([\d.]+) (\w+)", capsys.readouterr().out
    )
    assert (
        0
        < sum(
            float(size) * 1024 ** ["B", "KiB", "MiB"].index(unit)
            for size, unit in sizes
        )
        < 250 * len(employees)
    )


def test_skew_join_splits_hot_key_when_summary_is_too_large_to_broadcast(
    spark, configure, executed_plan
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 64,
        }
    )
    skewed_df = spark.range(90_000).withColumn("key", greatest("id", lit(30_000)))
    summary_df = spark.range(90_000).groupBy((col("id") + 1).alias("key")).count()
    assert "skew=true" in executed_plan(join_summary(skewed_df, summary_df, ["key"]))


@pytest.mark.parametrize(
    "name",
    ["salary_gap_report", "skills_gap_report", "keyword_scan_skills", "skill_families"],
)
def test_results_are_unchanged_with_auto_broadcast_disabled(
    spark, awkward, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert_matches_definition(
        get_registered_queries()[name](spark, awkward.folder), name, awkward.folder
    )
