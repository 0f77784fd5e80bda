import pytest

from rostermark.dashboard.benchmarking import slicer_measure_cube
from rostermark.dashboard.briefing import sector_briefing
from rostermark.dashboard.measures import (
    MEASURES,
    apply_slicers,
    get_measure_columns,
    aggregate_fact_tables,
)
from rostermark.dimensions.taxonomy import soc_taxonomy
from rostermark.domain import MARKET_KEYS
from tests.builders import employee, occupation, posting, published, table, write_tables
from tests.support import rows


def test_measures_are_ratios_of_totals_without_join_fan_out(spark):
    employees = [
        employee(salary=30, age=55, succession_readiness="No Successor"),
        employee(salary=30, age=50),
    ]
    totals_df = aggregate_fact_tables(
        table(
            spark,
            "employees",
            [*employees, employee(soc_code="2231", salary=60, age=30), employee()],
        ),
        table(
            spark,
            "salary_benchmarks",
            [published(median_salary=20), published("2231", median_salary=80)],
        ),
        table(spark, "job_postings", [posting()] * 3),
        *MARKET_KEYS,
    )
    assert totals_df.agg(*get_measure_columns(*MEASURES)).first().asDict() == {
        "employee_count": 4,
        "avg_age": 45,
        "avg_salary_internal": 40,
        "avg_salary_benchmark": 50,
        "salary_gap": -10,
        "salary_gap_ratio": -0.2,
        "retirement_risk_count": 1,
        "retirement_risk_ratio": 0.25,
        "staff_50_plus": 2,
        "no_successor_count": 1,
        "succession_gap_ratio": 0.5,
        "market_vacancy_count": 3,
    }


@pytest.mark.parametrize(
    ("region", "category"),
    [("London", "Tech"), (None, "Corporate"), ("Offshore", None)],
)
def test_apply_slicers_matches_precomputed_cube(spark, awkward, region, category):
    cube_df = slicer_measure_cube(spark, awkward.folder)
    cell_df = cube_df.where(
        (cube_df.region == (region or "All"))
        & (cube_df.category == (category or "All"))
    )
    totals_df = aggregate_fact_tables(
        awkward.employees, awkward.salary_benchmarks, awkward.job_postings, *MARKET_KEYS
    )
    sliced_df = apply_slicers(
        totals_df,
        soc_taxonomy(awkward.occupations),
        region and [region],
        category and [category],
    )
    assert rows(sliced_df.agg(*get_measure_columns(*cube_df.columns[2:]))) == rows(
        cell_df, *cube_df.columns[2:]
    )


def test_briefing_includes_sector_with_nine_employees(spark, tmp_path):
    inputs = write_tables(
        spark,
        tmp_path,
        employees=[employee(salary=30_000, age=55) for _ in range(9)],
        job_postings=[posting()],
        occupations=[occupation("2136")],
        salary_benchmarks=[published(median_salary=40_000)],
    )
    assert rows(sector_briefing(spark, inputs.folder), "finding", "base", "value") == [
        ("highest_succession_risk", 9, 50.0),
        ("most_postings", 1, 1.0),
        ("worst_pay_gap", 9, -25.0),
    ]
