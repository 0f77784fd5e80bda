import math
from collections import Counter
from decimal import Decimal

import pytest

from rostermark.dimensions.modelled import (
    estimate_salaries,
    estimate_supply,
    estimate_vacancies,
)
from rostermark.dimensions.taxonomy import soc_taxonomy
from rostermark.pay.gap import compute_rounded_salary_gap, salary_gap
from rostermark.pay.retention import retention_business_case
from rostermark.pay.turnover import WEIGHTS, score_turnover_risk, turnover_risk
from rostermark.pay.uplift import uplift_cost
from rostermark.quality.kpis import check_kpis
from tests.builders import employee, occupation, posting, published, table
from tests.support import index_by_key, rows, fetch_sql_rows

PAY_GAP_COLUMNS = ("avg_internal_salary", "salary_difference", "salary_gap_percentage")


def make_developers_df(spark, *salaries):
    return table(
        spark,
        "employees",
        [employee(job_title="Software Developer", salary=pay) for pay in salaries],
    )


def median(spark, median_salary):
    return table(spark, "salary_benchmarks", [published(median_salary=median_salary)])


def test_report_rounds_after_computing_gap_and_view_rounds_before(spark):
    employees_df = make_developers_df(spark, 47_906, 47_907, None)
    benchmarks_df = median(spark, 65_040)
    taxonomy_df = soc_taxonomy(table(spark, "occupations", [occupation("2136")]))
    assert rows(
        salary_gap(employees_df, taxonomy_df, benchmarks_df),
        "employee_count",
        *PAY_GAP_COLUMNS,
    ) == [(3, 47_907, -17_134, -26.3)]
    assert rows(
        compute_rounded_salary_gap(employees_df, benchmarks_df), *PAY_GAP_COLUMNS
    ) == [(47_907, -17_133, -26.3)]


@pytest.mark.parametrize(
    ("salary", "passes"),
    [(71_700, False), (71_701, True), (75_699, True), (75_700, False)],
)
def test_gap_target_bounds_are_exclusive(spark, salary, passes):
    results = index_by_key(
        check_kpis(make_developers_df(spark, salary), median(spark, 100_000)),
        "check_name",
        "passed",
    )
    assert results == {"developer_london_gap": passes, "battery_succession_gap": False}


def test_salary_uplifted_to_exact_median_is_not_counted_as_below(spark):
    cost_df = uplift_cost(
        make_developers_df(spark, 39_999, 40_000, 50_000, 0), median(spark, 46_000)
    )
    assert rows(cost_df, "cost_15_pct", "parity_cost", "still_below_after_15") == [
        (Decimal("19499.85"), 12_001, 1)
    ]


def test_modelled_estimates_are_truncated_exactly(spark):
    national = {
        "base_salary": 58_837,
        "base_vacancies": 4_500,
        "national_employment": 145_000,
    }
    occupations_df = table(
        spark,
        "occupations",
        [occupation("2135", **national), occupation("1", is_corporate=True)],
    )
    factors = {
        "region": "London",
        "vacancy_weight": Decimal("0.32"),
        "employment_share": Decimal("0.22"),
    }
    regions_df = table(spark, "region_factors", [factors])
    assert [row[4:] for row in rows(estimate_salaries(occupations_df, regions_df))] == [
        (58_837, 65_897, 30.17)
    ]
    assert [
        row[4:] for row in rows(estimate_vacancies(occupations_df, regions_df))
    ] == [(1_636, 1_440, -0.12)]
    assert [row[4:] for row in rows(estimate_supply(occupations_df, regions_df))] == [
        (31_900, 765, Decimal("0.15"), 220)
    ]


def test_turnover_risk_rises_with_pay_lag_and_demand_and_falls_with_tenure(spark):
    baseline = {"salary": 50_000, "tenure_years": Decimal(4)}
    employees = {
        "usual": baseline,
        "underpaid": baseline | {"salary": 36_000},
        "settled": baseline | {"tenure_years": Decimal(25)},
        "quiet_market": baseline | {"region": "Wales"},
        "hourly_rate": baseline | {"salary": 25},
    }
    benchmarks = [
        published(median_salary=50_000),
        published(region="United Kingdom", median_salary=50_000),
    ]
    trends = [
        published(growth_rate=Decimal("0.2")),
        published(region="Wales", growth_rate=Decimal("-0.2")),
    ]
    risk_df = turnover_risk(
        table(
            spark,
            "employees",
            [employee(employee_id=key, **values) for key, values in employees.items()],
        ),
        table(
            spark,
            "job_postings",
            [posting(salary_min=pay, salary_max=pay) for pay in (40_000, 55_000) * 5],
        ),
        table(spark, "salary_benchmarks", benchmarks),
        table(spark, "vacancy_benchmarks", trends),
    )
    risk_by_id = {row.employee_id: row for row in risk_df.collect()}
    assert (
        risk_by_id["underpaid"].risk_score
        > risk_by_id["usual"].risk_score
        > risk_by_id["settled"].risk_score
    )
    assert risk_by_id["usual"].risk_score > risk_by_id["quiet_market"].risk_score
    assert (risk_by_id["underpaid"].risk_band, risk_by_id["underpaid"].main_factor) == (
        "High",
        "pay_lag",
    )
    assert risk_by_id["quiet_market"].pay_lag == 0
    assert (risk_by_id["hourly_rate"].pay_lag, risk_by_id["hourly_rate"].evidence) == (
        None,
        pytest.approx(0.4),
    )


def test_each_employee_has_one_score_equal_to_weighted_mean_of_factors(spark, awkward):
    scored_rows = score_turnover_risk(spark, awkward.folder).collect()
    assert sorted((row.employee_id,) for row in scored_rows) == rows(
        awkward.employees.select("employee_id").distinct()
    )
    for row in scored_rows:
        factor_weights = {
            name: weight for name, weight in WEIGHTS.items() if row[name] is not None
        }
        assert all(0 <= row[name] <= 1 for name in factor_weights)
        weighted_sum = sum(
            row[name] * weight for name, weight in factor_weights.items()
        )
        assert row.risk_score == pytest.approx(
            100 * weighted_sum / sum(factor_weights.values())
        )


def test_retention_business_case_matches_recomputation_from_costs_and_scores(
    spark, awkward
):
    high_risk_df = score_turnover_risk(spark, awkward.folder).where(
        "risk_band = 'High'"
    )
    at_risk_counts = Counter(rows(high_risk_df, "soc_code", "job_title", "region"))
    cost_query = "SELECT soc_code, job_title, region, staff_count, cost_15_pct FROM {{pay_uplift_cost}}"
    expected = {
        role: (
            headcount,
            at_risk_counts[role],
            cost,
            math.ceil(cost / 70_000),
            at_risk_counts[role] * 70_000 - cost,
        )
        for role, headcount, cost in (
            (row[:3], *row[3:]) for row in fetch_sql_rows(awkward.folder, cost_query)
        )
    }
    assert at_risk_counts.keys() & expected.keys()
    assert {
        row[:3]: row[3:] for row in rows(retention_business_case(spark, awkward.folder))
    } == expected
