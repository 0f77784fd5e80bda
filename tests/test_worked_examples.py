"""Test query edge cases on small datasets against manually calculated results."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rostermark.catalog import get_registered_queries
from rostermark.quality.suites import DEPARTMENTS
from tests.builders import (
    description,
    employee,
    parse_utc_timestamp,
    occupation,
    page,
    posting,
    published,
    terms,
    write_tables,
)
from tests.support import index_by_key, rows

NATION = "United Kingdom"
CATALOGUE = [occupation("2136"), occupation("2231")]
LATER_TIMESTAMP = parse_utc_timestamp("2024-06-01")


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_query(query_name, **tables):
        return get_registered_queries()[query_name](
            spark,
            write_tables(spark, tmp_path_factory.mktemp(query_name), **tables).folder,
        )

    return run_query


def make_salary_posting(salary_min, salary_max=None, **overrides):
    return posting(
        salary_min=salary_min,
        salary_max=salary_min if salary_max is None else salary_max,
        **overrides,
    )


def make_wage_response(response_id, fetched_at, *observations):
    fields = ["geography", "period_start", "weekly_pay"]
    return {
        "response_id": response_id,
        "fetched_at": fetched_at,
        "obs": [dict(zip(fields, row)) for row in observations],
    }


def test_benchmark_coverage_assigns_first_matching_status(run):
    markets = [
        (None, "London"),
        ("2136.0", "London"),
        ("2231", "London"),
        ("2136", None),
        ("2136", "Wales"),
    ]
    employees = [
        employee(soc_code=code, region=region, salary=10) for code, region in markets
    ] + [employee()] * 2
    benchmarks = [
        published(median_salary=5),
        published(region="Wales", median_salary=0),
    ]
    result_df = run(
        "benchmark_coverage",
        employees=employees,
        occupations=CATALOGUE,
        salary_benchmarks=benchmarks,
    )
    assert rows(result_df.drop("department")) == [
        ("covered", 2, 0),
        ("no_median", 1, 10),
        ("occupation_not_benchmarked", 1, 10),
        ("region_not_benchmarked", 1, 10),
        ("unknown_occupation", 2, 20),
    ]


def test_category_benchmark_averages_groups_and_sorts_by_pay_gap(run):
    employees = [employee(job_title="a", salary=salary) for salary in (90, 91)] + [
        employee(job_title="b", salary=150)
    ]
    employees += [
        employee(region="Wales", salary=30),
        employee(soc_code="2231", salary=220),
    ]
    benchmarks = [
        published(category="Tech", median_salary=200),
        published("2231", category="Care", median_salary=200),
    ]
    benchmarks.append(published(region="Wales", category="Tech", median_salary=0))
    result_rows = run(
        "category_pay_benchmark", employees=employees, salary_benchmarks=benchmarks
    ).collect()
    # The Tech groups have average salaries of 91, 150 and 30, with pay gaps of -54.5%, -25.0% and null (zero median).
    assert list(map(tuple, result_rows)) == [
        ("Tech", 3, 90, 133, -43, -39.8),
        ("Care", 1, 220, 200, 20, 10.0),
    ]


def test_market_position_counts_strictly_higher_offers_using_latest_fetch(run):
    postings = [
        make_salary_posting(90, 110),
        make_salary_posting(100, 101),
        make_salary_posting(0, 500),
        make_salary_posting(300, 200),
        make_salary_posting(500, job_id="J"),
    ]
    employees = [employee(employee_id="a", salary=100), employee(employee_id="b")] * 2
    result_df = run(
        "employee_market_position",
        employees=[*employees, employee(employee_id="c", region=None, salary=1)],
        job_postings=[
            *postings,
            make_salary_posting(50, job_id="J", fetched_at=LATER_TIMESTAMP),
            make_salary_posting(9, region=None),
        ],
        salary_benchmarks=[published(median_salary=80)],
    )
    assert rows(result_df) == [
        ("a", 3, 1, 1 / 3, 1.25),
        ("b", 3, None, None, None),
        ("c", 0, 0, None, None),
    ]


def test_wage_index_uses_latest_valid_observation(run):
    may = date(2024, 5, 1)
    june = date(2024, 6, 1)
    earlier_timestamp = parse_utc_timestamp("2024-01-01")
    responses = [
        make_wage_response(
            9,
            earlier_timestamp,
            ("Wales", may, 1.0),
            (NATION, may, 800.0),
            (None, may, 5.0),
        ),
        make_wage_response(
            1,
            LATER_TIMESTAMP,
            ("Wales", may, 2.0),
            ("Wales", june, 700.0),
            (NATION, june, 0.0),
        ),
        make_wage_response(
            2,
            LATER_TIMESTAMP,
            ("Wales", may, 3.0),
            ("Wales", may, 600.0),
            ("Wales", may, float("inf")),
        ),
    ]
    assert rows(run("regional_wage_index", wage_responses=responses)) == [
        (NATION, may, 800.0, 1, 1.0),
        ("Wales", may, 600.0, 4, 0.75),
        ("Wales", june, 700.0, 1, None),
    ]


def test_wage_is_effective_from_period_start(run):
    march, may = date(2024, 3, 1), date(2024, 5, 1)
    created_dates = ["2024-02-29", "2024-04-30T23:59", "2024-05-01", "2024-02-30"]
    result_df = run(
        "wage_adjusted_posting_pay",
        job_postings=[
            *(
                make_salary_posting(52_000, created=created)
                for created in created_dates
            ),
            posting(created="2024-05-01"),
        ],
        wage_responses=[
            make_wage_response(
                1, LATER_TIMESTAMP, ("London", march, 500.0), ("London", may, 800.0)
            )
        ],
    )
    assert [row[2:] for row in rows(result_df)] == [
        (None, None, None),
        (march, 500.0, 2.0),
        (may, 800.0, 1.25),
    ]


def test_vacancy_demand_counts_duplicates_and_averages_salary_bounds_independently(run):
    postings = [
        posting(job_id="J", salary_min=1),
        posting(job_id="J", salary_min=2, salary_max=-3, fetched_at=LATER_TIMESTAMP),
    ]
    postings += [
        *(posting(region=region) for region in ("london", NATION, None)),
        posting(soc_code="9"),
    ]
    assert list(
        map(
            tuple,
            run(
                "vacancy_demand_report", job_postings=postings, occupations=CATALOGUE
            ).collect(),
        )
    ) == [
        ("2136", "Title 2136", "Tech", "London", 2, 2, -3),
        ("2136", "Title 2136", "Tech", "london", 1, None, None),
    ]


def test_posting_is_active_on_day_90_but_not_day_91(run):
    start_date = date(2024, 1, 1)
    postings = [
        make_salary_posting(10, 21, created=str(start_date)),
        posting(created=str(start_date + timedelta(90))),
        make_salary_posting(5),
    ]
    expected_metrics = [
        (1, 1, 15.5),
        *[(1, 0, 15.5)] * 89,
        (2, 1, 15.5),
        *[(1, 0, None)] * 90,
    ]
    result_df = run(
        "active_postings_daily", job_postings=postings * 2, occupations=CATALOGUE
    )
    assert rows(result_df) == [
        ("2136", start_date + timedelta(offset), *metrics)
        for offset, metrics in enumerate(expected_metrics)
    ]


def test_readvertised_vacancies_allow_gap_of_30_days_but_not_31(run):
    created_dates = [
        "2024-01-01",
        "2024-01-31",
        "2024-03-02",
        "2024-03-02",
        "2024-04-02",
        None,
    ]
    postings = [
        posting(company=" ACME", title="Nurse ", created=created)
        for created in created_dates
    ]
    postings += [
        posting(company="Confidential", title="Nurse", created=created_dates[0])
        for _ in range(2)
    ]
    assert rows(
        run(
            "readvertised_vacancies",
            job_postings=[*postings, postings[4] | {"fetched_at": LATER_TIMESTAMP}],
        )
    ) == [
        ("acme", "nurse", "London", date(2024, 1, 1), date(2024, 1, 31), 2),
        ("acme", "nurse", "London", date(2024, 3, 2), date(2024, 3, 2), 2),
    ]


def test_top_competitors_break_ties_by_name_and_report_share_of_total_market(run):
    postings = [
        posting(company=name) for name in [*"fedcba", "Z ", "confidential", " ", None]
    ] + [make_salary_posting(7, company="z")]
    result_rows = rows(
        run("top_hiring_competitors", job_postings=postings).drop("soc_code", "region")
    )
    assert result_rows == [
        (1, "z", 2, 0.25, 7.0),
        *((rank, name, 1, 0.125, None) for rank, name in enumerate("abcd", 2)),
    ]


def test_source_union_keeps_latest_record_and_prefers_flat_feed_on_tie(run):
    def make_page(*titles):
        return page(
            json.dumps(
                {"results": [{"id": title[:1], "title": title} for title in titles]}
            ),
            fetched_at=LATER_TIMESTAMP,
        )

    flat_postings = [
        posting(job_id="A", title="A flat", fetched_at=LATER_TIMESTAMP),
        posting(job_id="B", title="B flat"),
    ]
    result_df = run(
        "union_posting_sources",
        job_postings=flat_postings,
        posting_pages=[make_page("A 1", "", "B 1"), make_page("B 2", "B 3")],
    )
    assert rows(result_df, "title", "origin", "soc_code", "times_seen") == [
        ("A flat", "flat", "2136", 2),
        ("B 3", "pages", None, 4),
    ]


def test_title_maps_to_most_frequent_soc_code_and_lowest_code_on_tie(run):
    coded = [
        ("nurse", "2231"),
        ("Nurse", "2231"),
        ("nurse", "2136"),
        ("lead", "2231"),
        ("lead", "2136"),
        ("", "2136"),
    ]
    uncoded = [(" NURSE", None), ("Lead", "2136.0"), (" ", None), ("other", None)]
    postings = [posting(title=title, soc_code=code) for title, code in coded + uncoded]
    result_rows = rows(
        run("code_postings_by_title", job_postings=postings, occupations=CATALOGUE)
    )
    assert [row[1:] for row in result_rows] == [
        ("2231", 3, 2),
        ("2136", 2, 1),
        (None, 0, 0),
        (None, 0, 0),
    ]


def test_market_tightness_ranks_ties_equally_and_counts_all_regions_in_national_headcount(
    run,
):
    vacancies = [
        published(code, vacancies_2024=count)
        for code, count in zip("abcd", (10, 20, 1, 5))
    ]
    supply = [
        published(code, unemployed_count=count)
        for code, count in zip("abcd", (5, 10, 4, 0))
    ]
    supply.append(
        published(
            "a",
            NATION,
            annual_grad_supply=3,
            employed_count=101,
            retirement_risk_rate=Decimal("0.333"),
        )
    )
    age_region_pairs = [(55, "London"), (54, "London"), (60, None)]
    employees = [
        employee(soc_code="a", age=age, region=region)
        for age, region in age_region_pairs
    ] * 2
    result_df = run(
        "labour_market_tightness",
        vacancy_benchmarks=vacancies,
        labour_supply=supply,
        employees=employees,
    )
    assert rows(result_df) == [
        ("a", "London", 2.0, None, 1, 1),
        ("a", NATION, None, Decimal("-18.633"), 2, None),
        ("b", "London", 2.0, None, 0, 1),
        ("c", "London", 0.25, None, 0, 3),
        ("d", "London", None, None, 0, None),
    ]


def test_zero_growth_is_treated_as_distinct_direction(run):
    date_region_pairs = [
        ("2023-12-31", "London"),
        ("2024-01-01", "London"),
        ("2024-12-31", None),
        ("2024-05-05", "Wales"),
    ]
    postings = [
        posting(created=created, region=region)
        for created, region in [*date_region_pairs, ("2025-01-01", "London")]
    ]
    rate = Decimal("0.100")
    benchmarks = [
        published(region=region, growth_rate=rate)
        for region in ("London", NATION, "Wales")
    ]
    assert rows(
        run(
            "posting_growth_vs_index",
            job_postings=postings,
            vacancy_benchmarks=benchmarks,
        ).drop("soc_code")
    ) == [
        ("London", 1, 1, 0.0, rate, False),
        (NATION, 1, 3, 2.0, rate, True),
        ("Wales", 0, 1, None, rate, None),
    ]


def test_training_needs_ignore_case_and_give_ties_equal_priority(run):
    result_df = run(
        "training_needs",
        employees=[
            employee(skills=" SQL ;aws;\tgo"),
            employee(skills="AWS;Go"),
            employee(soc_code=None),
        ]
        * 2,
        job_descriptions=[
            description("SQL, Go"),
            description("AWS and sql"),
            description("java", soc_code=None),
        ],
        skill_terms=terms("sql", "aws", "go", "java"),
    )
    assert rows(result_df) == [
        (None, "aws", 2, 0, 3),
        (None, "go", 2, 1, 1),
        (None, "sql", 2, 1, 1),
    ]


def test_skill_pay_premium_is_relative_to_market_of_each_posting(run):
    postings = [
        make_salary_posting(30, skills_required="SQL; sql;go"),
        make_salary_posting(10),
        make_salary_posting(900, region="Wales", skills_required="sql"),
    ]
    postings += [
        make_salary_posting(5, region=None, skills_required="sql"),
        posting(skills_required="sql"),
    ]
    assert rows(run("skill_pay_premium", job_postings=postings)) == [
        ("go", 1, 1.5),
        ("sql", 2, 1.25),
    ]


def test_demand_and_supply_shares_exclude_records_without_skills(run):
    postings = [
        posting(skills_required=skills) for skills in ("SQL;go", "sql", " ;", None)
    ]
    postings += [
        posting(soc_code=code, skills_required="care") for code in ("2231", "9")
    ]
    employees = [employee(skills="Go;aws")] * 2 + [employee()]
    assert rows(
        run(
            "skill_demand_vs_supply",
            job_postings=postings,
            employees=employees,
            occupations=CATALOGUE,
        )
    ) == [
        ("2136", "aws", 0, 1, 0.0, 1.0),
        ("2136", "go", 1, 1, 0.5, 1.0),
        ("2136", "sql", 2, 0, 1.0, 0.0),
        ("2231", "care", 1, 0, 1.0, None),
    ]


def test_similar_occupations_use_cosine_similarity_and_break_ties_by_soc_code(run):
    code_skill_pairs = [
        *[("a", "x")] * 3,
        *[("a", "y")] * 4,
        ("c", "X"),
        ("b", "x"),
        ("d", "z"),
    ]
    postings = [
        posting(soc_code=code, skills_required=skills)
        for code, skills in code_skill_pairs
    ]
    result_df = run(
        "similar_occupations",
        job_postings=postings,
        occupations=map(occupation, "abcd"),
    )
    assert rows(result_df.withColumn("similarity", F.round("similarity", 12))) == [
        ("a", 1, "b", 0.6),
        ("a", 2, "c", 0.6),
        ("b", 1, "c", 1.0),
        ("b", 2, "a", 0.6),
        ("c", 1, "b", 1.0),
        ("c", 2, "a", 0.6),
    ]


def test_skill_families_require_three_cooccurrences_and_15_percent_overlap(run):
    skill_lists = (
        ["a;b"] * 3
        + ["b"] * 17
        + ["c;d"] * 3
        + ["d"] * 18
        + ["e;f"] * 2
        + ["a2;g", "a2;h"] * 3
    )
    result_df = run(
        "skill_families",
        job_postings=[posting(skills_required=skills) for skills in skill_lists],
    )
    assert index_by_key(result_df.where("family_size > 1"), "skill", "family") == dict(
        a="a", b="a", a2="a2", g="a2", h="a2"
    )


def test_skill_mining_matches_nested_terms_across_punctuation(run):
    postings = [
        posting(description="SQL-a-Tuning, sql; resume", skills_required=" Sql"),
        posting(),
    ]
    result_df = run(
        "mine_posting_skills",
        job_postings=postings,
        skill_terms=terms("tuning", "sql tuning", "sql", "résumé"),
    )
    assert [row[1:] for row in rows(result_df)] == [
        ("tuning;sql tuning;sql", 3, 2),
        ("", 0, 0),
    ]


@pytest.mark.parametrize(
    ("total", "expected"), [(14, []), (15, [("go go", 2, 3, 4, 1)])]
)
def test_vocabulary_candidates_appear_in_at_least_three_and_at_most_20_percent_of_descriptions(
    run, total, expected
):
    texts = [
        "Go go go",
        "go, GO. twice common",
        "common twice x go go",
        "common",
        "common",
        *[None] * (total - 5),
    ]
    descriptions = [
        description(text, soc_code="2136" if i else None)
        for i, text in enumerate(texts)
    ]
    result_df = run(
        "vocabulary_candidates", job_descriptions=descriptions, skill_terms=terms("go")
    )
    assert rows(result_df) == expected


def failures(checks_df):
    assert checks_df.where(col("passed") != (col("failing_count") == 0)).isEmpty()
    return index_by_key(checks_df, "check_name", "failing_count")


def test_employee_quality_checks_detect_injected_errors(run):
    def make_employee(**overrides):
        return employee(
            **dict(
                age=18,
                salary=1,
                retirement_risk="Low",
                succession_readiness="Ready Now",
            )
            | overrides
        )

    valid_rows = [
        make_employee(department=DEPARTMENTS[i % 4], age=(18, 67)[i % 2])
        for i in range(900)
    ]
    invalid_values = dict(
        employee_id=None,
        age=68,
        salary=0,
        retirement_risk="low",
        succession_readiness=None,
        soc_code="2136 ",
    )
    invalid_rows = [
        make_employee(department=DEPARTMENTS[i % 3], **{column: invalid_values[column]})
        for i, column in enumerate(invalid_values)
    ]
    assert (
        list(
            failures(
                run("quality_employees", employees=valid_rows, occupations=CATALOGUE)
            ).values()
        )
        == [0] * 8
    )
    assert (
        list(
            failures(
                run("quality_employees", employees=invalid_rows, occupations=CATALOGUE)
            ).values()
        )
        == [1] * 8
    )


@pytest.mark.parametrize(
    ("adverts", "failed"),
    [
        ([], dict(has_rows=1, salary_min_present=1, salary_max_present=1)),
        (
            [posting(salary_min=0, soc_code=None)] * 2,
            dict(salary_max_present=1, soc_code_known=2),
        ),
        ([make_salary_posting(1), posting(region="london")], dict(region_known=1)),
    ],
)
def test_posting_quality_checks_detect_injected_errors(run, adverts, failed):
    checks_df = run(
        "quality_postings",
        job_postings=adverts,
        occupations=CATALOGUE,
        region_factors=[{"region": "London"}],
    )
    check_names = [
        "has_rows",
        "salary_min_present",
        "salary_max_present",
        "soc_code_known",
        "region_known",
    ]
    assert failures(checks_df) == dict.fromkeys(check_names, 0) | failed


def test_dimension_quality_checks_detect_injected_errors(run):
    checks_df = run(
        "quality_dimensions",
        occupations=[occupation("2136")] * 3,
        region_factors=[{"region": name} for name in "abcdefgh"],
        salary_benchmarks=[
            published(hourly_median=Decimal("0.01")),
            published(median_salary=0, hourly_median=0),
        ],
        labour_supply=[published(employed_count=count) for count in (None, 0, -1, 1)],
    )
    assert failures(checks_df) == {
        "soc_code_unique": 1,
        "category_valid": 0,
        "median_not_null": 1,
        "median_positive": 2,
        "hourly_positive": 1,
        "employed_not_null": 1,
        "employed_positive": 3,
        "national_region_present": 1,
        "region_count": 1,
    }


def test_orphan_keys_use_exact_matching_and_only_get_unambiguous_repairs(run):
    tables = dict(
        employees=[employee(soc_code="2136.0"), *[employee(region=None)] * 2],
        job_postings=[posting(region=" london"), posting(soc_code="419")],
        salary_benchmarks=[published(region="UK")],
        labour_supply=[published()],
        occupations=[occupation(code) for code in ("2136", "0419", "00419")],
        region_factors=[{"region": "London"}, {"region": NATION}],
    )
    expected = [
        ("employees", "region", None, 2, None),
        ("employees", "soc_code", "2136.0", 1, "2136"),
        ("job_postings", "region", " london", 1, "London"),
        ("job_postings", "soc_code", "419", 1, None),
        ("salary_benchmarks", "region", "UK", 1, NATION),
    ]
    assert rows(run("orphan_key_repairs", **tables)) == expected
    assert rows(run("orphan_keys", **tables)) == [row[:4] for row in expected]


def test_duplicate_key_version_count_ignores_fetch_timestamp(run):
    postings = [
        posting(job_id="J"),
        posting(job_id="J", fetched_at=LATER_TIMESTAMP),
        posting(),
    ]
    postings.append(
        posting(job_id="J", title="", fetched_at=parse_utc_timestamp("2024-07-01"))
    )
    result_df = run(
        "duplicate_keys",
        employees=[*[employee(employee_id="E")] * 2, employee()],
        job_postings=postings,
    )
    assert rows(result_df) == [("employees", "E", 2, 1), ("job_postings", "J", 3, 2)]


def test_salary_is_implausible_only_beyond_factor_of_four_from_median(run):
    employees = [employee(salary=salary) for salary in (None, 0, 24, 25, 100, 400, 401)]
    result_df = run(
        "implausible_salaries",
        employees=[*employees, employees[-1], employee(soc_code=None, salary=1)],
    )
    assert [row[2:] for row in rows(result_df)] == [
        (0, 100, "not_positive"),
        (24, 100, "too_low"),
        (401, 100, "too_high"),
    ]
