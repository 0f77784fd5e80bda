import random
from datetime import date

import pytest
from pyspark.sql import GroupedData

from rostermark.dimensions.taxonomy import soc_taxonomy
from rostermark.operators.overlap import BLOCK_ITEMS
from rostermark.succession.flows import compute_workforce_flows
from rostermark.succession.retirement import forecast_leavers
from rostermark.succession.risk import compute_market_succession_risk, succession_risk
from rostermark.succession.successors import (
    match_successors,
    build_successor_shortlists,
)
from tests.builders import (
    employee,
    parse_utc_timestamp,
    line,
    occupation,
    published,
    table,
    write_tables,
)
from tests.support import assert_matches_definition, rows, fetch_sql_rows


@pytest.fixture(scope="module")
def ageing_role(spark):
    """Return 39 employees in one role: 16 are near retirement, and 11 of those have no successor."""
    profiles = (
        [(55, "No Successor")] * 11
        + [(55, None)] * 5
        + [(49, "No Successor")] * 22
        + [(None, "No Successor")]
    )
    return table(
        spark,
        "employees",
        [
            employee(age=age, succession_readiness=readiness)
            for age, readiness in profiles
        ],
    )


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Return inputs with labour markets of varying size, high skill overlap and a few very long skill lists."""
    rng = random.Random(7)
    skills = [f"s{i}" for i in range(18)]

    def make_random_employee():
        sampled_skills = (
            rng.sample(skills, 15)
            if rng.random() < 0.05
            else rng.sample(skills[:5], rng.randrange(5))
        )
        return employee(
            age=rng.choice([30, 60]),
            succession_readiness="No Successor",
            region=rng.choice(["London"] * 6 + ["Wales", None]),
            skills=";".join(sampled_skills),
        )

    return write_tables(
        spark,
        tmp_path_factory.mktemp("crowded"),
        employees=[make_random_employee() for _ in range(300)] * 2,
    )


def test_internal_succession_risk_score(spark, ageing_role):
    report_df = succession_risk(
        ageing_role, soc_taxonomy(table(spark, "occupations", [occupation("2136")]))
    )
    assert rows(report_df) == [("2136", None, "Tech", 39, 16, 41.0, 11, 34.6)]


@pytest.mark.parametrize(
    ("vacancies", "score"),
    [(1_500, 29.7), (15_000, 47.7), (90_000, 47.7), (None, None)],
)
def test_market_pressure_is_capped_and_null_vacancies_give_null_score(
    spark, ageing_role, vacancies, score
):
    benchmarks = [
        published(region="United Kingdom", vacancies_2024=vacancies),
        published(vacancies_2024=300),
    ]
    risk_df = compute_market_succession_risk(
        ageing_role, table(spark, "vacancy_benchmarks", benchmarks)
    )
    assert rows(risk_df, "composite_risk_score") == [(score,)]


@pytest.mark.parametrize("block_items", [BLOCK_ITEMS, 2_000, 300])
def test_shortlists_match_brute_force_for_any_block_size(crowded, block_items):
    assert_matches_definition(
        build_successor_shortlists(crowded.employees, 3, block_items),
        "successor_candidates",
        crowded.folder,
    )


@pytest.mark.parametrize(
    ("tables", "block_items"),
    [
        *(
            (fixture_name, BLOCK_ITEMS)
            for fixture_name in ("medium", "awkward", "empty", "crowded")
        ),
        ("crowded", 4_000),
    ],
)
def test_successor_matching_is_stable_and_one_to_one(request, tables, block_items):
    inputs = request.getfixturevalue(tables)
    pairs = rows(match_successors(inputs.employees, block_items))
    overlaps = {
        (incumbent, candidate): n
        for incumbent, candidate, n in fetch_sql_rows(
            inputs.folder, "FROM {{candidate_overlaps}}"
        )
    }
    at_risk_df = inputs.employees.where(
        "age >= 50 AND succession_readiness = 'No Successor'"
    )

    assert [(incumbent,) for incumbent, _, _ in pairs] == rows(
        at_risk_df.select("employee_id").distinct()
    )
    assert all(
        overlap == (0 if successor is None else overlaps[incumbent, successor])
        for incumbent, successor, overlap in pairs
    )
    successors = [successor for _, successor, _ in pairs if successor is not None]
    assert len(set(successors)) == len(successors)
    matched_overlap = {
        person: overlap for *people, overlap in pairs for person in people
    }
    assert not [
        pair
        for pair, overlap in overlaps.items()
        if all(overlap > matched_overlap.get(person, 0) for person in pair)
    ]


def test_large_market_without_shared_skills_has_no_matches(spark):
    employees = [
        employee(age=60, succession_readiness="No Successor", skills="a"),
        employee(age=30, skills="b"),
    ]
    assert rows(
        match_successors(table(spark, "employees", employees), block_items=50),
        "successor_id",
    ) == [(None,)]


def test_successor_matching_is_independent_of_block_size_and_row_order(crowded):
    shuffled_df = crowded.employees.repartition(5).sortWithinPartitions("skills")
    assert rows(match_successors(shuffled_df, block_items=1_000)) == rows(
        match_successors(crowded.employees)
    )


def make_market_employees_df(spark, num_employees, skills_expr):
    """Build one labour market where every third employee is at risk. ``skills_expr`` is a SQL expression on ``id``."""
    columns = [
        "if(id % 3 = 0, 60, 30) AS age",
        "'No Successor' AS succession_readiness",
        f"{skills_expr} AS skills",
    ]
    return spark.range(num_employees).selectExpr(
        "string(id) AS employee_id", "'2136' soc_code", "'London' region", *columns
    )


@pytest.mark.parametrize(
    ("people", "skills", "shared"),
    [(120_000, "'a;b'", 2), (18_000, "concat('a;b;team ', id div 3, ';own ', id)", 3)],
    ids=["equal skills", "no two alike"],
)
def test_large_market_is_matched_in_single_pass(
    spark, monkeypatch, people, skills, shared
):
    original_apply = GroupedData.applyInArrow
    call_results = []

    def apply_once(*args):
        assert not call_results
        call_results.append(original_apply(*args))
        return call_results[0]

    monkeypatch.setattr(GroupedData, "applyInArrow", apply_once)
    pairs = rows(
        match_successors(make_market_employees_df(spark, people, skills)),
        "successor_id",
        "shared_skills",
    )
    assert len(pairs) == len(dict(pairs)) == people // 3
    assert {count for _, count in pairs} == {shared}


def test_leaver_forecast_covers_every_year_and_excludes_invalid_ages(spark):
    employees = [
        employee(age=age, succession_readiness="No Successor")
        for age in (64, 57, 50, 49, 1987)
    ]
    forecast_df = forecast_leavers(
        table(spark, "employees", [*employees, employee(soc_code="young", age=20)])
    )
    leavers = [1, 0, 0, 1, 0, 0, 0, 0, 0, 0, 1]
    cumulative_share = [0.2] * 3 + [0.4] * 7 + [0.6]
    expected = [
        ("2136", year, leavers[year], leavers[year], cumulative_share[year])
        for year in range(11)
    ]
    assert rows(forecast_df) == expected + [
        ("young", year, 0, 0, 0.0) for year in range(11)
    ]


def test_workforce_flow_boundaries_are_month_start_and_day_after_exit(spark):
    employees = [
        employee(employee_id=name) for name in ("mover", "mover", "quitter", "retiree")
    ]
    lines = [
        line(
            "mover,,,,,,Wales,2136,,,,,", extracted_at=parse_utc_timestamp("2024-02-01")
        ),
        line(
            "joiner,,,,,,London,2136,,,,,",
            extracted_at=parse_utc_timestamp("2024-01-31T23:59:59"),
        ),
        line(
            "damaged,,forty,,,,London,2136,,,,,",
            extracted_at=parse_utc_timestamp("2024-01-02"),
        ),
    ]
    exits = [
        ("quitter", None, "Retirement"),
        ("quitter", date(2024, 1, 31), "Resignation"),
        ("quitter", date(2024, 1, 31), "Dismissal"),
        ("retiree", date(2024, 2, 1), "Retirement"),
        ("stranger", date(2024, 1, 5), "Resignation"),
    ]
    leavers = [
        dict(zip(["exit_id", "employee_id", "left_on", "reason"], (n, *row)))
        for n, row in enumerate(exits)
    ]
    tables = {"employees": employees, "roster_lines": lines, "leavers": leavers}
    flows = rows(
        compute_workforce_flows(
            *(table(spark, name, records) for name, records in tables.items())
        ).drop("soc_code")
    )
    assert flows[:3] == [
        (date(2024, 1, 1), "London", 3, 1, 0, 0, 1, 1, 0, 3),
        (date(2024, 2, 1), "London", 3, 0, 0, 1, 1, 0, 1, 1),
        (date(2024, 2, 1), "Wales", 0, 0, 1, 0, 0, 0, 0, 1),
    ]
    assert [row[2:] for row in flows[3:]] == [(1, 0, 0, 0, 0, 0, 0, 1)] * 20
