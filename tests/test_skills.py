import json
import math

import pytest

from rostermark.skills.gaps import (
    compute_key_skill_coverage,
    explode_required_skills,
    required_terms,
    compute_skills_gap,
)
from rostermark.skills.mining import (
    extract_role_skills,
    extract_skills,
    scan_skills,
    compute_tfidf_weights,
)
from rostermark.skills.synonyms import learn_skill_synonyms, reconciled_skills_gap
from tests.builders import description, employee, posting, table, terms, write_tables
from tests.support import assert_matches_definition, index_by_key, rows, fetch_sql_rows


def make_descriptions_df(spark, *texts):
    return table(
        spark,
        "job_descriptions",
        [description(text, jd_id=i) for i, text in enumerate(texts)],
    )


def vocabulary(spark, *texts):
    return table(spark, "skill_terms", terms(*texts))


def test_rarer_terms_rank_first_and_ties_keep_vocabulary_order(spark):
    descriptions_df = make_descriptions_df(
        spark, "Python, SQL, Git and JavaScript.", "python/sql", None, "UI/UX"
    )
    skills_df = extract_skills(
        descriptions_df,
        vocabulary(spark, "python", "sql", "javascript", "git", "ui/ux"),
    )
    assert rows(skills_df, "jd_id", "extracted_skills", "skills_count") == [
        (0, "Javascript;Git;Python;SQL", 4),
        (1, "Python;SQL", 2),
        (2, "", 0),
        (3, "", 0),
    ]


def test_scores_use_smoothed_idf_and_l2_norm(spark):
    weights_df = compute_tfidf_weights(
        make_descriptions_df(spark, "sql sql git", "sql", None),
        vocabulary(spark, "git", "sql"),
    )
    git = math.log(4 / 2) + 1
    sql = 2 * (math.log(4 / 3) + 1)
    expected = {"git": git / math.hypot(git, sql), "sql": sql / math.hypot(git, sql)}
    assert index_by_key(
        weights_df.where("jd_id = 0"), "term", "score"
    ) == pytest.approx(expected)


@pytest.mark.parametrize("miner", [extract_skills, scan_skills])
def test_finds_term_at_end_of_very_long_text(spark, miner):
    skills_df = miner(
        make_descriptions_df(spark, "sql words " * 200_000 + "sql tuning"),
        vocabulary(spark, "sql tuning"),
    )
    assert rows(skills_df, "extracted_skills") == [("SQL Tuning",)]


def test_literal_scan_requires_word_boundary_at_both_ends(spark):
    expected = {
        "UI/UX review": "UI/UX;UX Review",
        "ui / ux  review": "",
        "c++ and .net": "",
        "c++11, ASP.NET": "C++;.net",
        "gui/ux": "",
    }
    skills_df = scan_skills(
        make_descriptions_df(spark, *expected),
        vocabulary(spark, "ui/ux", "ux review", "c++", ".net"),
    )
    assert list(index_by_key(skills_df, "jd_id", "extracted_skills").values()) == list(
        expected.values()
    )


def test_reads_descriptions_from_json_array_with_or_without_ids(spark, tmp_path):
    write_tables(spark, tmp_path, skill_terms=terms("sql"))
    assert extract_role_skills(spark, str(tmp_path)).isEmpty()

    without_id = {"job_title": "Clerk", "soc_code": "0419", "description_text": "SQL"}
    (tmp_path / "job_descriptions.json").write_text(
        json.dumps([without_id, without_id, {"jd_id": 5}], indent=2)
    )
    skills_df = extract_role_skills(spark, str(tmp_path), str(tmp_path / "out"))
    assert rows(skills_df, "soc_code", "extracted_skills") == [
        (None, ""),
        ("0419", "SQL"),
        ("0419", "SQL"),
    ]
    assert (tmp_path / "out" / "extracted_skills.csv" / "_SUCCESS").exists()


def test_skills_gap_is_case_sensitive_unless_ignore_case_is_set(spark):
    employees_df = table(spark, "employees", [employee(skills="JavaScript; SQL ;SQL")])
    required_df = required_terms(
        make_descriptions_df(spark, "javascript", "sql"),
        vocabulary(spark, "sql", "javascript"),
    )
    columns = ("skills_match_pct", "missing_skills")
    assert rows(compute_skills_gap(employees_df, required_df), *columns) == [
        (50.0, "Javascript")
    ]
    assert rows(
        compute_skills_gap(employees_df, required_df, ignore_case=True), *columns
    ) == [(100.0, "None (100% Match)")]


def test_gaps_from_extracted_skills_match_gaps_from_raw_text(awkward):
    required_df = explode_required_skills(
        extract_skills(awkward.job_descriptions, awkward.skill_terms)
    )
    assert_matches_definition(
        compute_skills_gap(awkward.employees, required_df),
        "skills_gap_report",
        awkward.folder,
    )


def test_key_skill_coverage_accepts_custom_skills(spark):
    employees_df = table(
        spark, "employees", [employee(skills="NODE.JS;100 ok"), employee(skills=None)]
    )
    assert rows(
        compute_key_skill_coverage(employees_df, ["Node.js", "100%"]),
        "total_staff",
        "has_node_js",
        "has_100%",
    ) == [(2, 1, 0)]


def test_synonyms_match_variants_and_typos_but_not_unrelated_skills(spark, tmp_path):
    # Synthetic misspellings and variants.
    expected = {
        "\tsql tuning": [("sql tuning", "spelling")],
        "resume-screening": [("résumé screening", "spelling")],
        "advanced tuning of sql": [("sql tuning", "wording")],
        "pyhton": [("python", "typo")],
        "rcr": [("root cause review", "acronym")],
        "c#, python": [("c#", "spelling"), ("python", "spelling")],
    }
    unrelated = [
        employee(skills="c;jython"),
        employee(skills="scala"),
        employee(skills="scala"),
    ]
    inputs = write_tables(
        spark,
        tmp_path,
        skill_terms=terms(
            "python",
            "sql tuning",
            "résumé screening",
            "root cause review",
            "c#",
            "c++",
            "scada",
        ),
        employees=[
            employee(skills=";".join(expected)),
            unrelated[0] | {"soc_code": "2231"},
            *unrelated[1:],
        ],
        job_postings=[
            posting(skills_required=f"Python;Root Cause Review;{skill}")
            for skill in ("SCADA", "")
        ],
        job_descriptions=[],
    )
    synonyms = rows(
        learn_skill_synonyms(spark, inputs.folder), "variant", "term", "method"
    )
    assert synonyms == sorted(
        (variant, *match) for variant, matches in expected.items() for match in matches
    )


def test_reconciled_gaps_match_counts_recomputed_with_learned_synonyms(spark, awkward):
    synonyms = rows(learn_skill_synonyms(spark, awkward.folder), "variant", "term")
    assert {("\tsql", "sql"), ("aws\u00a0", "aws"), ("nmc  pin", "nmc pin")} == set(
        synonyms
    )
    employees = fetch_sql_rows(
        awkward.folder,
        "SELECT employee_id, skill_set, list(term) FROM {{distinct_staff}} JOIN {{required_terms}} USING (soc_code) "
        "GROUP BY ALL",
    )
    expected = {
        employee_id: len(
            {*skills, *(term for variant, term in synonyms if variant in skills)}
            & set(required)
        )
        for employee_id, skills, required in employees
    }
    assert (
        index_by_key(
            reconciled_skills_gap(spark, awkward.folder),
            "employee_id",
            "matched_skills_count",
        )
        == expected
    )
