import random
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from rostermark.functions import dates, numbers, skills, staff, text
from tests.builders import parse_utc_timestamp


def evaluate_expression(spark, expression, values, schema="value string"):
    """Return a dict mapping each input value to the result of the expression."""
    return {
        row[0]: row[1]
        for row in spark.createDataFrame(zip(values), schema)
        .select("*", expression)
        .collect()
    }


def test_rounding_is_exact_and_half_away_from_zero(spark):
    rng = random.Random(3)
    cases = [
        (numerator, denominator)
        for numerator in range(-12, 13)
        for denominator in (-8, -3, -2, 1, 2, 4, 8)
    ]
    cases += [
        (2**63 - 1, 1),
        (2**63 - 1, 2),
        (5 * 10**17 - 1, 10**18),
        (5 * 10**17, 10**18),
    ]
    cases += [
        (rng.randrange(-(10**18), 10**18), rng.randrange(1, 10**12)) for _ in range(200)
    ]
    df = spark.createDataFrame(cases, "top long, bottom long")
    for numerator, denominator, rounded in df.select(
        "*", numbers.divide_to_bigint("top", "bottom")
    ).collect():
        quotient = Fraction(numerator, denominator)
        assert rounded == int(quotient + Fraction(1 if quotient > 0 else -1, 2))


def test_tie_not_representable_as_double_rounds_up(spark):
    one = lit(1)
    expressions = [
        numbers.divide_and_round(one * 1005, one * 1000, 2),
        numbers.percentage(one * 23, one * 80),
    ]
    assert tuple(
        spark.range(1).select(*expressions, numbers.percentage(one, one * 0)).first()
    ) == (1.01, 28.8, None)


def test_mean_of_large_salaries_does_not_overflow(spark):
    salaries_df = spark.createDataFrame(
        [(2**63 - 1,), (2**63 - 3,), (None,)], "salary long"
    )
    assert salaries_df.agg(numbers.rounded_mean("salary")).first()[0] == 2**63 - 2


def test_clamp_preserves_null(spark):
    expected = {-1.0: 0.0, 0.5: 0.5, 2.0: 1.0, None: None}
    assert (
        evaluate_expression(
            spark, numbers.clamp(col("value"), 0, 1), expected, "value double"
        )
        == expected
    )


@pytest.mark.parametrize("policy", ["EXCEPTION", "LEGACY"])
def test_parse_date_prefix_accepts_only_complete_valid_iso_dates(
    spark, configure, policy
):
    configure({"spark.sql.legacy.timeParserPolicy": policy})
    invalid_dates = [
        "2023-02-29",
        "2023-1-5",
        "2023-01",
        "2023",
        " 2023-01-01",
        "0000-01-01",
        "last week",
        "",
        None,
    ]
    expected = {
        "2024-02-29T23:30:00-02:00": date(2024, 2, 29),
        **dict.fromkeys(invalid_dates),
    }
    assert (
        evaluate_expression(spark, dates.parse_date_prefix("value"), expected)
        == expected
    )


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        parse_utc_timestamp("1969-12-31T23:59:59.500"),
        parse_utc_timestamp("2024-03-01T23:59:59"),
        parse_utc_timestamp("2024-03-02"),
    ]
    utc_dates = evaluate_expression(
        spark, dates.to_utc_date("value"), timestamps, "value timestamp"
    ).values()
    assert sorted(utc_dates) == [date(1969, 12, 31), date(2024, 3, 1), date(2024, 3, 2)]


def test_tokens_are_unicode_words_of_two_or_more_characters(spark):
    expected = {
        "A Façade, x-RAY 3d_scan\n数据": ["façade", "ray", "3d_scan", "数据"],
        "c++": [],
        None: None,
    }
    assert evaluate_expression(spark, text.tokens("value"), expected) == expected


def test_phrases_include_overlapping_ngrams(spark):
    expected = {
        "go go go": ["go", "go", "go", "go go", "go go", "go go go"],
        "go": ["go"],
        "": [],
    }
    assert (
        evaluate_expression(spark, text.phrases(text.tokens("value")), expected)
        == expected
    )


def test_ascii_lower_preserves_non_ascii_letters(spark):
    expected = {"NMC Pin": "nmc pin", "NMC PİN É": "nmc pİn É", None: None}
    assert evaluate_expression(spark, text.ascii_lower("value"), expected) == expected


def test_skill_parsing_trims_only_spaces(spark):
    raw_skills = " SQL ;;sql; ;\tSQL;a;Two  Words ;SQL"
    assert evaluate_expression(
        spark, skills.split_skills("value"), [raw_skills, None]
    ) == {
        raw_skills: ["SQL", "sql", "", "\tSQL", "a", "Two  Words"],
        None: [],
    }
    assert evaluate_expression(
        spark, skills.skill_set("value"), [raw_skills, None]
    ) == {
        raw_skills: ["sql", "\tsql", "a", "two  words"],
        None: [],
    }


def test_display_names(spark):
    expected = {
        "ui/ux review": "UI/UX Review",
        "it-led/ux": "IT-Led/ux",
        "rest apis": "Rest APIs",
        "javaSCRIPT": "Javascript",
        "node.js": "Node.js",
        "x-ray": "X-Ray",
        "-é  /autocad": "-É  /AutoCAD",
        "health & safety": "Health & Safety",
    }
    assert (
        evaluate_expression(spark, skills.display_name("value"), expected) == expected
    )


def test_retirement_band_and_age_bracket_boundaries(spark):
    bands = {49: "Low", 50: "Medium", 57: "Medium", 58: "High", None: None}
    assert (
        evaluate_expression(spark, staff.retirement_band(), bands, "age int") == bands
    )
    brackets = {
        -(2**31): "<20",
        19: "<20",
        20: "20-29",
        59: "50-59",
        2**31 - 1: "60+",
        None: "Unknown",
    }
    assert (
        evaluate_expression(spark, staff.age_bracket(), brackets, "age int") == brackets
    )
