"""Gap analysis of employee skills against the requirements in their occupation's job descriptions."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    lower,
    rank,
    size,
    sort_array,
    when,
)

from rostermark.catalog import query
from rostermark.domain import ROLE_KEYS
from rostermark.functions.numbers import coalesce_zero, percentage
from rostermark.functions.skills import join_skills, skill_set, split_skills
from rostermark.functions.text import ascii_lower
from rostermark.operators.joins import union_by_name
from rostermark.operators.terms import find_token_matches
from rostermark.skills.demand import staff_skills
from rostermark.skills.mining import read_descriptions, add_display_names
from rostermark.sources.entities import distinct_staff
from rostermark.sources.inputs import Inputs
from rostermark.sources.scratch import materialise_to_scratch

# Skills tracked by the mismatch report.
KEY_SKILLS = ("Python", "React", "SCADA", "NMC Pin", "AWS", "AutoCAD")

FULL_MATCH_LABEL = "None (100% Match)"


def held_skills(employees: DataFrame) -> DataFrame:
    """Return one row per employee and skill, preserving the roster's spelling."""
    return distinct_staff(employees, "skills").select(
        "employee_id", explode(split_skills("skills")).alias("skill")
    )


def _count_keyword_matches(keyword: str) -> Column:
    column_name = "has_" + re.sub(r"[\s.]+", "_", keyword.lower())
    return count_if(col("skills").contains(ascii_lower(lit(keyword)))).alias(
        column_name
    )


def compute_key_skill_coverage(
    employees: DataFrame, keywords: Sequence[str] = KEY_SKILLS
) -> DataFrame:
    """Count staff per role whose skill list contains each keyword as a substring, ignoring ASCII case."""
    lowercased_df = employees.withColumn("skills", ascii_lower("skills"))
    return lowercased_df.groupBy(*ROLE_KEYS).agg(
        count("*").alias("total_staff"), *map(_count_keyword_matches, keywords)
    )


def required_terms(descriptions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return one row per ``soc_code`` and ``term`` found in its descriptions; ``skill`` is the display name."""
    matches = find_token_matches(
        descriptions.select("soc_code", "description_text"),
        "description_text",
        add_display_names(vocabulary),
    )
    return (
        matches.select("soc_code", "term", col("display_name").alias("skill"))
        .dropna()
        .distinct()
    )


def explode_required_skills(extracted_skills: DataFrame) -> DataFrame:
    """Explode previously extracted skill lists into rows of ``soc_code`` and ``skill``."""
    return extracted_skills.select(
        "soc_code", explode(split_skills("extracted_skills")).alias("skill")
    )


def _collect_required_skills(requirements: DataFrame) -> DataFrame:
    """Collect each occupation's skills into a sorted ``required`` array, bounded by the vocabulary size."""
    pairs = requirements.select("soc_code", "skill").distinct()
    return pairs.groupBy("soc_code").agg(
        sort_array(collect_list("skill")).alias("required")
    )


def build_hiring_profiles(
    occupations: DataFrame, descriptions: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return every occupation with its job description count and required skills."""
    skills_by_occupation = _collect_required_skills(
        required_terms(descriptions, vocabulary)
    )
    required_skills = coalesce("required", array())
    return (
        occupations.join(descriptions.groupBy("soc_code").count(), "soc_code", "left")
        .join(skills_by_occupation, "soc_code", "left")
        .select(
            "soc_code",
            "soc_title",
            coalesce_zero("count").alias("description_count"),
            join_skills(required_skills).alias("required_skills"),
            size(required_skills).cast("bigint").alias("required_skills_count"),
        )
    )


def compute_skills_gap(
    employees: DataFrame, requirements: DataFrame, *, ignore_case: bool = False
) -> DataFrame:
    """Return match counts and missing skills per employee whose occupation has requirements, lowest match first.

    Requirements are joined as one array per occupation and compared within each row, so the roster
    does not fan out by the number of skills.
    """
    skills_by_occupation = materialise_to_scratch(
        _collect_required_skills(requirements), "requirements"
    )
    staff = distinct_staff(
        employees, "name", "job_title", "department", "soc_code", "skills"
    )
    if ignore_case:
        employee_skills = skill_set("skills")
        missing_skills = F.filter(
            "required", lambda skill: ~array_contains("held", lower(skill))
        )
    else:
        employee_skills = split_skills("skills")
        missing_skills = array_except("required", "held")
    required_count = size("required").cast("bigint")
    matched_count = required_count - size("missing")
    joined_df = (
        staff.withColumn("held", employee_skills)
        .join(skills_by_occupation, "soc_code")
        .withColumn("missing", missing_skills)
    )
    gaps_df = joined_df.select(
        "employee_id",
        col("name").alias("employee_name"),
        "job_title",
        "department",
        required_count.alias("required_skills_count"),
        matched_count.alias("matched_skills_count"),
        percentage(matched_count, required_count).alias("skills_match_pct"),
        when(matched_count == required_count, FULL_MATCH_LABEL)
        .otherwise(array_join("missing", "; "))
        .alias("missing_skills"),
    )
    return gaps_df.orderBy("skills_match_pct", "employee_id")


def build_skill_matrix(employees: DataFrame, requirements: DataFrame) -> DataFrame:
    """Return the detail for :func:`compute_skills_gap`: one row per employee and required skill, with ``has_skill``."""
    staff = distinct_staff(employees, "soc_code", "skills").withColumn(
        "held", split_skills("skills")
    )
    return (
        staff.join(
            materialise_to_scratch(
                _collect_required_skills(requirements), "requirements"
            ),
            "soc_code",
        )
        .withColumn("skill", explode("required"))
        .select(
            "employee_id",
            "soc_code",
            "skill",
            array_contains("held", col("skill")).alias("has_skill"),
        )
    )


def rank_training_priorities(
    employees: DataFrame, requirements: DataFrame
) -> DataFrame:
    """Count staff requiring and missing each term per department, ignoring case, and rank by the missing count.

    The missing count is headcount minus staff with the skill, so only existing skills need to be exploded.
    """
    group_keys = ["department", "soc_code"]
    # Skills are never empty strings, so an empty sentinel term gives the headcount in the same aggregation.
    exploded_df = staff_skills(employees, *group_keys).withColumn(
        "term", explode(array_append("skills", ""))
    )
    counts = materialise_to_scratch(
        exploded_df.groupBy(*group_keys, "term").count(), "held-skills"
    )
    requirements = materialise_to_scratch(
        requirements.select("soc_code", "term"), "requirements"
    )

    required_counts = (
        counts.where(col("term") == "")
        .select(*group_keys, col("count").alias("need"))
        .join(requirements, "soc_code")
    )
    matched_counts = counts.withColumnRenamed("count", "hold").join(
        requirements, ["soc_code", "term"]
    )
    gaps_df = (
        union_by_name([required_counts, matched_counts])
        .groupBy("department", col("term").alias("skill"))
        .agg(
            F.sum("need").alias("staff_requiring"),
            (F.sum("need") - coalesce_zero(F.sum("hold"))).alias("staff_missing"),
        )
    )
    priority_window = Window.partitionBy("department").orderBy(desc("staff_missing"))
    return gaps_df.withColumn("priority", rank().over(priority_window))


@query
def employee_skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee-to-skill bridge table."""
    return held_skills(Inputs(spark, data_dir).employees)


@query
def skills_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staff per role who list each of the six key skills."""
    return compute_key_skill_coverage(Inputs(spark, data_dir).employees)


@query
def required_skills_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required skills for each occupation, aggregated across its job descriptions."""
    inputs = Inputs(spark, data_dir)
    return build_hiring_profiles(
        inputs.occupations, read_descriptions(inputs), inputs.skill_terms
    )


@query
def skills_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's match percentage and missing skills for their occupation, lowest match first."""
    inputs = Inputs(spark, data_dir)
    return compute_skills_gap(
        inputs.employees, required_terms(read_descriptions(inputs), inputs.skill_terms)
    )


@query
def employee_skill_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per employee and skill their occupation requires, for filtering and pivoting by skill."""
    inputs = Inputs(spark, data_dir)
    return build_skill_matrix(
        inputs.employees, required_terms(read_descriptions(inputs), inputs.skill_terms)
    )


@query
def training_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each department's required skills by the number of staff missing them."""
    inputs = Inputs(spark, data_dir)
    return rank_training_priorities(
        inputs.employees, required_terms(read_descriptions(inputs), inputs.skill_terms)
    )
