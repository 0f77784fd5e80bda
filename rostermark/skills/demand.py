"""Skill demand and pay premiums in job adverts, and skill supply among staff."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, size

from rostermark.catalog import query
from rostermark.domain import MARKET_KEYS
from rostermark.functions.adverts import salary_midpoint
from rostermark.functions.columns import ColumnOrName
from rostermark.functions.numbers import meets_share_threshold, ratio
from rostermark.functions.skills import skill_set
from rostermark.operators.joins import filter_known_keys, union_by_name
from rostermark.operators.subtotals import item_totals
from rostermark.sources.entities import current_adverts, distinct_staff
from rostermark.sources.inputs import Inputs


def get_advert_skills(postings: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one row per advert with the given columns and its distinct ``skills``."""
    adverts = current_adverts(postings, *columns, "skills_required")
    return adverts.withColumn("skills", skill_set("skills_required")).drop(
        "skills_required"
    )


def staff_skills(employees: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one row per employee with the given columns and their distinct ``skills``."""
    return distinct_staff(employees, *columns, "skills").withColumn(
        "skills", skill_set("skills")
    )


def compare_demand_and_supply(
    postings: DataFrame, employees: DataFrame, occupations: DataFrame
) -> DataFrame:
    """Compute the share of adverts requiring each skill and the share of staff who have it, per occupation."""
    adverts = get_advert_skills(postings, "soc_code").withColumn("is_advert", lit(True))
    staff = staff_skills(employees, "soc_code").withColumn("is_advert", lit(False))
    is_advert = col("is_advert")
    has_skills = size("skills") > 0
    counts = item_totals(
        filter_known_keys(union_by_name([adverts, staff]), occupations, "soc_code"),
        ["soc_code"],
        "skills",
        advert_count=count_if(is_advert & has_skills),
        staff_count=count_if(~is_advert & has_skills),
    )
    return counts.select(
        "soc_code",
        col("item").alias("skill"),
        "advert_count",
        "staff_count",
        ratio("advert_count", "group_advert_count").alias("demand_ratio"),
        ratio("staff_count", "group_staff_count").alias("supply_ratio"),
    )


def compute_pay_premiums(postings: DataFrame) -> DataFrame:
    """Compute, per skill, the mean ratio of an advert's pay to the mean pay in that advert's market."""
    adverts = get_advert_skills(
        postings, *MARKET_KEYS, salary_midpoint().alias("pay")
    ).dropna(subset=[*MARKET_KEYS, "pay"])
    market_totals = item_totals(
        adverts, MARKET_KEYS, "skills", adverts=count("*"), pay=F.sum("pay")
    )
    relative_pay = col("pay") / (col("group_pay") / col("group_adverts"))
    return market_totals.groupBy(col("item").alias("skill")).agg(
        F.sum("adverts").alias("advert_count"),
        (F.sum(relative_pay) / F.sum("adverts")).alias("pay_ratio"),
    )


def find_frequent_skills(
    postings: DataFrame, min_share: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Return, per region, the skills found in at least ``min_share`` of the posting rows that list skills.

    Counts are exact. A fixed-size sketch's error grows with the total number of skills listed, which
    a few very long lists inflate. The trade-off is one shuffled counter per rare skill.
    """
    posting_skills = postings.select(
        "region", skill_set("skills_required").alias("skills")
    )
    counts = item_totals(
        posting_skills, ["region"], "skills", postings=count_if(size("skills") > 0)
    )
    return counts.where(
        meets_share_threshold("postings", "group_postings", at_least=min_share)
    ).select(
        "region",
        col("item").alias("skill"),
        col("group_postings").alias("region_rows"),
        col("postings").alias("estimated_count"),
    )


@query
def skill_demand_vs_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare skill demand in adverts with skill supply among staff for each occupation."""
    inputs = Inputs(spark, data_dir)
    return compare_demand_and_supply(
        inputs.job_postings, inputs.employees, inputs.occupations
    )


@query
def skill_pay_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill's advertised pay premium relative to the market average."""
    return compute_pay_premiums(Inputs(spark, data_dir).job_postings)


@query
def approx_frequent_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skills found in at least one percent of each region's postings that list skills."""
    return find_frequent_skills(Inputs(spark, data_dir).spread("job_postings"))
