"""Candidate shortlisting and matching for older employees without a successor.

A candidate is under 50, works in the same occupation and region, and shares at least one skill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from rostermark.catalog import query
from rostermark.domain import MARKET_KEYS
from rostermark.functions.numbers import coalesce_zero
from rostermark.functions.skills import skill_set
from rostermark.functions.staff import lacks_successor, needs_successor
from rostermark.operators.overlap import (
    BLOCK_ITEMS,
    PAIRING_BLOCK_ITEMS,
    find_closest_partners,
    find_stable_matching,
)
from rostermark.sources.entities import distinct_staff
from rostermark.sources.inputs import Inputs


def _members(employees: DataFrame) -> DataFrame:
    eligible = employees.where(lacks_successor() | ~needs_successor()).dropna(
        subset=MARKET_KEYS
    )
    return distinct_staff(
        eligible, *MARKET_KEYS, needs_successor().alias("seeker"), "skills"
    ).select(
        struct(*MARKET_KEYS).alias("group"),
        col("employee_id").alias("id"),
        "seeker",
        skill_set("skills").alias("items"),
    )


def build_successor_shortlists(
    employees: DataFrame, limit: int = 3, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return the top candidates by shared skill count for each employee without a successor."""
    return find_closest_partners(_members(employees), limit, block_items).select(
        col("id").alias("employee_id"),
        "rank",
        col("partner_id").alias("candidate_id"),
        col("shared").alias("shared_skills"),
    )


def match_successors(
    employees: DataFrame, block_items: int = PAIRING_BLOCK_ITEMS
) -> DataFrame:
    """Match each employee without a successor to a distinct candidate, or null if none is available.

    The matching is stable: no two people share more skills with each other than with their assigned partners.
    """
    pairs = find_stable_matching(_members(employees), block_items).withColumnRenamed(
        "id", "employee_id"
    )
    at_risk = distinct_staff(employees.where(lacks_successor()))
    return at_risk.join(pairs, "employee_id", "left").select(
        "employee_id",
        col("partner_id").alias("successor_id"),
        coalesce_zero("shared").alias("shared_skills"),
    )


@query
def successor_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three younger colleagues, ranked by skill overlap, for each older employee without a successor."""
    return build_successor_shortlists(Inputs(spark, data_dir).employees)


@query
def assign_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match older employees without a successor one-to-one with younger colleagues for knowledge transfer."""
    return match_successors(Inputs(spark, data_dir).employees)
