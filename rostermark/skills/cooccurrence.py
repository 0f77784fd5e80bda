"""Skill co-occurrence in job adverts."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size

from rostermark.catalog import query
from rostermark.functions.skills import join_skills
from rostermark.operators.graphs import connected_components
from rostermark.operators.itemsets import (
    find_frequent_itemsets,
    compute_item_supports,
    find_overlapping_pairs,
    build_weighted_baskets,
)
from rostermark.skills.demand import get_advert_skills
from rostermark.sources.inputs import Inputs
from rostermark.sources.scratch import materialise_to_scratch


def find_skill_bundles(
    postings: DataFrame, min_adverts: int = 5, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return itemsets of two or more skills in at least ``min_adverts`` adverts and ``min_share`` of adverts with skills."""
    baskets = build_weighted_baskets(get_advert_skills(postings), "skills")
    advert_count = baskets.agg(F.sum("weight")).first()[0] or 0
    itemsets = find_frequent_itemsets(
        baskets, max(min_adverts, math.ceil(advert_count * min_share))
    )
    return itemsets.where(size("itemset") > 1).select(
        join_skills("itemset").alias("bundle"),
        size("itemset").alias("bundle_size"),
        col("support").alias("advert_count"),
    )


def find_skill_families(
    postings: DataFrame, min_adverts: int = 3, min_jaccard: Fraction = Fraction(15, 100)
) -> DataFrame:
    """Assign each skill to a family: its connected component, named after the component's first skill.

    Two skills share an edge if they co-occur in at least ``min_adverts`` adverts and the Jaccard
    similarity of their advert sets is at least ``min_jaccard``.
    """
    baskets = build_weighted_baskets(get_advert_skills(postings), "skills")
    supports = materialise_to_scratch(compute_item_supports(baskets), "skill-supports")
    components = connected_components(
        find_overlapping_pairs(baskets, supports, min_adverts, min_jaccard)
    )
    skills = supports.toDF("node", "adverts")
    return skills.join(components, "node", "left").select(
        col("node").alias("skill"),
        col("adverts").alias("advert_count"),
        coalesce("component", "node").alias("family"),
        coalesce("size", lit(1)).alias("family_size"),
    )


@query
def frequent_skill_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sets of skills that frequently co-occur in adverts, as a basis for training plans."""
    return find_skill_bundles(Inputs(spark, data_dir).job_postings)


@query
def skill_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group skills into families by direct or transitive co-occurrence in adverts."""
    return find_skill_families(Inputs(spark, data_dir).job_postings)
