"""Occupation similarity based on the skills required in adverts.

Adverts are first aggregated to one row per occupation and skill, then self-joined on skill. The
number of rows per join key is therefore bounded by the number of occupations in the catalogue.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, size, sqrt

from rostermark.catalog import query
from rostermark.functions.numbers import meets_share_threshold
from rostermark.operators.graphs import shortest_paths
from rostermark.operators.joins import filter_known_keys
from rostermark.operators.ranking import top_per_group
from rostermark.operators.subtotals import item_totals
from rostermark.skills.demand import get_advert_skills
from rostermark.sources.inputs import Inputs

SIMILARITY_DECIMALS = 9


def skill_profiles(postings: DataFrame, occupations: DataFrame) -> DataFrame:
    """Count ``adverts`` per catalogued occupation and skill (``item``).

    ``group_adverts`` is the number of the occupation's adverts that list at least one skill.
    """
    adverts = filter_known_keys(
        get_advert_skills(postings, "soc_code"), occupations, "soc_code"
    )
    return item_totals(
        adverts, ["soc_code"], "skills", adverts=count_if(size("skills") > 0)
    )


def _compute_inner_products(vectors: DataFrame) -> DataFrame:
    """Compute the dot product and squared norms for each ``source`` and ``target`` pair that shares an item."""
    dot_products = (
        vectors.toDF("source", "item", "left")
        .join(vectors.toDF("target", "item", "right"), "item")
        .where(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(F.sum(col("left") * col("right")).alias("product"))
    )
    squared_norms = vectors.groupBy("soc_code").agg(F.sum(col("value") * col("value")))
    return dot_products.join(
        squared_norms.toDF("source", "source_square"), "source"
    ).join(squared_norms.toDF("target", "target_square"), "target")


def find_nearest_occupations(profiles: DataFrame, limit: int = 5) -> DataFrame:
    """Find each occupation's nearest neighbours by cosine similarity of their skill profiles."""
    pairs = _compute_inner_products(
        profiles.select(
            "soc_code", "item", col("adverts").cast("double").alias("value")
        )
    )
    cosine = col("product") / sqrt(col("source_square") * col("target_square"))
    scored = pairs.withColumn("similarity", least(cosine, lit(1.0)))
    nearest = top_per_group(
        scored,
        ["source"],
        limit,
        F.round("similarity", SIMILARITY_DECIMALS).desc(),
        "target",
    )
    return nearest.select(
        col("source").alias("soc_code"),
        "rank",
        col("target").alias("similar_soc_code"),
        "similarity",
    )


def compute_retraining_moves(
    profiles: DataFrame,
    min_core_share: Fraction = Fraction(1, 5),
    min_overlap_share: Fraction = Fraction(1, 2),
) -> DataFrame:
    """Compute the shortest path length, in retraining moves, between each reachable pair of occupations.

    An occupation's core skills appear in at least ``min_core_share`` of its adverts. A move is
    allowed if the source's core skills cover at least ``min_overlap_share`` of the target's.
    """
    core_skills = profiles.where(
        meets_share_threshold("adverts", "group_adverts", at_least=min_core_share)
    )
    pairs = _compute_inner_products(
        core_skills.select("soc_code", "item", lit(1).alias("value"))
    )
    edges = pairs.where(
        meets_share_threshold("product", "target_square", at_least=min_overlap_share)
    )
    return shortest_paths(edges).toDF("from_soc_code", "to_soc_code", "moves")


@query
def similar_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each occupation's five nearest neighbours by advertised skills, to support redeployment."""
    inputs = Inputs(spark, data_dir)
    return find_nearest_occupations(
        skill_profiles(inputs.job_postings, inputs.occupations)
    )


@query
def retraining_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fewest retraining moves between occupations, each reusing at least half the core skills needed."""
    inputs = Inputs(spark, data_dir)
    return compute_retraining_moves(
        skill_profiles(inputs.job_postings, inputs.occupations)
    )
