"""Occupation and region dimension tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from rostermark.catalog import query
from rostermark.domain import CORPORATE, GREEN_ENERGY, HEALTHCARE, TECH
from rostermark.sources.inputs import Inputs

# Maps each sector to its SOC code prefix and any additional codes.
# Specialist occupations that match neither sector default to healthcare.
SECTOR_CODES = {
    TECH: ("213", ["3131"]),
    GREEN_ENERGY: ("212", ["3112", "8124"]),
}

# Regions that are also countries. All others, including the national total, map to England.
COUNTRY_REGIONS = ("Scotland", "Wales")


def occupation_category() -> Column:
    """Derive an occupation's category from ``is_corporate`` and ``soc_code``."""
    code = col("soc_code")
    category = when(col("is_corporate"), CORPORATE)
    for sector, (prefix, extra_codes) in SECTOR_CODES.items():
        category = category.when(
            code.startswith(prefix) | code.isin(extra_codes), sector
        )
    return category.otherwise(HEALTHCARE)


def soc_taxonomy(occupations: DataFrame) -> DataFrame:
    """Map each specialist and corporate occupation to its category."""
    return occupations.select(
        "soc_code", "soc_title", occupation_category().alias("category")
    )


def region_dimension(region_factors: DataFrame) -> DataFrame:
    """Map each region to its country."""
    region = col("region")
    country = when(region.isin(*COUNTRY_REGIONS), region).otherwise("England")
    return region_factors.select("region", country.alias("country"))


@query
def build_soc_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the occupation dimension, which maps each SOC code to its sector."""
    return soc_taxonomy(Inputs(spark, data_dir).occupations)


@query
def build_region_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the region dimension, which maps each region to its country."""
    return region_dimension(Inputs(spark, data_dir).region_factors)
