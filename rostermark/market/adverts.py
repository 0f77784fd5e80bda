"""Prepare adverts for analysis: merge feeds, impute occupation codes and draw samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct

from rostermark.catalog import query
from rostermark.dimensions.taxonomy import soc_taxonomy
from rostermark.functions.numbers import coalesce_zero
from rostermark.functions.text import normalise_text
from rostermark.market.demand import vacancy_demand
from rostermark.operators.joins import flag_known, join_summary, union_by_name
from rostermark.operators.latest import get_latest_per_key
from rostermark.operators.sampling import sample_deterministically
from rostermark.sources.api_pages import parse_page_adverts
from rostermark.sources.entities import current_adverts
from rostermark.sources.inputs import Inputs

SCRAPED_SOURCE = "scraped_mock"


def merge_latest_adverts(postings: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the latest record for each advert across flat postings and API pages, preferring flat rows on ties."""
    feeds = {"flat": postings, "pages": parse_page_adverts(pages)}
    combined_df = union_by_name(
        df.withColumn("origin", lit(origin)) for origin, df in feeds.items()
    )
    detail_columns = [
        "title",
        "created",
        "company",
        "region",
        "soc_code",
        "salary_min",
        "salary_max",
    ]
    return get_latest_per_key(
        combined_df.where(col("job_id") != "").withColumn(
            "is_flat", col("origin") == "flat"
        ),
        ["job_id"],
        ["fetched_at", "is_flat", "page_id", "position"],
        columns=["origin", *detail_columns, "fetched_at"],
        also=[count("*").alias("times_seen")],
    )


def _normalise_and_flag_coded(adverts: DataFrame, occupations: DataFrame) -> DataFrame:
    return flag_known(
        adverts.withColumn("title", normalise_text("title")),
        occupations,
        "soc_code",
        "coded",
    )


def _join_uncoded_to_top_codes(adverts: DataFrame) -> DataFrame:
    code_counts = (
        adverts.where(col("coded") & (col("title") != ""))
        .groupBy("title", "soc_code")
        .count()
    )
    top_codes = code_counts.groupBy("title").agg(
        min_by("soc_code", struct(-col("count"), "soc_code")).alias(
            "assigned_soc_code"
        ),
        F.sum("count").alias("matching"),
        F.max("count").alias("supporting"),
    )
    return join_summary(adverts.where(~col("coded")), top_codes, ["title"])


def infer_codes_from_titles(postings: DataFrame, occupations: DataFrame) -> DataFrame:
    """Assign each advert without a catalogued code the most frequent code among coded adverts with its title."""
    return _join_uncoded_to_top_codes(
        _normalise_and_flag_coded(
            current_adverts(postings, "soc_code", "title"), occupations
        )
    ).select(
        "job_id",
        "assigned_soc_code",
        coalesce_zero("matching").alias("matching_adverts"),
        coalesce_zero("supporting").alias("supporting_adverts"),
    )


def compute_demand_from_all_feeds(
    postings: DataFrame, pages: DataFrame, taxonomy: DataFrame
) -> DataFrame:
    """Run :func:`vacancy_demand` on deduplicated adverts from all feeds, inferring missing codes from titles."""
    adverts = _normalise_and_flag_coded(merge_latest_adverts(postings, pages), taxonomy)
    imputed_df = _join_uncoded_to_top_codes(adverts).withColumn(
        "soc_code", col("assigned_soc_code")
    )
    rounded_salaries = {
        name: F.round(name).try_cast("bigint") for name in ("salary_min", "salary_max")
    }
    return vacancy_demand(
        union_by_name([adverts.where("coded"), imputed_df]).withColumns(
            rounded_salaries
        ),
        taxonomy,
    )


def posting_sample(
    postings: DataFrame, size: int = 600, seed: int = 42, source: str = SCRAPED_SOURCE
) -> DataFrame:
    """Return a deterministic uniform sample of one feed's rows."""
    return sample_deterministically(
        postings.where(col("source") == source), ["job_id", "fetched_at"], size, seed
    )


@query
def union_posting_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union flat postings with the results of overlapping API searches and deduplicate by advert."""
    inputs = Inputs(spark, data_dir)
    return merge_latest_adverts(inputs.job_postings, inputs.spread("posting_pages"))


@query
def code_postings_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing occupation codes from coded adverts with the same title."""
    inputs = Inputs(spark, data_dir)
    return infer_codes_from_titles(inputs.job_postings, inputs.occupations)


@query
def vacancy_demand_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vacancy demand over deduplicated adverts from all feeds, including those that arrive uncoded."""
    inputs = Inputs(spark, data_dir)
    return compute_demand_from_all_feeds(
        inputs.job_postings,
        inputs.spread("posting_pages"),
        soc_taxonomy(inputs.occupations),
    )


@query
def sample_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 600 scraped postings, for a database with limited storage."""
    return posting_sample(Inputs(spark, data_dir).job_postings)
