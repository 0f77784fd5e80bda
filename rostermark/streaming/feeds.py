"""Streaming jobs that ingest the advert feeds and monitor their data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    min_by,
    size,
    struct,
)

from rostermark.catalog import query
from rostermark.functions.adverts import posted_on
from rostermark.functions.dates import to_utc_date
from rostermark.quality.suites import add_known_key_flags
from rostermark.sources.api_pages import select_adverts, parse_pages
from rostermark.sources.filesystem import make_folder
from rostermark.sources.inputs import Inputs
from rostermark.streaming.jobs import (
    StreamJob,
    build_append_job,
    read_input_stream,
    resolve_job_folder,
    build_upsert_job,
)

LATE_AFTER_DAYS = 30


def aggregate_first_seen_adverts(adverts: DataFrame) -> DataFrame:
    """Return each advert's earliest record, with counts of its occurrences and distinct search terms.

    The state per advert is one record, a count and a set of search terms. It does not grow
    when the same search returns the advert again.
    """
    detail_columns = [
        "title",
        "created",
        "company",
        "region",
        "salary_min",
        "salary_max",
    ]
    return (
        adverts.where(col("job_id") != "")
        .groupBy("job_id")
        .agg(
            min_by(
                struct(*detail_columns), struct("fetched_at", "page_id", "position")
            ).alias("first"),
            F.min("fetched_at").alias("first_fetched_at"),
            count("*").alias("sightings"),
            size(collect_set("search_term")).cast("bigint").alias("search_terms"),
        )
        .select("job_id", "first.*", "first_fetched_at", "sightings", "search_terms")
    )


def build_api_ingest_job(pages: DataFrame, folder: str) -> StreamJob:
    """Build a job that parses each page once into ``parsed``, then upserts :func:`aggregate_first_seen_adverts`.

    Unparseable pages are quarantined in the ``parsed/readable=false`` partition.
    """
    spark = pages.sparkSession
    parsed_df = parse_pages(pages).withColumn("readable", col("failure").isNull())
    staging_job = build_append_job(parsed_df, folder, "parsed", "readable")
    make_folder(spark, f"{folder}/parsed")
    staged_df = (
        spark.readStream.schema(parsed_df.schema)
        .parquet(f"{folder}/parsed")
        .where("readable")
    )
    upsert_job = build_upsert_job(
        aggregate_first_seen_adverts(select_adverts(staged_df)), ["job_id"], folder
    )
    return StreamJob(staging_job.writers + upsert_job.writers, upsert_job.result)


def compute_daily_feed_quality(
    postings: DataFrame, taxonomy: DataFrame, regions: DataFrame
) -> DataFrame:
    """Count total rows and rows failing each data quality check, per fetch date and source."""
    return (
        add_known_key_flags(postings, taxonomy, regions)
        .withColumns({"fetch_day": to_utc_date("fetched_at"), "day": posted_on()})
        .groupBy("fetch_day", "source")
        .agg(
            count("*").alias("row_count"),
            count_if(~col("soc_known")).alias("unknown_soc"),
            count_if(~col("region_known")).alias("unknown_region"),
            count_if(coalesce("salary_min", "salary_max").isNull()).alias("no_salary"),
            count_if(col("day").isNull()).alias("undated"),
            count_if(datediff("fetch_day", "day") > LATE_AFTER_DAYS).alias("late"),
        )
    )


def build_feed_quality_job(
    postings: DataFrame, taxonomy: DataFrame, regions: DataFrame, folder: str
) -> StreamJob:
    """Build a job that upserts the output of :func:`compute_daily_feed_quality`."""
    return build_upsert_job(
        compute_daily_feed_quality(postings, taxonomy, regions),
        ["fetch_day", "source"],
        folder,
    )


@query
def stream_api_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest search API pages as they arrive, deduplicating adverts across overlapping searches."""
    pages = read_input_stream(Inputs(spark, data_dir), "posting_pages")
    return build_api_ingest_job(
        pages, resolve_job_folder(spark, output_dir, "api_ingest")
    ).catch_up()


@query
def stream_feed_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update daily data quality metrics for each postings feed as rows arrive."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_job_folder(spark, output_dir, "feed_quality")
    postings = read_input_stream(inputs, "job_postings")
    return build_feed_quality_job(
        postings, inputs.occupations, inputs.region_factors, folder
    ).catch_up()
