"""Track each advert's lifecycle across fetches.

A late-arriving fetch can fall between two existing ones and change the raise count, so the timestamp and offer of
every distinct fetch are kept in Spark's state store. A micro-batch reads and writes state only for its own adverts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    collect_set,
    get,
    size,
    sort_array,
    struct,
    zip_with,
)

from rostermark.catalog import query
from rostermark.sources.inputs import Inputs
from rostermark.streaming.jobs import (
    StreamJob,
    read_input_stream,
    resolve_job_folder,
    build_upsert_job,
)


def compute_advert_lifecycles(postings: DataFrame) -> DataFrame:
    """Aggregate each advert's distinct fetches into first and last timestamps and offers, and fetch and raise counts.

    Fetches are deduplicated map-side before the shuffle. Supports batch and streaming DataFrames.
    """
    fetches = sort_array(collect_set(struct("fetched_at", "salary_max"))).alias(
        "fetches"
    )
    adverts = (
        postings.groupBy("job_id")
        .agg(fetches)
        .withColumn("offers", array_compact("fetches.salary_max"))
    )
    raise_flags = zip_with(
        "offers",
        F.slice("offers", 2, size("offers")),
        lambda offer, next_offer: next_offer > offer,
    )
    return adverts.select(
        "job_id",
        array_min("fetches.fetched_at").alias("first_seen"),
        array_max("fetches.fetched_at").alias("last_seen"),
        size("fetches").cast("bigint").alias("fetch_count"),
        get("offers", 0).alias("first_offer"),
        get("offers", size("offers") - 1).alias("last_offer"),
        size(F.filter(raise_flags, lambda is_raise: is_raise))
        .cast("bigint")
        .alias("raises"),
    )


def build_lifecycle_job(postings: DataFrame, folder: str) -> StreamJob:
    """Build a job that upserts the output of :func:`compute_advert_lifecycles`."""
    return build_upsert_job(compute_advert_lifecycles(postings), ["job_id"], folder)


@query
def stream_posting_lifecycle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each advert across fetches and count its pay raises, which indicate a hard-to-fill vacancy."""
    postings = read_input_stream(Inputs(spark, data_dir), "job_postings")
    return build_lifecycle_job(
        postings, resolve_job_folder(spark, output_dir, "posting_lifecycle")
    ).catch_up()
