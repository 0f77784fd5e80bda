"""Parse raw job search API pages into flat advert rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline_outer,
    lit,
    posexplode_outer,
    schema_of_variant,
    size,
    struct,
    substring,
    trim,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, VariantType

from rostermark.domain import NATIONAL
from rostermark.functions.adverts import ANONYMOUS_COMPANY
from rostermark.functions.dates import to_utc_date
from rostermark.sources.schemas import BOOLEAN, TEXT, record

API_SOURCE = "job_api"

# Salaries use VariantType to distinguish the number 41000 from the string "41000".
ADVERT_SCHEMA = record(
    id=TEXT,
    title=TEXT,
    description=TEXT,
    created=TEXT,
    company=record(display_name=TEXT),
    location=record(area=ArrayType(TEXT)),
    salary_min=VariantType(),
    salary_max=VariantType(),
)
# Results are first read as JSON strings so that one malformed advert does not invalidate its page.
PAGE_SCHEMA = record(results=ArrayType(TEXT))

_ENVELOPE_SCHEMA = record(pages=ArrayType(PAGE_SCHEMA), complete=BOOLEAN, damaged=TEXT)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_QUOTED_OBJECT_PATTERN = r'[\[,]\s*"(\{|\\u007[bB])'
_PAGE_KEY = ["page_id", "search_term", "fetched_at"]


def _parse_results(pages: DataFrame) -> DataFrame:
    """Add a ``results`` column, which is null unless the entire body is valid JSON with a results array.

    Spark stops parsing after the first JSON value. To detect trailing content, the body is wrapped
    in an envelope whose last field parses successfully only if nothing follows that value.
    """
    wrapped_body = concat(lit('{"pages":['), "body", lit('],"complete":true}'))
    envelope = from_json(
        wrapped_body,
        _ENVELOPE_SCHEMA,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damaged"},
    )
    is_valid = col("complete") & col("damaged").isNull() & (size("pages") == 1)
    parsed = pages.select("*", inline_outer(array(envelope)))
    return parsed.select(
        *pages.columns, when(is_valid, get("pages", 0)["results"]).alias("results")
    )


def _number(value: Column) -> Column:
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, value.try_cast("double"))


def _nullify_string_results() -> Column:
    """Replace JSON strings in ``results`` with null, since they could be mistaken for objects once unquoted.

    This requires a second parse as variants, so it only runs on pages that may contain a quoted object.
    """
    variant_results = try_variant_get(
        try_parse_json("body"), "$.results", "array<variant>"
    )
    cleaned_results = zip_with(
        "results",
        variant_results,
        lambda result, value: when(schema_of_variant(value) != "STRING", result),
    )
    return coalesce(
        when(col("body").rlike(_QUOTED_OBJECT_PATTERN), cleaned_results), "results"
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse pages into one row per advert and one row per unreadable page.

    Split the result with :func:`select_adverts` and :func:`select_unreadable_pages`. Also supports streaming DataFrames.
    """
    reason = (
        when(coalesce(trim("body"), lit("")) == "", "empty_body")
        .when(~col("body").rlike(r"^\s*[{\[]"), "not_json")
        .when(try_parse_json("body").isNull(), "broken_json")
        .otherwise("no_results")
    )
    failure = when(
        col("results").isNull(), struct("body", reason.alias("reason"))
    ).alias("failure")
    adverts = (
        _parse_results(pages)
        .select(*_PAGE_KEY, failure, _nullify_string_results().alias("results"))
        .select(
            *_PAGE_KEY,
            "failure",
            posexplode_outer("results").alias("position", "advert"),
        )
        .where(col("advert").startswith("{") | col("failure").isNotNull())
        .select(
            "*",
            inline_outer(
                array(from_json("advert", ADVERT_SCHEMA, _STRICT_JSON_OPTIONS))
            ),
        )
    )
    created_date = when(col("created") != "", substring("created", 1, 10))
    return adverts.select(
        "page_id",
        "position",
        coalesce("id", lit("")).alias("job_id"),
        coalesce("title", lit("")).alias("title"),
        coalesce("description", lit("")).alias("description"),
        coalesce(created_date, to_utc_date("fetched_at").cast("string")).alias(
            "created"
        ),
        coalesce("company.display_name", lit(ANONYMOUS_COMPANY)).alias("company"),
        coalesce(get("location.area", 0), lit(NATIONAL)).alias("region"),
        _number(col("salary_min")).alias("salary_min"),
        _number(col("salary_max")).alias("salary_max"),
        lit(API_SOURCE).alias("source"),
        "search_term",
        "fetched_at",
        "failure",
    )


def select_adverts(parsed: DataFrame) -> DataFrame:
    """Return the advert rows, with defaults for missing fields and the page's ``search_term`` and ``fetched_at`` last."""
    return parsed.where(col("failure").isNull()).drop("failure")


def select_unreadable_pages(parsed: DataFrame) -> DataFrame:
    """Return the pages with no parseable results array, with the failure ``reason``."""
    return parsed.where(col("failure").isNotNull()).select(*_PAGE_KEY, "failure.*")


def parse_page_adverts(pages: DataFrame) -> DataFrame:
    """Parse pages into advert rows, skipping unreadable pages."""
    return select_adverts(parse_pages(pages))
