"""Extract vocabulary skills from job descriptions and adverts.

The main extractor matches n-grams of up to three tokens and ranks them by TF-IDF. It cannot match
terms with punctuation, such as ``ci/cd tooling``; the literal scan can, but its results are unranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode_outer,
    log,
    monotonically_increasing_id,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from rostermark.catalog import query
from rostermark.functions.skills import display_name, join_skills, skill_set
from rostermark.operators.joins import join_per_member
from rostermark.operators.lists import item_frequencies, with_each_item
from rostermark.operators.ranking import top
from rostermark.operators.terms import find_literal_matches, find_token_matches
from rostermark.sources import schemas
from rostermark.sources.entities import current_adverts
from rostermark.sources.files import publish_csv, read_json_array
from rostermark.sources.inputs import Inputs
from rostermark.sources.scratch import materialise_to_scratch, create_scratch_path

SCORE_DECIMALS = 4

_DESCRIPTION_COLUMNS = ["jd_id", "job_title", "soc_code"]


def read_descriptions_json(spark: SparkSession, path: str) -> DataFrame:
    """Read job descriptions from JSON array files, returning an empty DataFrame if the path is missing.

    Records without a ``jd_id`` are assigned unique negative IDs so they remain separate documents.
    The result is materialised immediately because the generated IDs could change on recomputation.
    """
    records = read_json_array(spark, path, schemas.JOB_DESCRIPTIONS)
    records_with_ids = records.withColumn(
        "jd_id", coalesce("jd_id", -1 - monotonically_increasing_id())
    )
    return materialise_to_scratch(
        records_with_ids.repartition(spark.sparkContext.defaultParallelism),
        "descriptions",
    )


def read_descriptions(inputs: Inputs) -> DataFrame:
    """Read job descriptions in any supported format. Raises :class:`FileNotFoundError` if the table is missing."""
    path = inputs.path("job_descriptions")
    return (
        read_descriptions_json(inputs.spark, path)
        if path.endswith(".json")
        else inputs.spread("job_descriptions")
    )


def add_display_names(vocabulary: DataFrame) -> DataFrame:
    """Add a ``display_name`` to each vocabulary term."""
    return vocabulary.select(
        "term_id", "term", display_name("term").alias("display_name")
    )


def _collect_term_matches(descriptions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Collect the term ID of every match into a ``hits`` array per description."""
    matches = find_token_matches(descriptions, "description_text", vocabulary)
    return matches.groupBy(*_DESCRIPTION_COLUMNS).agg(
        collect_list("term_id").alias("hits")
    )


def compute_term_frequencies(
    descriptions: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Count the ``documents`` and total ``occurrences`` for each matched ``term_id``."""
    return item_frequencies(
        _collect_term_matches(descriptions, vocabulary), "hits"
    ).withColumnRenamed("item", "term_id")


def inverse_document_frequency(
    document_count: Column, descriptions: DataFrame
) -> Column:
    """Compute IDF, smoothed as if one extra document contained every term. It is at least 1, so no term is ignored."""
    total_documents = descriptions.select(count("*")).scalar()
    return log((total_documents + 1) / (document_count + 1)) + 1


def rank_terms(descriptions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each description with its ``terms`` sorted by descending TF-IDF score.

    Each entry has ``term``, ``display_name``, ``term_count`` and ``score``, the TF-IDF weight
    L2-normalised per description. Ties at four decimal places are broken by vocabulary order. The
    text is scanned once: the frequencies and the scores reuse the same shuffle of the matches.
    """
    idf = (
        compute_term_frequencies(descriptions, vocabulary)
        .join(add_display_names(vocabulary), "term_id")
        .withColumn("idf", inverse_document_frequency(col("documents"), descriptions))
    )
    weight = (col("term_count") * col("idf")).alias("weight")
    entry = when(
        col("term").isNotNull(),
        struct("term_id", "term", "display_name", "term_count", weight),
    )
    weighted = (
        _collect_term_matches(descriptions, vocabulary)
        .select(*_DESCRIPTION_COLUMNS, explode_outer("hits").alias("term_id"))
        .groupBy(*_DESCRIPTION_COLUMNS, "term_id")
        .agg(count("*").alias("term_count"))
        .transform(join_per_member, idf, vocabulary, "term_id")
        .groupBy(*_DESCRIPTION_COLUMNS)
        .agg(
            collect_list(entry).alias("terms"),
            sqrt(F.sum(weight * weight)).alias("norm"),
        )
    )

    def score_term(term: Column) -> Column:
        score = term["weight"] / col("norm")
        term_fields = [
            term[name].alias(name)
            for name in ("term_id", "term", "display_name", "term_count")
        ]
        return struct(
            (-F.round(score, SCORE_DECIMALS)).alias("order"),
            *term_fields,
            score.alias("score"),
        )

    return weighted.select(
        *_DESCRIPTION_COLUMNS, sort_array(transform("terms", score_term)).alias("terms")
    )


def _format_skill_list(description_terms: DataFrame) -> DataFrame:
    return description_terms.select(
        *_DESCRIPTION_COLUMNS,
        join_skills("terms.display_name").alias("extracted_skills"),
        size("terms").alias("skills_count"),
    )


def _collect_distinct_terms(column: str) -> Column:
    """Return an aggregate expression that collects distinct matched terms in vocabulary order."""
    return sort_array(
        collect_set(when(col("term").isNotNull(), struct("term_id", column)))
    )


def extract_skills(descriptions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Extract each description's skills as a list of display names, most relevant first."""
    return _format_skill_list(rank_terms(descriptions, vocabulary))


def compute_tfidf_weights(descriptions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return one row per description and matched term, with its count, TF-IDF score and rank."""
    entries = with_each_item(rank_terms(descriptions, vocabulary), "terms", "entry")
    rank = (col("at") + 1).alias("term_rank")
    return entries.select(
        "jd_id", "entry.term", "entry.term_count", "entry.score", rank
    )


def _collect_skills_in_vocabulary_order(matches: DataFrame) -> DataFrame:
    return _format_skill_list(
        matches.groupBy(*_DESCRIPTION_COLUMNS).agg(
            _collect_distinct_terms("display_name").alias("terms")
        )
    )


def extract_unranked_skills(
    descriptions: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Extract skills in vocabulary order. Cheaper than :func:`extract_skills` when ranking is not needed."""
    return _collect_skills_in_vocabulary_order(
        find_token_matches(
            descriptions, "description_text", add_display_names(vocabulary)
        )
    )


def count_skills(descriptions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute only the ``skills_count`` of :func:`extract_skills` for each ``jd_id``."""
    matches = find_token_matches(
        descriptions.select("jd_id", "description_text"), "description_text", vocabulary
    )
    return matches.groupBy("jd_id").agg(
        size(collect_set("term_id")).alias("skills_count")
    )


def scan_skills(descriptions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Extract each description's skills by literal matching, as display names in vocabulary order."""
    return _collect_skills_in_vocabulary_order(
        find_literal_matches(
            descriptions, "description_text", add_display_names(vocabulary)
        )
    )


def get_top_descriptions_by_skill_count(
    skill_counts: DataFrame, limit: int = 3
) -> DataFrame:
    """Return the descriptions with the highest ``skills_count``."""
    return top(skill_counts, limit, desc("skills_count"), "jd_id")


def extract_advert_text_skills(postings: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Extract the terms in each advert's text and count those missing from its ``skills_required``."""
    matches = find_token_matches(
        current_adverts(postings, "description", "skills_required"),
        "description",
        vocabulary,
    )
    advert_terms = matches.groupBy("job_id", "skills_required").agg(
        _collect_distinct_terms("term")["term"].alias("terms")
    )
    return advert_terms.select(
        "job_id",
        join_skills("terms").alias("mined_skills"),
        size("terms").alias("mined_count"),
        size(array_except("terms", skill_set("skills_required"))).alias(
            "unlisted_count"
        ),
    )


@query
def extract_role_skills(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract each job description's skills in order of relevance and overwrite the output CSV.

    Logs a warning and returns an empty DataFrame if the job descriptions table is missing.
    """
    inputs = Inputs(spark, data_dir)
    target_dir = output_dir or create_scratch_path(spark, "skills")
    if inputs.find("job_descriptions"):
        descriptions = read_descriptions(inputs)
    else:
        descriptions = read_descriptions_json(
            spark, f"{data_dir}/job_descriptions.json"
        )
    return publish_csv(
        extract_skills(descriptions, inputs.skill_terms),
        f"{target_dir}/extracted_skills.csv",
    )


@query
def skill_tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sparse matrix of TF-IDF scores by job description and skill."""
    inputs = Inputs(spark, data_dir)
    return compute_tfidf_weights(read_descriptions(inputs), inputs.skill_terms)


@query
def keyword_scan_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each job description's skills by literal search, which also matches terms with punctuation."""
    inputs = Inputs(spark, data_dir)
    return scan_skills(read_descriptions(inputs), inputs.skill_terms)


@query
def top_skill_rich_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three job descriptions that require the most skills."""
    inputs = Inputs(spark, data_dir)
    top_descriptions = get_top_descriptions_by_skill_count(
        extract_skills(read_descriptions(inputs), inputs.skill_terms)
    )
    return top_descriptions.select(
        "rank", "jd_id", "soc_code", "job_title", "skills_count", "extracted_skills"
    )


@query
def mine_posting_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract skills from every advert's text, including adverts that have no skill list."""
    inputs = Inputs(spark, data_dir)
    return extract_advert_text_skills(inputs.job_postings, inputs.skill_terms)
