"""Skill vocabulary maintenance: display names, unused terms and candidate phrases."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, size, split

from rostermark.catalog import query
from rostermark.functions.numbers import coalesce_zero
from rostermark.functions.text import MAX_PHRASE_WORDS, phrases, tokens
from rostermark.operators.lists import item_frequencies
from rostermark.skills.mining import (
    inverse_document_frequency,
    read_descriptions,
    add_display_names,
    compute_term_frequencies,
)
from rostermark.sources.inputs import Inputs


def compute_term_usage(descriptions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute each term's document count, occurrence count and IDF, and flag whether token matching can find it."""
    words = tokens("term")
    is_matchable = size(words).between(1, MAX_PHRASE_WORDS) & (
        array_join(words, " ") == col("term")
    )
    return vocabulary.join(
        compute_term_frequencies(descriptions, vocabulary), "term_id", "left"
    ).select(
        "term",
        coalesce_zero("documents").alias("document_count"),
        coalesce_zero("occurrences").alias("occurrence_count"),
        inverse_document_frequency(coalesce_zero("documents"), descriptions).alias(
            "idf"
        ),
        is_matchable.alias("matchable"),
    )


def find_missing_phrases(
    descriptions: DataFrame,
    vocabulary: DataFrame,
    min_documents: int = 3,
    max_share: Fraction = Fraction(1, 5),
) -> DataFrame:
    """Find recurring out-of-vocabulary phrases, excluding those frequent enough to be boilerplate."""
    phrase_counts = (
        descriptions.select("soc_code", tokens("description_text").alias("words"))
        .select("soc_code", phrases("words").alias("phrases"))
        .transform(item_frequencies, "phrases", "soc_code")
        .withColumnRenamed("item", "phrase")
        .groupBy("phrase")
        .agg(
            size(split("phrase", " ")).alias("word_count"),
            F.sum("documents").alias("document_count"),
            F.sum("occurrences").alias("occurrence_count"),
            count("soc_code").alias("occupation_count"),
        )
    )
    document_count = col("document_count")
    total_documents = descriptions.select(count("*")).scalar()
    within_max_share = (
        document_count * max_share.denominator <= total_documents * max_share.numerator
    )
    candidates = phrase_counts.where(
        (document_count >= min_documents) & within_max_share
    )
    return candidates.join(
        vocabulary.select(col("term").alias("phrase")), "phrase", "left_anti"
    )


@query
def skill_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vocabulary term's display name, with correct casing for acronyms and product names."""
    return add_display_names(Inputs(spark, data_dir).skill_terms)


@query
def skill_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vocabulary term's document frequency and flag terms that token matching cannot find."""
    inputs = Inputs(spark, data_dir)
    return compute_term_usage(read_descriptions(inputs), inputs.skill_terms)


@query
def vocabulary_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring phrases in job descriptions that are candidates for the vocabulary."""
    inputs = Inputs(spark, data_dir)
    return find_missing_phrases(read_descriptions(inputs), inputs.skill_terms)
