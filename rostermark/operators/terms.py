"""Match vocabulary terms in documents.

Both matchers equi-join each word of the text to the terms' first words and then compare the
following words. No n-grams are built, and only matches reach downstream aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    lower,
    posexplode_outer,
    size,
    split,
    try_element_at,
)

from rostermark.functions.text import (
    MAX_PHRASE_WORDS,
    split_on_word_boundaries,
    starts_with_word,
    tokens,
)


def _explode_with_positions(
    documents: DataFrame, text_column: str, segments: Column
) -> DataFrame:
    tokenised = documents.withColumn("pieces", segments).drop(text_column)
    return tokenised.select("*", posexplode_outer("pieces").alias("at", "piece"))


def _filter_term_matches(
    positions: DataFrame, terms: DataFrame, join_conditions: list[Column]
) -> DataFrame:
    """Return the matches, plus each document's first position so that no document is dropped."""
    is_first_position = col("at").isNull() | (col("at") == 0)
    return positions.join(terms, join_conditions, "left").where(
        col("term").isNotNull() | is_first_position
    )


def find_token_matches(
    documents: DataFrame, text_column: str, vocabulary: DataFrame
) -> DataFrame:
    """Return one row per occurrence of a vocabulary ``term`` as one to three consecutive tokens.

    The output has the document columns except ``text_column``, plus the vocabulary columns. Every
    document appears at least once; placeholder rows have a null ``term``.
    """
    offsets = range(1, MAX_PHRASE_WORDS)
    positions = _explode_with_positions(documents, text_column, tokens(text_column))
    positions = positions.withColumns(
        {f"next_{i}": get("pieces", col("at") + i) for i in offsets}
    )
    terms = vocabulary.withColumn("words", split("term", " ")).where(
        size("words") <= MAX_PHRASE_WORDS
    )
    join_conditions = [col("piece") == get("words", 0)]
    join_conditions += [
        (size("words") <= i) | (col(f"next_{i}") == get("words", i)) for i in offsets
    ]
    return _filter_term_matches(positions, terms, join_conditions).select(
        *documents.drop(text_column).columns, *vocabulary.columns
    )


def find_literal_matches(
    documents: DataFrame, text_column: str, vocabulary: DataFrame
) -> DataFrame:
    """Like :func:`find_token_matches`, but match terms literally between word boundaries.

    A match is a sequence of whole segments. A term that starts or ends with punctuation also needs
    an adjacent word on that side, because the start or end of the text is not a word boundary for it.
    """
    terms = vocabulary.withColumn(
        "parts", split_on_word_boundaries("term")
    ).withColumns(
        {
            "may_open": starts_with_word("term"),
            "may_close": starts_with_word(try_element_at("parts", lit(-1))),
        }
    )
    max_segments = terms.select(F.max(size("parts"))).scalar()
    positions = _explode_with_positions(
        documents, text_column, split_on_word_boundaries(lower(text_column))
    ).withColumns(
        {
            "ahead": F.slice("pieces", col("at") + 1, max_segments),
            "left": size("pieces") - col("at"),
        }
    )
    join_conditions = [
        col("piece") == get("parts", 0),
        F.slice("ahead", 1, size("parts")) == col("parts"),
        col("may_open") | (col("at") > 0),
        col("may_close") | (col("left") > size("parts")),
    ]
    return _filter_term_matches(positions, terms, join_conditions).select(
        *documents.drop(text_column).columns, *vocabulary.columns
    )
