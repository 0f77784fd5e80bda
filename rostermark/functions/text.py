"""Text normalisation and tokenisation."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    size,
    transform,
    translate,
    trim,
    when,
)

from rostermark.functions.columns import ColumnOrName, as_column

# Unicode letters and numbers, plus the underscore. Java's \w would match ASCII only.
_WORD_CHARS = r"\p{L}\p{N}_"

MAX_PHRASE_WORDS = 3


def normalise_text(text: ColumnOrName) -> Column:
    """Trim spaces and lowercase the text for comparing names and titles."""
    return lower(trim(text))


def tokens(text: ColumnOrName) -> Column:
    """Extract lowercase tokens of two or more word characters."""
    return regexp_extract_all(lower(text), lit(f"[{_WORD_CHARS}]{{2,}}"), 0)


def split_on_word_boundaries(text: ColumnOrName) -> Column:
    """Split the text on word boundaries into alternating words and separators."""
    return regexp_extract_all(text, lit(f"[{_WORD_CHARS}]+|[^{_WORD_CHARS}]+"), 0)


def starts_with_word(text: ColumnOrName) -> Column:
    """Return whether the first character is a word character."""
    return as_column(text).rlike(f"^[{_WORD_CHARS}]")


def phrases(words: ColumnOrName, max_words: int = MAX_PHRASE_WORDS) -> Column:
    """Return all space-joined n-grams of 1 to ``max_words`` words, including duplicates."""
    words = as_column(words)

    def build_ngrams(n: int) -> Column:
        start_words = F.slice(words, 1, greatest(size(words) - (n - 1), lit(0)))
        return transform(
            start_words,
            lambda _, start: concat_ws(" ", *(words[start + i] for i in range(n))),
        )

    return concat(words, *(build_ngrams(n) for n in range(2, max_words + 1)))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only, matching the case folding of a case-insensitive SQL ``LIKE``."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)
