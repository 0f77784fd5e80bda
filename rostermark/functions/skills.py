"""Column expressions for parsing delimited skill lists and formatting skill names for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    call_function,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    split,
    substr,
    substring,
    transform,
    trim,
    upper,
    when,
)

from rostermark.functions.columns import ColumnOrName, map_values

SEPARATOR = ";"
_TRIMMED_SKILL_PATTERN = "[^; ](?:[^;]*[^; ])?"

# Acronyms and product names that do not follow title case.
CANONICAL_SPELLINGS = (
    "UML",
    "HTML",
    "CSS",
    "UI",
    "UX",
    "AWS",
    "PLC",
    "MATLAB",
    "ASPEN",
    "FEA",
    "HVAC",
    "HV",
    "CAD",
    "SCADA",
    "MRI",
    "CPR",
    "NMC",
    "SQL",
    "IT",
    "ITIL",
    "CDM",
    "APIs",
    "TOGAF",
    "CI",
    "CD",
    "WordPress",
    "AutoCAD",
    "SolidWorks",
)


def split_skills(skills: ColumnOrName) -> Column:
    """Split a delimited list into distinct, trimmed skills, preserving case. Null yields an empty array.

    Empty items are dropped before trimming, so an item containing only spaces is kept as ``''``.
    """
    items = array_remove(split(coalesce(skills, lit("")), SEPARATOR), "")
    return array_distinct(transform(items, lambda item: trim(item)))


def skill_set(skills: ColumnOrName) -> Column:
    """Split a delimited list into distinct, non-empty, trimmed, lowercase skills. Null yields an empty array."""
    return array_distinct(
        regexp_extract_all(
            lower(coalesce(skills, lit(""))), lit(_TRIMMED_SKILL_PATTERN), 0
        )
    )


def join_skills(skills: ColumnOrName) -> Column:
    """Join an array of skills into a delimited string."""
    return array_join(skills, SEPARATOR)


def display_name(term: ColumnOrName) -> Column:
    """Capitalise each part of a term or use its canonical spelling: ``ui/ux review`` becomes ``UI/UX Review``.

    Each word is split into parts on hyphens, or on slashes if it has no hyphens.
    """
    spellings = {spelling.lower(): spelling for spelling in CANONICAL_SPELLINGS}

    def format_part(part: Column) -> Column:
        capitalised = concat(upper(substring(part, 1, 1)), substr(part, lit(2)))
        return coalesce(map_values(part, spellings), capitalised)

    def format_word(word: Column) -> Column:
        delimiter = when(word.contains("-"), "-").otherwise("/")
        return call_function(
            "array_join", transform(split(word, delimiter), format_part), delimiter
        )

    return array_join(transform(split(lower(term), " "), format_word), " ")
