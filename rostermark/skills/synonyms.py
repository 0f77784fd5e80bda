"""Map free-text skills to canonical vocabulary terms.

Variants and terms are equi-joined on lookup keys generated for each match type:

``spelling``  the same letters, ignoring accents, spacing and punctuation: ``nodejs services``
``wording``   the same words in any order, ignoring stop words: ``advanced tuning of sql``
``acronym``   the initials of a term of three or more words: ``rcr``
``typo``      one letter inserted, deleted, substituted or moved: ``pyhton``

The last two are fuzzy matches and need supporting evidence: the variant must be less frequent
than the term, and mostly used in occupations whose staff, adverts or descriptions use the term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    inline,
    left,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    when,
)

from rostermark.catalog import query
from rostermark.functions.numbers import coalesce_zero, ratio
from rostermark.functions.skills import join_skills
from rostermark.operators.joins import join_summary, union_by_name
from rostermark.operators.lists import with_each_item
from rostermark.operators.ranking import top_per_group
from rostermark.skills.demand import get_advert_skills, staff_skills
from rostermark.skills.gaps import required_terms, compute_skills_gap
from rostermark.skills.mining import read_descriptions
from rostermark.sources.inputs import Inputs
from rostermark.sources.scratch import materialise_to_scratch

# Base confidence for each match type, before adjusting for occupation context.
MATCH_CONFIDENCE = {"spelling": 1.0, "wording": 0.9, "typo": 0.8, "acronym": 0.6}
FUZZY_MATCH_TYPES = ("typo", "acronym")
MIN_CONTEXT_SHARE = 0.5

# Words that qualify a skill without changing which one it is.
STOP_WORDS = "advanced and basic certified experience expert in intermediate of skills with".split()

_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_PLAIN = "aaaaaaceeeeiiiinoooooouuuuyy"
_MIN_TYPO_LETTERS = 5
_MIN_ACRONYM_WORDS = 3


def _tokenise(text_column: str) -> Column:
    """Strip accents and split text into tokens, keeping ``+`` and ``#`` to distinguish ``c++`` from ``c#``."""
    return regexp_extract_all(
        translate(text_column, _ACCENTED, _PLAIN), lit(r"[\p{L}\p{N}+#]+"), 0
    )


def _explode_lookup_keys(
    df: DataFrame, text_column: str, acronym: Column, max_letters: Column
) -> DataFrame:
    """Explode each text value into one row per lookup key."""
    letters = col("letters")
    length = F.length("letters")
    deletion_keys = transform(
        sequence(lit(0), length),
        lambda index: concat(left(letters, index), substr(letters, index + 2)),
    )
    keys_by_method = {
        "spelling": array(letters),
        "wording": array(
            array_join(sort_array(array_except("words", lit(STOP_WORDS))), " ")
        ),
        "acronym": array(acronym),
        "typo": when(
            length.between(_MIN_TYPO_LETTERS, max_letters),
            array_distinct(deletion_keys),
        ),
    }
    method_structs = [
        struct(
            lit(method).alias("method"),
            lit(MATCH_CONFIDENCE[method]).alias("trust"),
            keys.alias("keys"),
        )
        for method, keys in keys_by_method.items()
    ]
    return (
        df.withColumn("words", _tokenise(text_column))
        .withColumn("letters", array_join("words", ""))
        .select(*df.columns, inline(array(*method_structs)))
        .select(*df.columns, "method", "trust", explode("keys").alias("key"))
        .where(col("key") != "")
    )


def _find_candidate_terms(variants: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Find candidate terms for each part of a variant, splitting on ``,`` and ``|`` to handle wrongly delimited lists."""
    parts = variants.select("variant", explode(split("variant", r"[,|]")).alias("part"))
    max_letters = vocabulary.select(F.max(F.length("term")) + 1).scalar()
    initials = array_join(transform("words", lambda word: substring(word, 1, 1)), "")
    acronym = when(size("words") >= _MIN_ACRONYM_WORDS, initials)
    term_keys = _explode_lookup_keys(
        vocabulary.select("term"), "term", acronym, max_letters
    )
    matches = _explode_lookup_keys(parts, "part", col("letters"), max_letters).join(
        term_keys, ["method", "trust", "key"]
    )
    return matches.drop("key").distinct()


def _count_skill_usage(
    employees: DataFrame, postings: DataFrame, requirements: DataFrame
) -> DataFrame:
    """Count staff and adverts per skill as written and occupation. Pairs found only in descriptions get zero counts."""
    skill_lists = union_by_name(
        [staff_skills(employees, "soc_code"), get_advert_skills(postings, "soc_code")]
    )
    description_skills = requirements.select("soc_code", col("term").alias("skill"))
    return (
        union_by_name(
            [with_each_item(skill_lists, "skills", "skill"), description_skills]
        )
        .groupBy("skill", "soc_code")
        .agg(count("employee_id").alias("staff"), count("job_id").alias("adverts"))
    )


def find_skill_synonyms(
    employees: DataFrame,
    postings: DataFrame,
    requirements: DataFrame,
    vocabulary: DataFrame,
) -> DataFrame:
    """Return one row per out-of-vocabulary ``variant`` and matched ``term``, with supporting metrics.

    A variant is a skill as returned by :func:`skill_set`. Unmatched variants are treated as separate
    skills and omitted. ``requirements`` holds the :func:`required_terms` of the job descriptions.
    """
    usage = materialise_to_scratch(
        _count_skill_usage(employees, postings, requirements), "skill-usage"
    ).withColumnRenamed("skill", "term")
    term_usage = usage.join(vocabulary, "term", "left_semi")
    variant_usage = usage.join(vocabulary, "term", "left_anti").withColumnRenamed(
        "term", "variant"
    )
    candidates = materialise_to_scratch(
        _find_candidate_terms(variant_usage.select("variant").distinct(), vocabulary),
        "candidates",
    )

    mentions = col("staff") + col("adverts")
    candidate_stats = (
        variant_usage.join(candidates, "variant")
        .join(
            term_usage.select("term", "soc_code", lit(True).alias("in_context")),
            ["term", "soc_code"],
            "left",
        )
        .groupBy(*candidates.columns)
        .agg(
            F.sum("staff").alias("staff_count"),
            F.sum("adverts").alias("advert_count"),
            coalesce_zero(
                ratio(F.sum(when(col("in_context"), mentions)), F.sum(mentions))
            ).alias("context_share"),
        )
        .transform(
            join_summary,
            term_usage.groupBy("term").agg(F.sum(mentions).alias("term_mentions")),
            ["term"],
        )
    )
    is_fuzzy_match = col("method").isin(*FUZZY_MATCH_TYPES)
    context_share = col("context_share")
    is_rarer_than_term = col("staff_count") + col("advert_count") < col("term_mentions")
    sort_order = [
        desc("confidence"),
        desc("context_share"),
        desc("term_mentions"),
        "term",
        "method",
    ]
    return (
        candidate_stats.where(
            ~is_fuzzy_match
            | (is_rarer_than_term & (context_share >= MIN_CONTEXT_SHARE))
        )
        .withColumn(
            "confidence",
            col("trust") * when(is_fuzzy_match, context_share).otherwise(1.0),
        )
        .transform(top_per_group, ["variant", "part"], 1, *sort_order)
        .transform(top_per_group, ["variant", "term"], 1, *sort_order)
        .select(
            "variant",
            "term",
            "method",
            "confidence",
            "context_share",
            "staff_count",
            "advert_count",
        )
    )


def add_standard_skills(employees: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Deduplicate employees and append the canonical terms for their free-text skills to ``skills``."""
    canonical_skills = (
        with_each_item(staff_skills(employees), "skills", "variant")
        .join(materialise_to_scratch(synonyms, "synonyms"), "variant")
        .groupBy("employee_id")
        .agg(join_skills(sort_array(collect_set("term"))).alias("meant"))
    )
    combined_skills = when(
        col("meant").isNotNull(), join_skills(array("skills", "meant"))
    ).otherwise(col("skills"))
    return (
        employees.distinct()
        .join(canonical_skills, "employee_id", "left")
        .withColumn("skills", combined_skills)
        .drop("meant")
    )


@query
def learn_skill_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map skill variants in the roster and adverts to their vocabulary terms."""
    inputs = Inputs(spark, data_dir)
    requirements = required_terms(read_descriptions(inputs), inputs.skill_terms)
    return find_skill_synonyms(
        inputs.employees, inputs.job_postings, requirements, inputs.skill_terms
    )


@query
def reconciled_skills_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the skills gap report, excluding gaps caused only by case or spelling differences."""
    inputs = Inputs(spark, data_dir)
    requirements = materialise_to_scratch(
        required_terms(read_descriptions(inputs), inputs.skill_terms), "requirements"
    )
    synonyms = find_skill_synonyms(
        inputs.employees, inputs.job_postings, requirements, inputs.skill_terms
    )
    return compute_skills_gap(
        add_standard_skills(inputs.employees, synonyms), requirements, ignore_case=True
    )
