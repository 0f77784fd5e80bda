"""Incremental secret scanning over every version of every text, using only Spark SQL functions.

Texts are content-addressed by SHA-256. A ledger table records the result for each (blob, rule version) pair,
including scans with no findings, so later runs scan only new content and new or changed rules. The ledger
stores offsets, never the secrets themselves.
"""

from __future__ import annotations

import codecs
import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    array_max,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    decode,
    element_at,
    encode,
    inline,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from rostermark.functions.columns import ColumnOrName, as_column
from rostermark.llm.runtime import ScratchTable, make_unique_column_name, write_table
from rostermark.sources.filesystem import exists

# At 32 bytes per id, this limits the broadcast ids to 16 MB.
MAX_BROADCAST_BLOBS = 500_000

_LEDGER_SCHEMA = (
    "blob_id binary, rule_version string, spans array<struct<start: long, end: long>>"
)
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, covered_to: long>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    ``pattern`` must not match the empty string. A match whose capture ``group`` is shorter than ``min_length``
    is dropped, but still consumes its text.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        definition = f"{self.min_length}:{self.group}:{self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The documented formats of common credentials.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY)-----(?:[A-Za-z0-9+/=\s]*+-----END \1-----)?",
    ),
    Rule(
        "vendor_token", r"(?:gh[opsur]_|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{20,}"
    ),
    Rule(
        "jwt",
        r"eyJ(?<![A-Za-z0-9_-]eyJ)[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
    ),
    Rule("url_login", r"://[^\s/:@]++:[^\s/@]++@"),
)
RULES = BASE_RULES + FORMAT_RULES


def blob_id(text: ColumnOrName) -> Column:
    """Return the binary SHA-256 content hash of a text, treating null as empty."""
    return unhex(sha2(coalesce(as_column(text), lit("")), 256))


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read every ``blob_id`` and ``rule_version`` scanned so far, with the ``spans`` found."""
    if not exists(spark, ledger_path):
        return (
            spark.range(0)
            .select(lit(None).cast(f"struct<{_LEDGER_SCHEMA}>").alias("entry"))
            .select("entry.*")
        )
    return spark.read.schema(_LEDGER_SCHEMA).parquet(ledger_path)


def _extract_matches(rule: Rule) -> Column:
    """Return each match's ``gap`` from the previous match, ``length`` and captured ``value`` length, in code points."""
    text, pattern = col("text"), lit(rule.pattern)
    parts = [
        split(text, pattern),
        *(regexp_extract_all(text, pattern, group) for group in (0, rule.group)),
    ]
    lengths = arrays_zip(
        *(transform(segments, lambda segment: length(segment)) for segments in parts)
    )
    return when(
        text.rlike(rule.pattern),
        lengths.cast("array<struct<gap: int, length: int, value: int>>"),
    )


def _scan_blobs(blobs_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each blob with its ``pending`` rule versions and return the new ledger rows."""
    scans = [
        when(
            array_contains("pending", rule.version),
            struct(
                lit(rule.version).alias("rule_version"),
                lit(rule.min_length).alias("min_length"),
                _extract_matches(rule).alias("matches"),
            ),
        )
        for rule in rules
    ]
    scanned_df = blobs_df.select("blob_id", inline(array(*scans))).where(
        col("rule_version").isNotNull()
    )
    matches_df = scanned_df.select(
        "blob_id",
        "rule_version",
        "min_length",
        posexplode_outer("matches").alias("number", "match"),
    )
    running_window = (
        Window.partitionBy("blob_id", "rule_version")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = matches_df.withColumn(
        "end", F.sum(col("match.gap") + col("match.length")).over(running_window)
    )
    span = struct((col("end") - col("match.length")).alias("start"), "end")
    return offsets_df.groupBy("blob_id", "rule_version").agg(
        collect_list(when(col("match.value") >= col("min_length"), span)).alias("spans")
    )


def _get_unscanned_blobs(
    blobs_df: DataFrame, ledger_df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return the distinct blobs with rule versions missing from the ledger, listing those versions in ``pending``."""
    rule_versions = [rule.version for rule in rules]
    current_df = ledger_df.where(col("rule_version").isin(rule_versions))
    scanned_df = current_df.groupBy("blob_id").agg(
        collect_set("rule_version").alias("seen")
    )
    pending = array_except(lit(rule_versions), coalesce("seen", array()))
    joined_df = blobs_df.dropDuplicates(["blob_id"]).join(scanned_df, "blob_id", "left")
    return joined_df.withColumn("pending", pending).where(size("pending") > 0)


def update_ledger(
    df: DataFrame,
    ledger_path: str,
    rules: Sequence[Rule] = RULES,
    max_broadcast_blobs: int = MAX_BROADCAST_BLOBS,
) -> None:
    """Scan each distinct (``text``, rule version) pair missing from the ledger and append the results.

    A non-empty ledger is first compared by content hash alone. If at most ``max_broadcast_blobs`` need a scan,
    only their texts are shuffled, and if none do, nothing is written. Duplicates are dropped map-side before
    the shuffle. After a failed run, the next run scans the remaining pairs.
    """
    ledger_df = read_ledger(df.sparkSession, ledger_path)
    blobs_df = df.select(blob_id("text").alias("blob_id"), "text")
    if not ledger_df.isEmpty():
        pending_df = ScratchTable(
            _get_unscanned_blobs(blobs_df.select("blob_id"), ledger_df, rules).select(
                "blob_id"
            ),
            "due-blobs",
        ).rows
        n_pending = pending_df.count()
        if not n_pending:
            return
        if n_pending <= max_broadcast_blobs:
            blobs_df = blobs_df.join(broadcast(pending_df), "blob_id", "left_semi")
    write_table(
        _scan_blobs(_get_unscanned_blobs(blobs_df, ledger_df, rules), rules),
        ledger_path,
    )


def _aggregate_findings(ledger_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Collect the spans of each blob with findings, deduplicating entries written by concurrent runs."""
    rule_index = array_position(
        lit([rule.version for rule in rules]), col("rule_version")
    ).cast("int")
    spans_df = ledger_df.select(
        "blob_id", rule_index.alias("rule"), inline("spans")
    ).where(col("rule") > 0)
    preceding_window = (
        Window.partitionBy("blob_id")
        .orderBy("start", "rule")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span = struct(
        element_at(lit([rule.kind for rule in rules]), col("rule")).alias("kind"),
        "start",
        "end",
        coalesce(F.max("end").over(preceding_window), lit(0)).alias("covered_to"),
    )
    findings_df = (
        spans_df.repartition("blob_id")
        .distinct()
        .select("blob_id", "start", "rule", span.alias("span"))
    )
    return findings_df.groupBy("blob_id").agg(
        sort_array(collect_list(struct("start", "rule", "span")))["span"]
    )


def with_secrets(
    df: DataFrame,
    ledger_path: str,
    rules: Sequence[Rule] = RULES,
    output: str = "secrets",
) -> DataFrame:
    """Update the ledger at ``ledger_path`` and add a column of the secrets found in each row's full ``text``.

    The ``output`` column replaces any existing column of that name. It lists the ``kind``, ``start`` and
    exclusive ``end`` of each full match in code points, sorted by start and then by rule order. ``covered_to``
    is the maximum end offset of the preceding spans. All other columns, such as path and commit, pass through
    unchanged, and duplicate rows are preserved. A null or empty text yields an empty array, and an empty input
    leaves the ledger unchanged.
    """
    update_ledger(df, ledger_path, rules)
    join_key = make_unique_column_name(df, "blob_id")
    spans_col = make_unique_column_name(df, "blob_spans")
    findings_df = _aggregate_findings(
        read_ledger(df.sparkSession, ledger_path), rules
    ).toDF(join_key, spans_col)
    # Rebalancing ends the aggregation stage, which lets Spark split a partition skewed by a heavily duplicated blob.
    joined_df = df.withColumn(join_key, blob_id("text")).join(
        findings_df.hint("rebalance"), join_key, "left"
    )
    return joined_df.withColumn(
        output, coalesce(spans_col, array().cast(_SPANS_SCHEMA))
    ).drop(join_key, spans_col)


def redact(
    text: ColumnOrName, secrets: ColumnOrName, mask: str = "[REDACTED]"
) -> Column:
    """Replace each group of overlapping spans from :func:`with_secrets` with a single ``mask``."""
    text, secrets = as_column(text), as_column(secrets)

    def mask_spans(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(
                utf32_bytes,
                (4 * start + 1).cast("int"),
                (4 * (end - start)).cast("int"),
            )
            return decode(concat(lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

        leading_spans = F.filter(
            secrets, lambda span: span["start"] >= span["covered_to"]
        )
        unmasked = transform(
            leading_spans, lambda span: slice_text(span["covered_to"], span["start"])
        )
        return array_join(
            array_append(unmasked, slice_text(array_max(secrets["end"]), length(text))),
            mask,
        )

    # UTF-32 is fixed-width, so slicing does not scan from the start. The array ensures the text is encoded only once.
    redacted = transform(array(encode(text, "UTF-32")), mask_spans)[0]
    return when(size(secrets) > 0, redacted).otherwise(text)
