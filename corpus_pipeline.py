"""Pipeline that cleans raw documents and converts them to token IDs for training.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each stage processes the full
output of the previous stage, and its result is written to Parquet and read back. Rerunning with the same
output directory resumes after the last completed stage.

All stages except the last preserve their input columns, regardless of column names. Null or empty text is treated
as clean and produces no tokens, rows with a null ID are processed like any other, rows with the same ID and text
are deduplicated by the second stage, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length, size, when

from rostermark.llm.byte_bpe import ByteBpe
from rostermark.llm.decontamination import with_benchmark_overlap
from rostermark.llm.jaccard_join import JaccardJoin
from rostermark.llm.queries import read_table
from rostermark.llm.runtime import (
    scratch_folder,
    resolve_tokenizer_path,
    make_unique_column_name,
)
from rostermark.llm.secret_scan import redact, with_secrets
from rostermark.llm.toxicity import fit_toxicity
from rostermark.session import create_session_builder
from rostermark.sources.filesystem import list_completed_outputs


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and keep the documents that score below 0.5."""
    score_col = make_unique_column_name(docs, "toxicity")
    scored_df = docs.withColumn(
        score_col, fit_toxicity(docs, read_table(spark, sf_dir, "labels")).score("text")
    )
    return scored_df.where(col(score_col) < 0.5).drop(score_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return JaccardJoin(docs, width=5, threshold=0.8).representatives()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with any benchmark item."""
    overlap_col = make_unique_column_name(docs, "overlap")
    overlap_df = with_benchmark_overlap(
        docs, read_table(spark, sf_dir, "benchmark"), output=overlap_col
    )
    return overlap_df.where(col(overlap_col)["n_hit"] == 0).drop(overlap_col)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping documents, and update ``n_chars`` on redacted rows if the column exists."""
    secrets_col = make_unique_column_name(docs, "secrets")
    scanned_df = with_secrets(
        docs, scratch_folder(spark, "secret-ledger"), output=secrets_col
    )
    redacted_df = scanned_df.withColumn("text", redact("text", secrets_col))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        redacted_df = redacted_df.withColumn(
            "n_chars", when(size(secrets_col) > 0, length).otherwise(col("n_chars"))
        )
    return redacted_df.drop(secrets_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as byte-level BPE ``ids`` (little-endian 32-bit integers) and flag if it round-trips."""
    tokens = ByteBpe.load(resolve_tokenizer_path("byte_bpe_50k.tiktoken")).round_trip(
        "text"
    )
    encoded_df = docs.select("doc_id", "text", tokens.alias("tokens"))
    return encoded_df.select(
        "doc_id",
        (octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        "tokens.ids",
        (col("tokens.decoded") == coalesce("text", lit("")).cast("binary")).alias(
            "round_trips"
        ),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result under ``output_dir`` (default: the checkpoint directory)."""
    base_dir = output_dir or scratch_folder(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = f"{base_dir}/{name}"
        if not list_completed_outputs(spark, stage_dir):
            stage(spark, docs, sf_dir).write.parquet(f"{stage_dir}/{uuid.uuid4().hex}")
        docs = spark.read.parquet(
            f"{stage_dir}/{list_completed_outputs(spark, stage_dir)[0]}"
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and turn it into token ids."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    result = run(
        create_session_builder("corpus-pipeline").getOrCreate(),
        arguments.data_dir,
        arguments.output_dir,
    )
    result.agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()
