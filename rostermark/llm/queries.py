"""Queries that run each operator on a full table and summarise its output as counts and digests.

Every query takes ``(spark, data_dir)``. The directory holds the Parquet tables ``documents`` (doc_id, text),
``embeddings`` (vec_id, embedding), ``benchmark`` (item_id, text) and ``labels`` (doc_id, toxic).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from rostermark.llm.byte_bpe import ByteBpe
from rostermark.llm.decontamination import with_benchmark_overlap
from rostermark.llm.jaccard_join import JaccardJoin
from rostermark.llm.katz import train_and_score
from rostermark.llm.runtime import ScratchTable, scratch_folder, resolve_tokenizer_path
from rostermark.llm.secret_scan import BASE_RULES, with_secrets
from rostermark.llm.suffix_dedup import deduplicate_substrings
from rostermark.llm.token_counts import token_count
from rostermark.llm.token_store import read_token_store, write_token_store
from rostermark.llm.toxicity import fit_toxicity
from rostermark.llm.vector_search import build_index, quantise, top_k

CONTEXT_TOKENS = 2_048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _count(items: Column) -> Column:
    return size(items).cast("long")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    tokens = ByteBpe.load(resolve_tokenizer_path("byte_bpe_50k.tiktoken")).round_trip(
        "text"
    )
    encoded_df = _read_texts(spark, data_dir).withColumn("tokens", tokens)
    return encoded_df.select(
        "doc_id",
        (octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        sha2("tokens.ids", 256).alias("ids_sha256"),
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to a token store and read back each one's offset, token count and token id checksum."""
    store_path = scratch_folder(spark, "token-store")
    write_token_store(
        _read_texts(spark, data_dir),
        store_path,
        resolve_tokenizer_path("byte_bpe_50k.json"),
    )
    return read_token_store(spark, store_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by quantised inner product for each ``vec_id`` divisible by 20."""
    vectors_df = ScratchTable(
        quantise(read_table(spark, data_dir, "embeddings")), "vectors"
    ).rows
    return top_k(
        build_index(vectors_df), vectors_df.where(col("vec_id") % 20 == 0), k=20
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of documents linked by Jaccard similarity >= 0.85 on four-word shingles."""
    return JaccardJoin(
        _read_texts(spark, data_dir), width=4, threshold=0.85
    ).components()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in 50+ byte passages repeated from an earlier document, and hash the rest."""
    return deduplicate_substrings(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        _count(col("starts")).alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarise the matching items."""
    overlap_df = with_benchmark_overlap(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        _count(col("overlap.item_ids")).alias("n_items"),
        sha2(array_join("overlap.item_ids", ","), 256).alias("items_sha256"),
        (col("overlap.n_hit") > 0).alias("contaminated"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and word-level BPE tokens, and whether it exceeds the context window."""
    counts_df = _read_texts(spark, data_dir).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        token_count("text", resolve_tokenizer_path("word_bpe_49k.json")).alias(
            "n_tokens"
        ),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz trigram model trained on six of seven folds."""
    return train_and_score(
        _read_texts(spark, data_dir),
        ~in_fold(2, 7),
        scratch_folder(spark, "katz-model"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for secrets with a new ledger and return each document's base-rule counts and digest, plus all spans."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return with_secrets(
        _read_texts(spark, data_dir), scratch_folder(spark, "secret-ledger")
    ).select(
        "doc_id",
        *(_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding one of five folds out of training for evaluation."""
    documents_df = _read_texts(spark, data_dir)
    is_held_out = in_fold(0, 5)
    model = fit_toxicity(
        documents_df, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    scored_df = documents_df.select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))
