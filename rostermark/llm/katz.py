"""Train a Katz backoff language model on a corpus of any size and score documents with it.

Text is tokenised on ASCII whitespace, only A-Z is lowercased, and one end token is appended. No training
n-grams are pruned. A model is a directory of Parquet tables::

    vocabulary/shard=S/    word ids (:mod:`rostermark.llm.vocabulary`)
    order=N/shard=S/       counts, totals and backoff weights (:mod:`rostermark.llm.katz_tables`)
    summary/               the unigram counts, and each order's discounts and most frequent contexts; written last

The tables are never broadcast. N-grams are shuffled to the shard that owns them, and those not found there
back off to the next lower order. Higher orders are processed one group of shards at a time, which bounds
shuffle storage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    lit,
    posexplode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from rostermark.llm.arrays import (
    RaggedArray,
    joined,
    splitmix64_mix,
    lookup_indices,
    records,
    find_run_offsets,
    offsets_to_run_ids,
    sort_hashes,
)
from rostermark.llm.exchange import (
    PACKET_SCHEMA,
    RECORDS_PER_SHARD,
    Exchange,
    BytePlaneCodec,
    rebatch_records,
    compute_shard_count,
)
from rostermark.llm.katz_tables import (
    MAX_DISCOUNTED_COUNT,
    NgramLevel,
    NgramShard,
    pack_entry_keys,
    hash_ngrams,
    compute_good_turing_discounts,
    compute_unigram_probabilities,
    compute_backoff_weights,
)
from rostermark.llm.runtime import ScratchTable, qualify_uri, map_batches, write_table
from rostermark.llm.vocabulary import START, Vocabulary, ngrams, tokenise
from rostermark.operators.joins import union_by_name
from rostermark.sources.filesystem import exists

# Maximum split contexts per order. The count threshold for splitting scales with the corpus to stay within it.
_MAX_SPLIT_CONTEXTS = 1 << 20
_LOOKUP_BATCH_SIZE = 200_000

_COUNT = ("count", "<i8")
_LOWER = ("lower", "<f8")
_ROW = ("row", "<i8")
_TERM_DTYPE = np.dtype([_ROW, ("log10", "<f8")])
_TABLE_SCHEMA = "shard long, contexts binary, entries binary"
_SPLIT_PART_SCHEMA = (
    "struct<context: long, total: long, lower: double, counts_of_counts: array<long>>"
)
_SHARD_COUNTS_SCHEMA = f"{_TABLE_SCHEMA}, counts_of_counts array<long>, frequent array<long>, split array<{_SPLIT_PART_SCHEMA}>"
_LEVEL_SCHEMA = "struct<contexts: array<long>, totals: array<long>, backoffs: array<double>, kept_shares: array<double>>"
_SUMMARY_SCHEMA = (
    f"shards long, counts array<long>, many array<long>, levels array<{_LEVEL_SCHEMA}>"
)


@dataclass(frozen=True)
class _ShardGroup:
    """A contiguous range of one level's shards that are processed together."""

    level: NgramLevel
    shards: range

    @classmethod
    def over(cls, level: NgramLevel, num_groups: int = 1) -> list[_ShardGroup]:
        size = -(-level.shards // max(num_groups, 1))
        return [
            cls(level, range(level.shards)[start : start + size])
            for start in range(0, level.shards, size)
        ]

    def select(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the n-grams in this group, and the index of each one's shard within ``shards``."""
        shard_ids = self.level.shard_of(grams)
        indices = np.flatnonzero(
            (shard_ids >= self.shards.start) & (shard_ids < self.shards.stop)
        )
        return indices, shard_ids[indices] - self.shards.start


def _merge_ngram_counts(ngram_counts: np.ndarray) -> np.ndarray:
    """Sum the counts into one record per n-gram, sorted in shard order (context hash, then last word)."""
    context_hashes, sort_order = sort_hashes(hash_ngrams(ngram_counts["words"][:, :-1]))
    keys = pack_entry_keys(
        offsets_to_run_ids(find_run_offsets(context_hashes)),
        ngram_counts["words"][:, -1].take(sort_order),
    )
    key_order = np.argsort(keys, kind="stable")
    sort_order = sort_order[key_order]
    run_starts = find_run_offsets(keys[key_order])[:-1]
    merged = ngram_counts.take(sort_order[run_starts])
    merged["count"] = np.add.reduceat(
        ngram_counts["count"].take(sort_order), run_starts
    )
    return merged


def _compute_counts_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(
        np.minimum(counts, MAX_DISCOUNTED_COUNT + 2), minlength=MAX_DISCOUNTED_COUNT + 3
    )


def _build_count_shard(
    level: NgramLevel, ngram_counts: np.ndarray, split_threshold: int
) -> dict:
    """Build an unweighted shard, along with its partial aggregates for the cross-shard statistics."""
    words = ngram_counts["words"]
    counts = ngram_counts["count"]
    codec = level.contexts(_LOWER)
    context_hashes = hash_ngrams(words[:, :-1])
    counts_by_context = RaggedArray(counts, find_run_offsets(context_hashes))
    run_starts = counts_by_context.bounds[:-1]
    lower_mass = (
        ngram_counts["lower"]
        if level.order > 2
        else compute_unigram_probabilities(level.vocabulary, words[:, -1])
    )
    context_hashes, lower_mass = context_hashes[run_starts], np.add.reduceat(
        lower_mass, run_starts
    )
    return {
        "contexts": codec.pack(
            records(
                codec.dtype,
                words=words[run_starts, :-1],
                size=counts_by_context.lengths,
                lower=lower_mass,
            )
        ),
        "entries": level.entries.pack(
            records(level.entries.dtype, word=words[:, -1], count=counts)
        ),
        "counts_of_counts": _compute_counts_of_counts(counts),
        "frequent": hash_ngrams(words[counts >= split_threshold]),
        "split": [
            (
                context_hashes[i],
                counts_by_context[i].sum(),
                lower_mass[i],
                _compute_counts_of_counts(counts_by_context[i]),
            )
            for i in np.flatnonzero(
                lookup_indices(context_hashes, level.split_contexts) >= 0
            )
        ],
    }


def _count_shard_group(
    encoded_df: DataFrame,
    group: _ShardGroup,
    lower_level: NgramLevel | None,
    split_threshold: int,
) -> DataFrame:
    """Count the group's n-grams and sum, per context, the lower-order probability of its words (``lower``).

    Above bigrams, each n-gram is first shuffled to the ``lower_level`` shard of its suffix to look that up.
    """
    level = group.level
    count_exchange = Exchange(
        "counts",
        level.grams(_COUNT, _LOWER) if lower_level else level.grams(_COUNT),
        len(group.shards),
    )
    suffix_exchange = Exchange("suffixes", level.grams(_COUNT), level.shards, lanes=1)
    arrow_schema = to_arrow_schema(DataType.fromDDL(_SHARD_COUNTS_SCHEMA))

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for grams, _, is_train in ngrams(batch, level.order, level.id_type):
            indices, _ = group.select(grams)
            grams = grams.take(indices[is_train[indices]], axis=0)
            exchange = suffix_exchange if lower_level else count_exchange
            hashes, sort_order = sort_hashes(hash_ngrams(grams))
            run_offsets = find_run_offsets(hashes)
            words = grams.take(sort_order[run_offsets[:-1]], axis=0)
            ngram_counts = records(
                exchange.codec.dtype, words=words, count=np.diff(run_offsets)
            )
            yield exchange.send(
                ngram_counts,
                lower_level.shard_of(words) if lower_level else group.select(words)[1],
            )

    def add_lower_order_probs(
        shard_id: int, arrays: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        table = NgramShard(lower_level, shard_id)
        for chunk in rebatch_records(arrays, _LOOKUP_BATCH_SIZE):
            words, (_, lower_probs) = chunk["words"], table.look_up(
                chunk["words"][:, 1:]
            )
            ngram_counts = records(
                count_exchange.codec.dtype,
                words=words,
                count=chunk["count"],
                lower=lower_probs,
            )
            yield count_exchange.send(ngram_counts, group.select(words)[1])

    def aggregate_shard(
        shard_index: int, arrays: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        ngram_counts = np.empty(0, count_exchange.codec.dtype)
        for chunk in rebatch_records(arrays, 2 * RECORDS_PER_SHARD):
            ngram_counts = _merge_ngram_counts(joined([ngram_counts, chunk]))
        row = {"shard": group.shards[shard_index]} | _build_count_shard(
            level, ngram_counts, split_threshold
        )
        yield pa.RecordBatch.from_pylist([row], arrow_schema)

    packets = map_batches(
        encoded_df.select("block", "learn", "lengths", "ids"),
        count_batch,
        PACKET_SCHEMA,
    )
    return count_exchange.receive(
        (
            suffix_exchange.receive(packets, add_lower_order_probs, PACKET_SCHEMA)
            if lower_level
            else packets
        ),
        aggregate_shard,
        _SHARD_COUNTS_SCHEMA,
    )


def _with_split_weights(level: NgramLevel, counts_df: DataFrame) -> NgramLevel:
    """Return the level with its split contexts' totals and backoff weights, aggregated across all shards."""
    discount_mass = sum(
        col("counts_of_counts")[count] * count * (1 - ratio)
        for count, ratio in enumerate(level.kept_shares)
    )
    aggregated_df = (
        counts_df.select(inline("split"))
        .groupBy("context")
        .agg(F.sum("total"), F.sum(discount_mass), F.sum("lower"))
    )
    contexts, *sums = (column.to_numpy() for column in aggregated_df.toArrow().columns)
    totals, backoffs = compute_backoff_weights(*sums)
    return replace(
        level, split_contexts=contexts, split_totals=totals, split_backoffs=backoffs
    )


def _compute_shard_weights(
    level: NgramLevel, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for row in batch.to_pylist():
        contexts = level.contexts(_LOWER).unpack(row["contexts"])
        codec = level.weighted_contexts
        total, backoff = compute_backoff_weights(
            *level.totals(contexts, level.entries.unpack(row["entries"])),
            contexts["lower"],
        )
        indices = lookup_indices(hash_ngrams(contexts["words"]), level.split_contexts)
        is_split = indices >= 0
        total[is_split], backoff[is_split] = (
            level.split_totals[indices[is_split]],
            level.split_backoffs[indices[is_split]],
        )
        weighted = records(
            codec.dtype,
            words=contexts["words"],
            size=contexts["size"],
            total=total,
            backoff=backoff,
        )
        yield pa.RecordBatch.from_pylist([row | {"contexts": codec.pack(weighted)}])


def _train_level(
    encoded_df: DataFrame,
    path: str,
    level: NgramLevel,
    lower_level: NgramLevel | None,
    split_threshold: int,
) -> tuple:
    """Train and write one order's table. Return the level with its discounts, and its frequent n-gram hashes."""
    groups = _ShardGroup.over(level, 2 * level.order - 3)
    count_tables = [
        ScratchTable(
            _count_shard_group(encoded_df, group, lower_level, split_threshold),
            "ngram-counts",
        )
        for group in groups
    ]
    counts_df = union_by_name(table.rows for table in count_tables)
    *counts_of_counts, frequent_hashes = counts_df.agg(
        *(
            coalesce(F.sum(col("counts_of_counts")[count]), lit(0))
            for count in range(MAX_DISCOUNTED_COUNT + 2)
        ),
        flatten(collect_list(when(F.size("frequent") > 0, col("frequent")))),
    ).first()
    level = replace(level, kept_shares=compute_good_turing_discounts(counts_of_counts))

    columns = ["shard", "contexts", "entries"]
    level = _with_split_weights(level, counts_df)
    for table in count_tables:
        write_table(
            map_batches(
                table.rows.select(columns),
                partial(_compute_shard_weights, level),
                _TABLE_SCHEMA,
            ),
            path,
            "shard",
        )
        table.discard()
    return level, frequent_hashes


def _count_total_tokens(blocks: DataFrame, learnt_only: bool = False) -> int:
    documents = blocks.select(inline(arrays_zip("lengths", "learn")))
    return (documents.where("learn") if learnt_only else documents).agg(
        F.sum("lengths")
    ).first()[0] or 0


@dataclass(frozen=True)
class _BackoffScorer:
    """Runs the backoff recursion: each step scores the n-grams seen at its order and backs off for the rest."""

    levels: list[NgramLevel]
    terms: Exchange

    def questions(self, group: _ShardGroup) -> Exchange:
        num_salts = max(self.terms.shards // group.level.shards, 1)
        return Exchange(
            f"order {group.level.order}",
            group.level.grams(_ROW),
            len(group.shards),
            num_salts,
        )

    def ask(
        self, group: _ShardGroup, grams: np.ndarray, row_ids: np.ndarray
    ) -> pa.RecordBatch:
        (indices, shard_indices), exchange = group.select(grams), self.questions(group)
        return exchange.send(
            records(
                exchange.codec.dtype,
                words=grams.take(indices, axis=0),
                row=row_ids[indices],
            ),
            shard_indices,
        )

    def begin(
        self, group: _ShardGroup, batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        for grams, row_ids, _ in ngrams(batch, group.level.order, group.level.id_type):
            yield self.ask(group, grams, row_ids)

    def step(self, group: _ShardGroup, packets: DataFrame) -> DataFrame:
        def score_shard(
            shard_index: int, arrays: Iterator[np.ndarray]
        ) -> Iterator[pa.RecordBatch]:
            table = NgramShard(group.level, group.shards[shard_index])
            for chunk in rebatch_records(arrays, _LOOKUP_BATCH_SIZE):
                (seen, factors), run_starts = (
                    table.look_up(chunk["words"]),
                    find_run_offsets(chunk["row"])[:-1],
                )
                if group.level.order == 2:
                    factors[~seen] *= compute_unigram_probabilities(
                        group.level.vocabulary, chunk["words"][~seen, -1]
                    )
                else:
                    [lower_group] = _ShardGroup.over(self.levels[group.level.order - 3])
                    yield self.ask(
                        lower_group, chunk["words"][~seen, 1:], chunk["row"][~seen]
                    )
                terms = records(
                    _TERM_DTYPE,
                    row=chunk["row"][run_starts],
                    log10=np.add.reduceat(np.log10(factors), run_starts),
                )
                yield self.terms.send(terms, splitmix64_mix(terms["row"] >> 8))

        return ScratchTable(
            self.questions(group).receive(packets, score_shard, PACKET_SCHEMA),
            "ngram-lookups",
        ).rows

    def scores(self, encoded_df: DataFrame) -> DataFrame:
        """Return the log10 probability of each document, keyed by ``row``."""

        def sum_log_probs(
            _: int, arrays: Iterator[np.ndarray]
        ) -> Iterator[pa.RecordBatch]:
            terms = joined(arrays)
            row_ids, inverse_indices = np.unique(terms["row"], return_inverse=True)
            yield pa.record_batch(
                {"row": row_ids, "score": np.bincount(inverse_indices, terms["log10"])}
            )

        blocks = encoded_df.select("block", "learn", "lengths", "ids")
        packets = union_by_name(
            self.step(
                group, map_batches(blocks, partial(self.begin, group), PACKET_SCHEMA)
            )
            for group in _ShardGroup.over(self.levels[-1], len(self.levels))
        )
        for level in reversed(self.levels[:-1]):
            packets = packets.union(self.step(*_ShardGroup.over(level), packets))
        return self.terms.receive(packets, sum_log_probs, "row long, score double")


class KatzModel:
    """A Katz backoff model loaded from the ``model_dir`` written by :func:`train_and_score`."""

    def __init__(self, spark: SparkSession, model_dir: str) -> None:
        num_shards, counts, words_per_count, levels = spark.read.parquet(
            f"{model_dir}/summary"
        ).first()
        uri = qualify_uri(spark, model_dir)
        to_int64 = partial(np.array, dtype=np.int64)
        self.vocabulary = Vocabulary(
            f"{uri}/vocabulary", num_shards, to_int64(counts), to_int64(words_per_count)
        )
        self.levels = [
            NgramLevel(
                f"{uri}/order={order}",
                order,
                self.vocabulary,
                to_int64(split_contexts),
                *rest,
            )
            for order, (split_contexts, *rest) in enumerate(levels, start=2)
        ]

    def score(self, documents: DataFrame) -> DataFrame:
        """Score new documents, returning the same columns as :func:`train_and_score`."""
        return self.score_encoded(
            self.vocabulary.encode(tokenise(documents, lit(False)))
        )

    def score_encoded(self, encoded_df: DataFrame) -> DataFrame:
        """Score documents that are already encoded with this model's vocabulary."""
        term_exchange = Exchange(
            "terms",
            BytePlaneCodec(_TERM_DTYPE),
            compute_shard_count(_count_total_tokens(encoded_df)),
        )
        fields = arrays_zip("doc_ids", "learn", "lengths", "n_known", "log_counts")
        documents = encoded_df.select(
            "block", posexplode(fields).alias("place", "document")
        )
        documents = documents.select(
            (col("block") + col("place")).alias("row"), "document.*"
        )
        log_denominator = math.log10(self.vocabulary.tokens + self.vocabulary.size + 1)
        return documents.join(
            _BackoffScorer(self.levels, term_exchange).scores(encoded_df), "row"
        ).select(
            col("doc_ids").alias("doc_id"),
            (~col("learn")).alias("held_out"),
            col("lengths").alias("n_tokens"),
            "n_known",
            lit(self.vocabulary.tokens).cast("long").alias("train_tokens"),
            (col("log_counts") - col("lengths") * log_denominator).alias("base_score"),
            "score",
        )


def train_and_score(
    documents: DataFrame,
    is_train: Column,
    model_dir: str,
    order: int = 3,
    shard_tokens: int = RECORDS_PER_SHARD,
) -> DataFrame:
    """Train on the rows matching ``is_train``, save to a new ``model_dir`` on shared storage, and score all rows.

    Returns each row's ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (baseline log10 probability under add-one smoothed unigrams) and
    ``score`` (log10 probability under the model, which maps all out-of-vocabulary words to one unknown token).

    A null or empty text yields only the end token. Each row is a document, so duplicate rows are all counted, and
    ids, including nulls, are passed through unchanged. Other columns are ignored. With no training data, every
    token is unknown and scores are zero. Empty input produces an empty result.
    """
    if order < 2:
        raise ValueError("the order must be at least 2")
    spark = documents.sparkSession
    if exists(spark, f"{model_dir}/vocabulary"):
        raise FileExistsError(f"{model_dir} already holds a model or part of one")
    blocks = tokenise(documents, is_train)
    train_tokens = _count_total_tokens(blocks.rows, learnt_only=True)
    num_shards = compute_shard_count(train_tokens, shard_tokens)
    split_threshold = max(shard_tokens // 8, train_tokens // _MAX_SPLIT_CONTEXTS)
    vocabulary = Vocabulary.build(blocks.rows, f"{model_dir}/vocabulary", num_shards)
    encoded_df = vocabulary.encode(blocks)

    level = None
    frequent_hashes = hash_ngrams(vocabulary.ids_from(split_threshold)[:, None])
    levels = []
    for n in range(2, order + 1):
        path = f"{model_dir}/order={n}"
        start_context = hash_ngrams(np.full((1, n - 1), START))
        untrained = NgramLevel(
            qualify_uri(spark, path),
            n,
            vocabulary,
            np.array([*start_context, *frequent_hashes], np.int64),
        )
        level, frequent_hashes = _train_level(
            encoded_df, path, untrained, level, split_threshold
        )
        split_stats = (level.split_contexts, level.split_totals, level.split_backoffs)
        levels.append((*(values.tolist() for values in split_stats), level.kept_shares))
    summary = (num_shards, vocabulary.counts.tolist(), vocabulary.many.tolist(), levels)
    spark.createDataFrame([summary], _SUMMARY_SCHEMA).write.parquet(
        f"{model_dir}/summary"
    )
    return KatzModel(spark, model_dir).score_encoded(encoded_df)
