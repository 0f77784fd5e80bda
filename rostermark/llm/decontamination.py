"""Benchmark contamination detection in documents, using word-level Wu-Manber search."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    sha2,
    sort_array,
    struct,
    unhex,
)

from rostermark.llm.arrays import (
    RaggedArray,
    merge_spans,
    lookup_indices,
    concat_ranges,
)
from rostermark.llm.runtime import make_batch_udf, scratch_folder, write_table
from rostermark.llm.words import ALPHANUMERIC, split_words
from rostermark.llm.wu_manber import WuManber
from rostermark.operators.joins import join_summary

WINDOW_WORDS = 10
BLOCK_BYTES = 4 * 1024 * 1024

_OVERLAP_SCHEMA = "struct<n_words: long, n_hit: long, starts: array<long>, ends: array<long>, item_ids: array<string>>"
_HITS_SCHEMA = (
    "digest binary, starts array<long>, ends array<long>, item_ids array<string>"
)
_HIT_ARRAY_COLUMNS = ("starts", "ends", "item_ids")


class _BenchmarkBlock:
    """A block of benchmark items. Each worker builds the block's search tables once."""

    def __init__(self, items: list[tuple[str | None, str]], window: int) -> None:
        self._items, self._window = items, window

    @cached_property
    def _tables(self) -> tuple[pa.Array, list[tuple[WuManber, RaggedArray]]]:
        """The block's vocabulary, plus a matcher and a pattern-to-items index for each window length."""
        words = split_words(
            pa.array([text for _, text in self._items], pa.string()), ALPHANUMERIC
        )
        encoded_words = words.spellings.to_binary().dictionary_encode()
        word_ids = encoded_words.indices.to_numpy()
        word_counts = np.diff(words.bounds)
        window_lengths = np.minimum(word_counts, self._window)
        matchers = []
        # Short items get separate tables, because a table's shortest pattern limits all of its shifts.
        for length in np.unique(window_lengths[window_lengths > 0]):
            item_indices = np.flatnonzero(window_lengths == length)
            window_counts = word_counts[item_indices] - length + 1
            ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, length)[
                concat_ranges(words.bounds[item_indices], window_counts)
            ]
            patterns, pattern_ids = np.unique(ngrams, axis=0, return_inverse=True)
            pairs = np.unique(
                pattern_ids.reshape(-1) << 32 | np.repeat(item_indices, window_counts)
            )
            matchers.append(
                (
                    WuManber(patterns),
                    RaggedArray.of_owners(
                        pairs & 0xFFFFFFFF, pairs >> 32, len(patterns)
                    ),
                )
            )
        return encoded_words.dictionary, matchers

    def search(
        self, texts: pa.Array, starts: RaggedArray, ends: RaggedArray
    ) -> pa.Array:
        """Return each text's overlap with this block, merging in the spans from previous blocks."""
        vocabulary, matchers = self._tables
        words = split_words(texts, ALPHANUMERIC)
        word_ids = lookup_indices(words.spellings.to_binary(), vocabulary)
        spans = [(starts.owners, starts.values, ends.values)]
        hits = [np.empty(0, np.int64)]
        for matcher, items_by_pattern in matchers:
            for positions, pattern_ids in matcher.search(word_ids):
                row_ids = np.searchsorted(words.bounds, positions, "right") - 1
                in_bounds = positions + matcher.length <= words.bounds[row_ids + 1]
                row_ids, pattern_ids, offsets = (
                    row_ids[in_bounds],
                    pattern_ids[in_bounds],
                    (positions - words.bounds[row_ids])[in_bounds],
                )
                spans.append(merge_spans(row_ids, offsets, offsets + matcher.length))
                row_pattern_pairs = np.unique(row_ids << 32 | pattern_ids)
                matched_items = items_by_pattern.take(row_pattern_pairs & 0xFFFFFFFF)
                hits.append(
                    np.unique(
                        (row_pattern_pairs >> 32)[matched_items.owners] << 32
                        | matched_items.values
                    )
                )

        row_ids, span_starts, span_ends = merge_spans(*map(np.concatenate, zip(*spans)))
        span_starts, span_ends = (
            RaggedArray.of_owners(values, row_ids, len(texts))
            for values in (span_starts, span_ends)
        )
        hits = np.unique(np.concatenate(hits))
        item_ids = pa.array([item_id for item_id, _ in self._items], pa.string()).take(
            hits & 0xFFFFFFFF
        )
        fields = {
            "n_words": pa.array(np.diff(words.bounds)),
            "n_hit": pa.array(
                span_starts.sums(span_ends.values - span_starts.values).astype(np.int64)
            ),
            "starts": span_starts.to_lists(),
            "ends": span_ends.to_lists(),
            "item_ids": RaggedArray.of_owners(
                item_ids, hits >> 32, len(texts)
            ).to_lists(),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str | None, str]]]:
    """Yield one or more blocks of items, each at most ``block_bytes``. An oversized item gets its own block."""
    items_df = benchmark.where(col("text").isNotNull()).select(
        col("item_id").cast("string"), "text"
    )
    block, current_bytes = [], 0
    for item_id, text in items_df.distinct().toLocalIterator():
        item_bytes = len(text.encode()) + len(item_id or "") + 1
        if block and current_bytes + item_bytes > block_bytes:
            yield block
            block, current_bytes = [], 0
        block.append((item_id, text))
        current_bytes += item_bytes
    yield block


def _search_block(df: DataFrame, block: _BenchmarkBlock) -> DataFrame:
    """Add a ``found`` column with the block's matches in ``row.text``, merging in the spans from ``before``."""
    broadcast_block = df.sparkSession.sparkContext.broadcast(block)

    def search_batch(batch: pa.Array) -> pa.Array:
        texts, starts, ends = batch.flatten()
        return broadcast_block.value.search(
            texts, RaggedArray.of_lists(starts), RaggedArray.of_lists(ends)
        )

    udf_input = struct("row.text", "before.starts", "before.ends")
    return df.withColumn(
        "found", make_batch_udf(search_batch, _OVERLAP_SCHEMA)(udf_input)
    )


def _with_digest(df: DataFrame) -> DataFrame:
    return df.withColumn("digest", unhex(sha2("row.text", 256)))


def _write_hits(results_df: DataFrame, hits_dir: str) -> None:
    """Append one narrow row for each distinct text with at least one hit."""
    hits_df = _with_digest(results_df.where(col("found.n_hit") > 0))
    write_table(
        hits_df.select(
            "digest", *(f"found.{name}" for name in _HIT_ARRAY_COLUMNS)
        ).distinct(),
        hits_dir,
    )


def _with_stored_hits(df: DataFrame, hits_dir: str) -> DataFrame:
    """Set ``before`` to the aggregated stored hits for each row's text, which has at most one entry per block."""
    stored_df = df.sparkSession.read.schema(_HITS_SCHEMA).parquet(hits_dir)
    previous_hits = struct(
        *(flatten(collect_list(name)).alias(name) for name in _HIT_ARRAY_COLUMNS)
    )
    hits_df = stored_df.groupBy("digest").agg(previous_hits.alias("before"))
    return join_summary(_with_digest(df.select("row")), hits_df, ["digest"])


def with_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    output: str = "overlap",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a column with the overlap between each row's ``text`` and the ``benchmark`` items (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters. Every n-gram of ``window`` words in an item
    is a search pattern; shorter items must match in full. The ``output`` struct replaces any existing column of
    that name and contains ``n_words``, ``n_hit`` (words covered by a match), the ``starts`` and exclusive ``ends``
    of the matched word spans, and the distinct matching ``item_ids``, sorted as strings.

    Rows are evaluated independently, so duplicate rows and null ids are preserved. A null or empty text has no
    words. An item without words matches nothing. An item with a null id counts towards the spans but is omitted
    from ``item_ids``.

    The benchmark is broadcast in blocks of ``block_bytes``, with one scan of the texts per block. A single block
    needs no shuffle. With multiple blocks, every pass but the last writes only its hits, which are attached to
    the rows in a single join, so the corpus is never rewritten.
    """
    df = documents.select(
        struct("*").alias("row"), lit(None).cast(_OVERLAP_SCHEMA).alias("before")
    )
    blocks = (
        _BenchmarkBlock(items, window)
        for items in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    block, hits_dir = next(blocks), None
    for next_block in blocks:
        hits_dir = hits_dir or scratch_folder(documents.sparkSession, "benchmark-hits")
        _write_hits(_search_block(df, block), hits_dir)
        block = next_block
    results_df = _search_block(
        _with_stored_hits(df, hits_dir) if hits_dir else df, block
    )
    item_ids = array_union("found.item_ids", coalesce("before.item_ids", array()))
    overlap = col("found").withField("item_ids", sort_array(array_compact(item_ids)))
    return results_df.select(col("row").withField(output, overlap).alias("row")).select(
        "row.*"
    )
