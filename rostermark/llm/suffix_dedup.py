"""Exact substring deduplication using a distributed, longest-common-prefix (LCP) aware merge sort of suffixes.

1. Only anchored suffixes are sorted (:mod:`rostermark.llm.anchors`), excluding those whose seed occurs only once.
2. Each task sorts its suffixes and shuffles them as front-coded runs, bucketed by their leading bytes.
3. Each bucket merges its runs with a loser tree that skips known common prefixes and also produces the LCP
   array (:mod:`rostermark.llm.suffix_runs`), from which duplicate spans are derived.
4. The spans are joined back to their documents.

Equal keys are deduplicated map-side and only the first document's suffixes are shuffled, so duplicates never
skew a bucket. A hot seed that occurs in many different contexts is replaced by its full windows, which are
distributed across all buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rostermark.llm.anchors import AnchorSelector, hash_bytes
from rostermark.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    merge_spans,
    concat_ranges,
    records,
)
from rostermark.llm.census import (
    DOCUMENT_FIELDS,
    DOCUMENT_KEY,
    Corpus,
    HotKeys,
    group_by_document,
    hash_document_keys,
    is_singleton,
    profile_key_frequencies,
)
from rostermark.llm.exchange import (
    PACKET_SCHEMA,
    Exchange,
    BytePlaneCodec,
    rebatch_records,
    compute_shard_count,
)
from rostermark.llm.runtime import ScratchTable, map_batches
from rostermark.llm.suffix_runs import (
    FrontCoding,
    compute_lcp_array,
    merge_runs,
    argsort_keys,
)

MIN_BYTES = 50
HOT_SEED_THRESHOLD = 10_000
SUFFIXES_PER_BUCKET = 500_000

# The hot-seed threshold scales with corpus size so that at most this many seeds are hot (32 MB in total).
_MAX_HOT_SEEDS = 1 << 22
_SUFFIX_BATCH_SIZE = 200_000
_POSITION_DTYPE = np.dtype([*DOCUMENT_FIELDS, ("position", "<i4")])
_SPAN_DTYPE = np.dtype([*DOCUMENT_FIELDS, ("start", "<i4"), ("end", "<i4")])
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, starts array<long>, ends array<long>, kept binary"
)


def _merge_document_spans(spans: np.ndarray) -> np.ndarray:
    """Merge each document's spans into sorted, maximal contiguous spans."""
    spans, doc_offsets = group_by_document(spans)
    first_indices, starts, ends = merge_spans(
        np.repeat(doc_offsets[:-1], np.diff(doc_offsets)), spans["start"], spans["end"]
    )
    return records(
        _SPAN_DTYPE,
        start=starts,
        end=ends,
        doc=spans["doc"][first_indices],
        tag=spans["tag"][first_indices],
    )


@dataclass(frozen=True)
class _SuffixSort:
    """The map-side sort and reduce-side merge of the distributed suffix sort."""

    anchoring: AnchorSelector
    hot_seeds: HotKeys
    runs: Exchange
    spans: Exchange

    def sort_locally(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = RaggedArray.of_bytes(batch["text"])
        anchors = self.anchoring.anchors(texts)
        repeated_anchors = anchors.values[~is_singleton(anchors, batch["lone"])]
        is_window_start = np.zeros(len(texts.values), bool)
        for suffixes, positions, duplicate_spans in self._sorted(
            batch, texts, repeated_anchors, look_back=True
        ):
            seed_hashes = hash_bytes(texts.values, positions, self.anchoring.seed)
            is_hot = self.hot_seeds.among(seed_hashes)
            min_offsets, max_offsets = self.anchoring.offsets(suffixes["key"][is_hot])
            is_window_start[
                concat_ranges(
                    positions[is_hot] - max_offsets,
                    np.maximum(max_offsets - min_offsets + 1, 0),
                )
            ] = True
            yield from (
                duplicate_spans,
                self.runs.send(suffixes[~is_hot], seed_hashes[~is_hot]),
            )
        for suffixes, positions, duplicate_spans in self._sorted(
            batch, texts, np.flatnonzero(is_window_start), look_back=False
        ):
            yield from (
                duplicate_spans,
                self.runs.send(
                    suffixes, hash_bytes(texts.values, positions, self.anchoring.length)
                ),
            )

    def merge_bucket(
        self, _: int, runs: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        merged = merge_runs(list(runs))
        group_starts, group_ids, first_docs = self._equal_keys(merged)
        min_offsets, max_offsets = self.anchoring.repeated_offsets(
            merged["key"][group_starts], merged["lcp"][group_starts], first_docs
        )
        min_offsets = min_offsets[group_ids]
        max_offsets = max_offsets[group_ids]
        is_duplicate = merged["doc"] > first_docs[group_ids]
        min_offsets[is_duplicate], max_offsets[is_duplicate] = self.anchoring.offsets(
            merged["key"][is_duplicate]
        )
        yield self._removal(merged, min_offsets, max_offsets)

    def _sorted(
        self,
        batch: pa.RecordBatch,
        texts: RaggedArray,
        all_positions: np.ndarray,
        look_back: bool,
    ) -> Iterator[tuple]:
        """Sort in chunks, yielding the suffixes of each key's first document, their positions and duplicate spans."""
        for chunk_start in range(0, len(all_positions), _SUFFIX_BATCH_SIZE):
            positions = all_positions[chunk_start : chunk_start + _SUFFIX_BATCH_SIZE]
            row_indices = np.searchsorted(texts.bounds, positions, "right") - 1
            keys = self.anchoring.keys(texts, row_indices, positions, look_back)
            order = argsort_keys(keys)
            positions, row_indices, keys = (
                positions[order],
                row_indices[order],
                keys[order],
            )
            fields = {
                name: batch[name].to_numpy()[row_indices] for name in DOCUMENT_KEY
            }
            fields |= {
                "position": positions - texts.bounds[row_indices],
                "key": keys,
                "lcp": compute_lcp_array(keys),
            }
            suffixes = records(self.runs.codec.dtype, **fields)
            _, group_ids, first_docs = self._equal_keys(suffixes)
            is_duplicate = suffixes["doc"] > first_docs[group_ids]
            duplicate_spans = self._removal(
                suffixes[is_duplicate], *self.anchoring.offsets(keys[is_duplicate])
            )
            yield suffixes[~is_duplicate], positions[~is_duplicate], duplicate_spans

    def _equal_keys(self, run: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group a sorted run by key. Return group start indices, per-record group ids and each group's minimum ``doc``."""
        is_new_key = run["lcp"] < self.anchoring.key_width
        group_starts = np.flatnonzero(is_new_key)
        return (
            group_starts,
            np.cumsum(is_new_key) - 1,
            np.minimum.reduceat(run["doc"], group_starts),
        )

    def _removal(
        self, suffixes: np.ndarray, min_offsets: np.ndarray, max_offsets: np.ndarray
    ) -> pa.RecordBatch:
        """Build shuffle packets of the spans covered by the windows in each offset range.

        All of a suffix's windows contain its seed, so they form one contiguous span.
        """
        position = suffixes["position"]
        bounds = {
            "start": position - max_offsets,
            "end": position - min_offsets + self.anchoring.length,
        }
        spans = _merge_document_spans(
            records(_SPAN_DTYPE, doc=suffixes["doc"], tag=suffixes["tag"], **bounds)[
                min_offsets <= max_offsets
            ]
        )
        return self.spans.send(spans, hash_document_keys(spans))


def _group_spans_by_document(
    _: int, parts: Iterator[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    spans = np.empty(0, _SPAN_DTYPE)
    for chunk in rebatch_records(parts):
        spans = _merge_document_spans(np.concatenate([spans, chunk]))
    spans, doc_offsets = group_by_document(spans)
    span_columns = {
        f"{field}s": RaggedArray(spans[field].astype(np.int64), doc_offsets).to_lists()
        for field in ("start", "end")
    }
    yield pa.record_batch(
        {name: spans[name][doc_offsets[:-1]] for name in DOCUMENT_KEY} | span_columns
    )


def _remove_spans(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    texts = RaggedArray.of_bytes(batch["text"])
    starts = RaggedArray.of_lists(batch["starts"])
    ends = RaggedArray.of_lists(batch["ends"])
    bounds = (
        np.stack([starts.values, ends.values], axis=1)
        + texts.bounds[starts.owners, None]
    )
    segment_lengths = np.diff(bounds.reshape(-1), prepend=0, append=len(texts.values))
    retained_bytes = texts.values[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    lengths = texts.lengths - starts.sums(ends.values - starts.values).astype(np.int64)
    yield pa.record_batch(
        {"doc_id": batch["doc_id"].cast(pa.int64()), "n_bytes": texts.lengths}
        | {
            "starts": starts.to_lists(),
            "ends": ends.to_lists(),
            "kept": RaggedArray(
                retained_bytes, lengths_to_offsets(lengths)
            ).to_binary(),
        }
    )


def deduplicate_substrings(
    documents_df: DataFrame,
    min_bytes: int = MIN_BYTES,
    hot_seed_threshold: int = HOT_SEED_THRESHOLD,
    bucket_suffixes: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the ``starts`` and exclusive ``ends`` of the
    maximal removed spans, and the remaining UTF-8 bytes in ``kept``. A span boundary may split a multi-byte
    character. Substrings are matched against the original input and never cross document boundaries. Text
    repeated only within a single document is preserved.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and null ids
    sort last. Other columns are ignored, and an empty input gives an empty result. ``hot_seed_threshold`` and
    ``bucket_suffixes`` only tune performance and do not affect the result.
    """
    if not 8 <= min_bytes <= 4_096:
        raise ValueError("min_bytes must be between 8 and 4096")
    corpus = Corpus.of(documents_df)
    anchor_selector = AnchorSelector(min_bytes)

    def compute_seed_hashes(column: pa.Array) -> RaggedArray:
        texts = RaggedArray.of_bytes(column)
        return anchor_selector.seed_hashes(texts, anchor_selector.anchors(texts))

    estimated_anchors = 2 * corpus.n_bytes // (anchor_selector.slack + 2)
    flagged_df, hot_seeds = profile_key_frequencies(
        corpus,
        compute_seed_hashes,
        estimated_anchors,
        max(hot_seed_threshold, corpus.n_bytes // _MAX_HOT_SEEDS),
    )
    run_exchange = Exchange(
        "runs",
        FrontCoding(anchor_selector.key_width, _POSITION_DTYPE),
        compute_shard_count(estimated_anchors, bucket_suffixes),
    )
    span_exchange = Exchange(
        "spans", BytePlaneCodec(_SPAN_DTYPE), compute_shard_count(estimated_anchors)
    )
    sorter = _SuffixSort(anchor_selector, hot_seeds, run_exchange, span_exchange)

    map_output = ScratchTable(
        map_batches(flagged_df, sorter.sort_locally, PACKET_SCHEMA), "suffix-runs"
    )
    packets_df = map_output.rows.union(
        run_exchange.receive(map_output.rows, sorter.merge_bucket, PACKET_SCHEMA)
    )
    spans_df = span_exchange.receive(
        packets_df,
        _group_spans_by_document,
        "doc long, tag long, starts array<long>, ends array<long>",
    )
    spans_df = ScratchTable(spans_df, "repeats").rows
    map_output.discard()
    return map_batches(
        corpus.texts.join(spans_df, DOCUMENT_KEY, "left"), _remove_spans, _RESULT_SCHEMA
    )
