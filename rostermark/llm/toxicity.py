"""Toxicity scoring with two Kneser-Ney language models, trained on toxic and ordinary (non-toxic) text.

The score increases with the per-word log-likelihood ratio of the two models, so length alone does not affect it.

Most words are too rare to have reliable per-class counts, and their noise would overwhelm the few informative
ones. A *term* (a word or its stem) therefore only gets its own counts if its document frequency is significantly
higher in the toxic class. All other terms back off to counts pooled with terms of similar significance, or of
none. Training examples use leave-one-out significance, so the pooled counts generalise to unseen text. The
lowest order of each model backs off to the combined counts of both classes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, posexplode, struct, xxhash64

from rostermark.functions.columns import ColumnOrName
from rostermark.llm.arrays import RaggedArray, splitmix64_mix, lookup_indices
from rostermark.llm.kneser_ney import KneserNey
from rostermark.llm.runtime import ScratchTable, make_batch_udf, map_batches
from rostermark.llm.words import ALPHANUMERIC, shingle_sets, split_words

SAMPLE_ROWS = 40_000
NGRAM_ORDER = 2

# Term lengths in bytes: the whole word (None), followed by its stems.
_TERM_BYTES = (None, 6, 4)
# The significance threshold, as a log-likelihood ratio, for each shared symbol.
_GRADE_THRESHOLDS = (3, 5, 7, 9)
_START = 0
_NEUTRAL = 1
_FIRST_OWN = len(_GRADE_THRESHOLDS) + 2
_MIN_ODDS_RATIO = 4
_NUM_MINHASHES = 3
_CLASS_COUNTS_SCHEMA = "key long, ordinary long, toxic long"


def _hash_terms(texts: pa.Array) -> list[RaggedArray]:
    words = split_words(texts, ALPHANUMERIC)
    return [
        RaggedArray(
            words.hashes(size).values.view(np.int64) ^ (size or 0), words.bounds
        )
        for size in _TERM_BYTES
    ]


def _compute_significance(
    toxic: np.ndarray, ordinary: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio of the per-class document counts against the toxic ``base_rate``.

    The result is 0 for terms whose odds ratio is below ``_MIN_ODDS_RATIO``.
    """
    total = np.maximum(toxic + ordinary, 1)
    contributions = (
        count * np.log(np.maximum(count, 1) / total / rate)
        for count, rate in ((toxic, base_rate), (ordinary, 1 - base_rate))
    )
    return sum(contributions) * (
        toxic / base_rate >= _MIN_ODDS_RATIO * ordinary / (1 - base_rate)
    )


@dataclass(frozen=True)
class Lexicon:
    """Maps the hashed ``keys`` of terms associated with toxic text to ``symbols``.

    The three rows of ``symbols`` apply to ordinary training examples, toxic training examples and unseen text.
    """

    keys: np.ndarray
    symbols: np.ndarray

    @classmethod
    def of(
        cls,
        keys: np.ndarray,
        toxic: np.ndarray,
        ordinary: np.ndarray,
        base_rate: float,
        min_significance: float,
    ) -> Lexicon:
        count_variants = (
            (toxic, np.maximum(ordinary - 1, 0)),
            (toxic - 1, ordinary),
            (toxic, ordinary),
        )
        significance = np.stack(
            [_compute_significance(*counts, base_rate) for counts in count_variants]
        )
        # A word takes the highest symbol among its terms, so assign symbols in ascending order of toxic odds.
        order = np.lexsort((keys, toxic / (ordinary + 1)))
        shared_symbols = _NEUTRAL + np.searchsorted(
            _GRADE_THRESHOLDS, significance[:, order]
        )
        is_significant = significance[1, order] > min_significance
        return cls(
            keys[order],
            np.where(
                is_significant,
                _FIRST_OWN - 1 + np.cumsum(is_significant),
                shared_symbols,
            ),
        )

    @property
    def alphabet(self) -> int:
        return int(self.symbols.max(initial=_FIRST_OWN)) + 1

    def ngrams(self, texts: pa.Array, labels: pa.Array | None = None) -> RaggedArray:
        """Return the symbol n-gram ending at each word. Pass ``labels`` if the texts are training examples."""
        symbol_rows = np.full(len(texts), -1) if labels is None else labels.to_numpy()
        term_hashes = _hash_terms(texts)
        symbols = RaggedArray(
            np.full(len(term_hashes[0].values), _NEUTRAL), term_hashes[0].bounds
        )
        for hashes in term_hashes:
            key_indices = lookup_indices(hashes.values, self.keys)
            matches = np.flatnonzero(key_indices >= 0)
            term_symbols = self.symbols[
                symbol_rows[np.searchsorted(symbols.bounds, matches, "right") - 1],
                key_indices[matches],
            ]
            symbols.values[matches] = np.maximum(symbols.values[matches], term_symbols)
        digits = (
            symbols.lagged(lag, _START) * self.alphabet**lag
            for lag in range(NGRAM_ORDER)
        )
        return RaggedArray(sum(digits), symbols.bounds)


@dataclass(frozen=True)
class ToxicityModel:
    """Toxic and ordinary language models over a lexicon's symbols. A log ratio equal to ``cut`` scores 0.5."""

    lexicon: Lexicon
    toxic: KneserNey
    ordinary: KneserNey
    cut: float = math.inf
    scale: float = 1.0

    def log_ratios(self, texts: pa.Array, labels: pa.Array | None = None) -> np.ndarray:
        """Return each text's mean per-word log-likelihood ratio (toxic minus ordinary)."""
        ngrams = self.lexicon.ngrams(texts, labels)
        encoded = pa.array(ngrams.values).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        ratios = np.log(
            self.toxic.probabilities(unique_ngrams)
            / self.ordinary.probabilities(unique_ngrams)
        )
        return ngrams.sums(ratios[encoded.indices.to_numpy()]) / np.maximum(
            ngrams.lengths, 1
        )

    def score(self, text: ColumnOrName) -> Column:
        """Score the full text from 0 to 1, where 0.5 or more means toxic.

        Null texts and texts with no words score below 0.5. The score depends only on the text, so duplicate
        rows get the same score and no shuffle is needed.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                (1 + np.tanh((self.log_ratios(texts) - self.cut) / self.scale)) / 2
            )

        return make_batch_udf(score_batch, "double")(text)


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    shingles = shingle_sets(texts, 5)
    minhashes = np.zeros((len(shingles), _NUM_MINHASHES), np.int64)
    non_empty = shingles.lengths > 0
    for seed in range(_NUM_MINHASHES):
        hashes = splitmix64_mix(shingles.values + np.uint64(seed)).view(np.int64)
        minhashes[non_empty, seed] = np.minimum.reduceat(
            hashes, shingles.bounds[:-1][non_empty]
        )
    return RaggedArray(
        minhashes.reshape(-1), _NUM_MINHASHES * np.arange(len(shingles) + 1)
    ).to_lists()


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, sample_rows: int
) -> DataFrame:
    """Sample up to ``sample_rows`` labelled texts, dropping near-duplicates that would inflate significance."""
    labels_df = (
        labels.select("doc_id", col("toxic").cast("int"))
        .where(col("toxic").isin(0, 1))
        .dropna()
    )
    labels_df = labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample_df = labels_df.orderBy(xxhash64("doc_id")).limit(sample_rows)
    texts_df = (
        documents.select("doc_id", "text")
        .where(col("text") != "")
        .join(broadcast(sample_df), "doc_id")
    )
    texts_df = texts_df.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    texts_df = ScratchTable(
        texts_df.withColumn(
            "hashes", make_batch_udf(_compute_minhashes, "array<long>")("text")
        ),
        "examples",
    ).rows
    hashes_df = texts_df.select(
        "doc_id", "toxic", posexplode("hashes").alias("number", "hash")
    )
    min_ids_df = hashes_df.groupBy("toxic", "number", "hash").agg(
        F.min("doc_id").alias("doc_id")
    )
    deduped_ids_df = (
        min_ids_df.groupBy("doc_id").count().where(col("count") == _NUM_MINHASHES)
    )
    return texts_df.join(
        broadcast(ScratchTable(deduped_ids_df, "originals").rows), "doc_id"
    ).select("text", "toxic")


def _count_batch_by_class(keys: RaggedArray, toxic: pa.Array) -> pa.RecordBatch:
    encoded = pa.array(keys.values).dictionary_encode()
    bin_indices = 2 * encoded.indices.to_numpy() + toxic.to_numpy()[keys.owners]
    ordinary, toxic = (
        np.bincount(bin_indices, minlength=2 * len(encoded.dictionary)).reshape(-1, 2).T
    )
    return pa.record_batch(
        {"key": encoded.dictionary, "ordinary": ordinary, "toxic": toxic}
    )


def _aggregate_class_counts(
    examples: DataFrame,
    extract_keys: Callable[[pa.Array, pa.Array], Iterable[RaggedArray]],
) -> DataFrame:
    """Count the occurrences of each ``key`` in ``ordinary`` and ``toxic`` examples."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return (
            _count_batch_by_class(keys, batch["toxic"])
            for keys in extract_keys(batch["text"], batch["toxic"])
        )

    partial_counts_df = map_batches(examples, count_batch, _CLASS_COUNTS_SCHEMA)
    return partial_counts_df.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in ("ordinary", "toxic"))
    )


def _build_lexicon(examples: DataFrame) -> Lexicon:
    """Build a lexicon of terms overrepresented in toxic documents, correcting for multiple comparisons."""
    doc_freq_df = _aggregate_class_counts(
        examples, lambda texts, _: map(RaggedArray.as_sets, _hash_terms(texts))
    )
    doc_freq_df = ScratchTable(doc_freq_df, "expressions").rows
    total = col("toxic") + col("ordinary")
    base_rate, num_tests = doc_freq_df.agg(
        F.sum("toxic") / F.sum(total), count_if(total > 2)
    ).first()
    if not num_tests or base_rate in (0, 1):
        return Lexicon(np.empty(0, np.int64), np.empty((3, 0), np.int64))

    def filter_toxic_terms(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        max_significance = _compute_significance(
            batch["toxic"].to_numpy(),
            np.maximum(batch["ordinary"].to_numpy() - 1, 0),
            base_rate,
        )
        yield batch.filter(max_significance > _GRADE_THRESHOLDS[0])

    terms = map_batches(
        doc_freq_df.where(col("toxic") > 0), filter_toxic_terms, _CLASS_COUNTS_SCHEMA
    ).toArrow()
    return Lexicon.of(
        *(terms[name].to_numpy() for name in ("key", "toxic", "ordinary")),
        base_rate,
        math.log(num_tests),
    )


def _find_best_threshold(ratios: np.ndarray, is_toxic: np.ndarray) -> float:
    """Return the midpoint of the gap between positive ratios that minimises classification errors."""
    candidates = np.unique(np.append(ratios[ratios > 0], 0))
    false_negatives = np.searchsorted(np.sort(ratios[is_toxic]), candidates, "right")
    true_negatives = np.searchsorted(np.sort(ratios[~is_toxic]), candidates, "right")
    best = np.argmin(false_negatives - true_negatives)
    return float(candidates[best] + np.append(candidates, math.inf)[best + 1]) / 2


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> ToxicityModel:
    """Fit a model on the full text of up to ``sample_rows`` labelled documents, sampled by a hash of their ids.

    The sample size also bounds the model size and all collected or broadcast data. ``labels`` has the columns
    ``doc_id`` and ``toxic``. Rows with a null, or a label other than 0 or 1, are ignored, and a document with
    conflicting labels is treated as toxic. If several texts share an id, the lexicographically smallest is used.
    Other columns are ignored. If the classes are indistinguishable, e.g. when an input is empty, all texts score 0.
    """
    examples_df = _sample_training_examples(documents, labels, sample_rows)
    lexicon = _build_lexicon(examples_df)
    class_counts = _aggregate_class_counts(
        examples_df, lambda texts, classes: [lexicon.ngrams(texts, classes)]
    ).toArrow()
    ngrams, toxic, ordinary = (
        class_counts[name].to_numpy() for name in ("key", "toxic", "ordinary")
    )
    backoff_probs = (
        np.bincount(ngrams % lexicon.alphabet, toxic + ordinary, lexicon.alphabet) + 1.0
    )
    backoff_probs /= backoff_probs.sum()
    class_models = (
        KneserNey(ngrams[counts > 0], counts[counts > 0], NGRAM_ORDER, backoff_probs)
        for counts in (toxic, ordinary)
    )
    model = ToxicityModel(lexicon, *class_models)
    if not len(lexicon.keys):
        return model

    ratio_udf = make_batch_udf(
        lambda rows: pa.array(model.log_ratios(*rows.flatten())), "double"
    )
    scored = examples_df.select(
        ratio_udf(struct("text", "toxic")).alias("ratio"), "toxic"
    ).toArrow()
    ratios = scored["ratio"].to_numpy()
    is_toxic = scored["toxic"].to_numpy() == 1
    threshold = _find_best_threshold(ratios, is_toxic)
    # Calibrate the scale so that a typical ordinary text scores about 0.02.
    return (
        model
        if math.isinf(threshold)
        else replace(
            model,
            cut=threshold,
            scale=(threshold - min(np.median(ratios[~is_toxic]), 0)) / 2,
        )
    )
