import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from rostermark.llm.katz import KatzModel, train_and_score
from rostermark.llm.katz_tables import (
    NgramShard,
    compute_good_turing_discounts,
    compute_unigram_probabilities,
)
from rostermark.llm.queries import language_model_scores
from rostermark.llm.vocabulary import START, UNKNOWN
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    tokenize_words,
    write_corpus,
)
from tests.support import index_by_key, rows


def extract_ngrams(text, order):
    tokens = [None] * (order - 1) + [*tokenize_words(text), ""]
    return [tuple(tokens[end - order : end]) for end in range(order, len(tokens) + 1)]


def build_reference_scorer(texts, order):
    """Return a function that scores a text with a pure-Python Katz backoff model."""
    counts_by_context = defaultdict(Counter)
    discounts = {}
    for size in range(1, order + 1):
        counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text, size)
        )
        discounts[size - 1] = compute_good_turing_discounts(
            [list(counts.values()).count(count) for count in range(7)]
        )
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count

    @cache
    def get_distribution(context):
        counts = counts_by_context[context]
        discounted = {
            word: count * discounts[len(context)][min(count, 6)]
            for word, count in counts.items()
        }
        total = counts.total() + (discounted == counts)
        seen_probs = {word: count / total for word, count in discounted.items()}
        lower_order_mass = (
            sum(get_probability((*context[1:], word)) for word in seen_probs)
            if context
            else 0
        )
        return seen_probs, (1 - sum(seen_probs.values())) / (1 - lower_order_mass)

    def get_probability(ngram):
        seen_probs, backoff = get_distribution(ngram[:-1])
        return seen_probs.get(ngram[-1]) or backoff * (
            get_probability(ngram[1:]) if ngram[1:] else 1
        )

    return lambda text: sum(
        math.log10(get_probability(ngram)) for ngram in extract_ngrams(text, order)
    )


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    """Train a trigram model with shards small enough that frequent contexts are split across them."""
    rng = random.Random(1)
    model_dir = str(tmp_path_factory.mktemp("model"))
    texts = [
        prose(rng, rng.randrange(60), 700) + " of the" * (n % 5) for n in range(150)
    ]
    texts += [texts[0]] * 30
    scored_df = train_and_score(
        make_documents_df(spark, list(enumerate(texts))),
        col("doc_id") % 4 > 0,
        model_dir,
        shard_tokens=900,
    )
    reference_scorer = build_reference_scorer(
        [text for n, text in enumerate(texts) if n % 4], 3
    )
    return (
        texts,
        index_by_key(scored_df, "doc_id", "score"),
        reference_scorer,
        KatzModel(spark, model_dir),
    )


def test_good_turing_discounted_mass_equals_singleton_count():
    counts_of_counts = [0, 1_000, 300, 150, 90, 60, 40]
    discounts = compute_good_turing_discounts(counts_of_counts)
    assert discounts[1] == pytest.approx((2 * 300 / 1_000 - 0.24) / 0.76)
    assert sum(
        count * frequency * (1 - discounts[count])
        for count, frequency in enumerate(counts_of_counts)
    ) == pytest.approx(1_000)
    assert (
        compute_good_turing_discounts([0] * 7)
        == compute_good_turing_discounts([0, 9, 0, 0, 0, 0, 0])
        == [1.0] * 7
    )


def test_scores_match_reference_implementation(trained):
    texts, scores, reference_scorer, _ = trained
    assert scores == pytest.approx(
        {n: reference_scorer(text) for n, text in enumerate(texts)}, rel=1e-9
    )


def test_saved_model_scores_unseen_documents(spark, trained):
    *_, reference_scorer, model = trained
    texts = [*EDGE_CASE_TEXTS, prose(random.Random(2), 20_000)]
    scores = index_by_key(
        model.score(make_documents_df(spark, list(enumerate(texts)))), "doc_id", "score"
    )
    assert scores == pytest.approx(
        {n: reference_scorer(text) for n, text in enumerate(texts)}, rel=1e-9
    )


def test_every_stored_distribution_sums_to_one(trained):
    model = trained[-1]
    assert all(len(level.split_contexts) > 1 for level in model.levels)
    ids = model.vocabulary.ids_from(1)
    for context in [
        (START, START),
        *permutations(ids[:4], 2),
        (ids[30], ids[9]),
        (UNKNOWN, ids[-1]),
    ]:
        ngrams = np.array([(*context, word) for word in [UNKNOWN, *ids]])
        probabilities = np.ones(len(ngrams))
        resolved = np.zeros(len(ngrams), bool)
        for level in reversed(model.levels):
            for shard in range(level.shards):
                lookup_mask = ~resolved & (level.shard_of(ngrams) == shard)
                resolved[lookup_mask], factors = NgramShard(level, shard).look_up(
                    ngrams[lookup_mask, -level.order :]
                )
                probabilities[lookup_mask] *= factors
        probabilities[~resolved] *= compute_unigram_probabilities(
            model.vocabulary, ngrams[~resolved, -1]
        )
        assert probabilities.sum() == pytest.approx(1, abs=1e-12)


def test_counts_folds_and_baseline_scores_for_edge_case_and_duplicate_rows(
    spark, tmp_path
):
    rng = random.Random(3)
    documents = [
        *enumerate(EDGE_CASE_TEXTS),
        *((n, prose(rng, 40)) for n in range(20, 60)),
        *[(60, "twice")] * 2,
    ]
    documents.insert(0, (None, "no id"))
    held_out_ids = {
        doc_id
        for doc_id, _ in documents
        if doc_id is not None and zlib.crc32(b"%d" % doc_id) % 7 == 2
    }
    train_texts = [text for doc_id, text in documents if doc_id not in held_out_ids]
    counts = Counter(ngram for text in train_texts for ngram in extract_ngrams(text, 1))
    reference_scorer = build_reference_scorer(train_texts, 3)
    expected = []
    for doc_id, text in documents:
        train_counts = [counts[ngram] for ngram in extract_ngrams(text, 1)]
        baseline = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in train_counts
        )
        token_stats = len(train_counts), sum(map(bool, train_counts)), counts.total()
        expected.append(
            (
                doc_id,
                doc_id in held_out_ids,
                *token_stats,
                pytest.approx(baseline),
                pytest.approx(reference_scorer(text)),
            )
        )
    assert (
        held_out_ids
        and rows(language_model_scores(spark, write_corpus(tmp_path, documents)))
        == expected
    )


@pytest.mark.parametrize("documents", [[], [(1, "some words")]])
def test_empty_training_set(spark, tmp_path, documents):
    scored_df = train_and_score(
        make_documents_df(spark, documents), lit(False), str(tmp_path), order=2
    )
    assert rows(scored_df) == [(1, True, 3, 0, 0, 0.0, 0.0)] * len(documents)
