"""Test the Pitman-Yor model against a reference Gibbs sampler that reseats one customer at a time."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    read_sample_texts,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows
from tillscope.llm import bigrams, perplexity, seating
from tillscope.llm.hashing import mix64
from tillscope.llm.perplexity import score_texts
from tillscope.llm.pitman_yor import fit_pitman_yor
from tillscope.llm.queries import language_model_scores
from tillscope.llm.seating import PitmanYor

END = ""


class Restaurant:
    """Chinese restaurant process that tracks table sizes. ``parent`` is another Restaurant or a uniform probability."""

    def __init__(self, prior, parent, rng):
        self.prior = prior
        self.parent = parent
        self.draw = rng
        self.tables = defaultdict(list)

    def weights(self, word):
        parent_prob = (
            self.parent
            if isinstance(self.parent, float)
            else self.parent.probability(word)
        )
        new_table_weight = self.prior.strength + self.prior.discount * sum(
            map(len, self.tables.values())
        )
        return [size - self.prior.discount for size in self.tables[word]] + [
            new_table_weight * parent_prob
        ]

    def probability(self, word):
        return sum(self.weights(word)) / (
            self.prior.strength + sum(map(sum, self.tables.values()))
        )

    def seat(self, word):
        sizes = self.tables[word]
        (table,) = self.draw.choices(range(len(sizes) + 1), self.weights(word))
        if table == len(sizes):
            sizes.append(0)
            if isinstance(self.parent, Restaurant):
                self.parent.seat(word)
        sizes[table] += 1

    def unseat(self, word):
        sizes = self.tables[word]
        (table,) = self.draw.choices(range(len(sizes)), sizes)
        sizes[table] -= 1
        if not sizes[table]:
            del sizes[table]
            if isinstance(self.parent, Restaurant):
                self.parent.unseat(word)


def extract_bigrams(text):
    return list(pairwise([END, *split_words(text, lower=True), END]))


def reference_scores(train_texts, texts, prior, sweeps=60):
    train_bigrams = [bigram for text in train_texts for bigram in extract_bigrams(text)]
    rng = random.Random(0)
    root = Restaurant(prior, 1 / (len({word for _, word in train_bigrams}) + 1), rng)
    restaurants = defaultdict(lambda: Restaurant(prior, root, rng))
    prob_samples = {bigram: [] for text in texts for bigram in extract_bigrams(text)}
    for sweep in range(sweeps):
        for context, word in train_bigrams:
            if sweep:
                restaurants[context].unseat(word)
            restaurants[context].seat(word)
        for (context, word), probs in prob_samples.items():
            probs.append(restaurants[context].probability(word))
    log_probs = {
        bigram: math.log10(np.mean(probs[sweeps // 3 :]))
        for bigram, probs in prob_samples.items()
    }
    return [sum(map(log_probs.get, extract_bigrams(text))) for text in texts]


def unigram_baseline_scores(train_texts, texts):
    counts = Counter(word for text in train_texts for _, word in extract_bigrams(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    counts_per_text = (
        [counts[word] for _, word in extract_bigrams(text)] for text in texts
    )
    return [
        (
            len(word_counts),
            sum(map(bool, word_counts)),
            counts.total(),
            sum(math.log10((n + 0.5) / smoothed_total) for n in word_counts),
        )
        for word_counts in counts_per_text
    ]


def generate_markov_text(rng, n_words):
    """Generate text from a noisy first-order Markov chain."""
    states = [0]
    for _ in range(n_words):
        states.append(
            (3 * states[-1] + rng.choice([1, 1, 2])) % 17
            if rng.random() < 0.8
            else rng.randrange(90)
        )
    return " ".join(f"W{state}" for state in states)


def sample_table_counts(prior, customers, others, parent, size=20_000):
    table_counts = np.ones(size, np.int64)
    keys = np.arange(size)
    for _ in range(4):
        keys = mix64(keys + 1)
        table_counts = prior.draw_tables(
            np.full(size, customers),
            table_counts,
            table_counts + others,
            np.full(size, parent),
            keys,
        )
    return table_counts


def test_table_counts_for_three_customers_match_analytic_distribution():
    # Seating weights for 1, 2 and 3 tables are (1 - d)(2 - d), 3 (1 - d) and 1; new-table weights are 0.6, 0.7 and 0.8.
    weights = np.array([0.75 * 0.6, 1.5 * 0.6 * 0.7, 0.6 * 0.7 * 0.8])
    table_counts = sample_table_counts(
        PitmanYor(0.5, 1.0), customers=3, others=4, parent=0.2
    )
    assert np.bincount(table_counts)[1:] / len(table_counts) == pytest.approx(
        weights / weights.sum(), abs=0.01
    )


def test_large_count_approximation_matches_exact_sampler(monkeypatch):
    exact = sample_table_counts(
        PitmanYor(0.7, 5.0), customers=250, others=5000, parent=0.01, size=4000
    )
    monkeypatch.setattr(seating, "TABULATED_CUSTOMERS", 16)
    approximate = sample_table_counts(
        PitmanYor(0.7, 5.0), customers=250, others=5000, parent=0.01, size=4000
    )
    assert approximate.mean() == pytest.approx(exact.mean(), rel=0.03)
    assert approximate.std() == pytest.approx(exact.std(), rel=0.1)


def test_scores_match_reference_sampler_including_edge_cases(spark):
    rng, prior = random.Random(1), PitmanYor(0.6, 2.0)
    train_texts = [generate_markov_text(rng, 30) for _ in range(40)] + EDGE_CASE_TEXTS
    texts = [generate_markov_text(rng, 100) for _ in range(10)] + [
        generate_markov_text(rng, 100_000),
        "never seen",
        *EDGE_CASE_TEXTS,
    ]
    model = fit_pitman_yor(
        with_conflicting_columns(
            create_docs_df(spark, [(None, text) for text in train_texts])
        ),
        prior,
        prior,
    )
    rows = [*enumerate(texts), (None, "no id"), (0, texts[0])]
    scored = sorted(
        score_texts(
            with_conflicting_columns(create_docs_df(spark, rows)), model
        ).collect()
    )
    baseline_stats = [
        (row.n_tokens, row.n_known, model.vocabulary.n_tokens, row.base_score)
        for row in scored
    ]
    assert_rows(baseline_stats, unigram_baseline_scores(train_texts, texts))
    expected = reference_scores(train_texts, texts, prior)
    assert [row.score for row in scored] == pytest.approx(expected, rel=0.015, abs=0.35)
    assert all(row.score > row.base_score for row in scored[:11])
    assert [row.perplexity for row in scored] == pytest.approx(
        [10 ** (-row.score / row.n_tokens) for row in scored]
    )


def test_probabilities_sum_to_one_and_are_independent_of_execution_plan(
    spark, request, monkeypatch
):
    rng = random.Random(2)
    docs = create_docs_df(
        spark,
        [
            (doc_id, generate_markov_text(rng, 40) + " hot pair" * 10)
            for doc_id in range(40)
        ],
    )
    train_df = docs.filter("doc_id < 30")
    sampler_options = {"burn_in": 0, "samples": 2}
    model = fit_pitman_yor(train_df, **sampler_options)
    expected = score_texts(docs, model, passes=1).collect()

    # With weight(w) = root(w) backoff(w), each context's probabilities sum to one iff this matrix has eigenvalue 1.
    model_rows = model.table.collect()
    context_to_index = {
        np.int64(row.context).astype(np.int32): i for i, row in enumerate(model_rows)
    }
    matrix = np.tile(
        [*(10**row.weight for row in model_rows), model.unknown],
        (len(model_rows) + 1, 1),
    )
    for i, row in enumerate(model_rows):
        next_word_indices = [
            context_to_index[word] for word in np.frombuffer(row.words, np.int32)
        ]
        matrix[i, next_word_indices] *= 10 ** np.frombuffer(
            row.gains, np.float32
        ).astype(float)
    assert np.abs(np.linalg.eigvals(matrix)).max() == pytest.approx(1, abs=1e-6)

    request.getfixturevalue("no_broadcasts")
    monkeypatch.setattr(bigrams, "PART_WORDS", 16)
    monkeypatch.setattr(bigrams, "MIN_SHARDS", 3)
    monkeypatch.setattr(bigrams, "SLICE_BYTES", 500)
    monkeypatch.setattr(perplexity, "MIN_SHARE_TOKENS", 20)
    sharded_model = fit_pitman_yor(train_df, max_frequent=8, **sampler_options)
    assert sharded_model.table.count() > len(model_rows)
    assert_rows(score_texts(docs, sharded_model, passes=3), expected)


def test_empty_input_produces_empty_model(spark):
    model = fit_pitman_yor(create_docs_df(spark, []), burn_in=0, samples=1)
    assert score_texts(create_docs_df(spark, []), model, passes=1).collect() == []
    assert_rows(
        score_texts(create_docs_df(spark, [(1, "all unknown")]), model, passes=1),
        [(1, 3, 0, 0.0, 0.0, 1.0)],
    )


def test_query_returns_exact_counts_and_beats_baseline_on_held_out_texts(spark, stores):
    texts = read_sample_texts(stores["medium"])
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts}
    expected = unigram_baseline_scores(
        [text for doc_id, text in texts.items() if not held_out[doc_id]], texts.values()
    )
    scored = language_model_scores(spark, stores["medium"]).collect()
    assert_rows(
        [row[:6] for row in scored],
        [key + row for key, row in zip(held_out.items(), expected, strict=True)],
    )
    assert sum(row.score - row.base_score for row in scored if row.held_out) > 0
