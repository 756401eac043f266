"""Test near-duplicate detection against brute-force Jaccard similarity, and check Bayesian pruning error rates."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    replace_random_words,
    random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql, assert_rows
from tillscope.llm import near_dedup
from tillscope.llm.minhash import MinHash
from tillscope.llm.near_dedup import find_near_duplicates
from tillscope.llm.queries import near_duplicates
from tillscope.llm.queries_sql import NEAR_DUPLICATES_SQL


def brute_force(texts, shingle_size):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text, lower=True)
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    component = {doc_id: doc_id for doc_id in texts}
    for id_a, id_b in combinations(texts, 2):
        if shingles[id_a] and 100 * len(shingles[id_a] & shingles[id_b]) >= 80 * len(
            shingles[id_a] | shingles[id_b]
        ):
            min_label, max_label = sorted((component[id_a], component[id_b]))
            component = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in component.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in component.items()
    ]


def test_dense_clusters_with_outliers_and_long_chains_match_brute_force(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(near_dedup, "TILE_SIDE", 16)
    rng = random.Random(1)
    base_words = random_words(rng, 100)
    chain_words = random_words(rng, 400)
    variant_words = replace_random_words(rng, base_words, 7)
    texts = [
        replace_random_words(rng, base_words, rng.randrange(9)) for _ in range(120)
    ]
    texts += [replace_random_words(rng, text, 3) for text in texts[:40]] + [
        replace_random_words(rng, variant_words, 1) for _ in range(30)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 10)]
    texts = dict(
        zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts), strict=True)
    )
    expected = brute_force(texts, 2)
    assert 10 < sum(is_kept for *_, is_kept in expected) < 100
    assert_rows(
        find_near_duplicates(
            create_docs_df(spark, texts.items()), MinHash(shingle_words=2)
        ),
        expected,
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    rng = random.Random(2)
    at_threshold = random_words(rng, 104)
    below_threshold = random_words(rng, 104)
    long_doc = random_words(rng, 200_000)
    word_lists = [
        at_threshold,
        at_threshold[:84],
        below_threshold,
        below_threshold[:83],
        long_doc,
        replace_random_words(rng, long_doc, 100),
        long_doc[:100_000],
        ["a", "b"],
        ["A", "B\n"],
    ]
    texts = dict(
        enumerate([*map(" ".join, word_lists), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])
    )
    expected = brute_force(texts, 5)
    assert [label for _, _, label, _ in expected[:9]] == [0, 0, 2, 3, 4, 4, 6, 7, 7]
    rows = [*texts.items(), (None, texts[0]), (1, texts[1]), (2, "a lesser text")]
    assert_rows(
        find_near_duplicates(with_conflicting_columns(create_docs_df(spark, rows))),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_docs_df(spark, [])).collect() == []


def test_bayesian_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    minhash = MinHash(shingle_words=1)
    rng = random.Random(3)
    pairs = np.arange(4000).reshape(-1, 2)

    def run_pruning(n_shared):
        texts = [
            " ".join(words[:n])
            for words in (random_words(rng, 100, 10**12) for _ in pairs)
            for n in (100, n_shared)
        ]
        signatures = minhash.signatures(*minhash.shingle_sets(pa.array(texts)))
        match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
        return (
            len(minhash.survivors(signatures, pairs, minhash.least_matches())),
            match_rates,
        )

    n_retained, match_rates = run_pruning(80)
    assert n_retained == len(pairs) and run_pruning(45)[0] == 0
    assert (
        abs(match_rates.mean() - 0.801) < 0.003
        and abs(match_rates.std() / np.sqrt(0.16 / 192) - 1) < 0.1
    )


def test_query_matches_reference_sql(spark, stores):
    assert_matches_sql(
        near_duplicates(spark, stores["medium"]), stores["medium"], NEAR_DUPLICATES_SQL
    )
