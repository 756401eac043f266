"""Tests for substring deduplication against a brute-force sliding-window implementation."""

import random
from itertools import groupby

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    replace_random_words,
    random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql
from tillscope.llm import substring_dedup
from tillscope.llm.queries import repeated_passages
from tillscope.llm.queries_sql import REPEATED_PASSAGES_SQL
from tillscope.llm.substring_dedup import remove_duplicate_substrings


def brute_force(texts, window):
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        deduped_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        rows.append(
            (
                doc_id,
                len(words),
                len(removed),
                [(span[0], span[-1] + 1) for span in spans],
                deduped_text,
            )
        )
    return rows


def test_matches_brute_force_for_all_alignments_and_edge_cases(spark):
    rng, word_lists = random.Random(1), []
    for offset in range(10):
        for length in (19, 20, 21):
            passage = random_words(rng, length)
            word_lists += [
                random_words(rng, offset) + passage + random_words(rng, offset % 3),
                random_words(rng, rng.randrange(12)) + passage,
            ]
    long_doc = random_words(rng, 200_000)
    word_lists += [
        long_doc,
        replace_random_words(rng, long_doc[-3000:], 60),
        ["echo"] * 300,
        random_words(rng, 25) * 2,
    ]
    texts = dict(
        enumerate(
            [*map(" ".join, word_lists), "\n\t".join(word_lists[4]), *EDGE_CASE_TEXTS],
            -5,
        )
    )
    rows = [*texts.items(), (None, texts[0]), (1, texts[1]), (2, "a lesser text")]
    assert sorted(
        remove_duplicate_substrings(
            with_conflicting_columns(create_docs_df(spark, rows))
        ).collect()
    ) == brute_force(texts, 20)


@pytest.mark.parametrize(
    ("window", "vocabulary", "passes"), [(12, 2, 3), (7, 3, 1), (1, 3000, 1)]
)
def test_handles_partial_matches_and_hash_collisions(
    spark, no_broadcasts, monkeypatch, window, vocabulary, passes
):
    monkeypatch.setattr(substring_dedup, "FINGERPRINT_MASK", -1 << 56)
    rng = random.Random(window)
    texts = {
        doc_id: " ".join(random_words(rng, rng.randrange(60), vocabulary))
        for doc_id in range(40)
    }
    expected = brute_force(texts, window)
    assert 0.1 < sum(row[2] for row in expected) / sum(row[1] for row in expected) < 0.9
    assert (
        sorted(
            remove_duplicate_substrings(
                create_docs_df(spark, texts.items()), window, passes
            ).collect()
        )
        == expected
    )


def test_removes_passages_copied_from_self_repeating_documents(spark):
    rng, word_lists = random.Random(2), []
    for period in range(1, 36):
        periodic_words = random_words(rng, period) * (120 // period + 2)
        start = rng.randrange(period)
        word_lists += [
            random_words(rng, period % 10)
            + replace_random_words(rng, periodic_words, 1),
            random_words(rng, 3) + periodic_words[start : start + 20],
        ]
    texts = dict(enumerate(map(" ".join, word_lists)))
    assert sorted(
        remove_duplicate_substrings(create_docs_df(spark, texts.items())).collect()
    ) == brute_force(texts, 20)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(create_docs_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, stores):
    assert_matches_sql(
        repeated_passages(spark, stores["medium"]),
        stores["medium"],
        REPEATED_PASSAGES_SQL,
    )
