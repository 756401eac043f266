"""Test exact deduplication against hand-computed cases and reference SQL."""

from hashlib import sha256

import pytest

from tests.llm.support import create_docs_df, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows
from tillscope.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tillscope.llm.queries import exact_duplicates
from tillscope.llm.queries_sql import EXACT_DUPLICATES_SQL

LONG_TEXT = "long " * 200_000
# doc_id, text, keep_id, group_size, kept
CASES = [
    (1, "ab", 2, 4, False),
    (2, "a\t b", 2, 4, True),
    (3, "\r\nab", 2, 4, False),
    (None, "a  b", 2, 4, False),
    (4, "a\u00a0b", 4, 1, True),
    (5, "Ab", 5, 1, True),
    (6, None, 8, 3, False),
    (7, "", 8, 3, False),
    (8, "\v\f", 8, 3, True),
    (9, "twice", 9, 2, True),
    (9, "twice", 9, 2, False),
    (10, LONG_TEXT + "a", 10, 1, True),
    (11, LONG_TEXT + "b", 11, 1, True),
    (None, "alone", None, 1, True),
]


@pytest.mark.parametrize(
    "filter_words", [1 << 21, 1], ids=["roomy filter", "saturated filter"]
)
def test_dedup_keeps_longest_text_then_smallest_id(spark, filter_words):
    docs = with_conflicting_columns(create_docs_df(spark, [case[:2] for case in CASES]))
    expected = [
        (doc_id, *rest, sha256(b"".join((text or "").encode().split())).hexdigest())
        for doc_id, text, *rest in CASES
    ]
    assert_rows(find_exact_duplicates(docs, filter_words), expected)
    expected_docs = with_conflicting_columns(
        create_docs_df(spark, [case[:2] for case in CASES if case[-1]])
    )
    assert_rows(drop_exact_duplicates(docs, filter_words), expected_docs)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_exact_duplicates(create_docs_df(spark, [])).collect()
        == drop_exact_duplicates(create_docs_df(spark, [])).collect()
        == []
    )


def test_query_matches_reference_sql_without_python_udfs(spark, stores, capsys):
    result = exact_duplicates(spark, stores["medium"])
    assert_matches_sql(result, stores["medium"], EXACT_DUPLICATES_SQL)
    result.explain()
    plan = capsys.readouterr().out
    assert "LeftAnti, BuildRight" in plan and not any(
        node in plan for node in ("Python", "Arrow", "Pandas")
    )
