"""Test each corpus pipeline stage on typical and edge-case rows, and the pipeline end to end."""

import random

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_rows
from tillscope.llm.frames import read_table
from tillscope.sources.scratch import create_local_dataframe, materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)
LONG_DOC_WORDS = random_words(random.Random(1), 50_000)
EDGE_CASE_ROWS = [
    (doc_id, text, None, None, None)
    for doc_id, text in enumerate(EDGE_CASE_TEXTS, 1000)
]
EDGE_CASE_ROWS += [
    (2000, " ".join(LONG_DOC_WORDS), "en", "src0", 0),
    (2000, " ".join(LONG_DOC_WORDS), "en", "src0", 0),
    (
        2001,
        " ".join(replace_random_words(random.Random(2), LONG_DOC_WORDS, 50)),
        "en",
        "src0",
        0,
    ),
    (None, "a text without an id", "en", "src0", 0),
]


def ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, stores, name
):
    sample_df = read_table(spark, stores["small"], "documents")
    docs = materialize(
        with_conflicting_columns(
            sample_df.union(create_local_dataframe(spark, EDGE_CASE_ROWS, SCHEMA))
        )
    )
    result = STAGES[name](spark, docs, stores["small"])
    rows = result.collect()
    edge_case_ids = [
        row.doc_id for row in rows if row.doc_id in (None, 1000, 1001, 1002, 2000, 2001)
    ]
    if name == "byte_bpe":
        assert len(rows) == docs.count() and all(
            row.round_trip and row.n_tokens == len(row.token_ids) for row in rows
        )
    else:
        assert result.dtypes == docs.dtypes and set() < set(rows) < set(docs.collect())
    if name == "exact_dedup":
        assert sorted(edge_case_ids, key=str) == [1002, 2000, 2001, None]
    if name == "near_dedup":
        assert sorted(edge_case_ids) == [1000, 1001, 1002, 2000]
    assert (
        STAGES[name](
            spark, materialize(docs.filter("false")), stores["small"]
        ).collect()
        == []
    )


def test_pipeline_applies_every_stage(spark, stores, monkeypatch):
    stage_input_ids = []

    def spy_on(stage_fn):
        def spy(spark, docs, sf_dir):
            stage_input_ids.append(ids(docs))
            return stage_fn(spark, docs, sf_dir)

        return spy

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage_fn)) for name, stage_fn in STAGES.items()],
    )
    encoded_df = corpus_pipeline.run(spark, stores["medium"])
    all_ids, filtered_ids, exact_deduped_ids, near_deduped_ids, sampled_ids = (
        stage_input_ids
    )
    assert all_ids > filtered_ids > exact_deduped_ids > near_deduped_ids > sampled_ids
    assert_rows(
        encoded_df.select("doc_id", "round_trip"),
        [(doc_id, True) for doc_id in sampled_ids],
    )
    labels = read_table(spark, stores["medium"], "labels")
    positive_ids = ids(labels.filter("quality > toxic"))
    negative_ids = ids(labels.filter("quality <= toxic"))
    assert len(positive_ids & filtered_ids) >= 0.99 * len(positive_ids) and len(
        negative_ids & filtered_ids
    ) <= 0.1 * len(negative_ids)
