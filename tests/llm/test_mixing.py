"""Test raking (iterative proportional fitting) and check that samples match their target proportions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows
from tillscope.llm.mixing import (
    keyword_topic,
    rake,
    sample_mix,
    with_sample_flag,
    word_count,
)
from tillscope.llm.queries import source_mix
from tillscope.llm.recipe import MIX_TARGETS, MIX_TOKEN_SHARE
from tillscope.sources.scratch import create_local_dataframe

SCHEMA = "doc_id long, source string, lang string, n_tokens long"


def test_rake_matches_marginals_and_preserves_odds_ratio(spark):
    rows = [
        (0, "web", "en", 600),
        (1, "web", "fr", 200),
        (2, "books", "en", 100),
        (3, "books", "fr", 100),
    ]
    cells = rake(
        create_local_dataframe(spark, rows, SCHEMA),
        {"source": 0.0, "lang": {"en": 3, "fr": 2}},
        0.1,
        tolerance=1e-7,
    )
    fitted_tokens = np.array(
        [cell.tokens * cell.probability for cell in sorted(cells.collect())]
    ).reshape(2, 2)
    assert [*fitted_tokens.sum(axis=1), *fitted_tokens.sum(axis=0)] == pytest.approx(
        [50, 50, 60, 40]
    )
    assert fitted_tokens[0, 0] * fitted_tokens[1, 1] / (
        fitted_tokens[0, 1] * fitted_tokens[1, 0]
    ) == pytest.approx(1 / 3)


def test_sample_of_skewed_sources_matches_targets_without_broadcast(
    spark, no_broadcasts
):
    columns = (
        "id AS doc_id",
        "if(id % 3 = 0, 9, id % 4) AS source",
        "1 + id % 7 AS n_tokens",
    )
    docs = spark.range(60_000).selectExpr(*columns)
    cells = rake(docs, {"source": 0.0}, 0.5)
    sampled_df = sample_mix(docs, [F.col("source")], cells)
    assert [
        n for _, n in sampled_df.groupBy("source").sum("n_tokens").collect()
    ] == pytest.approx([24_000] * 5, rel=0.04)
    assert_rows(sample_mix(docs.repartition(5), [F.col("source")], cells), sampled_df)


def test_handles_underrepresented_excluded_and_null_categories(spark, caplog):
    rows = [
        (1, "big", "", 450),
        (1, "big", "", 450),
        (None, "scarce", "", 10),
        (3, "unwanted", "", 40),
    ]
    docs = create_local_dataframe(
        spark, [*rows, (4, None, "", 50), (5, None, "", None)], SCHEMA
    )
    cells = rake(docs, {"source": {"big": 2, "scarce": 1, "": 1, "absent": 5}}, 0.1)
    assert "misses a target" in caplog.text
    assert_rows(
        cells,
        [
            (["big"], 900, 50 / 900),
            (["scarce"], 10, 1.0),
            (["unwanted"], 40, 0.0),
            ([""], 50, 0.5),
        ],
    )
    extended_df = with_conflicting_columns(
        docs.union(create_local_dataframe(spark, [(6, "new", "", 1)], SCHEMA))
    )
    sampling_by_source = {
        row.source: row[-2:]
        for row in with_sample_flag(extended_df, [F.col("source")], cells).collect()
    }
    assert sampling_by_source["scarce"] == (1.0, True) and sampling_by_source[
        "unwanted"
    ] == sampling_by_source["new"] == (0.0, False)
    assert set(sample_mix(extended_df, [F.col("source")], cells).collect()) <= set(
        extended_df.collect()
    )


def test_empty_input_returns_no_cells(spark):
    assert (
        rake(create_local_dataframe(spark, [], SCHEMA), {"source": 0.5}, 0.5).collect()
        == []
    )


def test_word_count_and_topic_handle_edge_case_texts(spark):
    topics = {
        **dict.fromkeys(EDGE_CASE_TEXTS, "general"),
        "MIT License x=1": "legal",
        "w " * 300_000 + "x=1": "technical",
    }
    result = create_docs_df(spark, enumerate(topics)).select(
        word_count(), keyword_topic()
    )
    assert_rows(
        result, [(len(split_words(text)), topic) for text, topic in topics.items()]
    )


def test_query_matches_all_three_marginals_without_python_udfs(spark, stores, capsys):
    result = source_mix(spark, stores["medium"])
    mix = result.withColumn("expected", F.expr("n_tokens * probability")).toPandas()
    for dimension, exponent in MIX_TARGETS.items():
        totals = mix.groupby(dimension)[["n_tokens", "expected"]].sum()
        targets = (
            MIX_TOKEN_SHARE
            * mix.n_tokens.sum()
            * totals.n_tokens**exponent
            / (totals.n_tokens**exponent).sum()
        )
        assert len(totals) > 2 and totals.expected.tolist() == pytest.approx(
            targets.tolist(), rel=1e-3
        )
    assert mix.n_tokens[mix.selected].sum() == pytest.approx(
        mix.expected.sum(), rel=0.15
    )
    result.explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas"))
