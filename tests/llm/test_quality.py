"""Tests for ordinal regression parameter recovery and quality classification on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_rows
from tillscope.llm.frames import read_table
from tillscope.llm.ordinal import fit_cumulative_link
from tillscope.llm.quality import fit_quality_model
from tillscope.llm.queries import quality_grades
from tillscope.llm.recipe import train_quality_model
from tillscope.sources.scratch import create_local_dataframe


def create_ratings_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, grade int")


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(40_000, 3))
    weights = [1.5, -0.7, 0.0]
    thresholds = [-1.0, 0.2, 2.0]
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=40_000))
    fitted = fit_cumulative_link(features, grades, 4, ridge=0.01)
    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.05)


def test_thresholds_stay_finite_and_ordered_when_grades_are_missing():
    _, thresholds = fit_cumulative_link(
        np.repeat([[0.0], [1.0]], 50, 0), np.repeat([1, 3], 50), 5, ridge=0.01
    )
    assert np.isfinite(thresholds).all() and (np.diff(thresholds) > 0).all()


def test_classifies_held_out_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    docs_df = read_table(spark, data_dir, "documents")
    graded_df = train_quality_model(docs_df.filter("doc_id % 4 > 0"), data_dir).grade(
        docs_df.filter("doc_id % 4 = 0")
    )
    by_label = graded_df.join(read_table(spark, data_dir, "labels"), "doc_id").groupBy(
        "quality", "toxic"
    )
    keep_rate = {
        (quality, toxic): rate
        for quality, toxic, rate in by_label.agg(F.expr("avg(int(kept))")).collect()
    }
    assert (
        keep_rate[1, 0] >= 0.99
        and keep_rate[0, 0] <= 0.05
        and keep_rate[0, 1] <= 0.05
        and keep_rate[1, 1] <= 0.1
    ), keep_rate


def test_four_grade_model_orders_grades_and_handles_edge_cases(spark):
    rng = random.Random(1)

    def make_text(grade):
        return " ".join(
            random_words(rng, 40, 50) + ["fine"] * grade + ["poor"] * (3 - grade)
        )

    train_rows = [(doc_id, make_text(doc_id % 4)) for doc_id in range(400)]
    ratings = [(doc_id, doc_id % 4) for doc_id in range(400)] + [
        (None, 1),
        (1, None),
        (2, 9),
        (0, 3),
        (10**6, 0),
    ]
    train_df = with_conflicting_columns(
        create_docs_df(spark, [*train_rows, train_rows[0], (None, "x")])
    )
    model = fit_quality_model(
        train_df, create_ratings_df(spark, ratings), n_grades=4, max_examples=300
    )

    texts = [
        *map(make_text, range(4)),
        " ".join([make_text(3)] * 10_000),
        *EDGE_CASE_TEXTS,
    ]
    test_df = with_conflicting_columns(
        create_docs_df(spark, [*enumerate(texts), (3, texts[3]), (None, texts[3])])
    )
    graded = model.grade(test_df, min_grade=2).collect()
    by_id = {row.doc_id: row for row in graded}
    assert [by_id[n].expected_grade for n in (0, 1, 2, 3, 4, None)] == pytest.approx(
        [0, 1, 2, 3, 3, 3], abs=0.25
    )
    assert by_id[5].expected_grade == by_id[6].expected_grade == by_id[7].expected_grade
    assert len(graded) == len(texts) + 2 and all(
        row.kept == (row.tail_probability >= 0.5) for row in graded
    )
    expected = [(row.doc_id, row.text) for row in graded if row.kept]
    assert_rows(
        model.select(test_df, min_grade=2),
        with_conflicting_columns(create_docs_df(spark, expected)),
    )


def test_empty_training_set_predicts_uniform_grades_and_rejects_nothing(spark):
    model = fit_quality_model(
        create_docs_df(spark, []), create_ratings_df(spark, []), n_grades=3
    )
    assert_rows(
        model.grade(create_docs_df(spark, [(1, "text")])),
        [(1, "text", 1.0, 1 / 3, True)],
    )
    assert model.grade(create_docs_df(spark, [])).collect() == []


def test_query_grades_every_document(spark, stores):
    graded_df = quality_grades(spark, stores["small"])
    assert_rows(
        graded_df.select("doc_id"),
        read_table(spark, stores["small"], "documents").select("doc_id"),
    )
    assert graded_df.filter(
        "NOT expected_grade BETWEEN 2 * tail_probability AND 1 + tail_probability"
    ).isEmpty()
