"""Tests for transaction features, the isolation forest against a reference implementation, and stored outlier runs."""

import json
from datetime import datetime

import numpy as np
import pytest

from tests.support import assert_rows, copy_store, sql_rows
from tests.textbook_forest import rank_correlation, reference_scores
from tillscope.jobs.outliers import detect_outlier_transactions, run_outlier_detection
from tillscope.operators.isolation_forest import fit_forest, with_raw_score
from tillscope.plans.transactions import (
    transaction_deviation_reasons,
    transaction_features,
)
from tillscope.plans.transactions_sql import (
    TRANSACTION_DEVIATION_REASONS_SQL,
    TRANSACTION_FEATURES_SQL,
)
from tillscope.sources.runs import read_run_results
from tillscope.sources.scratch import create_local_dataframe
from tillscope.sources.store import Store

SATURDAY = datetime(2011, 1, 1, 10, 30)


def raw_scores(spark, points, partitions=1, seed=42):
    df = create_local_dataframe(
        spark,
        [(n, *point) for n, point in enumerate(points)],
        "id long, x double, y double",
    )
    df = df.repartition(partitions)
    scored_df = with_raw_score(df, ["x", "y"], fit_forest(df, "id", ["x", "y"], seed))
    return [row.raw_score for row in sorted(scored_df.collect())]


def test_single_basket_features_match_manual_calculation(spark, make_store):
    source = make_store(
        transaction_headers=[("t", "c", SATURDAY)],
        transaction_items=[("t", "a", 1, 2.0), ("t", "b", 3, 4.0)],
    )
    assert_rows(
        transaction_features(spark, source),
        [("t", "c", SATURDAY, 2, 2, 4, 14.0, 3.0, 4.0, 7.0, 10, 1, 0)],
    )
    assert transaction_deviation_reasons(spark, source).isEmpty()
    assert_rows(detect_outlier_transactions(spark, source), [("t", 2, 4, 14.0, 0.0, 0)])


def test_deviation_reasons_use_sample_standard_deviation(spark, make_store):
    source = make_store(
        transaction_headers=[(f"t{n}", "c", SATURDAY) for n in range(20)],
        transaction_items=[
            (f"t{n}", "a", 100 if n == 19 else 1, 0.0) for n in range(20)
        ],
    )
    assert_rows(
        transaction_deviation_reasons(spark, source),
        [("t19", "total_quantity", 100.0, 4.25)],
    )


def test_outliers_score_lowest_regardless_of_partitioning(spark):
    points = [*np.random.default_rng(0).random((2000, 2)).tolist(), *[[8.0, 8.0]] * 10]
    scores = raw_scores(spark, points)
    assert set(np.argsort(scores)[:10]) == set(range(2000, 2010))
    assert raw_scores(spark, points, partitions=7) == scores
    assert raw_scores(spark, points, seed=1) != scores


def test_identical_points_get_neutral_score(spark):
    assert raw_scores(spark, [[1.0, 2.0]] * 300) == pytest.approx([-0.5] * 300)


@pytest.mark.parametrize("store", ["medium", "awkward"])
def test_outlier_run_matches_reference_ranking_and_stores_reasons(
    spark, stores, store, tmp_path
):
    features = sql_rows(
        stores[store], f"{TRANSACTION_FEATURES_SQL} ORDER BY transaction_id"
    )
    result = (
        detect_outlier_transactions(spark, stores[store], str(tmp_path))
        .orderBy("transaction_id")
        .collect()
    )
    assert_rows(
        [row[:4] for row in result],
        [(row[0], row[3], row[5], row[6]) for row in features],
    )

    points = np.array([row[3:] for row in features], float)
    scores = np.array([row.anomaly_score for row in result])
    baseline_scores = reference_scores(points, points)
    assert rank_correlation(scores, baseline_scores) >= 0.95
    assert (
        np.abs(scores - (baseline_scores - np.quantile(baseline_scores, 0.05))).mean()
        < 0.02
    )
    assert np.quantile(scores, 0.05) == pytest.approx(0, abs=1e-12)
    assert [row.is_outlier for row in result] == (scores < 0).tolist()
    assert abs(np.sum(scores < 0) - 0.05 * len(scores)) <= 1

    stored_rows = read_run_results(Store(spark, tmp_path), "past_outliers").collect()
    assert_rows(
        [row[1:4] for row in stored_rows], [(row[0], *row[4:]) for row in result]
    )
    reasons = [
        (row.transaction_id, *reason)
        for row in stored_rows
        for reason in json.loads(row.reason_json).items()
    ]
    expected = sql_rows(
        stores[store],
        f"SELECT * EXCLUDE (feature_value) FROM ({TRANSACTION_DEVIATION_REASONS_SQL})",
    )
    assert_rows(reasons, expected)


def test_contamination_sets_outlier_fraction_and_retry_is_idempotent(spark, stores):
    store = copy_store(spark, stores["small"])
    with pytest.raises(ValueError, match="contamination"):
        run_outlier_detection(store, contamination=0.7)
    run_id = run_outlier_detection(store, contamination=0.2, request="nightly")
    assert run_outlier_detection(store, contamination=0.2, request="nightly") == run_id
    flags = [
        row.is_outlier for row in read_run_results(store, "past_outliers").collect()
    ]
    assert np.mean(flags) == pytest.approx(0.2, abs=0.002)
