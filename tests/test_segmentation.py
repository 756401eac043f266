"""Tests for k-means, silhouette scores and the customer map against NumPy reference implementations."""

import json
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest

from tests.support import assert_rows, sql_rows
from tillscope.jobs.exports import customer_map_projection
from tillscope.jobs.segmentation import (
    CUSTOMER_MAP_FILE,
    SCAN_FILE,
    TooFewCustomersError,
    choose_segment_count,
    segment_customers,
)
from tillscope.operators import kmeans, silhouette
from tillscope.operators.silhouette import mean_silhouettes
from tillscope.plans.customers import refine_past_centroids, rfm_scaled_features
from tillscope.plans.customers_sql import CUSTOMER_RFM_SQL, RFM_SCALED_FEATURES_SQL
from tillscope.plans.segments import segment_silhouette
from tillscope.plans.shared_sql import LATEST_RUNS
from tillscope.sources import runs
from tillscope.sources.scratch import create_local_dataframe, materialize
from tillscope.sources.store import Store

XYZ = ("x", "y", "z")


def distances(points, other_points):
    return np.linalg.norm(points[:, None] - other_points[None], axis=2)


def lloyd(points, centroids, tolerance):
    for iteration in range(1, 301):
        labels = distances(points, centroids).argmin(axis=1)
        new_centroids = np.array(
            [
                points[labels == k].mean(axis=0) if k in labels else c
                for k, c in enumerate(centroids)
            ]
        )
        centroids, shift = new_centroids, np.square(new_centroids - centroids).sum()
        if shift <= tolerance:
            return centroids, iteration
    return centroids, 300


def inertia(points, centroids):
    return np.square(distances(points, centroids).min(axis=1)).sum()


def best_inertia(points, k, n_init):
    rng = np.random.default_rng(0)
    return min(
        inertia(points, lloyd(points, rng.choice(points, k, replace=False), 0)[0])
        for _ in range(n_init)
    )


def exact_silhouette(points, labels):
    scores = []
    for label, row in zip(labels, distances(points, points), strict=True):
        intra_distances = row[labels == label]
        within = intra_distances.sum() / max(len(intra_distances) - 1, 1)
        between = min(
            row[labels == other_label].mean() for other_label in set(labels) - {label}
        )
        scores.append(
            (between - within) / max(within, between)
            if len(intra_distances) > 1 and max(within, between)
            else 0
        )
    return np.mean(scores)


def get_current_points(store_path):
    return np.array(
        [
            row[1:]
            for row in sql_rows(
                store_path, f"{RFM_SCALED_FEATURES_SQL} ORDER BY customer_id"
            )
        ]
    )


def get_stored_points(store_path, run_id):
    predicate = f"run_id = '{run_id}' AND rfm_r >= 0 AND rfm_f >= 0 AND rfm_m >= 0"
    columns = "customer_id, cluster_label, [rfm_r, ln(1 + rfm_f), ln(1 + rfm_m)]"
    ids, labels, points = zip(
        *sql_rows(
            store_path, f"SELECT {columns} FROM past_assignments WHERE {predicate}"
        ),
        strict=True,
    )
    return (
        ids,
        np.array(labels),
        (points - np.mean(points, axis=0)) / np.std(points, axis=0),
    )


def get_latest_clustering_run_id(store_path):
    return sql_rows(
        store_path,
        f"WITH {LATEST_RUNS} SELECT run_id FROM latest WHERE run_type = 'clustering'",
    )[0][0]


def create_points_df(spark, points, labels=None):
    labels = np.zeros(len(points), int) if labels is None else labels
    rows = [
        ("run", i, int(labels[i]), *point) for i, point in enumerate(points.tolist())
    ]
    return create_local_dataframe(
        spark, rows, "run string, id long, label long, x double, y double, z double"
    )


@pytest.mark.parametrize("store", ["medium", "awkward"])
def test_segment_customers_finds_and_persists_four_near_optimal_clusters(
    spark, stores, store, tmp_path
):
    points = get_current_points(stores[store])
    result = (
        segment_customers(spark, stores[store], str(tmp_path))
        .orderBy("customer_id")
        .collect()
    )
    assert_rows([row[:4] for row in result], sql_rows(stores[store], CUSTOMER_RFM_SQL))
    labels = np.array([row.cluster_label for row in result])
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    dists = distances(points, centroids)
    assert np.mean(dists.argmin(axis=1) == labels) >= 0.99
    assert np.allclose(
        [row.distance_to_centroid for row in result],
        dists[np.arange(len(dists)), labels],
        atol=0.02,
    )
    assert inertia(points, centroids) <= 1.05 * best_inertia(points, 4, 30)
    assert list(centroids[:, 2]) == sorted(centroids[:, 2], reverse=True)

    output_store = Store(spark, tmp_path)
    params = json.loads(
        runs.get_runs_by_type(output_store, runs.CLUSTERING)
        .orderBy(*runs.newest_first())
        .first()
        .params_json
    )
    assert params["k"] == 4 and params["silhouette"] == pytest.approx(
        exact_silhouette(points, labels), abs=0.02
    )
    headers_with_items = (
        "transaction_headers SEMI JOIN transaction_items USING (transaction_id)"
    )
    ((expected_date,),) = sql_rows(
        stores[store],
        f"SELECT max(invoice_date) + INTERVAL 1 DAY FROM {headers_with_items}",
    )
    assert datetime.fromisoformat(params["reference_date"]) == expected_date
    clusters = (
        runs.read_run_results(output_store, "past_centroids")
        .orderBy("cluster_label")
        .collect()
    )
    assert [cluster["size"] for cluster in clusters] == np.bincount(labels).tolist()
    assert np.allclose(
        [json.loads(cluster.centroid_json) for cluster in clusters],
        centroids,
        atol=0.02,
    )
    assert output_store.table(CUSTOMER_MAP_FILE).filter(
        "pca_x IS NOT NULL AND pca_y IS NOT NULL"
    ).count() == len(points)


@pytest.mark.parametrize(("store", "k"), [("medium", None), ("awkward", 5)])
def test_k_scan_is_near_optimal_and_explicit_k_overrides_best_k(
    spark, stores, store, k, tmp_path
):
    points = get_current_points(stores[store])
    scan = choose_segment_count(spark, stores[store], str(tmp_path), k).collect()
    assert [(row.k, row.n_customers) for row in scan] == [
        (n_clusters, len(points)) for n_clusters in range(2, 9)
    ]
    assert all(
        0.8 <= row.inertia / best_inertia(points, row.k, 20) <= 1.1 for row in scan
    )
    (best,) = (row for row in scan if row.is_best)
    assert best.silhouette == max(row.silhouette for row in scan)

    output_store = Store(spark, tmp_path)
    assert output_store.document(SCAN_FILE)["best_k"] == best.k
    assignments = (
        runs.read_run_results(output_store, "past_assignments")
        .orderBy("customer_id")
        .collect()
    )
    labels = np.array([row.cluster_label for row in assignments])
    assert len(set(labels)) == (k or best.k)
    assert scan[(k or best.k) - 2].silhouette == pytest.approx(
        exact_silhouette(points, labels), abs=0.02
    )


def test_identical_customers_scale_to_zero_and_cannot_be_segmented(spark, make_store):
    source = make_store(
        transaction_headers=[
            (f"t{n}", f"c{n % 5}", datetime(2011, 1, 1, 10)) for n in range(15)
        ],
        transaction_items=[(f"t{n}", "p", 1, 0.1 * (1 + n % 3)) for n in range(15)],
    )
    assert_rows(
        rfm_scaled_features(spark, source), [(f"c{n}", 0.0, 0.0, 0.0) for n in range(5)]
    )
    assert choose_segment_count(spark, source).isEmpty()
    with pytest.raises(TooFewCustomersError):
        segment_customers(spark, source)


def test_kmeans_is_independent_of_partitioning_and_near_optimal(spark):
    rng = np.random.default_rng(2)
    points = (
        rng.normal(size=(3000, 3))
        + 4 * rng.normal(size=(4, 3))[rng.integers(4, size=3000)]
    )
    points_df = create_points_df(spark, points)
    first_fit, second_fit = (
        kmeans.fit_kmeans(points_df.repartition(n), XYZ, [4], 8, 42)[4] for n in (1, 7)
    )
    assert np.allclose(first_fit, second_fit, atol=1e-9)
    assert inertia(points, first_fit) <= 1.01 * best_inertia(points, 4, 10)


@pytest.mark.parametrize(
    "rare",
    [np.eye(3), np.array([[9, 9, 9], [1e-4, 0, 0], [0, 1e-4, 0]])],
    ids=["apart", "close"],
)
def test_kmeans_assigns_rare_points_to_separate_clusters(spark, rare):
    points = np.vstack([np.zeros((2000, 3)), rare])
    assert (
        inertia(
            points,
            kmeans.fit_kmeans(create_points_df(spark, points), XYZ, [4], 4, 42)[4],
        )
        == 0
    )


@pytest.mark.parametrize("first", [100, 77_777, 199_992])
def test_kmeans_finds_small_distant_cluster_in_large_dataset(spark, first):
    rng = np.random.default_rng(first)
    true_centroids = np.array([[0, -1.2, -1.2], [0, 0, 0], [0, 1.2, 1.2], [158, 0, 0]])
    points = true_centroids[rng.integers(3, size=200_000)] + rng.normal(
        size=(200_000, 3)
    ) * [0.01, 0.3, 0.3]
    points[first : first + 8, 0] = 158
    points_df = materialize(
        spark.createDataFrame(pa.table(dict(zip(XYZ, points.T.copy(), strict=True))))
    )
    reference_inertia = inertia(points, lloyd(points, true_centroids, 1e-6)[0])
    assert (
        inertia(points, kmeans.fit_kmeans(points_df, XYZ, [4], 30, 42)[4])
        <= 1.01 * reference_inertia
    )


@pytest.mark.parametrize("store", ["medium", "awkward"])
def test_refine_past_centroids_matches_lloyds_algorithm(spark, stores, store):
    points = get_current_points(stores[store])
    clauses = f"run_id = '{get_latest_clustering_run_id(stores[store])}' AND centroid_json IS NOT NULL ORDER BY cluster_label"
    initial_centroids = sql_rows(
        stores[store],
        f"SELECT cluster_label, centroid_json FROM past_centroids WHERE {clauses}",
    )
    centroids, iterations = lloyd(
        points,
        np.array([json.loads(text) for _, text in initial_centroids], float),
        1e-4,
    )
    nearest = distances(points, centroids).argmin(axis=1)
    expected = [
        (
            label,
            *centroids[k].tolist(),
            int(np.sum(nearest == k)),
            inertia(points[nearest == k], centroids),
            iterations,
        )
        for k, (label, _) in enumerate(initial_centroids)
    ]
    assert_rows(refine_past_centroids(spark, stores[store]), expected)


@pytest.mark.parametrize("store", ["medium", "awkward"])
def test_segment_silhouette_matches_reference_for_stored_runs(spark, stores, store):
    result = segment_silhouette(spark, stores[store]).collect()
    assert len(result) == 4
    for run in result:
        _, labels, points = get_stored_points(stores[store], run.run_id)
        assert (run.n_customers, run.n_clusters) == (len(labels), len(set(labels)))
        expected = (
            pytest.approx(exact_silhouette(points, labels), abs=0.002)
            if run.n_clusters > 1
            else None
        )
        assert run.silhouette == expected


@pytest.mark.parametrize("shape", ["heavy tails", "far outlier", "identical points"])
def test_silhouette_error_bound_holds_for_edge_case_distributions(
    spark, setting, shape
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rng = np.random.default_rng(4)
    labels = np.append(rng.integers(3, size=1200), 9)
    points = {
        "heavy tails": rng.standard_cauchy((1201, 3)) + 3 * labels[:, None],
        "far outlier": np.vstack([[300, 0, 0], rng.normal(size=(1200, 3))])
        + labels[:, None],
        "identical points": np.full((1201, 3), 0.1),
    }[shape]
    (score,) = mean_silhouettes(
        create_points_df(spark, points, labels), "run", "id", "label", XYZ
    ).collect()
    assert (
        abs(score.silhouette - exact_silhouette(points, labels))
        <= score.error_bound + 1e-9
        <= 0.02
    )


def test_silhouette_meets_tolerance_or_raises_at_cell_limit(spark, monkeypatch):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(600, 3)) * [1, 0, 0]
    labels = rng.integers(2, size=600)
    args = create_points_df(spark, points, labels), "run", "id", "label", XYZ
    (score,) = mean_silhouettes(*args, tolerance=1e-4).collect()
    assert (
        abs(score.silhouette - exact_silhouette(points, labels))
        <= score.error_bound
        <= 1e-4
    )
    monkeypatch.setattr(silhouette, "MAX_CELLS", 30)
    with pytest.raises(ValueError, match="no grid"):
        mean_silhouettes(*args, tolerance=1e-4)


@pytest.mark.parametrize("store", ["medium", "awkward"])
def test_customer_map_matches_pca_projection(spark, stores, store, tmp_path):
    ids, labels, points = get_stored_points(
        stores[store], get_latest_clustering_run_id(stores[store])
    )
    components = np.array(
        [
            axis * np.sign(axis[np.abs(axis).argmax()])
            for axis in np.linalg.svd(points)[2][:2]
        ]
    )
    projected = points @ components.T
    expected = [
        (customer_id, label, *coords, *projected[labels == label].mean(axis=0))
        for customer_id, label, coords in zip(
            ids, labels.tolist(), projected, strict=True
        )
    ]
    assert_rows(customer_map_projection(spark, stores[store], str(tmp_path)), expected)
    assert (
        next(tmp_path.rglob("part-*.csv"))
        .read_text()
        .startswith("customer_id,cluster_label,pca_x,pca_y\n")
    )


@pytest.mark.parametrize(
    "query", [refine_past_centroids, segment_silhouette, customer_map_projection]
)
def test_returns_no_rows_without_clustering_run(spark, stores, query):
    assert query(spark, stores["empty"]).collect() == []
