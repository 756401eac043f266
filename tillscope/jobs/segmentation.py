"""Segment customers by recency, frequency and monetary value (RFM) and record the run.

Labels are numbered in descending order of spend, so segment 0 is always the most valuable one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.concurrency import run_concurrently
from tillscope.operators import kmeans
from tillscope.operators.features import RFM, SCALED_RFM, with_scaled_rfm
from tillscope.operators.scaling import with_map_coordinates
from tillscope.operators.silhouette import mean_silhouettes
from tillscope.plans.customers import compute_current_rfm
from tillscope.plans.segments import (
    RFM_COLUMN_MAPPING,
    read_assignments,
    segment_aggregates,
)
from tillscope.sources import runs
from tillscope.sources.scratch import cached, create_local_dataframe, stage_scope
from tillscope.sources.store import Source, Store, open_store, open_output_store

SCAN_FILE = "segment_count_scan.json"
CUSTOMER_MAP_FILE = "customer_map.csv"
MAP_COLUMNS = ("customer_id", "cluster_label", "pca_x", "pca_y")

CANDIDATE_SEGMENT_COUNTS = range(2, 9)
# Number of k-means initialisations when k is given, and per candidate when k is selected by a scan.
STARTS, SCAN_STARTS = 30, 20


class TooFewCustomersError(ValueError):
    """There are too few distinct customer feature vectors for the requested number of segments."""


@dataclass(frozen=True)
class Segmentation:
    """A fitted k-means model and its quality metrics."""

    centres: np.ndarray
    n_customers: int
    inertia: float
    silhouette: float


@stage_scope()
def run_segmentation(
    store: Store,
    k: int | None = None,
    scan: bool = False,
    seed: int = 42,
    request: str | None = None,
    sales: Store | None = None,
) -> str:
    """Segment the customers in ``sales`` (default: ``store``), record the run and customer map, and return the run ID.

    Without ``k``, the count from two to eight with the best silhouette score is selected. With ``scan``, these
    candidates are evaluated and reported even if ``k`` is given. ``request`` is an idempotency key: if a run already
    exists for it, that run's ID is returned.
    """
    if existing_run_id := runs.find_run_by_request(store, runs.CLUSTERING, request):
        return existing_run_id
    with cached(with_scaled_rfm(compute_current_rfm(sales or store))) as customers:
        n_points = kmeans.count_distinct_points(
            customers, SCALED_RFM, max(k or 0, CANDIDATE_SEGMENT_COUNTS.stop)
        )
        candidates = (
            [count for count in CANDIDATE_SEGMENT_COUNTS if count < n_points]
            if scan or k is None
            else []
        )
        if not (candidates if k is None else 1 <= k <= n_points):
            raise TooFewCustomersError(
                f"{n_points} distinct customers cannot fill {k or 'several'} segments"
            )
        fit = partial(
            _fit,
            customers,
            sorted({*candidates, k} - {None}),
            SCAN_STARTS if k is None else STARTS,
            seed,
        )
        models, projected = run_concurrently(
            store.spark, [fit, partial(with_map_coordinates, customers, SCALED_RFM)]
        )

        files = {}
        if candidates:
            files[SCAN_FILE] = _build_scan_document(
                {count: models[count] for count in candidates}
            )
            k = k or files[SCAN_FILE]["best_k"]
        return _record_run(store, projected, models[k], seed, files, request)


def segment_customers(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    k: int = 4,
    seed: int = 42,
) -> DataFrame:
    """Segment the customers in ``source``, record the run in ``output``, and return the stored cluster assignments."""
    sales = open_store(spark, source)
    store = open_output_store(spark, output)
    return read_assignments(
        store, run_segmentation(store, k, seed=seed, sales=sales)
    ).select(
        "customer_id",
        F.col("recency").cast("int"),
        F.col("frequency").cast("long"),
        "monetary",
        F.col("cluster_label").cast("int"),
        "distance_to_centroid",
    )


def choose_segment_count(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    k: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Evaluate two to eight segments and return their metrics. The recorded run uses ``k``, or else the best count.

    Only counts below the number of distinct customers are evaluated, so the result may be empty.
    """
    sales = open_store(spark, source)
    store = open_output_store(spark, output)
    schema = (
        "k int, n_customers long, inertia double, silhouette double, is_best boolean"
    )
    try:
        run_id = run_segmentation(store, k, scan=True, seed=seed, sales=sales)
    except TooFewCustomersError:
        if k is not None:
            raise
        run_id = None
    if run_id is None or run_id not in store.labels(SCAN_FILE):
        return create_local_dataframe(spark, [], schema)
    scan = store.document(SCAN_FILE)
    metrics = zip(scan["k_range"], scan["inertias"], scan["silhouettes"], strict=True)
    rows = [
        (count, scan["n_customers"], inertia, score, count == scan["best_k"])
        for count, inertia, score in metrics
    ]
    return create_local_dataframe(spark, rows, schema)


def _nearest_centre(centres: np.ndarray) -> Column:
    return kmeans.nearest_centre(SCALED_RFM, dict(enumerate(centres)))


def _fit(
    customers: DataFrame, counts: Sequence[int], n_starts: int, seed: int
) -> dict[int, Segmentation]:
    centres = kmeans.fit_kmeans(customers, SCALED_RFM, counts, n_starts, seed)
    labels_by_k = F.array(
        *(
            F.struct(
                F.lit(k).alias("k"), _nearest_centre(centres[k]).label.alias("label")
            )
            for k in counts
        )
    )
    assignments = customers.select("customer_id", *SCALED_RFM, F.inline(labels_by_k))
    scores = mean_silhouettes(
        assignments, "k", "customer_id", "label", SCALED_RFM
    ).collect()
    return {
        row.k: Segmentation(centres[row.k], row.n_points, row.inertia, row.silhouette)
        for row in scores
    }


def _build_scan_document(models: dict[int, Segmentation]) -> dict:
    best_k = max(models, key=lambda k: (models[k].silhouette, -k))
    return {
        "k_range": list(models),
        "inertias": [model.inertia for model in models.values()],
        "silhouettes": [model.silhouette for model in models.values()],
        "best_k": best_k,
        "best_silhouette": models[best_k].silhouette,
        "n_customers": models[best_k].n_customers,
    }


def _record_run(
    store: Store,
    customers: DataFrame,
    model: Segmentation,
    seed: int,
    files: dict,
    request: str | None,
) -> str:
    nearest = _nearest_centre(model.centres)
    assignments = customers.withColumns(
        {
            "cluster_label": nearest.label,
            "distance_to_centroid": F.sqrt(nearest.squared),
        }
    )
    centre = F.to_json(
        F.lit(model.centres.tolist())[F.col("cluster_label").cast("int")]
    )
    results = {
        "past_centroids": assignments.groupBy("cluster_label")
        .agg(*segment_aggregates())
        .withColumn("centroid_json", centre),
        "past_assignments": assignments.withColumns(
            {alias: F.col(name) for alias, name in RFM_COLUMN_MAPPING.items()}
        ),
    }
    files = {**files, CUSTOMER_MAP_FILE: assignments.select(*MAP_COLUMNS)}
    params = {
        "k": len(model.centres),
        "silhouette": model.silhouette,
        "reference_date": customers.selectExpr(
            "string(latest_sale + INTERVAL 1 DAY)"
        ).first()[0],
        "features": RFM,
        "random_state": seed,
    }
    notes = (
        f"k-means with {len(model.centres)} segments over {model.n_customers} customers"
    )
    return runs.record_run(
        store, runs.CLUSTERING, params, notes, results, files, request
    )
