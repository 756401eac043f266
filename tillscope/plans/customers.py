"""RFM (recency, frequency, monetary) metrics for current customers, and their assignment to stored centroids."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.operators import kmeans
from tillscope.operators.features import RFM, SCALED_RFM, rfm, with_scaled_rfm
from tillscope.operators.quantiles import describe
from tillscope.sources.runs import read_run_results
from tillscope.sources.scratch import cached, create_local_dataframe
from tillscope.sources.store import Source, Store, open_store


def compute_current_rfm(store: Store) -> DataFrame:
    return rfm(store.table("transaction_headers"), store.table("transaction_items"))


def customer_rfm(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's days since last purchase, number of distinct purchase timestamps and total spend."""
    return compute_current_rfm(open_store(spark, source)).select("customer_id", *RFM)


def rfm_scaled_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return the standardised RFM features used for customer segmentation."""
    return with_scaled_rfm(customer_rfm(spark, source)).select(
        "customer_id", *SCALED_RFM
    )


def rfm_summary_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return summary statistics for the RFM metrics across all customers."""
    return describe(customer_rfm(spark, source), RFM)


def assign_customers_to_centroids(
    spark: SparkSession, source: Source, run_id: str | None = None
) -> DataFrame:
    """Assign each customer to the nearest centroid of a clustering run (the latest by default) without refitting."""
    store = open_store(spark, source)
    centres = _load_centres(store, run_id)
    if not centres:
        return create_local_dataframe(
            spark,
            [],
            "customer_id string, cluster_label long, distance_to_centroid double",
        )
    assignments = rfm_scaled_features(spark, store).withColumn(
        "nearest", kmeans.nearest_centre(SCALED_RFM, centres)
    )
    return assignments.select(
        "customer_id",
        F.col("nearest.label").alias("cluster_label"),
        F.sqrt("nearest.squared").alias("distance_to_centroid"),
    )


def refine_past_centroids(
    spark: SparkSession,
    source: Source,
    run_id: str | None = None,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Refine a run's centroids by warm-starting k-means on current customers. Cluster labels keep their meaning."""
    store = open_store(spark, source)
    stored = _load_centres(store, run_id)
    feature_schema = ", ".join(f"{name} double" for name in SCALED_RFM)
    schema = (
        f"cluster_label long, {feature_schema}, size long, inertia double, n_rounds int"
    )
    if not stored:
        return create_local_dataframe(spark, [], schema)

    with cached(rfm_scaled_features(spark, store).select(*SCALED_RFM)) as points:
        (fit,) = kmeans.refine_centres(
            points, SCALED_RFM, {0: np.array(list(stored.values()))}, tolerance
        ).values()
        centres = dict(zip(stored, fit.centres.tolist(), strict=True))
        assignments = points.select(
            kmeans.nearest_centre(SCALED_RFM, centres).alias("nearest")
        )
        totals = (
            assignments.groupBy("nearest.label")
            .agg(F.count("*"), F.sum("nearest.squared"))
            .collect()
        )
    cluster_stats = {label: (size, inertia) for label, size, inertia in totals}
    rows = [
        (label, *centre, *cluster_stats.get(label, (0, 0.0)), fit.iterations)
        for label, centre in centres.items()
    ]
    return create_local_dataframe(spark, rows, schema)


def _load_centres(store: Store, run_id: str | None) -> dict[int, list[float]]:
    """Load a run's k centroids, keyed by cluster label in ascending order."""
    stored = (
        read_run_results(store, "past_centroids", run_id)
        .select("cluster_label", "centroid_json")
        .dropna()
    )
    return {label: json.loads(centre) for label, centre in sorted(stored.collect())}
