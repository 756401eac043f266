"""Queries on stored clustering runs: segment membership, segment comparisons and product affinity.

Where a query takes a ``run_id``, it defaults to the latest clustering run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.functions.filters import equal_to
from tillscope.operators.features import EPSILON, RFM, SCALED_RFM, with_scaled_rfm
from tillscope.operators.joins import lookup
from tillscope.operators.ranking import top_per_group
from tillscope.operators.scaling import with_map_coordinates
from tillscope.operators.silhouette import mean_silhouettes
from tillscope.sources.runs import CLUSTERING, get_latest_run_ids, read_run_results
from tillscope.sources.scratch import create_local_dataframe
from tillscope.sources.store import Source, Store, open_store

RFM_COLUMN_MAPPING = {"rfm_r": "recency", "rfm_f": "frequency", "rfm_m": "monetary"}


def read_assignments(store: Store, run_id: str | None = None) -> DataFrame:
    """Read one run's cluster assignments, renaming the RFM columns to their full names."""
    return read_run_results(store, "past_assignments", run_id).withColumnsRenamed(
        RFM_COLUMN_MAPPING
    )


def read_all_assignments(store: Store) -> DataFrame:
    return store.table("past_assignments").withColumnsRenamed(RFM_COLUMN_MAPPING)


def has_valid_rfm() -> Column:
    """Check that all RFM values are non-null and non-negative, as required for standardisation."""
    return F.expr("(recency >= 0 AND frequency >= 0 AND monetary >= 0) IS TRUE")


def project_assignments(assignments: DataFrame) -> DataFrame:
    """Filter to assignments with valid RFM values and add their ``pca_x`` and ``pca_y`` coordinates."""
    return with_map_coordinates(
        with_scaled_rfm(assignments.filter(has_valid_rfm())), SCALED_RFM
    )


def segment_aggregates() -> list[Column]:
    """Return the aggregate expressions for segment size and mean RFM values."""
    return [
        F.count("*").alias("size"),
        *(F.avg(name).alias(f"avg_{name}") for name in RFM),
    ]


def segmented_headers(store: Store, run_id: str | None = None) -> DataFrame:
    """Return the ``cluster_label`` of each transaction whose customer has an assignment in the run."""
    labels = read_assignments(store, run_id).select("customer_id", "cluster_label")
    headers = lookup(
        store.table("transaction_headers"),
        labels,
        "customer_id",
        spread_by="transaction_id",
    )
    return headers.select("transaction_id", "cluster_label")


def segmented_items(store: Store, run_id: str | None = None) -> DataFrame:
    return store.table("transaction_items").join(
        segmented_headers(store, run_id), "transaction_id"
    )


def segment_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the size, mean RFM values and a descriptive name for every segment of every run."""
    segments = (
        read_all_assignments(open_store(spark, source))
        .groupBy("run_id", "cluster_label")
        .agg(*segment_aggregates())
    )
    recency, frequency, monetary = (F.col(f"avg_{name}") for name in RFM)
    # Thresholds on a segment's mean purchase count, spend and days since last purchase; the first match applies.
    segment_name = (
        F.when((frequency > 17) & (monetary > 1400) & (recency < 22), "Champions")
        .when(recency > 60, "At-risk")
        .when((monetary < 750) & (frequency < 12), "Light")
        .otherwise("Core")
        .alias("segment_name")
    )
    share = (F.col("size") / F.sum("size").over(Window.partitionBy("run_id"))).alias(
        "share"
    )
    return segments.select(
        "run_id",
        "cluster_label",
        "size",
        share,
        recency,
        frequency,
        monetary,
        segment_name,
    )


def segment_vs_average(
    spark: SparkSession, source: Source, run_id: str | None = None
) -> DataFrame:
    """Compare each segment's RFM means with the unweighted mean across segments, flagging favourable differences."""
    overall_mean = F.col("overall_mean")
    pct_diff = F.col("pct_diff")
    return (
        read_assignments(open_store(spark, source), run_id)
        .groupBy("cluster_label")
        .agg(*(F.avg(name).alias(name) for name in RFM))
        .unpivot("cluster_label", list(RFM), "feature", "cluster_mean")
        .withColumn(
            "overall_mean", F.avg("cluster_mean").over(Window.partitionBy("feature"))
        )
        .withColumn(
            "pct_diff",
            F.try_divide(
                100 * (F.col("cluster_mean") - overall_mean), overall_mean + EPSILON
            ),
        )
        .withColumn(
            "is_better",
            F.when(F.col("feature") == "recency", pct_diff < 0).otherwise(pct_diff > 0),
        )
    )


def segment_silhouette(
    spark: SparkSession, source: Source, tolerance: float = 0.02
) -> DataFrame:
    """Estimate each run's mean silhouette score, a measure of cluster separation, to within ``tolerance``."""
    points = with_scaled_rfm(
        read_all_assignments(open_store(spark, source)).filter(has_valid_rfm()),
        by="run_id",
    )
    scores = mean_silhouettes(
        points, "run_id", "customer_id", "cluster_label", SCALED_RFM, tolerance
    )
    return scores.select(
        "run_id", F.col("n_points").alias("n_customers"), "n_clusters", "silhouette"
    )


def segment_typical_customers(
    spark: SparkSession, source: Source, run_id: str | None = None, count: int = 120
) -> DataFrame:
    """Return the customers closest to each segment's centroid."""
    order = [F.asc_nulls_last("distance_to_centroid"), "customer_id"]
    closest = top_per_group(
        read_assignments(open_store(spark, source), run_id),
        "cluster_label",
        order,
        count,
    )
    return closest.select(
        "customer_id", "cluster_label", "place", "distance_to_centroid", *RFM
    )


def customer_segment_history(
    spark: SparkSession, source: Source, customer_id: str | None = None
) -> DataFrame:
    """Return the segment and RFM values of one or all customers for each run that includes them."""
    store = open_store(spark, source)
    assignments = read_all_assignments(store).filter(equal_to(customer_id=customer_id))
    run_timestamps = store.table("mining_runs").select("run_id", "created_at")
    # A customer has at most one row per run, so window partition size is bounded by the number of runs.
    history_window = Window.partitionBy("customer_id").orderBy("created_at", "run_id")
    return lookup(
        assignments, run_timestamps, "run_id", spread_by="customer_id"
    ).select(
        "customer_id",
        "run_id",
        "created_at",
        F.row_number().over(history_window).alias("run_number"),
        "cluster_label",
        *RFM,
        F.lag("monetary").over(history_window).alias("previous_monetary"),
        F.lead("run_id").over(history_window).isNull().alias("is_newest"),
    )


def segment_migration(spark: SparkSession, source: Source) -> DataFrame:
    """Count segment transitions between the last two runs; a null label means the customer is absent from that run."""
    store = open_store(spark, source)
    run_ids = get_latest_run_ids(store, CLUSTERING, 2)
    if len(run_ids) < 2:
        return create_local_dataframe(
            spark, [], "from_label long, to_label long, n_customers long, share double"
        )
    current_labels, previous_labels = (
        read_assignments(store, run_id).select(
            "customer_id", F.col("cluster_label").alias(name)
        )
        for run_id, name in zip(run_ids, ("to_label", "from_label"), strict=True)
    )
    transitions = previous_labels.join(current_labels, "customer_id", "full").groupBy(
        "from_label", "to_label"
    )
    share = F.col("n_customers") / F.sum("n_customers").over(
        Window.partitionBy("from_label")
    )
    return transitions.agg(F.count("*").alias("n_customers")).withColumn("share", share)


def segment_product_affinity(
    spark: SparkSession, source: Source, run_id: str | None = None
) -> DataFrame:
    """Count purchases per segment and product. Product details are joined after aggregation, not per line item."""
    store = open_store(spark, source)
    return (
        segmented_items(store, run_id)
        .groupBy("cluster_label", "product_id")
        .agg(F.count("*").alias("purchases"), F.sum("quantity").alias("total_qty"))
        .join(store.table("products"), "product_id")
        .select(
            "cluster_label",
            "product_id",
            "description",
            "category",
            "purchases",
            "total_qty",
        )
    )


def product_top_segments(
    spark: SparkSession, source: Source, run_id: str | None = None, count: int = 4
) -> DataFrame:
    """Return each product's top segments by purchase count."""
    affinity = segment_product_affinity(spark, source, run_id)
    ranked = top_per_group(
        affinity, "product_id", [F.desc("purchases"), "cluster_label"], count
    )
    return ranked.select(
        "product_id", "cluster_label", "place", "purchases", "total_qty"
    )


def segment_top_products(
    spark: SparkSession, source: Source, run_id: str | None = None, count: int = 8
) -> DataFrame:
    """Return each segment's top products by purchase count; ``bar_share`` is a percentage of the segment's maximum."""
    affinity = segment_product_affinity(spark, source, run_id)
    bar_share = F.expr(
        "100 * purchases DIV max(purchases) OVER (PARTITION BY cluster_label)"
    ).cast("int")
    return (
        top_per_group(
            affinity, "cluster_label", [F.desc("purchases"), "product_id"], count
        )
        .select(
            "cluster_label",
            "product_id",
            "place",
            "description",
            "category",
            "purchases",
            "total_qty",
        )
        .withColumn("bar_share", bar_share)
    )
