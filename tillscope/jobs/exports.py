"""File exports for consumers outside Spark.

Each export directory is a separate store. Its latest manifest lists the current files, so readers never see
a partially written snapshot. Tables are written in parallel as UTF-8 JSON Lines or as CSV with a header.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillscope.concurrency import run_concurrently
from tillscope.functions.dates import format_to_minute
from tillscope.functions.itemsets import (
    display_order,
    format_ids,
    parse_ids,
    rule_label,
)
from tillscope.jobs.evaluation import SUMMARY_FILE
from tillscope.jobs.segmentation import CUSTOMER_MAP_FILE, MAP_COLUMNS, SCAN_FILE
from tillscope.operators.joins import lookup, with_group_totals
from tillscope.operators.rules import METRICS
from tillscope.plans import outliers, register, rule_graph, sales, segments
from tillscope.sources import runs
from tillscope.sources.schemas import DOCUMENT_SCHEMAS
from tillscope.sources.scratch import create_local_dataframe, materialize
from tillscope.sources.store import Source, Store, open_store, open_output_store

# Column summed as each dashboard document's control total, for reconciliation with the store after read-back.
CONTROL_TOTALS = {
    "rules": "lift",
    "clusters": "size",
    "assigns": "monetary",
    "outliers": "anomaly_score",
    "daily": "revenue",
    "categories": "revenue",
}


def export_dashboard_data(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the static dashboard's data and return each document's record count and control total.

    All documents are built from one store snapshot, and therefore from the same runs. They replace the
    previous versions only after each has been read back.
    """
    store = open_store(spark, source)
    documents = {
        f"{name}.json": partial(_build_document, name, builder)
        for name, builder in _dashboard_records(store).items()
    }
    evaluations = {
        name.removesuffix(".json"): store.document(name) or {}
        for name in (SUMMARY_FILE, SCAN_FILE)
    }
    totals = []
    open_output_store(spark, output).publish(
        {**documents, "evals.json": evaluations},
        check=lambda staged: totals.extend(_read_control_totals(staged).collect()),
    )
    return create_local_dataframe(
        spark, totals, "document string, n_records long, total double"
    )


def export_segment_products(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the latest run's top products per segment and customer assignments, and return the top products.

    The products, a few per segment, are written as one object keyed by label; assignments as one record per customer.
    """
    store = open_store(spark, source)
    run_id = runs.latest_run_id(store, runs.CLUSTERING)
    top_products_df = segments.segment_top_products(spark, store, run_id)
    products = sorted(
        top_products_df.collect(), key=attrgetter("cluster_label", "place")
    )
    by_label = groupby(products, key=attrgetter("cluster_label"))
    documents = {
        "cluster_products.json": {
            label: [product.asDict() for product in group] for label, group in by_label
        },
        "customer_cluster.json": segments.read_assignments(store, run_id).select(
            "customer_id", "cluster_label"
        ),
    }
    open_output_store(spark, output).publish(documents)
    return create_local_dataframe(spark, products, top_products_df.schema)


def export_worst_outliers(
    spark: SparkSession, source: Source, output: str | None = None, count: int = 600
) -> DataFrame:
    """Publish the most anomalous transactions for review and return the stored rows with their reason names."""
    export_store = open_output_store(spark, output)
    outliers_df = outliers.worst_outliers(spark, source, count=count)
    export_store.publish(
        {
            "outliers.json": _build_document(
                "outliers", partial(_outlier_records, outliers_df)
            )
        }
    )
    return export_store.table("outliers.json").withColumn(
        "reasons", format_ids(F.sort_array(F.map_keys("reasons")))
    )


def customer_map_projection(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish a 2D PCA projection of the latest run's customers and return it with their segment centroids."""
    projected_df = segments.project_assignments(
        segments.read_assignments(open_store(spark, source))
    ).select(*MAP_COLUMNS)
    open_output_store(spark, output).publish({CUSTOMER_MAP_FILE: projected_df})
    centroid_aggs = {"centre_x": F.avg("pca_x"), "centre_y": F.avg("pca_y")}
    return with_group_totals(
        projected_df, ["cluster_label"], centroid_aggs, spread_by="customer_id"
    ).select(*MAP_COLUMNS, *centroid_aggs)


def _build_document(name: str, make_records: Callable[[], DataFrame]) -> DataFrame:
    return make_records().to(StructType.fromDDL(DOCUMENT_SCHEMAS[name]))


def _read_control_totals(snapshot: Store) -> DataFrame:
    """Return one row per document with its name, record count and control total."""

    def compute_totals(name: str) -> DataFrame:
        total = F.sum(CONTROL_TOTALS[name]) if name in CONTROL_TOTALS else F.lit(None)
        return snapshot.table(f"{name}.json").agg(
            F.lit(name), F.count("*"), total.cast("double")
        )

    return reduce(DataFrame.union, map(compute_totals, DOCUMENT_SCHEMAS))


def _dashboard_records(store: Store) -> dict[str, Callable[[], DataFrame]]:
    spark = store.spark
    run_ids = run_concurrently(
        spark,
        [partial(runs.latest_run_id, store, run_type) for run_type in runs.RUN_TYPES],
    )
    association_run_id, clustering_run_id, outlier_run_id = run_ids
    run_columns = {
        f"{run_type}_run": F.lit(run_id).cast("string")
        for run_type, run_id in zip(runs.RUN_TYPES, run_ids, strict=True)
    }
    return {
        "outliers": lambda: _outlier_records(
            outliers.worst_outliers(spark, store, outlier_run_id)
        ),
        "assigns": lambda: _assignment_records(
            segments.read_assignments(store, clustering_run_id)
        ),
        "clusters": lambda: _cluster_records(store, clustering_run_id),
        "daily": lambda: sales.daily_revenue(spark, store),
        "categories": lambda: _category_records(store),
        "sample_tx": lambda: sales.newest_line_items(spark, store),
        "rules": lambda: _rule_records(
            runs.read_run_results(store, "past_rules", association_run_id)
        ),
        "network_nodes": lambda: rule_graph.rule_graph_nodes(
            spark, store, association_run_id
        ),
        "network_edges": lambda: rule_graph.rule_graph_edges(
            spark, store, association_run_id
        ),
        "products": lambda: store.table("products"),
        "counts": lambda: register.store_status(spark, store).withColumns(run_columns),
    }


def _rule_records(rules_df: DataFrame) -> DataFrame:
    sides = {side: parse_ids(side) for side in ("antecedent", "consequent")}
    return rules_df.orderBy(*display_order()).select(
        *(ids.alias(side) for side, ids in sides.items()),
        *(format_ids(ids).alias(f"{side}_str") for side, ids in sides.items()),
        rule_label().alias("rule_label"),
        *METRICS,
    )


def _cluster_records(store: Store, run_id: str | None) -> DataFrame:
    centroid = F.from_json("centroid_json", "array<double>").alias("centroid")
    centroids_df = runs.read_run_results(store, "past_centroids", run_id).select(
        "cluster_label", centroid
    )
    clusters_df = (
        segments.read_assignments(store, run_id)
        .groupBy("cluster_label")
        .agg(*segments.segment_aggregates())
    )
    return clusters_df.join(centroids_df, "cluster_label", "left")


def _assignment_records(assignments_df: DataFrame) -> DataFrame:
    """Return all assignments with PCA coordinates, which are null for rows with invalid RFM values."""
    invalid_rfm_df = assignments_df.filter(~segments.has_valid_rfm())
    return segments.project_assignments(assignments_df).unionByName(
        invalid_rfm_df, allowMissingColumns=True
    )


def _outlier_records(worst: DataFrame) -> DataFrame:
    return worst.withColumn("invoice_minute", format_to_minute(F.col("invoice_date")))


def _category_records(store: Store) -> DataFrame:
    """Sum revenue by category. To avoid a full header join, look up only the few IDs with zero or multiple headers."""
    items_df = store.table("transaction_items")
    headers_df = store.table("transaction_headers")
    key = "transaction_id"
    keys_df = items_df.select(key, F.lit(0).alias("n")).union(
        headers_df.select(key, F.lit(1))
    )
    invalid_keys_df = materialize(
        keys_df.groupBy(key).agg(F.sum("n").alias("n_headers")).filter("n_headers != 1")
    )
    products_df = store.table("products").filter(F.col("category").isNotNull())
    enriched_df = sales.join_product_details(
        items_df.filter(F.col(key).isNotNull()), products_df, "category"
    )
    lines_df = (
        lookup(enriched_df, invalid_keys_df, key, "left", spread_by="product_id")
        .fillna(1, "n_headers")
        .filter("n_headers > 0")
    )
    return lines_df.groupBy("category").agg(
        F.sum(F.col("line_total") * F.col("n_headers")).alias("revenue")
    )
