"""Incrementally maintain daily revenue and customer metrics from a stream of sales.

Streams do not support exact distinct counts, so both jobs count first occurrences instead: transactions through a
deduplicated stream of marker rows, and a customer's purchase timestamps through a table of those already seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillscope.operators.features import RFM, basket_totals, with_recency
from tillscope.plans.sales import join_product_details
from tillscope.sources.scratch import materialize
from tillscope.sources.store import Source, Store, open_store, open_output_store
from tillscope.streaming.replay import replay_table
from tillscope.streaming.upserts import (
    LiveTable,
    start_upsert_query,
    prefilter_by_join_key,
)


def _merge_activity_column(column: str) -> Column:
    return F.max(column) if column == "last_purchase" else F.sum(column)


DAILY_REVENUE = LiveTable("daily_revenue", ("invoice_day",), F.sum)
CUSTOMER_ACTIVITY = LiveTable(
    "customer_activity", ("customer_id",), _merge_activity_column
)
VISITS = LiveTable("customer_visits", ("customer_id", "invoice_date"), None)


def maintain_daily_revenue(
    items: DataFrame,
    headers: DataFrame,
    products: DataFrame,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert daily totals for each micro-batch of ``items``; late-arriving lines update their invoice day."""
    lines = join_product_details(items, products).select("transaction_id", "line_total")
    markers = (
        lines.select("transaction_id")
        .dropDuplicates()
        .withColumn("marker", F.lit(True))
    )

    def aggregate_by_day(batch: DataFrame) -> DataFrame:
        joined = batch.join(
            prefilter_by_join_key(
                headers, batch.filter("marker IS NULL"), "transaction_id"
            ),
            "transaction_id",
        )
        return joined.groupBy(
            F.col("invoice_date").cast("date").alias("invoice_day")
        ).agg(
            F.sum("line_total").alias("revenue"),
            F.count("marker").alias("n_transactions"),
            F.count("line_total").alias("n_lines"),
        )

    return start_upsert_query(
        lines.unionByName(markers, allowMissingColumns=True),
        store,
        {DAILY_REVENUE: aggregate_by_day},
        every,
    )


def maintain_customer_activity(
    headers: DataFrame, items: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert last purchase, frequency and spend per customer for each micro-batch of ``headers``."""

    def compute_visits(batch: DataFrame) -> DataFrame:
        purchases = batch.join(
            basket_totals(prefilter_by_join_key(items, batch, "transaction_id")),
            "transaction_id",
        )
        visits = purchases.select(
            *VISITS.key, "total_value", F.lit(True).alias("is_new")
        )
        snapshot = store.reopened()
        if VISITS.name in snapshot:
            prior_visits = prefilter_by_join_key(
                snapshot.table(VISITS.name), batch, "invoice_date"
            )
            visits = visits.union(
                prior_visits.select(*VISITS.key, F.lit(None), F.lit(False))
            )
        visit_totals = visits.groupBy(*VISITS.key).agg(
            F.sum("total_value").alias("spend"), F.min("is_new").alias("is_new")
        )
        return materialize(visit_totals.filter("spend IS NOT NULL"))

    def aggregate_by_customer(visits: DataFrame) -> DataFrame:
        agg_exprs = (
            "max(invoice_date) AS last_purchase",
            "count_if(is_new) AS frequency",
            "sum(spend) AS monetary",
        )
        return visits.groupBy("customer_id").agg(*map(F.expr, agg_exprs))

    targets = {
        CUSTOMER_ACTIVITY: aggregate_by_customer,
        VISITS: lambda visits: visits.filter("is_new").select(*VISITS.key),
    }
    return start_upsert_query(headers, store, targets, every, compute_visits)


def read_customer_rfm(store: Store) -> DataFrame:
    """Return customer RFM metrics. Any sale can change every customer's recency, so it is computed at read time."""
    return with_recency(CUSTOMER_ACTIVITY.read(store)).select(
        "customer_id", "last_purchase", *RFM
    )


def stream_daily_revenue(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the items as a stream and return the resulting daily revenue."""
    source_store = open_store(spark, source)
    store = open_output_store(spark, output)
    headers = source_store.table("transaction_headers")
    products = source_store.table("products")
    maintain_daily_revenue(
        replay_table(source_store, "transaction_items", store), headers, products, store
    ).awaitTermination()
    return DAILY_REVENUE.read(store)


def stream_customer_rfm(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the headers as a stream and return each customer's final RFM metrics."""
    source_store = open_store(spark, source)
    store = open_output_store(spark, output)
    headers = replay_table(source_store, "transaction_headers", store)
    maintain_customer_activity(
        headers, source_store.table("transaction_items"), store
    ).awaitTermination()
    return read_customer_rfm(store)
