"""Queries for store status and mining run history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.operators.ranking import with_global_row_number
from tillscope.sources import runs
from tillscope.sources.store import Source, open_store

# Dashboard readiness: the transaction count must exceed its threshold and the run count must at least meet its own.
READY_TRANSACTION_THRESHOLD = 100
READY_RUN_THRESHOLD = 3


def store_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row with table row counts and a dashboard readiness flag."""
    store = open_store(spark, source)
    tables_by_metric = {
        "n_transactions": store.table("transaction_headers"),
        "n_items": store.table("transaction_items"),
        "n_customers": store.table("customers"),
        "n_products": store.table("products"),
        "n_runs": store.table("mining_runs"),
        "n_rules": runs.read_run_results(store, "past_rules"),
    }
    counts = spark.range(1).select(
        *(
            df.agg(F.count("*")).scalar().alias(name)
            for name, df in tables_by_metric.items()
        )
    )
    return counts.withColumn(
        "ready",
        (F.col("n_transactions") > READY_TRANSACTION_THRESHOLD)
        & (F.col("n_runs") >= READY_RUN_THRESHOLD),
    )


def run_history(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all runs newest first, with their main parameter and result count, and flag the latest of each type."""
    store = open_store(spark, source)
    results = (
        store.table(table).select(
            "run_id", F.lit(runs.RUN_TYPE_OF_TABLE[table]).alias("run_type")
        )
        for table in ("past_rules", "past_assignments", "past_outliers")
    )
    result_counts = (
        reduce(DataFrame.union, results).groupBy("run_id", "run_type").count()
    )
    ranked_runs = with_global_row_number(
        store.table("mining_runs").drop("notes"), runs.newest_first()
    )
    return ranked_runs.join(result_counts, ["run_id", "run_type"], "left").select(
        "run_id",
        "run_type",
        "created_at",
        "place",
        (F.col("place") == F.min("place").over(Window.partitionBy("run_type"))).alias(
            "is_latest"
        ),
        runs.get_run_parameter("min_support", "double").alias("min_support"),
        runs.get_run_parameter("k", "int").alias("k"),
        runs.get_run_parameter("contamination", "double").alias("contamination"),
        F.coalesce("count", F.lit(0)).alias("n_results"),
    )
