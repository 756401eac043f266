"""Per-transaction basket and timing features used by the outlier models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.operators.features import (
    TRANSACTION_FEATURES,
    build_transaction_features,
    with_deviations,
)
from tillscope.operators.quantiles import describe
from tillscope.operators.scaling import with_z_scores
from tillscope.sources.store import Source, open_store


def transaction_features(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the ten features for every transaction that has a customer and items."""
    store = open_store(spark, source)
    features_df = build_transaction_features(
        store.table("transaction_headers"), store.table("transaction_items")
    )
    return features_df.select(
        "transaction_id", "customer_id", "invoice_date", *TRANSACTION_FEATURES
    )


def transaction_features_scaled(spark: SparkSession, source: Source) -> DataFrame:
    """Standardise the ten features to z-scores for scale-sensitive models."""
    scaled_df = with_z_scores(
        transaction_features(spark, source),
        {name: F.col(name) for name in TRANSACTION_FEATURES},
    )
    return scaled_df.select(
        "transaction_id", *(f"z_{name}" for name in TRANSACTION_FEATURES)
    )


def transaction_feature_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute summary statistics for basket size, quantity, value and price across transactions."""
    feature_cols = ("n_items", "total_quantity", "total_value", "avg_unit_price")
    return describe(transaction_features(spark, source), feature_cols)


def transaction_deviation_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per transaction and feature whose value is more than two standard deviations from the mean."""
    return with_deviations(transaction_features(spark, source)).select(
        "transaction_id", F.inline("deviations")
    )
