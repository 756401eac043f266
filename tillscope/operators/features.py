"""Customer and transaction features for the mining algorithms.

Items are aggregated per transaction before being joined to the headers, so joins shuffle one row per transaction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.dates import full_days_between
from tillscope.operators.joins import with_totals
from tillscope.operators.normalising import line_total
from tillscope.operators.scaling import with_z_scores
from tillscope.sources.scratch import materialize

RFM = ("recency", "frequency", "monetary")
SCALED_RFM = tuple(f"z_{name}" for name in RFM)

TRANSACTION_FEATURES = (
    "n_items",
    "distinct_products",
    "total_quantity",
    "total_value",
    "avg_unit_price",
    "max_unit_price",
    "value_per_item",
    "hour",
    "is_weekend",
    "days_since_start",
)
# A feature is reported as an anomaly reason when its absolute z-score exceeds this threshold.
REASON_Z_THRESHOLD = 2
# Added to denominators to avoid division by zero.
EPSILON = 1e-9


def basket_totals(items: DataFrame) -> DataFrame:
    """Aggregate size, value and price metrics per transaction. Spark prunes any unused columns."""
    return items.groupBy("transaction_id").agg(
        F.count("*").alias("n_items"),
        F.sum("quantity").alias("total_quantity"),
        F.sum(line_total()).alias("total_value"),
        F.avg("unit_price").alias("avg_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
    )


def rfm(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Compute ``recency`` (days), ``frequency`` (distinct purchase times) and ``monetary`` (spend) per customer."""
    purchases = headers.join(basket_totals(items), "transaction_id")
    # Pre-aggregate by timestamp to spread high-volume customers across tasks and avoid skew.
    visits = purchases.groupBy("customer_id", "invoice_date").agg(
        F.sum("total_value").alias("spend")
    )
    activity = visits.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase"),
        F.count("*").alias("frequency"),
        F.sum("spend").alias("monetary"),
    )
    return with_recency(materialize(activity))


def with_recency(activity: DataFrame) -> DataFrame:
    """Add ``recency`` as of the day after ``latest_sale``. Anonymous sales count towards that date but are dropped."""
    with_latest_sale = with_totals(activity, {"latest_sale": F.max("last_purchase")})
    recency = full_days_between(F.col("last_purchase"), F.col("latest_sale")) + 1
    return with_latest_sale.filter(F.col("customer_id").isNotNull()).withColumn(
        "recency", recency
    )


def with_scaled_rfm(customers: DataFrame, by: str | None = None) -> DataFrame:
    """Add the ``SCALED_RFM`` z-scores. Frequency and spend are long-tailed, so they are log-transformed first."""
    features = {
        "recency": F.col("recency"),
        "frequency": F.log1p("frequency"),
        "monetary": F.log1p(F.greatest("monetary", F.lit(0.0))),
    }
    return with_z_scores(customers, features, by, spread_by="customer_id")


def known_customer_purchases(headers: DataFrame, totals: DataFrame) -> DataFrame:
    """Inner join the headers that have a ``customer_id`` to their ``basket_totals``."""
    return (
        headers.filter(F.col("customer_id").isNotNull())
        .drop("country")
        .join(totals, "transaction_id")
    )


def with_derived_features(purchases: DataFrame, start: Column) -> DataFrame:
    """Add the ``TRANSACTION_FEATURES`` that are derived per row, counting days from ``start``."""
    invoice_date = F.col("invoice_date")
    return purchases.withColumns(
        {
            # Items are unique by transaction and product, so the line count equals the distinct product count.
            "distinct_products": F.col("n_items"),
            "value_per_item": F.col("total_value") / F.col("n_items"),
            "hour": F.hour(invoice_date),
            "is_weekend": (F.weekday(invoice_date) >= 5).cast("int"),
            "days_since_start": full_days_between(start, invoice_date),
        }
    )


def build_transaction_features(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Build ``TRANSACTION_FEATURES`` for known customers' purchases, with the earliest timestamp as ``first_sale``."""
    purchases = materialize(
        known_customer_purchases(headers, basket_totals(items)), compact=True
    )
    with_first_sale = with_totals(purchases, {"first_sale": F.min("invoice_date")})
    return with_derived_features(with_first_sale, F.col("first_sale"))


def with_deviations(transactions: DataFrame) -> DataFrame:
    """Add a ``deviations`` array with ``feature``, ``feature_value`` and rounded ``z_score`` per outlying feature."""
    stats = {f"_mean_{name}": F.avg(name) for name in TRANSACTION_FEATURES}
    stats |= {f"_std_{name}": F.stddev_samp(name) for name in TRANSACTION_FEATURES}
    deviations = []
    for name in TRANSACTION_FEATURES:
        z_score = f"({name} - _mean_{name}) / (_std_{name} + {EPSILON}D)"
        fields = f"'{name}' AS feature, double({name}) AS feature_value, bround({z_score}, 2) AS z_score"
        deviations.append(
            F.expr(f"IF(abs({z_score}) > {REASON_Z_THRESHOLD}, struct({fields}), NULL)")
        )
    outliers = F.array_compact(F.array(*deviations))
    return (
        with_totals(transactions, stats).withColumn("deviations", outliers).drop(*stats)
    )
