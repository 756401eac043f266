"""Market basket analysis on the current transactions, without recording a run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions.filters import within_days
from tillscope.functions.itemsets import STRONG_CONFIDENCE, STRONG_LIFT, format_ids
from tillscope.functions.products import is_charge
from tillscope.functions.ratios import product, ratio_meets_threshold
from tillscope.operators.cleaning import LINE_KEY, is_cancelled, tidied
from tillscope.operators.components import connected_components
from tillscope.operators.cooccurrence import pair_counts, group_by_basket_set
from tillscope.operators.itemsets import baskets, frequent_itemsets
from tillscope.operators.joins import lookup, with_group_totals
from tillscope.operators.rules import (
    METRICS,
    association_rules,
    evaluate_rules,
    validate_metric,
)
from tillscope.operators.summaries import aggregate_summaries
from tillscope.plans.sales import join_product_details
from tillscope.plans.segments import segmented_items
from tillscope.sources.scratch import materialize
from tillscope.sources.store import Source, open_store

MIN_SUPPORT = 0.015
MIN_CONFIDENCE = 0.25
# Minimum absolute support count, since a small group of baskets can meet any relative support by chance.
MIN_BASKETS = 5


def transaction_baskets(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per transaction with its sorted product IDs."""
    return baskets(_read_items(spark, source)).withColumn(
        "basket_size", F.size("product_ids")
    )


def mine_frequent_itemsets(
    spark: SparkSession, source: Source, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Mine all product itemsets, of any size, with support of at least ``min_support``."""
    return _format_itemsets(frequent_itemsets(_read_items(spark, source), min_support))


def approx_frequent_itemsets(
    spark: SparkSession,
    source: Source,
    min_support: float = MIN_SUPPORT,
    error: float = 0.002,
) -> DataFrame:
    """Mine approximate frequent itemsets, with supports within ``error`` of the exact values.

    Every basket is counted regardless of store size, but tasks drop negligible counts before the shuffle.
    """
    return _format_itemsets(
        frequent_itemsets(_read_items(spark, source), min_support, error=error)
    ).drop("n_baskets")


def mine_rules_by_lift(
    spark: SparkSession,
    source: Source,
    metric: str = "lift",
    threshold: float = STRONG_LIFT,
    min_support: float = MIN_SUPPORT,
) -> DataFrame:
    """Mine rules whose ``metric`` (lift by default, or any of the other four) meets ``threshold``."""
    validate_metric(metric)
    itemsets = frequent_itemsets(_read_items(spark, source), min_support)
    return association_rules(itemsets, metric, threshold).select(
        *_format_rule_sides(), *METRICS
    )


def mine_category_rules(
    spark: SparkSession,
    source: Source,
    min_support: float = 0.02,
    min_confidence: float = 0.3,
) -> DataFrame:
    """Mine category-level rules, treating each transaction's distinct categories as a basket."""
    store = open_store(spark, source)
    products = store.table("products").filter(F.col("category").isNotNull())
    lines = join_product_details(store.table("transaction_items"), products, "category")
    itemsets = frequent_itemsets(lines, min_support, item="category")
    return association_rules(itemsets, "confidence", min_confidence).select(
        *_format_rule_sides(), *METRICS
    )


def mine_rules_per_segment(
    spark: SparkSession,
    source: Source,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_baskets: int = MIN_BASKETS,
) -> DataFrame:
    """Mine rules per segment of the latest clustering run; ``min_baskets`` limits spurious rules in small segments."""
    lines = segmented_items(open_store(spark, source))
    return _mine_rules_by_confidence(
        lines, min_support, min_confidence, min_baskets, "cluster_label"
    )


def mine_rules_per_month(
    spark: SparkSession,
    source: Source,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_baskets: int = MIN_BASKETS,
) -> DataFrame:
    """Mine rules per calendar month to find seasonal patterns that are diluted over a full year."""
    store = open_store(spark, source)
    lines = store.table("transaction_items").join(
        store.table("transaction_headers"), "transaction_id"
    )
    monthly_lines = lines.withColumn(
        "month_start", F.unix_date(F.trunc(F.col("invoice_date").cast("date"), "month"))
    )
    rules = _mine_rules_by_confidence(
        monthly_lines, min_support, min_confidence, min_baskets, "month_start"
    )
    return rules.withColumn(
        "month_start", F.date_from_unix_date(F.col("month_start").cast("int"))
    )


def mine_return_rules(
    spark: SparkSession,
    source: Source,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_baskets: int = MIN_BASKETS,
) -> DataFrame:
    """Mine rules from the cancelled invoices in the raw export to find products that are returned together."""
    lines = tidied(open_store(spark, source).table("invoice_lines"))
    returns = lines.filter(is_cancelled() & ~is_charge(F.col("stock_code"))).select(
        *LINE_KEY
    )
    return _mine_rules_by_confidence(
        returns.toDF("transaction_id", "product_id"),
        min_support,
        min_confidence,
        min_baskets,
    )


def validate_rules_on_later_sales(
    spark: SparkSession,
    source: Source,
    first_test_day: str = "2023-12-01",
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine rules on sales before ``first_test_day`` and evaluate them on the rest to detect spurious rules."""
    store = open_store(spark, source)
    is_test_period = within_days(first_test_day, None).alias("late")
    periods = store.table("transaction_headers").select(
        "transaction_id", is_test_period
    )
    lines = materialize(_read_items(spark, store).join(periods, "transaction_id"))
    rules = association_rules(
        frequent_itemsets(lines.filter("NOT late"), min_support),
        "confidence",
        min_confidence,
    )
    training_rules = rules.select(
        *_format_rule_sides(),
        *(
            F.col(metric).alias(f"earlier_{metric}")
            for metric in ("confidence", "lift")
        ),
        F.col("antecedent").alias("left"),
        F.col("consequent").alias("right"),
    )
    return evaluate_rules(
        materialize(training_rules), lines.filter("late"), min_support, min_confidence
    )


def sweep_rule_thresholds(
    spark: SparkSession,
    source: Source,
    supports_permille: Sequence[int] = (15, 20, 30),
    confidences_pct: Sequence[int] = (25, 30),
) -> DataFrame:
    """Count the itemsets and rules for each support and confidence pair. Mines once, at the lowest thresholds."""
    itemsets = frequent_itemsets(
        _read_items(spark, source), min(supports_permille) / 1000
    )
    rules = association_rules(itemsets, "confidence", min(confidences_pct) / 100)

    def build_summary(permille: int, pct: int) -> dict:
        meets_support = ratio_meets_threshold(
            "n_baskets", "all_baskets", permille / 1000
        )
        meets_thresholds = meets_support & ratio_meets_threshold(
            "n_baskets", "n_antecedent", pct / 100
        )
        return {
            "min_support_permille": permille,
            "min_confidence_pct": pct,
            "n_itemsets": F.count_if(meets_support & F.col("items").isNotNull()),
            "n_rules": F.count_if(meets_thresholds),
            "avg_conf": F.coalesce(
                F.avg(F.when(meets_thresholds, F.col("confidence"))), F.lit(0.0)
            ),
            "avg_lift": F.coalesce(
                F.avg(F.when(meets_thresholds, F.col("lift"))), F.lit(0.0)
            ),
        }

    combined = itemsets.unionByName(rules, allowMissingColumns=True)
    return aggregate_summaries(
        combined,
        (
            build_summary(permille, pct)
            for permille in supports_permille
            for pct in confidences_pct
        ),
    )


def product_pair_affinity(
    spark: SparkSession, source: Source, count: int = 8
) -> DataFrame:
    """Return the top ``count`` co-purchased products for each product, with no minimum support."""
    confidence = F.col("n_together") / F.col("n_product")
    return pair_counts(_read_items(spark, source), top=count).select(
        "product_id",
        "partner_id",
        "place",
        "n_together",
        (F.col("n_together") / F.col("all_baskets")).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("n_partner") / F.col("all_baskets"))).alias("lift"),
    )


def product_bundle_groups(
    spark: SparkSession,
    source: Source,
    min_support: float = 0.0005,
    min_baskets: int = 3,
    min_confidence: float = STRONG_CONFIDENCE,
    min_lift: float = STRONG_LIFT,
) -> DataFrame:
    """Find product bundles: connected components of strong pairwise rules, each keyed by its lowest product ID.

    Products that occur in exactly the same baskets have the same edges, so pairs are counted only for the lowest ID.
    """
    items = _read_items(spark, source)
    products = group_by_basket_set(items)
    representatives = products.filter("product_id = twin_id").select("product_id")
    lines = materialize(
        lookup(
            items,
            representatives,
            "product_id",
            "left_semi",
            spread_by="transaction_id",
        )
    )
    inter_group_pairs = pair_counts(lines, min_support, min_baskets).drop("place")
    intra_group_pairs = products.filter("product_id = twin_id AND n_twins > 1").select(
        "product_id",
        F.col("product_id").alias("partner_id"),
        *(
            F.col("n_baskets").alias(name)
            for name in ("n_together", "n_product", "n_partner")
        ),
        lines.agg(F.count_distinct("transaction_id")).scalar().alias("all_baskets"),
    )
    meets_support = ratio_meets_threshold("n_together", "all_baskets", min_support) & (
        F.col("n_together") >= min_baskets
    )
    meets_confidence = ratio_meets_threshold(
        "n_together", "least(n_product, n_partner)", min_confidence
    )
    meets_lift = ratio_meets_threshold(
        product("n_together", "all_baskets"),
        product("n_product", "n_partner"),
        min_lift,
    )
    strong_pairs = inter_group_pairs.unionByName(intra_group_pairs).filter(
        meets_support & meets_confidence & meets_lift
    )
    edges = materialize(strong_pairs.selectExpr("product_id AS twin_id", "partner_id"))

    partners = edges.join(
        products.selectExpr("product_id AS partner_id", "n_twins"), "partner_id"
    )
    degrees = partners.groupBy("twin_id").agg(
        F.expr("sum(n_twins - int(twin_id = partner_id)) AS n_links")
    )
    bundles = materialize(
        connected_components(edges)
        .toDF("twin_id", "bundle_id")
        .join(degrees, "twin_id")
    )
    members = lookup(products, bundles, "twin_id", spread_by="product_id")
    members_with_size = with_group_totals(
        members, ["bundle_id"], {"bundle_size": F.count("*")}, spread_by="product_id"
    )
    return members_with_size.select("product_id", "bundle_id", "bundle_size", "n_links")


def _read_items(spark: SparkSession, source: Source) -> DataFrame:
    return (
        open_store(spark, source)
        .table("transaction_items")
        .select("transaction_id", "product_id")
    )


def _mine_rules_by_confidence(
    lines: DataFrame,
    min_support: float,
    min_confidence: float,
    min_baskets: int,
    by: str | None = None,
) -> DataFrame:
    """Mine rules that meet ``min_confidence``, materializing ``lines`` first because it is expensive to recompute."""
    group_cols = [by] if by else []
    items = materialize(lines.select(*group_cols, "transaction_id", "product_id"))
    itemsets = frequent_itemsets(items, min_support, by=by, min_baskets=min_baskets)
    rules = association_rules(itemsets, "confidence", min_confidence, by=by)
    return rules.select(
        *group_cols, *_format_rule_sides(), "n_baskets", "support", "confidence", "lift"
    )


def _format_rule_sides() -> list[Column]:
    return [format_ids(side).alias(side) for side in ("antecedent", "consequent")]


def _format_itemsets(itemsets: DataFrame) -> DataFrame:
    return itemsets.select(
        format_ids("items").alias("itemset"),
        F.size("items").alias("itemset_size"),
        "n_baskets",
        (F.col("n_baskets") / F.col("all_baskets")).alias("support"),
    )
