"""Directed graph from antecedent to consequent products for an association run (the latest by default)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions.itemsets import (
    STRONG_CONFIDENCE,
    STRONG_LIFT,
    rule_product_ids,
    display_order,
    is_strong,
    parse_ids,
)
from tillscope.functions.products import truncate_label
from tillscope.plans.stored_rules import DISPLAYED_RULES
from tillscope.sources.runs import ASSOCIATION, latest_run_id, read_run_results
from tillscope.sources.store import Source, open_store

EDGE_KEY = ["source_id", "target_id"]
# Keeps a node visible when its product appears in none of the run's stored itemsets.
DEFAULT_NODE_SUPPORT = 0.03


def rule_graph_edges(
    spark: SparkSession, source: Source, run_id: str | None = None
) -> DataFrame:
    """Return one edge per ordered product pair linked by a rule, with the metrics of its lowest-lift rule."""
    return _build_edges(
        read_run_results(open_store(spark, source), "past_rules", run_id)
    )


def rule_graph_filtered(
    spark: SparkSession,
    source: Source,
    run_id: str | None = None,
    count: int = DISPLAYED_RULES,
    min_lift: float = STRONG_LIFT,
    min_confidence: float = STRONG_CONFIDENCE,
) -> DataFrame:
    """Filter the full graph to the edges that appear in the ``count`` strongest rules."""
    rules = read_run_results(open_store(spark, source), "past_rules", run_id)
    top_rules = (
        rules.filter(is_strong(min_lift, min_confidence))
        .orderBy(*display_order())
        .limit(count)
    )
    return (
        _build_edges(rules)
        .join(_explode_rule_pairs(top_rules), EDGE_KEY, "left_semi")
        .drop("n_rules")
    )


def rule_graph_nodes(
    spark: SparkSession, source: Source, run_id: str | None = None
) -> DataFrame:
    """Return one node per product in a run's rules, with its label, category and support (used for node size)."""
    store = open_store(spark, source)
    run_id = run_id or latest_run_id(store, ASSOCIATION)
    nodes = (
        read_run_results(store, "past_rules", run_id)
        .select(F.explode(rule_product_ids()).alias("product_id"))
        .distinct()
    )
    supports = (
        read_run_results(store, "past_itemsets", run_id)
        .withColumn("product_id", F.explode(parse_ids("itemset")))
        .groupBy("product_id")
        .agg(F.max("support").alias("support"))
    )
    products = store.table("products").withColumn("is_listed", F.lit(True))
    enriched_nodes = nodes.join(supports, "product_id", "left").join(
        products, "product_id", "left"
    )
    return enriched_nodes.select(
        "product_id",
        truncate_label(F.coalesce("description", "product_id")).alias("label"),
        F.when(F.col("is_listed"), F.col("category")).otherwise("").alias("category"),
        F.coalesce("support", F.lit(DEFAULT_NODE_SUPPORT)).alias("support"),
    )


def _explode_rule_pairs(rules: DataFrame) -> DataFrame:
    sources = rules.withColumn("source_id", F.explode(parse_ids("antecedent")))
    return sources.withColumn("target_id", F.explode(parse_ids("consequent")))


def _build_edges(rules: DataFrame) -> DataFrame:
    display_sort_key = F.struct(-F.col("lift"), "antecedent", "consequent")
    weakest_rule = F.max_by(
        F.struct("support", "confidence", "lift"), display_sort_key
    ).alias("weakest")
    edges = (
        _explode_rule_pairs(rules)
        .groupBy(*EDGE_KEY)
        .agg(F.count("*").alias("n_rules"), weakest_rule)
    )
    return edges.select(*EDGE_KEY, "n_rules", "weakest.*")
