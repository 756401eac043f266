"""Queries on stored association runs: displaying rules, comparing runs and applying rules to current sales.

Where a query takes a ``run_id``, it defaults to the latest association run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.functions.itemsets import (
    STRONG_CONFIDENCE,
    STRONG_LIFT,
    rule_product_ids,
    display_order,
    is_strong,
    format_ids,
    parse_ids,
    rule_label,
)
from tillscope.functions.products import product_label
from tillscope.operators.containment import SetIndex
from tillscope.operators.joins import lookup
from tillscope.operators.ranking import top_per_group, with_global_row_number
from tillscope.operators.rules import METRICS, evaluate_rules
from tillscope.plans.baskets import MIN_CONFIDENCE, MIN_SUPPORT
from tillscope.plans.segments import segment_top_products, segmented_headers
from tillscope.sources.runs import ASSOCIATION, read_run_results, get_runs_by_type
from tillscope.sources.store import Source, open_store

DISPLAYED_RULES = 9


def latest_rules_labelled(
    spark: SparkSession, source: Source, run_id: str | None = None
) -> DataFrame:
    """Return a run's rules numbered in display order, with a formatted antecedent, consequent and label."""
    rules = read_run_results(open_store(spark, source), "past_rules", run_id)
    return with_global_row_number(rules, display_order()).select(
        "place",
        *(
            format_ids(parse_ids(side)).alias(f"{side}_str")
            for side in ("antecedent", "consequent")
        ),
        rule_label().alias("rule_label"),
        *METRICS,
    )


def latest_itemsets_labelled(
    spark: SparkSession, source: Source, run_id: str | None = None
) -> DataFrame:
    """Return a run's frequent itemsets ranked by descending support, with product labels."""
    store = open_store(spark, source)
    itemsets = with_global_row_number(
        read_run_results(store, "past_itemsets", run_id), [F.desc("support"), "itemset"]
    )
    group_cols = ("itemset", "place", "itemset_size", "support")
    exploded = itemsets.select(
        *group_cols, F.posexplode(parse_ids("itemset")).alias("position", "product_id")
    )
    joined = lookup(
        exploded, store.table("products"), "product_id", "left", spread_by="itemset"
    )
    label = F.struct(
        "position",
        product_label(F.col("product_id"), F.col("description")).alias("label"),
    )
    return joined.groupBy(*group_cols).agg(
        F.array_join(F.sort_array(F.collect_list(label)).label, "; ").alias("labels")
    )


def top_rules_per_run(
    spark: SparkSession,
    source: Source,
    count: int = DISPLAYED_RULES,
    min_lift: float = STRONG_LIFT,
    min_confidence: float = STRONG_CONFIDENCE,
) -> DataFrame:
    """Return the top ``count`` strong rules of each association run."""
    store = open_store(spark, source)
    rules = store.table("past_rules").filter(is_strong(min_lift, min_confidence))
    top_rules = top_per_group(rules, "run_id", display_order(), count).join(
        get_runs_by_type(store, ASSOCIATION), "run_id"
    )
    return top_rules.select(
        "run_id",
        "place",
        rule_label().alias("rule_label"),
        "support",
        "confidence",
        "lift",
    )


def rule_changes_between_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each association run with the previous run, classifying rules as ``new``, ``kept`` or ``gone``."""
    store = open_store(spark, source)
    previous_id = F.lag("run_id").over(
        Window.partitionBy("run_type").orderBy("created_at", "run_id")
    )
    run_pairs = (
        get_runs_by_type(store, ASSOCIATION)
        .select("run_id", previous_id.alias("previous_run_id"))
        .dropna()
    )
    rules = store.table("past_rules").select(
        "run_id", "antecedent", "consequent", "confidence", "lift"
    )
    renamed_rules = rules.withColumnsRenamed(
        {name: f"previous_{name}" for name in ("run_id", "confidence", "lift")}
    )
    current_rules = lookup(rules, run_pairs, "run_id", spread_by="antecedent")
    previous_rules = lookup(
        renamed_rules, run_pairs, "previous_run_id", spread_by="antecedent"
    )
    join_keys = ["run_id", "antecedent", "consequent", "previous_run_id"]
    status = (
        F.when(F.col("previous_lift").isNull(), "new")
        .when(F.col("lift").isNull(), "gone")
        .otherwise("kept")
    )
    return current_rules.join(previous_rules, join_keys, "full").select(
        *join_keys,
        status.alias("status"),
        "confidence",
        "lift",
        "previous_confidence",
        "previous_lift",
    )


def rescore_past_rules(
    spark: SparkSession,
    source: Source,
    run_id: str | None = None,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Re-evaluate a run's rules on the current baskets and flag whether they still meet the thresholds."""
    store = open_store(spark, source)
    rules = read_run_results(store, "past_rules", run_id).selectExpr(
        "antecedent", "consequent", "lift AS past_lift"
    )
    sides = {"left": parse_ids("antecedent"), "right": parse_ids("consequent")}
    return evaluate_rules(
        rules.withColumns(sides),
        store.table("transaction_items"),
        min_support,
        min_confidence,
    )


def cross_sell_suggestions(
    spark: SparkSession,
    source: Source,
    run_id: str | None = None,
    min_lift: float = STRONG_LIFT,
    min_confidence: float = STRONG_CONFIDENCE,
) -> DataFrame:
    """Recommend products a customer has never bought, using strong rules whose antecedent they have bought."""
    store = open_store(spark, source)
    rules = read_run_results(store, "past_rules", run_id).filter(
        is_strong(min_lift, min_confidence)
    )
    # Collect only products that appear in rules, which bounds the set size even for the most active customer.
    rule_products = rules.select(F.explode(rule_product_ids()).alias("product_id"))
    customer_products = (
        lookup(
            store.table("transaction_items"),
            rule_products,
            "product_id",
            "left_semi",
            spread_by="transaction_id",
        )
        .join(
            store.table("transaction_headers").filter(F.col("customer_id").isNotNull()),
            "transaction_id",
        )
        .groupBy("customer_id")
        .agg(F.collect_set("product_id").alias("product_ids"))
    )
    candidates = (
        rules.withColumn("product_id", F.explode(parse_ids("consequent")))
        .groupBy(parse_ids("antecedent").alias("items"), "product_id")
        .agg(
            F.count("*").alias("n_rules"),
            F.max("confidence").alias("confidence"),
            F.max("lift").alias("lift"),
        )
    )
    return (
        lookup(
            SetIndex(candidates).matches(customer_products),
            candidates,
            "items",
            spread_by="customer_id",
        )
        .filter(~F.array_contains("product_ids", F.col("product_id")))
        .groupBy("customer_id", "product_id")
        .agg(
            F.sum("n_rules").alias("n_rules"),
            F.max("confidence").alias("best_confidence"),
            F.max("lift").alias("best_lift"),
        )
    )


def segment_product_rules(
    spark: SparkSession, source: Source, run_id: str | None = None, count: int = 8
) -> DataFrame:
    """Left join the latest segments' top products to strong rules containing them; unmatched products get nulls."""
    store = open_store(spark, source)
    rules = read_run_results(store, "past_rules", run_id).filter(is_strong())
    side = F.when(
        F.array_contains(parse_ids("antecedent"), F.col("product_id")), "antecedent"
    ).otherwise("consequent")
    rules_by_product = rules.withColumn(
        "product_id", F.explode(rule_product_ids())
    ).withColumn("side", side)
    joined = segment_top_products(spark, store, count=count).join(
        rules_by_product, "product_id", "left"
    )
    return joined.select(
        "cluster_label",
        "product_id",
        "antecedent",
        "consequent",
        "place",
        "purchases",
        "side",
        "confidence",
        "lift",
    )


def segment_bundle_uptake(
    spark: SparkSession, source: Source, run_id: str | None = None
) -> DataFrame:
    """Compare the per-segment support of each mined multi-product itemset with its support across all segments."""
    store = open_store(spark, source)
    items = store.table("transaction_items")
    segments = segmented_headers(store)
    bundles = read_run_results(store, "past_itemsets", run_id).select(
        "itemset", parse_ids("itemset").alias("items")
    )
    bundles = bundles.filter(F.size("items") > 1)
    index = SetIndex(bundles)
    basket_counts = index.counts(
        index.baskets(items).join(segments, "transaction_id"), "cluster_label"
    )
    counts_by_bundle = basket_counts.groupBy("items").agg(
        F.map_from_entries(
            F.collect_list(F.struct("cluster_label", "n_baskets"))
        ).alias("by_segment"),
        F.sum("n_baskets").alias("overall"),
    )

    # Safe to collect: one row per segment, bounded by the clustering run's k.
    baskets = segments.join(items.select("transaction_id").distinct(), "transaction_id")
    sizes = dict(baskets.groupBy("cluster_label").count().collect())
    segment_size_map = F.map_from_arrays(
        F.lit(list(sizes)), F.lit(list(sizes.values()))
    ).cast("map<long, long>")
    bundle_segments = bundles.select(
        "*", F.explode(segment_size_map).alias("cluster_label", "size")
    )
    n_baskets = F.coalesce(F.try_element_at("by_segment", "cluster_label"), F.lit(0))
    support = n_baskets / F.col("size")
    return bundle_segments.join(counts_by_bundle, "items", "left").select(
        "itemset",
        "cluster_label",
        n_baskets.alias("n_baskets"),
        support.alias("support"),
        (support / (F.col("overall") / sum(sizes.values()))).alias("uptake"),
    )
