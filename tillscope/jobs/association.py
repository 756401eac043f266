"""Mine frequent itemsets and association rules, and record the results as a run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions.itemsets import format_ids, parse_ids, serialize_ids
from tillscope.functions.ratios import ratio_meets_threshold
from tillscope.operators.itemsets import frequent_itemsets
from tillscope.operators.rules import METRICS, association_rules, validate_metric
from tillscope.operators.summaries import fingerprint
from tillscope.plans.baskets import MIN_CONFIDENCE, MIN_SUPPORT
from tillscope.sources import runs
from tillscope.sources.scratch import stage_scope
from tillscope.sources.store import Source, Store, open_store, open_output_store

SIDES = ("antecedent", "consequent")
# (minimum support, minimum confidence) for each tuning attempt.
TUNING_ATTEMPTS = ((0.015, 0.25), (0.02, 0.3), (0.9, 0.3))


@stage_scope()
def run_association(
    store: Store,
    min_support: float = MIN_SUPPORT,
    metric: str = "confidence",
    threshold: float = MIN_CONFIDENCE,
    request: str | None = None,
    sales: Store | None = None,
) -> str | None:
    """Mine association rules from ``sales`` (default: ``store``) and record the run in ``store``.

    Return the run ID, or None if there are no frequent itemsets. ``request`` is an idempotency key: if it
    already has a run, that run's ID is returned, so a scheduler can safely retry.
    """
    validate_metric(metric)
    if existing_run_id := runs.find_run_by_request(store, runs.ASSOCIATION, request):
        return existing_run_id
    sales = sales or store
    items_df = sales.table("transaction_items")
    if items_df.isEmpty():
        raise ValueError(
            f"the store at {sales.location} has no transaction items to mine"
        )
    return _record_run(
        store,
        frequent_itemsets(items_df, min_support),
        min_support,
        metric,
        threshold,
        request,
    )


def mine_association_rules(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    min_support: float = MIN_SUPPORT,
    metric: str = "confidence",
    threshold: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine ``source``, record the run in ``output``, and return the stored rules."""
    store = open_output_store(spark, output)
    run_id = run_association(
        store, min_support, metric, threshold, sales=open_store(spark, source)
    )
    rules_df = store.table("past_rules", run_id).filter(
        F.col("run_id") == F.lit(run_id)
    )
    return rules_df.select(
        *(format_ids(parse_ids(side)).alias(side) for side in SIDES), *METRICS
    )


def append_mining_runs(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    attempts: Sequence[tuple[float, float]] = TUNING_ATTEMPTS,
    name: str = "new",
) -> DataFrame:
    """Record a run for each (support, confidence) pair and return all association runs, existing and new.

    New runs are named ``<name>_1``, ``<name>_2`` and so on; attempts with no frequent itemsets are not recorded.
    Itemsets are mined once at the lowest support, which yields a superset of the others. A new ``output`` is
    seeded with the run history of ``source``. Retries are idempotent as long as the sales data is unchanged.
    """
    sales = open_store(spark, source)
    store = open_output_store(spark, output)
    store.copy_missing(sales, ("mining_runs", "past_itemsets", "past_rules"))
    items_df = sales.table("transaction_items").select("transaction_id", "product_id")
    version = fingerprint(items_df)
    thresholds_by_request = {
        f"{version} {name}_{index}": thresholds
        for index, thresholds in enumerate(attempts, 1)
    }
    itemsets_df = frequent_itemsets(items_df, min(support for support, _ in attempts))
    for request, (support, confidence) in thresholds_by_request.items():
        if not runs.find_run_by_request(store, runs.ASSOCIATION, request):
            frequent_df = itemsets_df.filter(
                ratio_meets_threshold("n_baskets", "all_baskets", support)
            )
            _record_run(store, frequent_df, support, "confidence", confidence, request)

    runs_df = runs.get_runs_by_type(store, runs.ASSOCIATION)
    for table, count_column in (
        ("past_itemsets", "n_itemsets"),
        ("past_rules", "n_rules"),
    ):
        counts_df = (
            store.table(table).groupBy("run_id").agg(F.count("*").alias(count_column))
        )
        runs_df = runs_df.join(counts_df, "run_id", "left").fillna(0, count_column)
    request = runs.get_run_parameter("request")
    run_name = F.when(
        request.isin(*thresholds_by_request), F.substr(request, F.lit(len(version) + 2))
    )
    return runs_df.select(
        F.coalesce(run_name, "run_id").alias("run_name"),
        runs.get_run_parameter("min_support", "double").alias("min_support"),
        "n_itemsets",
        "n_rules",
        (F.col("run_id") == F.lit(runs.latest_run_id(store, runs.ASSOCIATION))).alias(
            "is_latest"
        ),
    )


def _record_run(
    store: Store,
    itemsets_df: DataFrame,
    min_support: float,
    metric: str,
    threshold: float,
    request: str | None,
) -> str | None:
    if itemsets_df.isEmpty():
        return None
    rules_df = association_rules(itemsets_df, metric, threshold)
    results = {
        "past_itemsets": itemsets_df.select(
            serialize_ids("items").alias("itemset"),
            F.size("items").alias("itemset_size"),
            (F.col("n_baskets") / F.col("all_baskets")).alias("support"),
        ),
        "past_rules": rules_df.withColumns(
            {side: serialize_ids(side) for side in SIDES}
        ),
    }
    params = {
        "min_support": min_support,
        "metric": metric,
        "min_threshold": threshold,
        "min_confidence": threshold if metric == "confidence" else 0.0,
    }
    notes = f"Sets with support >= {min_support}; rules with {metric} >= {threshold}"
    return runs.record_run(
        store, runs.ASSOCIATION, params, notes, results, request=request
    )
