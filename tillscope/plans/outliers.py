"""Queries on stored outlier detection runs. Lower scores are more anomalous.

Where a query takes a ``run_id``, it defaults to the latest outlier run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.operators.features import basket_totals
from tillscope.operators.joins import lookup, with_totals
from tillscope.operators.quantiles import exact_quantiles
from tillscope.operators.ranking import SortOrder, top_after_join
from tillscope.operators.sampling import uniform
from tillscope.plans.sales import join_product_details
from tillscope.plans.segments import read_assignments
from tillscope.sources.runs import OUTLIER, get_latest_run_ids, read_run_results
from tillscope.sources.scratch import create_local_dataframe, materialize
from tillscope.sources.store import Source, Store, open_store

MOST_ANOMALOUS_FIRST = ("anomaly_score", "transaction_id")
SCORE_COLUMNS = ("anomaly_score", "is_outlier", "customer_id", "invoice_date")
BASKET_TOTALS = ("n_items", "total_qty", "total_value")
# Fallback reason when no individual feature is anomalous.
JOINT_REASON = "joint_combination"
# Accuracy for percentile_approx: the relative rank error is at most 1 / CUTOFF_ACCURACY.
CUTOFF_ACCURACY = 5_000


def is_flagged() -> Column:
    return F.col("is_outlier") == 1


def parse_reasons() -> Column:
    """Parse ``reason_json`` into a map of feature to z-score, defaulting to an empty map."""
    return F.coalesce(F.from_json("reason_json", "map<string, double>"), F.create_map())


def scored_transactions(store: Store, run_id: str | None = None) -> DataFrame:
    """Join a run's scores to the transaction headers, dropping scores with no matching header."""
    return read_run_results(store, "past_outliers", run_id).join(
        store.table("transaction_headers"), "transaction_id"
    )


def outliers_with_totals(
    spark: SparkSession, source: Source, run_id: str | None = None
) -> DataFrame:
    """Return every score in a run with its customer, invoice date and basket totals."""
    store = open_store(spark, source)
    scored = _with_basket_totals(
        scored_transactions(store, run_id), store.table("transaction_items")
    )
    return scored.select("transaction_id", *SCORE_COLUMNS, *BASKET_TOTALS)


def worst_outliers(
    spark: SparkSession, source: Source, run_id: str | None = None, count: int = 600
) -> DataFrame:
    """Return the most anomalous transactions, flagged or not, with basket totals and a ``reasons`` map."""
    store = open_store(spark, source)
    top_transactions = _top_scored_transactions(
        store, run_id, F.lit(True), MOST_ANOMALOUS_FIRST, count
    )
    return _with_basket_totals(
        top_transactions, _lookup_transaction_items(store, top_transactions)
    ).select(
        "transaction_id",
        "place",
        *SCORE_COLUMNS,
        *BASKET_TOTALS,
        parse_reasons().alias("reasons"),
    )


def sample_normal_transactions(
    spark: SparkSession,
    source: Source,
    run_id: str | None = None,
    size: int = 2000,
    seed: int = 42,
) -> DataFrame:
    """Return a deterministic uniform sample of unflagged transactions as a baseline for outlier plots."""
    store = open_store(spark, source)
    random_order = [uniform("transaction_id", seed), "transaction_id"]
    sampled = _top_scored_transactions(
        store, run_id, F.col("is_outlier") == 0, random_order, size
    )
    return _with_basket_totals(
        sampled, _lookup_transaction_items(store, sampled)
    ).select("transaction_id", "anomaly_score", "invoice_date", *BASKET_TOTALS)


def outlier_review_lines(
    spark: SparkSession, source: Source, run_id: str | None = None, count: int = 60
) -> DataFrame:
    """Return the line items and customer segment of the most anomalous flagged transactions."""
    store = open_store(spark, source)
    top_outliers = _top_scored_transactions(
        store, run_id, is_flagged(), MOST_ANOMALOUS_FIRST, count
    )
    labels = (
        read_assignments(store)
        .select("customer_id", "cluster_label")
        .join(top_outliers, "customer_id", "left_semi")
    )
    items = join_product_details(
        _lookup_transaction_items(store, top_outliers),
        store.table("products"),
        "description",
        "category",
    )
    lines = items.join(top_outliers, "transaction_id")
    return lines.join(labels, "customer_id", "left").select(
        "transaction_id",
        "product_id",
        "place",
        "anomaly_score",
        "customer_id",
        "cluster_label",
        "description",
        "category",
        "quantity",
        "unit_price",
        "line_total",
    )


def outlier_reason_rows(
    spark: SparkSession, source: Source, run_id: str | None = None
) -> DataFrame:
    """Explode the stored reasons into one row each, with at least one row per flagged transaction."""
    flagged = read_run_results(
        open_store(spark, source), "past_outliers", run_id
    ).filter(is_flagged())
    reasons = F.explode_outer(parse_reasons()).alias("feature", "z_score")
    return flagged.select("transaction_id", reasons, "anomaly_score").fillna(
        JOINT_REASON, "feature"
    )


def outlier_reason_summary(
    spark: SparkSession, source: Source, run_id: str | None = None
) -> DataFrame:
    """Aggregate a run's reasons by feature and direction, counting total and flagged transactions."""
    scores = read_run_results(open_store(spark, source), "past_outliers", run_id)
    # Most transactions have no reasons, so filter them out before parsing the JSON.
    reasons = scores.filter(F.col("reason_json") != "{}").select(
        "is_outlier", F.explode(parse_reasons())
    )
    direction = F.when(F.col("value") < 0, "low").otherwise("high").alias("direction")
    return reasons.groupBy(F.col("key").alias("feature"), direction).agg(
        F.count("*").alias("n_transactions"),
        F.count_if(is_flagged()).alias("n_flagged"),
        (F.count_if(is_flagged()) / F.count("*")).alias("flagged_share"),
        F.avg("value").alias("avg_z_score"),
    )


def outlier_flag_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Count transactions by their flags in the last two runs; a flag is null if the run lacks the transaction."""
    store = open_store(spark, source)
    run_ids = get_latest_run_ids(store, OUTLIER, 2)
    if len(run_ids) < 2:
        return create_local_dataframe(
            spark,
            [],
            "was_outlier int, is_outlier int, n_transactions long, avg_score_change double",
        )
    latest_scores, previous_scores = (
        read_run_results(store, "past_outliers", run_id) for run_id in run_ids
    )
    return (
        previous_scores.selectExpr(
            "transaction_id",
            "is_outlier AS was_outlier",
            "anomaly_score AS earlier_score",
        )
        .join(latest_scores, "transaction_id", "full")
        .groupBy("was_outlier", "is_outlier")
        .agg(
            F.count("*").alias("n_transactions"),
            F.avg(F.col("anomaly_score") - F.col("earlier_score")).alias(
                "avg_score_change"
            ),
        )
    )


def outlier_score_histogram(
    spark: SparkSession,
    source: Source,
    run_id: str | None = None,
    bins: int = 40,
    by_flag: bool = True,
) -> DataFrame:
    """Build separate equal-width score histograms for normal and flagged transactions, including empty bins.

    If ``by_flag`` is false, both use the whole run's bin edges so that their counts can be stacked.
    """
    scores = read_run_results(open_store(spark, source), "past_outliers", run_id)
    score = F.col("anomaly_score")
    low = F.col("lo")
    high = F.col("hi")
    ranges = materialize(
        scores.groupBy("is_outlier").agg(
            F.min(score).alias("lo"), F.max(score).alias("hi")
        )
    )
    if not by_flag:
        ranges = with_totals(ranges, {"lo": F.min(low), "hi": F.max(high)})
    bin_index = F.when(
        high > low,
        F.least(F.floor((bins * (score - low)) / (high - low)), F.lit(bins - 1)),
    )
    scores_with_ranges = lookup(scores, ranges, "is_outlier", spread_by="anomaly_score")
    counts = scores_with_ranges.groupBy(
        "is_outlier", bin_index.otherwise(0).cast("int").alias("bin")
    ).count()
    all_bins = ranges.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    return all_bins.join(counts, ["is_outlier", "bin"], "left").select(
        "is_outlier", "bin", "lo", "hi", F.coalesce("count", F.lit(0)).alias("n")
    )


def outliers_by_day(
    spark: SparkSession, source: Source, run_id: str | None = None
) -> DataFrame:
    """Return daily counts and values of flagged and normal transactions."""
    grouped_by_day = outliers_with_totals(spark, source, run_id).groupBy(
        F.col("invoice_date").cast("date").alias("invoice_day")
    )
    value = F.coalesce("total_value", F.lit(0.0))
    return grouped_by_day.agg(
        F.count("*").alias("n_scored"),
        F.count_if(is_flagged()).alias("n_flagged"),
        (F.count_if(is_flagged()) / F.count("*")).alias("flagged_share"),
        F.sum(F.when(is_flagged(), value).otherwise(0.0)).alias("flagged_value"),
        F.sum(F.when(is_flagged(), 0.0).otherwise(value)).alias("normal_value"),
        F.min("anomaly_score").alias("min_score"),
    )


def outlier_rate_by_segment(
    spark: SparkSession, source: Source, run_id: str | None = None
) -> DataFrame:
    """Return the outlier rate for each of the latest segments; transactions with no segment get a null label.

    Pre-aggregating to one row per customer avoids join skew from high-volume customers.
    """
    store = open_store(spark, source)
    return (
        scored_transactions(store, run_id)
        .groupBy("customer_id")
        .agg(F.count("*").alias("scored"), F.count_if(is_flagged()).alias("flagged"))
        .join(read_assignments(store), "customer_id", "left")
        .groupBy("cluster_label")
        .agg(
            F.sum("scored").alias("n_scored"),
            F.sum("flagged").alias("n_flagged"),
            (F.sum("flagged") / F.sum("scored")).alias("flagged_share"),
            F.count(F.when(F.col("flagged") > 0, F.col("customer_id"))).alias(
                "n_flagged_customers"
            ),
        )
    )


def reflag_past_outliers(
    spark: SparkSession, source: Source, contamination: float = 0.05
) -> DataFrame:
    """Re-flag the scores below each run's exact ``contamination`` quantile without refitting the model."""
    scores = open_store(spark, source).table("past_outliers")
    cutoffs = materialize(
        exact_quantiles(scores, "run_id", "anomaly_score", [contamination])
    )
    cutoff = F.col("quantiles")[0]
    return lookup(scores, cutoffs, "run_id", spread_by="transaction_id").select(
        "run_id",
        "transaction_id",
        "anomaly_score",
        cutoff.alias("cutoff"),
        (F.col("anomaly_score") < cutoff).cast("int").alias("is_outlier"),
        F.col("is_outlier").alias("was_outlier"),
    )


def approx_outlier_cutoffs(
    spark: SparkSession, source: Source, percentages: Sequence[int] = (1, 5, 10)
) -> DataFrame:
    """Estimate the score cutoff for each contamination percentage, using one quantile sketch per run."""
    cutoffs = F.percentile_approx(
        "anomaly_score", [pct / 100 for pct in percentages], CUTOFF_ACCURACY
    )
    scores = open_store(spark, source).table("past_outliers")
    per_run = scores.groupBy("run_id").agg(
        F.count("*").alias("n_scored"), cutoffs.alias("cutoffs")
    )
    exploded_cutoffs = F.explode(
        F.map_from_arrays(F.lit(list(percentages)), "cutoffs")
    ).alias("contamination_pct", "cutoff")
    return per_run.select("run_id", "n_scored", exploded_cutoffs).select(
        "run_id", "contamination_pct", "n_scored", "cutoff"
    )


def _top_scored_transactions(
    store: Store, run_id: str | None, condition: Column, order: SortOrder, count: int
) -> DataFrame:
    """Return the top ``count`` rows of ``scored_transactions`` that match ``condition``, ranked by ``order``."""
    scores = read_run_results(store, "past_outliers", run_id).filter(condition)
    headers = store.table("transaction_headers")
    return top_after_join(
        scores, order, count, lambda df: df.join(headers, "transaction_id")
    )


def _lookup_transaction_items(store: Store, transactions: DataFrame) -> DataFrame:
    """Return the items of a small, materialized set of transactions, filtering during the scan."""
    return store.table("transaction_items").join(
        transactions, "transaction_id", "left_semi"
    )


def _with_basket_totals(transactions: DataFrame, items: DataFrame) -> DataFrame:
    totals = basket_totals(items).withColumnRenamed("total_quantity", "total_qty")
    return transactions.join(totals, "transaction_id", "left").fillna(0, "n_items")
