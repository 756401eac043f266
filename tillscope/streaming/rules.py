"""Incrementally maintain the monthly confidence of stored association rules from a stream of basket line items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillscope.functions.itemsets import (
    rule_product_ids,
    contains_all,
    is_strong,
    parse_ids,
)
from tillscope.operators.containment import SetIndex
from tillscope.sources.runs import read_run_results
from tillscope.sources.store import Source, Store, open_store, open_output_store
from tillscope.streaming.replay import replay_table
from tillscope.streaming.upserts import (
    LiveTable,
    start_upsert_query,
    prefilter_by_join_key,
)

WATCHED_RULES = "watched_rules"
SET_COUNTS = LiveTable("monthly_set_counts", ("items", "month_start"), F.sum)


def maintain_rule_counts(
    items: DataFrame,
    headers: DataFrame,
    rules: DataFrame,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain monthly counts of the baskets containing each rule's antecedent and those containing its full itemset.

    The state holds each basket's products that occur in the rules. An itemset is counted in the batch that completes
    it. The first run persists ``rules`` and restarts reuse them, since the counts are only valid for those rules.
    """
    if WATCHED_RULES not in store:
        store.publish({WATCHED_RULES: rules.select("antecedent", "consequent")})
    itemsets = F.explode(F.array(parse_ids("antecedent"), rule_product_ids()))
    index = SetIndex(store.table(WATCHED_RULES).select(itemsets.alias("items")))

    # In a stream, current_timestamp() is the batch timestamp, so it distinguishes this batch's lines from earlier ones.
    lines = index.relevant(items).withColumn("batch", F.current_timestamp())
    baskets = lines.groupBy("transaction_id").agg(
        F.collect_set(F.struct("product_id", "batch")).alias("arrivals")
    )
    prior_arrivals = F.filter(
        "arrivals", lambda arrival: arrival.batch != F.current_timestamp()
    )
    updated_baskets = baskets.select(
        "transaction_id",
        F.sort_array(F.array_distinct("arrivals.product_id")).alias("product_ids"),
        F.sort_array(prior_arrivals.product_id).alias("earlier_ids"),
    )
    months = headers.select(
        "transaction_id",
        F.trunc(F.col("invoice_date").cast("date"), "month").alias("month_start"),
    )

    def count_new_matches(batch: DataFrame) -> DataFrame:
        matches = index.matches(
            batch.join(
                prefilter_by_join_key(months, batch, "transaction_id"), "transaction_id"
            )
        )
        new_matches = matches.filter(
            ~contains_all(F.col("earlier_ids"), F.col("items"))
        )
        return new_matches.groupBy("items", "month_start").agg(
            F.count("*").alias("n_baskets")
        )

    return start_upsert_query(
        updated_baskets, store, {SET_COUNTS: count_new_matches}, every
    )


def read_rule_confidence(store: Store) -> DataFrame:
    """Return each watched rule's confidence for every month in which a basket contains its antecedent."""
    counts = SET_COUNTS.read(store)
    rules = store.table(WATCHED_RULES).withColumns(
        {"left": parse_ids("antecedent"), "both": rule_product_ids()}
    )
    return (
        rules.join(counts.toDF("left", "month_start", "n_antecedent"), "left")
        .join(
            counts.toDF("both", "month_start", "n_both"),
            ["both", "month_start"],
            "left",
        )
        .fillna(0, "n_both")
        .select("antecedent", "consequent", "month_start", "n_antecedent", "n_both")
        .withColumn("confidence", F.col("n_both") / F.col("n_antecedent"))
    )


def stream_rule_confidence(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the items as a stream and return the monthly confidence of the latest strong rules."""
    source_store = open_store(spark, source)
    store = open_output_store(spark, output)
    items = replay_table(source_store, "transaction_items", store)
    rules = read_run_results(source_store, "past_rules").filter(is_strong())
    maintain_rule_counts(
        items, source_store.table("transaction_headers"), rules, store
    ).awaitTermination()
    return read_rule_confidence(store)
