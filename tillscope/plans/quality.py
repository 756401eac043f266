"""Data quality checks. Parquet enforces no constraints, so these report violations a database would reject."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions.text import clean_text
from tillscope.operators.cleaning import tidied
from tillscope.operators.constraints import (
    RESULT_FOREIGN_KEYS,
    SALES_FOREIGN_KEYS,
    orphan_counts,
    result_key_report,
)
from tillscope.operators.summaries import aggregate_summaries
from tillscope.sources.runs import RUN_TYPES
from tillscope.sources.store import Source, open_store

# Rule name -> (key column, dependent column that must have one value per key).
FUNCTIONAL_DEPENDENCIES = {
    "invoice_customer": ("invoice_no", "customer_id"),
    "invoice_country": ("invoice_no", "country"),
    "product_description": ("stock_code", "description"),
}


def check_references(spark: SparkSession, source: Source) -> DataFrame:
    """Check referential integrity by counting orphaned rows for each foreign key."""
    return orphan_counts(
        open_store(spark, source).table, SALES_FOREIGN_KEYS + RESULT_FOREIGN_KEYS
    )


def check_stored_result_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate keys per run in the run registry and the five result tables, e.g. after a retried append."""
    return result_key_report(open_store(spark, source).table)


def check_column_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows violating each not-null and allowed-value constraint, scanning each table once."""
    store = open_store(spark, source)
    reports = []
    for table, rules in _column_rules().items():
        rule_metrics = [
            {
                "rule_name": f"{table}.{column}",
                "n_rows": F.count("*"),
                "n_failed": F.count("*") - F.count_if(is_valid),
            }
            for column, is_valid in rules.items()
        ]
        reports.append(aggregate_summaries(store.table(table), rule_metrics))
    return reduce(DataFrame.union, reports).withColumn("passed", F.col("n_failed") == 0)


def check_unique_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Report raw export keys that are duplicated, have conflicting values, or already exist in the store."""
    store = open_store(spark, source)
    lines = tidied(store.table("invoice_lines"))

    # All four rules count (key, value) pairs, so they share a single scan.
    rules = {"repeated_item": ("invoice_no", "stock_code"), **FUNCTIONAL_DEPENDENCIES}
    pairs = [
        F.struct(
            F.lit(rule_index).alias("rule"),
            F.col(key).alias("key"),
            F.col(value).alias("value"),
        )
        for rule_index, (key, value) in enumerate(rules.values())
    ]
    counts = (
        lines.select(F.inline(F.array(*pairs)))
        .dropna()
        .groupBy("rule", "key", "value")
        .count()
    )
    is_item_rule = F.col("rule") == 0
    key_value = F.when(is_item_rule, F.concat_ws("|", "key", "value")).otherwise(
        F.col("key")
    )
    conflicts = (
        counts.filter(~is_item_rule | (F.col("count") > 1))
        .groupBy(
            F.lit(list(rules))[F.col("rule")].alias("rule_name"),
            key_value.alias("key_value"),
        )
        .agg(F.sum(F.when(is_item_rule, F.col("count")).otherwise(1)).alias("n"))
        .filter(F.col("n") > 1)
    )

    invoices = lines.groupBy(F.col("invoice_no").alias("transaction_id")).count()
    existing_invoices = invoices.join(
        store.table("transaction_headers"), "transaction_id"
    )
    return conflicts.union(
        existing_invoices.select(F.lit("already_stored"), "transaction_id", "count")
    )


def _column_rules() -> dict[str, dict[str, Column]]:
    """Return the validation predicates, keyed by table and column."""
    required_text_columns = ("invoice_no", "stock_code", "description", "invoice_date")
    return {
        "invoice_lines": {
            **{name: clean_text(name).isNotNull() for name in required_text_columns},
            **{name: F.col(name).isNotNull() for name in ("quantity", "unit_price")},
        },
        "transaction_items": {
            name: F.col(name) > 0 for name in ("quantity", "unit_price")
        },
        "mining_runs": {"run_type": F.col("run_type").isin(*RUN_TYPES)},
        "past_outliers": {"is_outlier": F.col("is_outlier").isin(0, 1)},
        "past_rules": {
            "confidence": (F.col("confidence") > 0) & (F.col("confidence") <= 1),
            "lift": F.col("lift") > 0,
        },
    }
