"""Primary key, foreign key and not-null constraint checks on DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.operators.summaries import aggregate_summaries

SALES_KEYS = {
    "customers": ("customer_id",),
    "products": ("product_id",),
    "transaction_headers": ("transaction_id",),
    "transaction_items": ("transaction_id", "product_id"),
}
RESULT_KEYS = {
    "mining_runs": ("run_id",),
    "past_itemsets": ("run_id", "itemset"),
    "past_rules": ("run_id", "antecedent", "consequent"),
    "past_centroids": ("run_id", "cluster_label"),
    "past_assignments": ("run_id", "customer_id"),
    "past_outliers": ("run_id", "transaction_id"),
}
# Non-key columns of the sales tables that must not be null.
SALES_REQUIRED_COLUMNS = {
    "products": ("description",),
    "transaction_headers": ("invoice_date",),
    "transaction_items": ("quantity", "unit_price"),
}


@dataclass(frozen=True)
class ForeignKey:
    """``column`` of ``table`` references the column of the same name in ``target``."""

    table: str
    column: str
    target: str


SALES_FOREIGN_KEYS = (
    ForeignKey("transaction_items", "transaction_id", "transaction_headers"),
    ForeignKey("transaction_items", "product_id", "products"),
    ForeignKey("transaction_headers", "customer_id", "customers"),
)
RESULT_FOREIGN_KEYS = (
    ForeignKey("past_outliers", "transaction_id", "transaction_headers"),
    ForeignKey("past_assignments", "customer_id", "customers"),
    ForeignKey("past_itemsets", "run_id", "mining_runs"),
    ForeignKey("past_rules", "run_id", "mining_runs"),
    ForeignKey("past_centroids", "run_id", "mining_runs"),
    ForeignKey("past_assignments", "run_id", "mining_runs"),
    ForeignKey("past_outliers", "run_id", "mining_runs"),
)


def check_sales_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check the given sales tables in one shared shuffle. Composite keys are included only if their hashes repeat.

    Returns one row per ``table`` that has rows or is referenced, counting its distinct ``keys``, its duplicate keys
    (``repeated``), its rows with a null key or required column (``incomplete``), and the rows of the other given tables
    that reference a key it lacks (``dangling``).
    """
    roles = ("defined", "used", "cleared")

    def build_entry_sql(
        table: str, key: Sequence[str], role: str, null_check: str = "false"
    ) -> str:
        first, second, *_ = *key, "string(NULL)", "string(NULL)"
        flags = ", ".join(f"{int(name == role)} AS {name}" for name in roles)
        key_fields = f"{list(tables).index(table)} AS number, string({first}) AS first, string({second}) AS second"
        return f"struct({key_fields}, {flags}, int({null_check}) AS incomplete)"

    def extract_key_entries(table: str) -> DataFrame:
        null_check = " OR ".join(
            f"{name} IS NULL"
            for name in (*SALES_KEYS[table], *SALES_REQUIRED_COLUMNS.get(table, ()))
        )
        foreign_keys = (
            fk for fk in SALES_FOREIGN_KEYS if fk.table == table and fk.target in tables
        )
        df, key = tables[table], SALES_KEYS[table]
        known_unique = len(key) > 1 and _has_unique_key_hashes(df, key)
        pk_entry = (
            build_entry_sql(table, (), "cleared", null_check)
            if known_unique
            else build_entry_sql(table, key, "defined", null_check)
        )
        fk_entries = (
            build_entry_sql(fk.target, [fk.column], "used") for fk in foreign_keys
        )
        return df.select(F.inline(F.array(*map(F.expr, (pk_entry, *fk_entries)))))

    sums = (F.sum(name).alias(name) for name in (*roles, "incomplete"))
    key_counts = (
        reduce(DataFrame.union, map(extract_key_entries, tables))
        .groupBy("number", "first", "second")
        .agg(*sums)
    )
    return key_counts.groupBy(F.lit(list(tables))[F.col("number")].alias("table")).agg(
        F.expr("count_if(defined > 0) + sum(cleared) AS keys"),
        F.expr("count_if(defined > 1) AS repeated"),
        F.expr("sum(incomplete) AS incomplete"),
        F.expr("sum(if(defined = 0 AND first IS NOT NULL, used, 0)) AS dangling"),
    )


def result_key_report(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Count rows, distinct keys and duplicate keys per result table and run in it; ``passed`` means no duplicates."""

    def summarise_table(table: str) -> DataFrame:
        key_counts = read_table(table).groupBy(*RESULT_KEYS[table]).count()
        metrics = (
            "sum(count) AS n_rows",
            "count(*) AS n_keys",
            "count_if(count > 1) AS n_repeated_keys",
        )
        return key_counts.groupBy(F.lit(table).alias("table_name"), "run_id").agg(
            *map(F.expr, metrics)
        )

    return reduce(DataFrame.union, map(summarise_table, RESULT_KEYS)).withColumn(
        "passed", F.col("n_repeated_keys") == 0
    )


def orphan_counts(
    read_table: Callable[[str], DataFrame], foreign_keys: Iterable[ForeignKey]
) -> DataFrame:
    """Return one row per foreign key, counting the rows checked, orphan rows and distinct missing keys.

    All foreign keys share one join, and rows are pre-aggregated by value, so a hot key is a single row.
    """
    fks_by_name = {f"{fk.table}.{fk.column}": fk for fk in foreign_keys}
    targets = list(dict.fromkeys((fk.target, fk.column) for fk in fks_by_name.values()))

    def read_keys(table: str, column: str, target: str) -> DataFrame:
        target_index = F.lit(targets.index((target, column))).alias("target")
        return (
            read_table(table)
            .select(target_index, F.col(column).alias("value"))
            .dropna()
        )

    child_keys = (
        read_keys(fk.table, fk.column, fk.target).withColumn("key", F.lit(i))
        for i, fk in enumerate(fks_by_name.values())
    )
    child_counts = (
        reduce(DataFrame.union, child_keys).groupBy("key", "target", "value").count()
    )
    parent_keys = reduce(
        DataFrame.union, (read_keys(table, column, table) for table, column in targets)
    )
    joined = child_counts.join(
        parent_keys.withColumn("known", F.lit(True)), ["target", "value"], "left"
    )
    summaries = (
        {
            "reference_name": name,
            "n_checked": F.expr(f"coalesce(sum(count) FILTER (WHERE key = {i}), 0)"),
            "n_orphans": F.expr(
                f"coalesce(sum(count) FILTER (WHERE key = {i} AND known IS NULL), 0)"
            ),
            "n_missing_keys": F.expr(f"count_if(key = {i} AND known IS NULL)"),
        }
        for i, name in enumerate(fks_by_name)
    )
    return aggregate_summaries(joined, summaries)


def _has_unique_key_hashes(df: DataFrame, key: Sequence[str]) -> bool:
    """Return whether every row has a distinct hash of ``key``, which proves that the key is unique."""
    return not df.groupBy(F.xxhash64(*key)).count().filter("count > 1").count()
