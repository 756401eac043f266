"""Incrementally merge a new export into the sales tables.

A merge rewrites only the files that contain a key from the incoming batch. Each table records the fingerprints of
the exports already merged into it, so merges are idempotent and safe to retry after a failure.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.concurrency import run_concurrently
from tillscope.jobs.cleaning import REPORT_FILE
from tillscope.jobs.load import (
    QUARANTINE,
    clean_export,
    sort_for_write,
    validate_sales,
    validated_report,
)
from tillscope.operators import cleaning, normalising
from tillscope.operators.constraints import SALES_KEYS
from tillscope.operators.summaries import fingerprint
from tillscope.sources.scratch import materialize, stage_scope
from tillscope.sources.store import Source, Store, open_store, open_output_store

# Maps each table to the function that builds its batch from clean lines.
BATCH_BUILDERS = {
    "customers": normalising.customers_of,
    "products": normalising.catalogue_of,
    "transaction_headers": normalising.headers_of,
    "transaction_items": lambda lines: normalising.items_of(lines).drop("line_total"),
}


def export_label(raw: DataFrame, free_form_dates: bool = False) -> str:
    """Return an idempotency key built from the export's fingerprint and date parsing mode."""
    return f"export:{fingerprint(raw.select('line_no', *cleaning.FIELDS))}{':free-form' * free_form_dates}"


@stage_scope()
def merge_rows(
    raw: DataFrame,
    store: Store,
    free_form_dates: bool = False,
    unreadable: DataFrame | None = None,
) -> bool:
    """Clean, validate and atomically merge ``raw`` into the four sales tables. Return False if already merged.

    The same commit replaces the cleaning report and appends the rejected, unpriced and ``unreadable`` lines to
    those of earlier exports. With ``free_form_dates``, free-form dates are parsed instead of rejected.
    """
    label = export_label(raw, free_form_dates)
    if all(label in store.labels(table) for table in (*BATCH_BUILDERS, QUARANTINE)):
        return False
    merged_labels = store.labels("transaction_headers")
    export_no = (
        merged_labels.index(label) if label in merged_labels else len(merged_labels)
    )
    cleaning_result, side_outputs = clean_export(
        raw, free_form_dates, unreadable, export_no
    )
    lines = cleaning.extract_clean_lines(cleaning_result)
    batches = build_batches(lines)
    report = validated_report(batches, cleaning_result)
    batches["transaction_headers"] = filter_headers_to_upsert(
        batches["transaction_headers"], lines, store
    )
    pending_batches = {
        table: batch
        for table, batch in batches.items()
        if label not in store.labels(table)
    }
    publish_merged(
        store,
        pending_batches,
        label,
        replace={REPORT_FILE: report},
        append=side_outputs,
    )
    return True


def build_batches(lines: DataFrame) -> dict[str, DataFrame]:
    """Build a batch for each of the four sales tables from materialized clean ``lines``."""

    def build_batch(table: str) -> DataFrame:
        batch = BATCH_BUILDERS[table](lines)
        # Items are just a projection of the materialized lines, so they are not materialized again.
        return (
            batch if table == "transaction_items" else materialize(batch, compact=True)
        )

    tasks = [partial(build_batch, table) for table in BATCH_BUILDERS]
    return dict(
        zip(BATCH_BUILDERS, run_concurrently(lines.sparkSession, tasks), strict=True)
    )


def filter_headers_to_upsert(
    headers: DataFrame, lines: DataFrame, store: Store
) -> DataFrame:
    """Exclude existing invoices with no priced incoming line, since a header is only replaced along with its items."""
    price_counts = lines.groupBy(F.col("invoice_no").alias("transaction_id")).agg(
        F.count("unit_price").alias("n")
    )
    retained = store.table("transaction_headers").join(
        materialize(price_counts.filter("n = 0")), "transaction_id", "left_semi"
    )
    return headers.join(
        materialize(retained.select("transaction_id")), "transaction_id", "left_anti"
    )


def publish_merged(
    store: Store,
    batches: Mapping[str, DataFrame],
    label: str,
    replace: Mapping[str, DataFrame | dict] | None = None,
    append: Mapping[str, DataFrame] | None = None,
) -> None:
    """Merge each batch into its table and publish the results atomically with ``replace`` and ``append``."""
    results = run_concurrently(
        store.spark, [partial(_merge_table, store, *item) for item in batches.items()]
    )
    rows, files = (
        {table: result[i] for table, result in zip(batches, results, strict=True)}
        for i in (0, 1)
    )
    store.publish(replace, {**rows, **(append or {})}, label, supersede=files)


def with_origin(store: Store, table: str) -> DataFrame:
    """Return a merged table with each row's ``origin`` in the latest merge: kept, added, corrected or updated."""
    is_latest = F.col("export_no") == len(store.labels(table)) - 1
    df = store.table(table)
    origin = F.when(is_latest, F.col("origin")).otherwise("kept").alias("origin")
    total_cols = (
        [normalising.line_total().alias("line_total")]
        if table == "transaction_items"
        else []
    )
    return df.select(*df.drop("origin", "export_no").columns, *total_cols, origin)


def upsert_transaction_items(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert items from the staged export and return the table. A resent invoice replaces all of its items."""
    return _upsert(spark, source, output, "transaction_items")


def upsert_transaction_headers(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert headers from the staged export and return the table. A header is only replaced along with its items."""
    return _upsert(spark, source, output, "transaction_headers")


def upsert_customers(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert customers from the staged export and return the table.

    An existing country is preserved, and the range from ``first_seen`` to ``last_seen`` is extended.
    """
    return _upsert(spark, source, output, "customers")


def upsert_products(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert products from the staged export and return the table.

    The catalogue is maintained manually, so only missing products and values are filled in.
    """
    return _upsert(spark, source, output, "products")


@stage_scope()
def _upsert(
    spark: SparkSession, source: Source, output: str | None, table: str
) -> DataFrame:
    """Merge the export in ``source`` into one ``output`` table, first copying the table from ``source`` if missing."""
    source_store = open_store(spark, source)
    store = open_output_store(spark, output)
    raw = source_store.table("invoice_lines")
    _, label = run_concurrently(
        spark,
        [
            partial(store.copy_missing, source_store, [table]),
            partial(export_label, raw),
        ],
    )
    if label not in store.labels(table):
        lines = materialize(cleaning.clean_lines(raw))
        batch = materialize(BATCH_BUILDERS[table](lines))
        validate_sales({table: batch})
        if table == "transaction_headers":
            batch = filter_headers_to_upsert(batch, lines, store)
        publish_merged(store, {table: batch}, label)
    return with_origin(store, table)


def _merge_table(
    store: Store, table: str, batch: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return the rows to write and the files they replace. Upserted rows are tagged with their export number."""
    key = SALES_KEYS[table][0]
    target = store.table(table)
    file_name = (
        target.metadataColumn("_metadata").file_name
        if table in store
        else F.lit(None).cast("string")
    )
    target = target.withColumn("file", file_name).drop("line_total")
    # Few keys match, so finding them first avoids a full shuffle of either large side.
    matches = materialize(
        target.select(key, "file").distinct().join(batch.select(key).distinct(), key)
    )
    files = sorted(name for (name,) in matches.select("file").distinct().collect())
    affected_rows = target.filter(F.col("file").isin(files)).drop("file")
    matched_keys = matches.select(key).distinct()

    if merge_exprs := _merge_expressions(table):
        joined = batch.join(
            affected_rows.select(key, F.struct("*").alias("old")), key, "left"
        )
        upserts = joined.withColumns(
            {**merge_exprs, "origin": F.when(F.isnotnull("old"), "updated")}
        ).drop("old")
    else:
        upserts = batch.join(
            matched_keys.withColumn("origin", F.lit("corrected")), key, "left"
        )
    export_no = (
        F.col("export_no")
        if "export_no" in batch.columns
        else F.lit(len(store.labels(table)))
    )
    upserts = upserts.fillna("added", "origin").withColumn("export_no", export_no)
    merged = upserts.unionByName(
        affected_rows.join(matched_keys, key, "left_anti"), allowMissingColumns=True
    )
    return sort_for_write(table, merged), files


def _merge_expressions(table: str) -> dict[str, Column] | None:
    """Return expressions that merge an incoming row with the existing row ``old``, or None if rows are replaced."""
    return {
        "customers": {
            "country": F.coalesce("old.country", "country"),
            "first_seen": F.least("old.first_seen", "first_seen"),
            "last_seen": F.greatest("old.last_seen", "last_seen"),
        },
        "products": {
            "description": F.coalesce(
                F.nullif("old.description", F.lit("")), "description"
            ),
            "category": F.coalesce("old.category", "category"),
            "unit_price": F.coalesce("old.unit_price", "unit_price"),
        },
    }.get(table)
