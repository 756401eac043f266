"""Release quarantined rows with parseable, manually entered dates into the sales tables without a full reload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions.dates import any_format_date, plainly_typed_date
from tillscope.jobs.load import QUARANTINE, RELEASE_CONTEXT, load_rows, validate_sales
from tillscope.jobs.merge import build_batches, publish_merged
from tillscope.operators import cleaning, normalising
from tillscope.operators.joins import lookup
from tillscope.operators.layout import repartition_if_small
from tillscope.sources.scratch import materialize, stage_scope
from tillscope.sources.store import Source, Store, open_store, open_output_store

_INVOICE_VERSION_KEY = ["invoice_no", "export_no"]


@stage_scope()
def release_rows(store: Store, free_form_dates: bool = False) -> int:
    """Release rows that were quarantined only for their date format and return the number released.

    Common date formats are parsed by default, or any supported format with ``free_form_dates``. Released rows are
    merged with the rows from the same invoice and export, so items and headers match a single load that had parsed
    these dates. Rows of an invoice superseded by a later export remain quarantined. The sales tables and the
    quarantine are updated atomically, so a second release is a no-op.
    """
    if QUARANTINE not in store:
        raise ValueError(
            f"the store at {store.location} was loaded without a quarantine"
        )
    parse_date = any_format_date if free_form_dates else plainly_typed_date
    quarantine = store.table(QUARANTINE)
    context = store.table(RELEASE_CONTEXT)
    bad_date_rows = repartition_if_small(
        quarantine.filter("reason = 'bad_date'").select(*context.columns), "line_no"
    )
    valid_rows = materialize(
        cleaning.with_rejection_reason(bad_date_rows, parse_date).filter(
            "reason IS NULL"
        )
    )
    invoice_versions = materialize(valid_rows.select(*_INVOICE_VERSION_KEY).distinct())
    latest_versions = materialize(_get_latest_invoice_versions(invoice_versions, store))
    # Few versions are stale, so an anti join against them avoids shuffling the rows each time they are read.
    stale_versions = materialize(
        invoice_versions.join(latest_versions, _INVOICE_VERSION_KEY, "anti")
    )
    released = lookup(
        valid_rows, stale_versions, _INVOICE_VERSION_KEY, "anti", spread_by="line_no"
    )
    if not (n_released := released.count()):
        return 0

    context_rows = lookup(
        context, latest_versions, _INVOICE_VERSION_KEY, "semi", spread_by="line_no"
    )
    invoice_rows = released.unionByName(
        materialize(cleaning.with_rejection_reason(context_rows, any_format_date))
    )
    lines = materialize(
        cleaning.extract_clean_lines(cleaning.cleaning_result_by_invoice(invoice_rows))
    )
    batches = build_batches(lines)
    validate_sales(batches)
    # If an invoice has no priced lines here, retain any items from an earlier export along with their header.
    existing_items = store.table("transaction_items")
    key = "transaction_id"
    unpriced_ids = materialize(
        batches["transaction_headers"]
        .join(batches["transaction_items"], key, "anti")
        .select(key)
    )
    retained_ids = materialize(
        existing_items.join(unpriced_ids, key, "semi").select(key).distinct()
    )
    batches["transaction_headers"] = batches["transaction_headers"].join(
        retained_ids, key, "anti"
    )

    still_unpriced = store.table("unpriced_lines").join(
        lines, list(cleaning.LINE_KEY), "anti"
    )
    side_outputs = {
        QUARANTINE: quarantine.join(released, ["export_no", "line_no"], "anti"),
        RELEASE_CONTEXT: context.unionByName(released.select(*context.columns)),
        "unpriced_lines": still_unpriced.unionByName(normalising.unpriced_lines(lines)),
    }
    batches["transaction_headers"] = batches["transaction_headers"].join(
        latest_versions.toDF(key, "export_no"), key
    )
    publish_merged(store, batches, "release", replace=side_outputs)
    return n_released


def release_quarantined_lines(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Release quarantined rows in ``output`` and return the items with their invoice dates.

    If ``output`` has no sales yet, the manually entered export is loaded first.
    """
    store = open_output_store(spark, output)
    if "transaction_items" not in store:
        load_rows(
            open_store(spark, source).table("manual_invoice_lines"),
            store,
            quarantine=True,
        )
    release_rows(store)
    joined = store.table("transaction_items").join(
        store.table("transaction_headers"), "transaction_id"
    )
    return joined.select(
        "transaction_id", "product_id", "quantity", "unit_price", "invoice_date"
    )


def _get_latest_invoice_versions(versions: DataFrame, store: Store) -> DataFrame:
    """Return the latest export number per invoice, excluding invoices whose stored header is from a later export."""
    latest_versions = versions.groupBy("invoice_no").agg(
        F.max("export_no").alias("export_no")
    )
    headers = store.table("transaction_headers")
    if "export_no" not in headers.columns:
        return latest_versions
    stored_versions = headers.filter("export_no IS NOT NULL").selectExpr(
        "transaction_id", "export_no AS stored_no"
    )
    return latest_versions.join(
        stored_versions,
        F.expr("invoice_no = transaction_id AND export_no < stored_no"),
        "anti",
    )
