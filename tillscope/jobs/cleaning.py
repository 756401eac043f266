"""Standalone load steps for inspecting an export before it is ingested into the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.operators import cleaning, normalising
from tillscope.operators.layout import repartition_if_small
from tillscope.plans.raw_exports import clean_invoice_lines
from tillscope.sources import csv_export
from tillscope.sources.scratch import create_local_dataframe, materialize
from tillscope.sources.store import Source, open_store, open_output_store

REPORT_FILE = "cleaning_report.json"

# Message template for each report count, describing the cleaning step and its rationale.
DECISION_TEMPLATES = {
    "dupes_removed": "Dropped {} rows that repeat an earlier row, so that resent data is not sold twice.",
    "cancelled_removed": "Set aside {} rows of cancelled invoices, which are returns and not purchases.",
    "null_customer_removed": "Dropped {} rows without a customer, since segments need to know who bought.",
    "junk_stockcode_removed": "Dropped {} rows of postage, fees and vouchers, which are not products.",
    "bad_qty_price_removed": "Dropped {} rows whose quantity or price is zero or less.",
    "bad_dates_removed": "Dropped {} rows whose date is missing, unreadable or impossible.",
    "deduped_pairs": "Removed {} rows by merging per invoice and product, or for lacking one of the two.",
}


def build_report_document(counts: dict) -> dict:
    """Build the cleaning report, containing the counts and a message for each cleaning step."""
    return {
        "counts": counts,
        "cleaning_decisions": [
            text.format(counts[name]) for name, text in DECISION_TEMPLATES.items()
        ],
    }


def parse_csv_export(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Parse archived CSV lines into ``invoice_lines`` and ``unreadable_lines``; return each line with its status."""
    parsed_df = materialize(
        csv_export.parse_lines(
            repartition_if_small(
                open_store(spark, source).table("csv_lines"), "line_no"
            )
        )
    )
    is_readable = F.col("status") == csv_export.READABLE
    tables = {
        "invoice_lines": parsed_df.filter(is_readable).select(
            "line_no", *cleaning.FIELDS
        ),
        "unreadable_lines": parsed_df.filter(~is_readable).select(
            "file_name", "line_no", "status", "line_text"
        ),
    }
    open_output_store(spark, output).publish(tables)
    return parsed_df.select("line_no", "status", *cleaning.FIELDS)


def cleaning_report(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write and return the number of rows removed by each cleaning rule, with statistics for the remaining data."""
    counts_df = cleaning.summarise_cleaning(
        cleaning.build_cleaning_result(open_store(spark, source).table("invoice_lines"))
    )
    (row,) = counts_df.collect()
    open_output_store(spark, output).publish(
        {REPORT_FILE: build_report_document(row.asDict())}
    )
    return create_local_dataframe(spark, [row], counts_df.schema)


def quarantine_invoice_lines(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Split the export into ``accepted_lines`` and ``rejected_lines``, and return the rejected rows.

    Each rejected row is stored with its original values and the first validation rule it failed.
    """
    audited_df = cleaning.audit_raw_rows(
        open_store(spark, source).table("invoice_lines")
    )
    is_rejected = F.col("reason").isNotNull()
    audited_df = materialize(
        audited_df.withColumn("original", F.when(is_rejected, F.col("original")))
    )
    output_columns = ("line_no", "reason", "duplicate_of", *cleaning.LINE_KEY)
    accepted_df = audited_df.filter(~is_rejected).withColumn(
        "invoice_date", F.col("parsed_date")
    )
    tables = {
        "accepted_lines": accepted_df.select("line_no", *cleaning.FIELDS),
        "rejected_lines": audited_df.filter(is_rejected).select(
            *output_columns, "original"
        ),
    }
    store = open_output_store(spark, output)
    store.publish(tables)
    return store.table("rejected_lines").select(*output_columns)


def build_customers(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Overwrite ``customers`` in ``output`` from the cleaned export."""
    return _overwrite_table(
        "customers",
        normalising.customers_of(clean_invoice_lines(spark, source)),
        output,
    )


def build_products(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Overwrite ``products`` in ``output`` from the cleaned export, using each product's median price."""
    lines_df = materialize(
        clean_invoice_lines(spark, source).select(
            *cleaning.LINE_KEY, "description", "unit_price"
        )
    )
    return _overwrite_table("products", normalising.products_of(lines_df), output).drop(
        "category"
    )


def build_transactions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Overwrite ``transaction_headers`` in ``output`` with one header per invoice in the cleaned export."""
    return _overwrite_table(
        "transaction_headers",
        normalising.headers_of(clean_invoice_lines(spark, source)),
        output,
    )


def _overwrite_table(table: str, df: DataFrame, output: str | None) -> DataFrame:
    store = open_output_store(df.sparkSession, output)
    store.publish({table: df})
    return store.table(table)
