"""Read-only queries on a raw export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions.dates import fixed_format_date, parse_free_form_date
from tillscope.functions.products import is_charge
from tillscope.functions.text import clean_text
from tillscope.operators import cleaning
from tillscope.operators.layout import evaluate_once
from tillscope.operators.normalising import with_category
from tillscope.sources.scratch import materialize
from tillscope.sources.store import Source, open_store


def clean_invoice_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Clean the raw export, returning one line per invoice and product."""
    return cleaning.clean_lines(open_store(spark, source).table("invoice_lines"))


def categorize_descriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each export row a category based on keywords in its description."""
    return with_category(open_store(spark, source).table("invoice_lines")).select(
        "line_no", "category"
    )


def recover_free_form_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Apply the free-form date parser to export rows whose date string matches no fixed format.

    ``recovered_date`` and ``layout`` are null for unparseable text and invalid calendar dates. ``leaves_quarantine``
    is true if the row is valid once its date is recovered; otherwise ``remaining_reason`` gives the rejection reason.
    """
    raw = open_store(spark, source).table("invoice_lines")
    text = F.col("date_text")
    with_date_text = evaluate_once(raw, date_text=clean_text("invoice_date"))
    unparsed = materialize(
        with_date_text.filter(text.isNotNull() & fixed_format_date(text).isNull()).drop(
            "date_text"
        )
    )
    return cleaning.audit_raw_rows(
        unparsed, lambda date_text: parse_free_form_date(date_text).date
    ).select(
        "line_no",
        *cleaning.LINE_KEY,
        F.col("invoice_date").alias("date_text"),
        F.col("parsed_date").alias("recovered_date"),
        parse_free_form_date(F.col("invoice_date")).layout.alias("layout"),
        F.col("reason").isNull().alias("leaves_quarantine"),
        F.col("reason").alias("remaining_reason"),
    )


def product_return_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each product's return rate: units on cancelled invoices divided by units sold."""
    lines = cleaning.distinct_rows(
        cleaning.tidied(open_store(spark, source).table("invoice_lines"))
    )
    quantity = F.col("quantity").cast("long")
    is_cancelled = cleaning.is_cancelled()
    is_valid = (
        is_cancelled.isNotNull()
        & quantity.isNotNull()
        & ~is_charge(F.col("stock_code"))
    )
    unit_totals = (
        evaluate_once(lines, is_used=is_valid & (is_cancelled | (quantity > 0)))
        .filter("is_used")
        .groupBy(
            "stock_code",
            F.when(is_cancelled, F.col("invoice_no")).alias("return_invoice"),
        )
        .agg(F.sum(F.abs(quantity)).alias("units"))
    )
    is_return = F.col("return_invoice").isNotNull()
    product_totals = unit_totals.groupBy("stock_code").agg(
        F.sum(F.when(is_return, 0).otherwise(F.col("units"))).alias("sold_qty"),
        F.sum(F.when(is_return, F.col("units")).otherwise(0)).alias("returned_qty"),
        F.count_if(is_return).alias("n_return_invoices"),
    )
    return product_totals.withColumn(
        "return_rate", F.try_divide("returned_qty", "sold_qty")
    )
