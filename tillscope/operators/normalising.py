"""Normalise cleaned invoice lines into the four sales tables. Conflicts resolve to the line with the lowest key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.products import keyword_category
from tillscope.functions.text import lower_for_ascii_search
from tillscope.operators.cleaning import LINE_KEY, first_non_null
from tillscope.operators.quantiles import exact_quantiles


def line_total() -> Column:
    return F.col("quantity") * F.col("unit_price")


def with_category(rows: DataFrame) -> DataFrame:
    """Add a ``category`` column derived from keywords in ``description``."""
    lowercased = rows.withColumn("_lowered", lower_for_ascii_search("description"))
    return lowercased.withColumn("category", keyword_category("_lowered")).drop(
        "_lowered"
    )


def customers_of(lines: DataFrame) -> DataFrame:
    """Return one row per customer with their country and first and last purchase timestamps."""
    return lines.groupBy("customer_id").agg(
        first_non_null("country", F.struct(*LINE_KEY)),
        F.min("invoice_date").alias("first_seen"),
        F.max("invoice_date").alias("last_seen"),
    )


def products_of(lines: DataFrame) -> DataFrame:
    """Return one row per product with its keyword category and exact median price. Scans ``lines`` several times."""
    descriptions = lines.groupBy("stock_code").agg(
        first_non_null("description", "invoice_no")
    )
    median_prices = exact_quantiles(lines, "stock_code", "unit_price", [0.5])
    return with_category(descriptions.join(median_prices, "stock_code")).select(
        F.col("stock_code").alias("product_id"),
        "description",
        "category",
        F.col("quantiles")[0].alias("unit_price"),
    )


def catalogue_of(lines: DataFrame) -> DataFrame:
    """Return ``products_of`` for the store. Descriptions are required, so they are empty until an export has one."""
    return products_of(lines).fillna("", "description")


def headers_of(lines: DataFrame) -> DataFrame:
    """Return one row per invoice with its customer, timestamp and country."""
    aggregates = (
        first_non_null(name, "stock_code")
        for name in ("customer_id", "invoice_date", "country")
    )
    return lines.groupBy(F.col("invoice_no").alias("transaction_id")).agg(*aggregates)


def unpriced_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with a null unit price, which ``items_of`` excludes."""
    return lines.filter(F.col("unit_price").isNull())


def items_of(lines: DataFrame) -> DataFrame:
    """Return transaction items, excluding lines with a null unit price because their total cannot be computed."""
    return lines.filter(F.col("unit_price").isNotNull()).select(
        F.col("invoice_no").alias("transaction_id"),
        F.col("stock_code").alias("product_id"),
        "quantity",
        "unit_price",
        line_total().alias("line_total"),
    )
