"""Sales queries: line item listings, revenue, and the metrics for the overview page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.functions.filters import equal_to, within_days
from tillscope.functions.products import product_label
from tillscope.operators.features import basket_totals
from tillscope.operators.joins import lookup
from tillscope.operators.normalising import line_total
from tillscope.operators.ranking import top_after_join, top_per_group
from tillscope.sources.scratch import materialize
from tillscope.sources.store import Source, Store, open_store

ALL_CATEGORIES = "All categories"
ALL_COUNTRIES = "All countries"
# 2^14 registers per HyperLogLog sketch give a standard error of 0.8%.
SKETCH_BITS = 14
# The approximate median has a relative rank error of at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 500


def join_product_details(
    items: DataFrame, products: DataFrame, *detail_cols: str
) -> DataFrame:
    """Inner join items to ``products``, adding ``line_total`` and the requested product columns."""
    items = items.select("transaction_id", "product_id", "quantity", "unit_price")
    joined = lookup(
        items,
        products.select("product_id", *detail_cols),
        "product_id",
        spread_by="transaction_id",
    )
    return joined.withColumn("line_total", line_total())


def sold_lines(store: Store, product_filter: Column | None = None) -> DataFrame:
    """Join line items to their transaction header and product, dropping items that are missing either."""
    products = store.table("products")
    if product_filter is not None:
        products = products.filter(product_filter)
    items = join_product_details(
        store.table("transaction_items"), products, "description", "category"
    )
    return items.join(store.table("transaction_headers"), "transaction_id")


def filtered_line_items(
    spark: SparkSession,
    source: Source,
    category: str | None = "Kitchen",
    country: str | None = "Averland",
    first_day: str | None = "2023-10-01",
    last_day: str | None = "2023-12-31",
) -> DataFrame:
    """Return sold line items filtered by category, country and date range; None disables a filter."""
    lines = sold_lines(open_store(spark, source), equal_to(category=category))
    return lines.filter(
        equal_to(country=country) & within_days(first_day, last_day)
    ).select(
        "transaction_id",
        "product_id",
        "customer_id",
        "invoice_date",
        "country",
        "category",
        "description",
        "quantity",
        "unit_price",
        "line_total",
    )


def search_line_items(
    spark: SparkSession,
    source: Source,
    text: str | None = "Tea",
    category: str | None = "Kitchen",
) -> DataFrame:
    """Return sold line items whose product ID or description contains ``text``, ignoring case.

    The filter is applied to the products table, so it is evaluated once per product rather than per line item.
    """
    product_filter = equal_to(category=category)
    if text:
        search_term = F.lower(F.lit(text))
        product_filter &= F.lower("product_id").contains(search_term) | F.lower(
            "description"
        ).contains(search_term)
    lines = sold_lines(open_store(spark, source), product_filter)
    return lines.select(
        "transaction_id",
        "product_id",
        "invoice_date",
        "description",
        "quantity",
        "line_total",
    )


def transaction_lines(
    spark: SparkSession, source: Source, transaction_id: str | None = None
) -> DataFrame:
    """Return the line items of one or all transactions, with product details where available."""
    store = open_store(spark, source)
    items = store.table("transaction_items").filter(
        equal_to(transaction_id=transaction_id)
    )
    products = store.table("products").select("product_id", "description", "category")
    lines = lookup(items, products, "product_id", "left", spread_by="transaction_id")
    detail_cols = (
        "description",
        "category",
        "quantity",
        "unit_price",
        line_total().alias("line_total"),
    )
    return lines.select("transaction_id", "product_id", *detail_cols)


def newest_line_items(
    spark: SparkSession, source: Source, count: int = 400
) -> DataFrame:
    """Return the most recently sold line items, labelled for display."""
    store = open_store(spark, source)
    items = join_product_details(
        store.table("transaction_items"),
        store.table("products"),
        "description",
        "category",
    )
    latest_lines = top_after_join(
        store.table("transaction_headers"),
        [F.desc("invoice_date"), "transaction_id"],
        count,
        lambda headers: items.join(headers, "transaction_id"),
        then=["product_id"],
    )
    return latest_lines.select(
        "transaction_id",
        "product_id",
        "place",
        F.col("invoice_date").cast("date").cast("string").alias("invoice_day"),
        "customer_id",
        "country",
        product_label(F.col("product_id"), F.col("description")).alias("product_label"),
        "category",
        "quantity",
        "unit_price",
        "line_total",
    )


def product_recent_history(
    spark: SparkSession, source: Source, count: int = 100, product_id: str | None = None
) -> DataFrame:
    """Return the most recent sales per product, optionally filtered to one product."""
    store = open_store(spark, source)
    items = store.table("transaction_items").filter(equal_to(product_id=product_id))
    sales = items.join(store.table("transaction_headers"), "transaction_id")
    recent_sales = top_per_group(
        sales, "product_id", [F.desc("invoice_date"), "transaction_id"], count
    )
    return recent_sales.select(
        "product_id",
        "transaction_id",
        "place",
        "invoice_date",
        "customer_id",
        "quantity",
        "unit_price",
    ).withColumn("line_total", line_total())


def transaction_totals(
    spark: SparkSession,
    source: Source,
    where: Column | str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return the line count and value per transaction; ``limit`` keeps the latest rows matching ``where``."""
    store = open_store(spark, source)
    totals = store.table("transaction_headers").join(
        basket_totals(store.table("transaction_items")), "transaction_id"
    )
    totals = totals.select(
        "transaction_id",
        "customer_id",
        "invoice_date",
        "country",
        "n_items",
        "total_value",
    )
    if where is not None:
        totals = totals.filter(where)
    return (
        totals
        if limit is None
        else totals.orderBy(F.desc("invoice_date"), "transaction_id").limit(limit)
    )


def daily_revenue(
    spark: SparkSession,
    source: Source,
    category: str | None = None,
    country: str | None = None,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Return daily revenue, transaction and line counts. Pre-aggregating by transaction avoids a distinct count."""
    store = open_store(spark, source)
    items = join_product_details(
        store.table("transaction_items"),
        store.table("products").filter(equal_to(category=category)),
    )
    return (
        store.table("transaction_headers")
        .filter(equal_to(country=country) & within_days(first_day, last_day))
        .join(basket_totals(items), "transaction_id")
        .groupBy(F.col("invoice_date").cast("date").alias("invoice_day"))
        .agg(
            F.sum("total_value").alias("revenue"),
            F.count("*").alias("n_transactions"),
            F.sum("n_items").alias("n_lines"),
        )
    )


def category_mix(
    spark: SparkSession,
    source: Source,
    country: str | None = None,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Return the product count, revenue and units sold per category, including categories with no sales."""
    store = open_store(spark, source)
    headers = store.table("transaction_headers").filter(
        equal_to(country=country) & within_days(first_day, last_day)
    )
    sales = (
        store.table("transaction_items")
        .join(headers, "transaction_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum(line_total()).alias("revenue"), F.sum("quantity").alias("total_qty"))
    )
    return (
        store.table("products")
        .filter(F.col("category").isNotNull())
        .join(sales, "product_id", "left")
        .groupBy("category")
        .agg(
            F.count("*").alias("n_products"),
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
            F.coalesce(F.sum("total_qty"), F.lit(0)).alias("total_qty"),
        )
    )


def country_share(
    spark: SparkSession,
    source: Source,
    category: str | None = None,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Return each delivery country's percentage of the transactions with at least one sold line item."""
    store = open_store(spark, source)
    items = join_product_details(
        store.table("transaction_items"),
        store.table("products").filter(equal_to(category=category)),
    )
    counts = (
        store.table("transaction_headers")
        .filter(F.col("country").isNotNull() & within_days(first_day, last_day))
        .join(items.select("transaction_id").distinct(), "transaction_id")
        .groupBy("country")
        .agg(F.count("*").alias("n_transactions"))
    )
    total = counts.agg(F.sum("n_transactions")).scalar()
    return counts.withColumn("share_pct", 100 * F.col("n_transactions") / total)


def overview_kpis(
    spark: SparkSession,
    source: Source,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Compute revenue and basket KPIs for every combination of the category and country filters.

    A transaction counts towards each of its categories but only once in the total. Flagging one category per
    transaction makes that count additive, so the cube runs on a small aggregate rather than on the line items.
    """
    store = open_store(spark, source)
    items = join_product_details(
        store.table("transaction_items"), store.table("products"), "category"
    )
    is_first = (
        F.row_number().over(Window.partitionBy("transaction_id").orderBy("category"))
        == 1
    )
    # Aggregate first, with map-side partial sums, so the window and join see one row per transaction and category.
    summary = (
        items.groupBy("transaction_id", "category")
        .agg(F.sum("line_total").alias("revenue"), F.count("*").alias("lines"))
        .withColumn("is_first", is_first)
        .join(
            store.table("transaction_headers").filter(within_days(first_day, last_day)),
            "transaction_id",
        )
        .groupBy("category", "country")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("lines").alias("lines"),
            F.count("*").alias("touching"),
            F.count_if("is_first").alias("marked"),
        )
    )
    # Add a placeholder row so the cube still emits a grand total when there are no sales.
    summary = summary.union(spark.sql("SELECT NULL, NULL, 0D, 0L, 0L, 0L"))
    is_all_categories = F.grouping("category") == 1
    is_all_countries = F.grouping("country") == 1
    n_transactions = F.when(is_all_categories, F.sum("marked")).otherwise(
        F.sum("touching")
    )
    kpis = summary.cube("category", "country").agg(
        F.when(is_all_categories, ALL_CATEGORIES)
        .otherwise(F.col("category"))
        .alias("chosen_category"),
        F.when(is_all_countries, ALL_COUNTRIES)
        .otherwise(F.col("country"))
        .alias("chosen_country"),
        F.sum("revenue").alias("revenue"),
        n_transactions.alias("n_transactions"),
        F.coalesce(F.try_divide(F.sum("revenue"), n_transactions), F.lit(0.0)).alias(
            "avg_basket_value"
        ),
        F.coalesce(F.try_divide(F.sum("lines"), n_transactions), F.lit(0.0)).alias(
            "avg_items"
        ),
    )
    column_mapping = {"chosen_category": "category", "chosen_country": "country"}
    return (
        kpis.drop("category", "country")
        .dropna(subset=list(column_mapping))
        .withColumnsRenamed(column_mapping)
    )


def approx_monthly_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Count line items and estimate distinct customers, products and transactions, per month and overall.

    The overall row (``all``) merges the monthly sketches, which avoids a second pass over the data.
    """
    store = open_store(spark, source)
    lines = store.table("transaction_items").join(
        store.table("transaction_headers"), "transaction_id"
    )
    metric_cols = {
        "n_customers": "customer_id",
        "n_products": "product_id",
        "n_transactions": "transaction_id",
    }
    # Hash the IDs because the sketch would otherwise skip empty strings.
    sketches = [
        F.hll_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), SKETCH_BITS
        ).alias(name)
        for name, column in metric_cols.items()
    ]
    month = F.trunc(F.col("invoice_date").cast("date"), "month").alias("month")
    monthly = materialize(
        lines.groupBy(month).agg(F.count("*").alias("n_lines"), *sketches)
    )
    overall = monthly.agg(
        F.lit("all"),
        F.coalesce(F.sum("n_lines"), F.lit(0)),
        *map(F.hll_union_agg, metric_cols),
    )
    periods = monthly.select(
        F.substring(F.col("month").cast("string"), 1, 7).alias("period"),
        "n_lines",
        *metric_cols,
    )
    return periods.union(overall).withColumns(
        {name: F.hll_sketch_estimate(name) for name in metric_cols}
    )


def approx_product_median_price(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median price paid per product in a single pass, using mergeable sketches."""
    median = F.percentile_approx("unit_price", 0.5, MEDIAN_ACCURACY).alias(
        "median_price"
    )
    items = open_store(spark, source).table("transaction_items")
    return items.groupBy("product_id").agg(F.count("*").alias("n_lines"), median)
