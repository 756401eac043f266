"""DuckDB SQL equivalents of the sales queries, using their default arguments."""

from tillscope.plans.shared_sql import BASKETS, SOLD_LINES

FILTERED_LINE_ITEMS_SQL = f"""
WITH {SOLD_LINES}
SELECT * FROM sold
WHERE category = 'Kitchen' AND country = 'Averland' AND invoice_date::DATE BETWEEN '2023-10-01' AND '2023-12-31'
"""

SEARCH_LINE_ITEMS_SQL = f"""
WITH {SOLD_LINES}
SELECT transaction_id, product_id, invoice_date, description, quantity, line_total FROM sold
WHERE category = 'Kitchen' AND (contains(lower(product_id), 'tea') OR contains(lower(description), 'tea'))
"""

TRANSACTION_LINES_SQL = """
SELECT transaction_id, product_id, description, category, quantity, i.unit_price, quantity * i.unit_price AS line_total
FROM transaction_items i LEFT JOIN products USING (product_id)
"""

NEWEST_LINE_ITEMS_SQL = f"""
WITH {SOLD_LINES}
SELECT transaction_id, product_id,
       row_number() OVER (ORDER BY invoice_date DESC, transaction_id, product_id)::INT AS place,
       strftime(invoice_date, '%Y-%m-%d') AS invoice_day, customer_id, country,
       concat_ws(' · ', product_id, left(description, 36)) AS product_label, category, quantity, unit_price, line_total
FROM sold QUALIFY place <= 400
"""

PRODUCT_RECENT_HISTORY_SQL = """
SELECT product_id, transaction_id,
       row_number() OVER (PARTITION BY product_id ORDER BY invoice_date DESC, transaction_id)::INT AS place,
       invoice_date, customer_id, quantity, unit_price, quantity * unit_price AS line_total
FROM transaction_items JOIN transaction_headers USING (transaction_id) QUALIFY place <= 100
"""

TRANSACTION_TOTALS_SQL = f"""
WITH {BASKETS}
SELECT transaction_id, customer_id, invoice_date, country, n_items, total_value
FROM transaction_headers JOIN baskets USING (transaction_id)
"""

DAILY_REVENUE_SQL = f"""
WITH {SOLD_LINES}
SELECT invoice_date::DATE AS invoice_day, sum(line_total) AS revenue,
       count(DISTINCT transaction_id) AS n_transactions, count(*) AS n_lines
FROM sold GROUP BY invoice_day
"""

CATEGORY_MIX_SQL = f"""
WITH {SOLD_LINES}
SELECT p.category, count(DISTINCT p.product_id) AS n_products, coalesce(sum(line_total), 0) AS revenue,
       coalesce(sum(quantity), 0)::BIGINT AS total_qty
FROM products p LEFT JOIN sold USING (product_id) WHERE p.category IS NOT NULL GROUP BY p.category
"""

COUNTRY_SHARE_SQL = f"""
WITH {SOLD_LINES}
SELECT country, count(DISTINCT transaction_id) AS n_transactions,
       100 * n_transactions / sum(n_transactions) OVER () AS share_pct
FROM sold WHERE country IS NOT NULL GROUP BY country
"""

OVERVIEW_KPIS_SQL = f"""
WITH {SOLD_LINES},
figures AS (
    SELECT if(grouping(category) = 1, 'All categories', category) AS category,
           if(grouping(country) = 1, 'All countries', country) AS country,
           coalesce(sum(line_total), 0) AS revenue, count(DISTINCT transaction_id) AS n_transactions,
           revenue / greatest(n_transactions, 1) AS avg_basket_value,
           count(*) / greatest(n_transactions, 1) AS avg_items
    FROM sold GROUP BY CUBE (sold.category, sold.country)
)
SELECT * FROM figures WHERE category IS NOT NULL AND country IS NOT NULL
"""
