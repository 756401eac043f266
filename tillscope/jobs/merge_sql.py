"""DuckDB SQL for the sales tables after merging an export."""

from tillscope.jobs.cleaning_sql import (
    BUILD_CUSTOMERS_SQL,
    BUILD_PRODUCTS_SQL,
    BUILD_TRANSACTIONS_SQL,
)
from tillscope.jobs.load_sql import ITEMS
from tillscope.plans.raw_exports_sql import KEYWORD_CATEGORY
from tillscope.plans.shared_sql import CLEANING

UPSERT_TRANSACTION_ITEMS_SQL = f"""
WITH {CLEANING}, {ITEMS}
SELECT *, if(transaction_id IN (SELECT transaction_id FROM transaction_items), 'corrected', 'added') AS origin
FROM items
UNION ALL
SELECT transaction_id, product_id, quantity, unit_price, quantity * unit_price, 'kept'
FROM transaction_items ANTI JOIN items USING (transaction_id)
"""

UPSERT_TRANSACTION_HEADERS_SQL = f"""
WITH priced AS (WITH {CLEANING} SELECT invoice_no FROM clean WHERE unit_price IS NOT NULL),
batch AS (
    SELECT * FROM ({BUILD_TRANSACTIONS_SQL})
    WHERE transaction_id IN (FROM priced) OR transaction_id NOT IN (SELECT transaction_id FROM transaction_headers)
)
SELECT *, if(transaction_id IN (SELECT transaction_id FROM transaction_headers), 'corrected', 'added') AS origin
FROM batch
UNION ALL
SELECT *, 'kept' FROM transaction_headers ANTI JOIN batch USING (transaction_id)
"""

UPSERT_CUSTOMERS_SQL = f"""
SELECT coalesce(s.customer_id, b.customer_id) AS customer_id, coalesce(s.country, b.country) AS country,
       least(s.first_seen, b.first_seen) AS first_seen, greatest(s.last_seen, b.last_seen) AS last_seen,
       CASE WHEN b.customer_id IS NULL THEN 'kept' WHEN s.customer_id IS NULL THEN 'added' ELSE 'updated' END AS origin
FROM customers s FULL JOIN ({BUILD_CUSTOMERS_SQL}) b ON s.customer_id = b.customer_id
"""

UPSERT_PRODUCTS_SQL = f"""
WITH batch AS (SELECT *, {KEYWORD_CATEGORY} AS category FROM ({BUILD_PRODUCTS_SQL}))
SELECT coalesce(s.product_id, b.product_id) AS product_id,
       coalesce(nullif(s.description, ''), b.description, '') AS description,
       coalesce(s.category, b.category) AS category, coalesce(s.unit_price, b.unit_price) AS unit_price,
       CASE WHEN b.product_id IS NULL THEN 'kept' WHEN s.product_id IS NULL THEN 'added' ELSE 'updated' END AS origin
FROM products s FULL JOIN batch b ON s.product_id = b.product_id
"""
