"""DuckDB SQL for the transaction items written by a full load."""

from tillscope.jobs.cleaning_sql import PARSE_CSV_EXPORT_SQL
from tillscope.plans.shared_sql import cleaning_ctes

ITEMS = """
items AS (
    SELECT invoice_no AS transaction_id, stock_code AS product_id, quantity, unit_price,
           quantity * unit_price AS line_total
    FROM clean WHERE unit_price IS NOT NULL
)
"""

LOAD_CSV_EXPORT_SQL = f"""
WITH readable AS (SELECT * FROM ({PARSE_CSV_EXPORT_SQL}) WHERE status = 'ok'), {cleaning_ctes("readable")}, {ITEMS}
SELECT * FROM items
"""
