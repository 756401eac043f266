"""DuckDB SQL equivalents of the standalone load step outputs."""

from tillscope.plans.shared_sql import CLEANING

PARSE_CSV_EXPORT_SQL = r"""
WITH split AS (
    SELECT line_no, line_text,
           list_transform(
               regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
           ) AS fields
    FROM csv_lines
),
checked AS (
    SELECT line_no,
           CASE WHEN line_text = '' THEN 'blank'
                WHEN line_text LIKE 'InvoiceNo,%' THEN 'header'
                WHEN len(regexp_extract_all(line_text, '"')) % 2 = 1 THEN 'bad_quotes'
                WHEN len(fields) > 8 THEN 'extra_fields'
                WHEN NOT regexp_full_match(fields[4], '[+-]?\d+')
                  OR fields[4] IS NOT NULL AND try_cast(fields[4] AS INT) IS NULL
                  OR NOT regexp_full_match(fields[6], '[+-]?(\d+\.?\d*|\.\d+)') THEN 'bad_number'
                ELSE 'ok'
           END AS status,
           if(status = 'ok', fields, NULL) AS f
    FROM split
)
SELECT line_no, status, f[1] AS invoice_no, f[2] AS stock_code, f[3] AS description, f[4]::INT AS quantity,
       f[5] AS invoice_date, f[6]::DOUBLE AS unit_price, f[7] AS customer_id, f[8] AS country
FROM checked
"""

CLEANING_REPORT_SQL = f"""
WITH {CLEANING},
removed AS (
    SELECT count(*) AS raw_rows,
           count(*) FILTER (reason = 'duplicate') AS dupes_removed,
           count(*) FILTER (reason = 'cancelled') AS cancelled_removed,
           count(*) FILTER (reason = 'no_customer') AS null_customer_removed,
           count(*) FILTER (reason = 'non_product') AS junk_stockcode_removed,
           count(*) FILTER (reason = 'bad_qty_price') AS bad_qty_price_removed,
           count(*) FILTER (reason = 'bad_date') AS bad_dates_removed,
           count(*) FILTER (reason IS NULL OR reason = 'no_key') - (SELECT count(*) FROM clean) AS deduped_pairs
    FROM judged
),
remaining AS (
    SELECT count(*) AS clean_rows, count(DISTINCT customer_id) AS n_customers, count(DISTINCT stock_code) AS n_products,
           count(DISTINCT invoice_no) AS n_transactions, min(invoice_date) AS date_min, max(invoice_date) AS date_max
    FROM clean
)
SELECT * FROM removed POSITIONAL JOIN remaining
"""

QUARANTINE_INVOICE_LINES_SQL = f"""
WITH {CLEANING}
SELECT line_no, reason, nullif(first_line, line_no) AS duplicate_of, invoice_no, stock_code
FROM judged WHERE reason IS NOT NULL
"""

BUILD_CUSTOMERS_SQL = f"""
WITH {CLEANING}
SELECT customer_id, any_value(country ORDER BY invoice_no, stock_code) AS country,
       min(invoice_date) AS first_seen, max(invoice_date) AS last_seen
FROM clean GROUP BY customer_id
"""

BUILD_PRODUCTS_SQL = f"""
WITH {CLEANING}
SELECT stock_code AS product_id, any_value(description ORDER BY invoice_no) AS description,
       median(unit_price) AS unit_price
FROM clean GROUP BY stock_code
"""

BUILD_TRANSACTIONS_SQL = f"""
WITH {CLEANING}
SELECT invoice_no AS transaction_id, any_value(customer_id ORDER BY stock_code) AS customer_id,
       any_value(invoice_date ORDER BY stock_code) AS invoice_date, any_value(country ORDER BY stock_code) AS country
FROM clean GROUP BY invoice_no
"""
