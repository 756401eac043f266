"""Common table expressions (CTEs) shared by the DuckDB SQL queries."""

LATEST_RUNS = """
latest AS (
    SELECT run_id, run_type FROM mining_runs
    QUALIFY row_number() OVER (PARTITION BY run_type ORDER BY created_at DESC, run_id DESC) = 1
),
latest_rules AS (
    SELECT r.*, from_json(antecedent, '["VARCHAR"]') AS left_ids, from_json(consequent, '["VARCHAR"]') AS right_ids,
           row_number() OVER (ORDER BY lift DESC, antecedent, consequent)::INT AS place
    FROM past_rules r JOIN latest USING (run_id) WHERE run_type = 'association'
),
strong_rules AS (SELECT * FROM latest_rules WHERE lift >= 1.5 AND confidence >= 0.25),
latest_itemsets AS (
    SELECT s.*, from_json(itemset, '["VARCHAR"]') AS ids
    FROM past_itemsets s JOIN latest USING (run_id) WHERE run_type = 'association'
),
latest_members AS (SELECT a.* FROM past_assignments a JOIN latest USING (run_id) WHERE run_type = 'clustering'),
latest_scores AS (SELECT o.* FROM past_outliers o JOIN latest USING (run_id) WHERE run_type = 'outlier')
"""

SOLD_LINES = """
sold AS (
    SELECT transaction_id, product_id, customer_id, invoice_date, country, category, description,
           quantity, i.unit_price, quantity * i.unit_price AS line_total
    FROM transaction_items i JOIN transaction_headers USING (transaction_id) JOIN products USING (product_id)
)
"""

BASKETS = """
baskets AS (
    SELECT transaction_id, list(product_id ORDER BY product_id) AS product_ids, count(*) AS n_items,
           sum(quantity)::BIGINT AS total_qty, sum(quantity * unit_price) AS total_value
    FROM transaction_items GROUP BY transaction_id
)
"""

FIXED_FORMAT_DATE = r"""
CASE WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d?(:\d\d?)?')
     THEN try_strptime(invoice_date, ['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S'])
     WHEN regexp_full_match(invoice_date, '\d{4}-\d\d?-\d\d?([ T]\d\d?:\d\d?(:\d\d?)?)?')
     THEN try_strptime(replace(invoice_date, 'T', ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S'])
END
"""


def clean_text_sql(column: str) -> str:
    """Build a SQL expression that trims Unicode whitespace and converts missing-value placeholders to null."""
    whitespace = r"[\t-\r\x{85}\pZ]+"
    return f"nullif(nullif(nullif(regexp_replace({column}, '^{whitespace}|{whitespace}$', '', 'g'), ''), 'nan'), 'None')"


def cleaning_ctes(raw_table: str, parsed_date_sql: str = FIXED_FORMAT_DATE) -> str:
    """Build the CTEs that normalise (``tidied``), validate (``judged``) and aggregate (``clean``) raw export rows."""
    return rf"""
tidied AS (
    SELECT line_no, {clean_text_sql("invoice_no")} AS invoice_no, {clean_text_sql("stock_code")} AS stock_code,
           {clean_text_sql("description")} AS description, quantity, {clean_text_sql("invoice_date")} AS invoice_date, unit_price,
           {clean_text_sql("customer_id")} AS customer_id, {clean_text_sql("country")} AS country
    FROM {raw_table}
),
dated AS (
    SELECT *,
           min(line_no) OVER (
               PARTITION BY invoice_no, stock_code, description, quantity, invoice_date, unit_price,
                            customer_id, country
           ) AS first_line,
           {parsed_date_sql} AS parsed_date
    FROM tidied
),
judged AS (
    SELECT *,
           CASE WHEN line_no > first_line THEN 'duplicate'
                WHEN invoice_no LIKE 'C%' THEN 'cancelled'
                WHEN customer_id IS NULL THEN 'no_customer'
                WHEN regexp_matches(stock_code, '^(AMAZON|POST|DOT|GIFT|M|DCGS)', 'i') THEN 'non_product'
                WHEN quantity <= 0 OR unit_price <= 0 THEN 'bad_qty_price'
                WHEN parsed_date IS NULL THEN 'bad_date'
                WHEN invoice_no IS NULL OR stock_code IS NULL THEN 'no_key'
           END AS reason
    FROM dated
),
clean AS (
    SELECT invoice_no, stock_code, any_value(description ORDER BY line_no) AS description,
           coalesce(sum(quantity), 0)::BIGINT AS quantity, any_value(parsed_date ORDER BY line_no) AS invoice_date,
           any_value(unit_price ORDER BY line_no) AS unit_price, any_value(customer_id ORDER BY line_no) AS customer_id,
           any_value(country ORDER BY line_no) AS country
    FROM judged WHERE reason IS NULL GROUP BY invoice_no, stock_code
)
"""


CLEANING = cleaning_ctes("invoice_lines")


def mining_ctes(lines_sql: str, min_support: str, min_baskets: int = 1) -> str:
    """Build the CTEs that recursively mine ``itemsets`` and ``rules`` from a (segment, transaction, item) query."""
    return f"""
mined_lines(segment, transaction_id, item) AS (SELECT DISTINCT * FROM ({lines_sql})),
sizes AS (
    SELECT segment, count(DISTINCT transaction_id) AS total, greatest(total * {min_support}, {min_baskets}) AS needed
    FROM mined_lines GROUP BY segment
),
common AS (
    SELECT *, count(*) OVER (PARTITION BY segment, item) AS n
    FROM mined_lines JOIN sizes USING (segment) QUALIFY n >= needed
),
held(segment, transaction_id, items, n, total) AS (
    SELECT segment, transaction_id, [item], n, total FROM common
    UNION ALL
    SELECT h.segment, h.transaction_id, list_append(h.items, c.item),
           count(*) OVER (PARTITION BY h.segment, h.items, c.item) AS holders, h.total
    FROM held h JOIN common c ON c.segment = h.segment AND c.transaction_id = h.transaction_id AND c.item > h.items[-1]
    QUALIFY holders >= c.needed
),
itemsets AS (SELECT DISTINCT segment, items, n, total FROM held),
splits AS (
    SELECT *, list_filter(items, lambda item, place: (picks >> (place - 1)) & 1 = 1) AS left_ids,
              list_filter(items, lambda item, place: (picks >> (place - 1)) & 1 = 0) AS right_ids
    FROM (SELECT *, unnest(range(1, (1 << len(items)) - 1)) AS picks FROM itemsets)
),
rules AS (
    SELECT s.segment, array_to_string(left_ids, ', ') AS antecedent, array_to_string(right_ids, ', ') AS consequent,
           left_ids, right_ids, s.n, a.n AS n_left, c.n AS n_right, s.total,
           s.n / s.total AS support, s.n / a.n AS confidence,
           confidence / (c.n / s.total) AS lift, support - (a.n / s.total) * (c.n / s.total) AS leverage,
           CASE WHEN s.n = a.n THEN 0 ELSE (1 - c.n / s.total) / (1 - confidence) END AS conviction
    FROM splits s
    JOIN itemsets a ON a.segment = s.segment AND a.items = s.left_ids
    JOIN itemsets c ON c.segment = s.segment AND c.items = s.right_ids
)
"""


PRODUCT_MINING = mining_ctes(
    "SELECT 0, transaction_id, product_id FROM transaction_items", "0.015"
)


def summary_stats_sql(table: str, *columns: str) -> str:
    """Build a query that returns one row of summary statistics per column."""
    return "UNION ALL".join(f"""
        SELECT '{name}' AS feature, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
               quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
               max(x) AS maximum
        FROM (SELECT {name}::DOUBLE AS x FROM {table})
        """ for name in columns)
