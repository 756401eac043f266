"""DuckDB SQL equivalents of the data quality checks."""

from tillscope.plans.shared_sql import CLEANING, clean_text_sql

CHECK_REFERENCES_SQL = "UNION ALL".join(
    f"""
    SELECT '{table}.{column}' AS reference_name, count(a.{column}) AS n_checked,
           count(a.{column}) FILTER (b.{column} IS NULL) AS n_orphans,
           count(DISTINCT a.{column}) FILTER (b.{column} IS NULL) AS n_missing_keys
    FROM {table} a LEFT JOIN {parent_table} b ON a.{column} = b.{column}
    """
    for table, column, parent_table in (
        ("transaction_items", "transaction_id", "transaction_headers"),
        ("past_outliers", "transaction_id", "transaction_headers"),
        ("transaction_items", "product_id", "products"),
        ("transaction_headers", "customer_id", "customers"),
        ("past_assignments", "customer_id", "customers"),
        ("past_itemsets", "run_id", "mining_runs"),
        ("past_rules", "run_id", "mining_runs"),
        ("past_centroids", "run_id", "mining_runs"),
        ("past_assignments", "run_id", "mining_runs"),
        ("past_outliers", "run_id", "mining_runs"),
    )
)

CHECK_COLUMN_RULES_SQL = "UNION ALL".join(
    f"""
    SELECT '{table}.{column}' AS rule_name, count(*) AS n_rows, count(*) FILTER ({failure_condition}) AS n_failed,
           n_failed = 0 AS passed
    FROM {table}
    """
    for table, column, failure_condition in (
        ("invoice_lines", "invoice_no", f"{clean_text_sql('invoice_no')} IS NULL"),
        ("invoice_lines", "stock_code", f"{clean_text_sql('stock_code')} IS NULL"),
        ("invoice_lines", "description", f"{clean_text_sql('description')} IS NULL"),
        ("invoice_lines", "quantity", "quantity IS NULL"),
        ("invoice_lines", "invoice_date", f"{clean_text_sql('invoice_date')} IS NULL"),
        ("invoice_lines", "unit_price", "unit_price IS NULL"),
        ("transaction_items", "quantity", "quantity <= 0"),
        ("transaction_items", "unit_price", "unit_price <= 0"),
        (
            "mining_runs",
            "run_type",
            "run_type NOT IN ('association', 'clustering', 'outlier')",
        ),
        ("past_outliers", "is_outlier", "is_outlier NOT IN (0, 1)"),
        ("past_rules", "confidence", "confidence <= 0 OR confidence > 1"),
        ("past_rules", "lift", "lift <= 0"),
    )
)

CHECK_UNIQUE_KEYS_SQL = f"""
WITH {CLEANING},
counted(rule_name, key_value, n) AS (
    SELECT 'repeated_item', invoice_no || '|' || stock_code, count(*) FROM tidied GROUP BY invoice_no, stock_code
    UNION ALL SELECT 'invoice_customer', invoice_no, count(DISTINCT customer_id) FROM tidied GROUP BY invoice_no
    UNION ALL SELECT 'invoice_country', invoice_no, count(DISTINCT country) FROM tidied GROUP BY invoice_no
    UNION ALL SELECT 'product_description', stock_code, count(DISTINCT description) FROM tidied GROUP BY stock_code
)
SELECT * FROM counted WHERE key_value IS NOT NULL AND n > 1
UNION ALL
SELECT 'already_stored', invoice_no, count(*) FROM tidied
WHERE invoice_no IN (SELECT transaction_id FROM transaction_headers) GROUP BY invoice_no
"""

_RESULT_KEYS = {
    "mining_runs": "run_id",
    "past_itemsets": "itemset",
    "past_rules": "antecedent, consequent",
    "past_centroids": "cluster_label",
    "past_assignments": "customer_id",
    "past_outliers": "transaction_id",
}

CHECK_STORED_RESULT_KEYS_SQL = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, run_id, sum(n)::BIGINT AS n_rows, count(*) AS n_keys,
           count(*) FILTER (n > 1) AS n_repeated_keys, max(n) = 1 AS passed
    FROM (SELECT run_id, count(*) AS n FROM {table} GROUP BY run_id, {key}) GROUP BY run_id
    """ for table, key in _RESULT_KEYS.items())
