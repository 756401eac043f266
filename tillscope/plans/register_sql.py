"""DuckDB SQL equivalents of the store status and run history queries."""

from tillscope.plans.shared_sql import LATEST_RUNS

STORE_STATUS_SQL = f"""
WITH {LATEST_RUNS}
SELECT *, n_transactions > 100 AND n_runs >= 3 AS ready FROM (
    SELECT (SELECT count(*) FROM transaction_headers) AS n_transactions,
           (SELECT count(*) FROM transaction_items) AS n_items,
           (SELECT count(*) FROM customers) AS n_customers,
           (SELECT count(*) FROM products) AS n_products,
           (SELECT count(*) FROM mining_runs) AS n_runs,
           (SELECT count(*) FROM latest_rules) AS n_rules
)
"""

RUN_HISTORY_SQL = """
SELECT run_id, run_type, created_at, row_number() OVER (ORDER BY created_at DESC, run_id DESC)::INT AS place,
       row_number() OVER (PARTITION BY run_type ORDER BY created_at DESC, run_id DESC) = 1 AS is_latest,
       (params_json ->> 'min_support')::DOUBLE AS min_support, (params_json ->> 'k')::INT AS k,
       (params_json ->> 'contamination')::DOUBLE AS contamination,
       CASE run_type WHEN 'association' THEN (SELECT count(*) FROM past_rules WHERE run_id = m.run_id)
                     WHEN 'clustering' THEN (SELECT count(*) FROM past_assignments WHERE run_id = m.run_id)
                     WHEN 'outlier' THEN (SELECT count(*) FROM past_outliers WHERE run_id = m.run_id)
                     ELSE 0
       END AS n_results
FROM mining_runs m
"""
