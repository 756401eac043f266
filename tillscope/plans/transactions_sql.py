"""DuckDB SQL versions of the transaction feature queries."""

from tillscope.operators.features import TRANSACTION_FEATURES
from tillscope.plans.customers_sql import z_score
from tillscope.plans.shared_sql import summary_stats_sql

TRANSACTION_FEATURES_SQL = """
SELECT transaction_id, customer_id, invoice_date, count(*) AS n_items, count(DISTINCT product_id) AS distinct_products,
       sum(quantity)::BIGINT AS total_quantity, sum(quantity * unit_price) AS total_value,
       avg(unit_price) AS avg_unit_price, max(unit_price) AS max_unit_price, total_value / n_items AS value_per_item,
       hour(invoice_date)::INT AS hour, (isodow(invoice_date) >= 6)::INT AS is_weekend,
       floor(epoch(invoice_date - min(invoice_date) OVER ()) / 86400)::INT AS days_since_start
FROM transaction_headers JOIN transaction_items USING (transaction_id)
WHERE customer_id IS NOT NULL GROUP BY transaction_id, customer_id, invoice_date
"""

TRANSACTION_FEATURES_SCALED_SQL = f"""
SELECT transaction_id, {", ".join(f"{z_score(name)} AS z_{name}" for name in TRANSACTION_FEATURES)}
FROM ({TRANSACTION_FEATURES_SQL})
"""

TRANSACTION_FEATURE_STATS_SQL = f"""
WITH features AS ({TRANSACTION_FEATURES_SQL})
{summary_stats_sql("features", "n_items", "total_quantity", "total_value", "avg_unit_price")}
"""

TRANSACTION_DEVIATION_REASONS_SQL = f"""
WITH feature_values AS (
    SELECT transaction_id, unnest({list(TRANSACTION_FEATURES)}) AS feature,
           unnest([{", ".join(TRANSACTION_FEATURES)}]::DOUBLE[]) AS feature_value
    FROM ({TRANSACTION_FEATURES_SQL})
),
scored AS (
    SELECT *, (feature_value - avg(feature_value) OVER alike) / (stddev_samp(feature_value) OVER alike + 1e-9) AS z
    FROM feature_values WINDOW alike AS (PARTITION BY feature)
)
SELECT transaction_id, feature, feature_value, round_even(z, 2) AS z_score FROM scored WHERE abs(z) > 2
"""
