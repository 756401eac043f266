"""DuckDB reference queries for the customer metrics."""

from tillscope.plans.shared_sql import LATEST_RUNS, summary_stats_sql

RFM = """
used AS (SELECT * FROM transaction_headers JOIN transaction_items USING (transaction_id)),
rfm AS (
    SELECT customer_id, max(invoice_date) AS last_purchase,
           (1 + floor(epoch((SELECT max(invoice_date) FROM used) - last_purchase) / 86400))::INT AS recency,
           count(DISTINCT invoice_date) AS frequency, sum(quantity * unit_price) AS monetary
    FROM used WHERE customer_id IS NOT NULL GROUP BY customer_id
)
"""


def z_score(expr: str) -> str:
    return f"coalesce(({expr} - avg({expr}) OVER ()) / nullif(stddev_pop({expr}) OVER (), 0), 0)"


CUSTOMER_RFM_SQL = f"WITH {RFM} SELECT * EXCLUDE (last_purchase) FROM rfm"

RFM_SCALED_FEATURES_SQL = f"""
WITH {RFM}
SELECT customer_id, {z_score("recency")} AS z_recency, {z_score("ln(1 + frequency)")} AS z_frequency,
       {z_score("ln(1 + greatest(monetary, 0))")} AS z_monetary
FROM rfm
"""

RFM_SUMMARY_STATS_SQL = (
    f"WITH {RFM} {summary_stats_sql('rfm', 'recency', 'frequency', 'monetary')}"
)

ASSIGN_CUSTOMERS_TO_CENTROIDS_SQL = f"""
WITH {LATEST_RUNS},
centres AS (
    SELECT cluster_label, from_json(centroid_json, '["DOUBLE"]') AS centre
    FROM past_centroids JOIN latest USING (run_id) WHERE run_type = 'clustering' AND centroid_json IS NOT NULL
),
options AS (SELECT *, unnest((SELECT list(centres) FROM centres), max_depth := 2) FROM ({RFM_SCALED_FEATURES_SQL}))
SELECT customer_id, cluster_label, list_distance([z_recency, z_frequency, z_monetary], centre) AS distance_to_centroid
FROM options QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY distance_to_centroid, cluster_label) = 1
"""
