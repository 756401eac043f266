"""DuckDB SQL equivalents of the export job outputs."""

from tillscope.plans.rule_graph_sql import RULE_GRAPH_EDGES_SQL, RULE_GRAPH_NODES_SQL
from tillscope.plans.segments_sql import SEGMENT_TOP_PRODUCTS_SQL
from tillscope.plans.shared_sql import BASKETS, LATEST_RUNS, SOLD_LINES

EXPORT_SEGMENT_PRODUCTS_SQL = SEGMENT_TOP_PRODUCTS_SQL

EXPORT_WORST_OUTLIERS_SQL = f"""
WITH {LATEST_RUNS}, {BASKETS}
SELECT transaction_id, row_number() OVER (ORDER BY anomaly_score, transaction_id)::INT AS place, anomaly_score,
       is_outlier, customer_id, strftime(invoice_date, '%Y-%m-%d %H:%M') AS invoice_minute,
       coalesce(n_items, 0) AS n_items, total_qty, total_value,
       coalesce(array_to_string(list_sort(json_keys(nullif(reason_json, ''))), ', '), '') AS reasons
FROM latest_scores JOIN transaction_headers USING (transaction_id) LEFT JOIN baskets USING (transaction_id)
QUALIFY place <= 600
"""

EXPORT_DASHBOARD_DATA_SQL = f"""
WITH {LATEST_RUNS}, {SOLD_LINES}
SELECT 'rules' AS document, count(*) AS n_records, sum(lift) AS total FROM latest_rules
UNION ALL SELECT 'network_nodes', count(*), NULL FROM ({RULE_GRAPH_NODES_SQL})
UNION ALL SELECT 'network_edges', count(*), NULL FROM ({RULE_GRAPH_EDGES_SQL})
UNION ALL SELECT 'assigns', count(*), sum(rfm_m) FROM latest_members
UNION ALL SELECT 'clusters', count(DISTINCT cluster_label), nullif(count(*), 0) FROM latest_members
UNION ALL SELECT 'outliers', count(*), sum(anomaly_score) FROM ({EXPORT_WORST_OUTLIERS_SQL})
UNION ALL SELECT 'products', count(*), NULL FROM products
UNION ALL SELECT 'daily', count(DISTINCT invoice_date::DATE), sum(line_total) FROM sold
UNION ALL SELECT 'categories', count(DISTINCT category), sum(line_total) FROM sold WHERE category IS NOT NULL
UNION ALL SELECT 'sample_tx', least(count(*), 400), NULL FROM sold
UNION ALL SELECT 'counts', 1, NULL
"""
