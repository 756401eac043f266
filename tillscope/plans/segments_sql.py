"""DuckDB SQL equivalents of the queries on stored clustering runs, using their default arguments."""

from tillscope.plans.shared_sql import LATEST_RUNS, SOLD_LINES

SEGMENT_PROFILES_SQL = """
SELECT run_id, cluster_label, count(*) AS size, size / sum(size) OVER (PARTITION BY run_id) AS share,
       avg(rfm_r) AS avg_recency, avg(rfm_f) AS avg_frequency, avg(rfm_m) AS avg_monetary,
       CASE WHEN avg_frequency > 17 AND avg_monetary > 1400 AND avg_recency < 22 THEN 'Champions'
            WHEN avg_recency > 60 THEN 'At-risk'
            WHEN avg_monetary < 750 AND avg_frequency < 12 THEN 'Light'
            ELSE 'Core'
       END AS segment_name
FROM past_assignments GROUP BY run_id, cluster_label
"""

SEGMENT_VS_AVERAGE_SQL = f"""
WITH {LATEST_RUNS},
means AS (
    SELECT cluster_label, unnest(['recency', 'frequency', 'monetary']) AS feature,
           unnest([avg(rfm_r), avg(rfm_f), avg(rfm_m)]) AS cluster_mean
    FROM latest_members GROUP BY cluster_label
)
SELECT *, avg(cluster_mean) OVER (PARTITION BY feature) AS overall_mean,
       100 * (cluster_mean - overall_mean) / (overall_mean + 1e-9) AS pct_diff,
       if(feature = 'recency', pct_diff < 0, pct_diff > 0) AS is_better
FROM means
"""

SEGMENT_TYPICAL_CUSTOMERS_SQL = f"""
WITH {LATEST_RUNS}
SELECT customer_id, cluster_label, row_number() OVER closeness::INT AS place, distance_to_centroid,
       rfm_r AS recency, rfm_f AS frequency, rfm_m AS monetary
FROM latest_members
WINDOW closeness AS (PARTITION BY cluster_label ORDER BY distance_to_centroid NULLS LAST, customer_id)
QUALIFY place <= 120
"""

CUSTOMER_SEGMENT_HISTORY_SQL = """
SELECT customer_id, run_id, created_at, row_number() OVER history::INT AS run_number, cluster_label,
       rfm_r AS recency, rfm_f AS frequency, rfm_m AS monetary, lag(rfm_m) OVER history AS previous_monetary,
       run_number = count(*) OVER (PARTITION BY customer_id) AS is_newest
FROM past_assignments JOIN mining_runs USING (run_id)
WINDOW history AS (PARTITION BY customer_id ORDER BY created_at, run_id)
"""

SEGMENT_MIGRATION_SQL = """
WITH last_two AS (
    SELECT run_id, row_number() OVER (ORDER BY created_at DESC, run_id DESC) AS age
    FROM mining_runs WHERE run_type = 'clustering' QUALIFY age <= 2 AND count(*) OVER () >= 2
),
moves AS (
    SELECT max(cluster_label) FILTER (age = 2) AS from_label, max(cluster_label) FILTER (age = 1) AS to_label
    FROM past_assignments JOIN last_two USING (run_id) GROUP BY customer_id
)
SELECT from_label, to_label, count(*) AS n_customers,
       n_customers / sum(n_customers) OVER (PARTITION BY from_label) AS share
FROM moves GROUP BY from_label, to_label
"""

SEGMENT_PRODUCT_AFFINITY_SQL = f"""
WITH {LATEST_RUNS}, {SOLD_LINES}
SELECT cluster_label, product_id, description, category, count(*) AS purchases, sum(quantity)::BIGINT AS total_qty
FROM sold JOIN latest_members USING (customer_id) GROUP BY ALL
"""

PRODUCT_TOP_SEGMENTS_SQL = f"""
SELECT product_id, cluster_label,
       row_number() OVER (PARTITION BY product_id ORDER BY purchases DESC, cluster_label)::INT AS place,
       purchases, total_qty
FROM ({SEGMENT_PRODUCT_AFFINITY_SQL}) QUALIFY place <= 4
"""

SEGMENT_TOP_PRODUCTS_SQL = f"""
SELECT cluster_label, product_id,
       row_number() OVER (PARTITION BY cluster_label ORDER BY purchases DESC, product_id)::INT AS place,
       description, category, purchases, total_qty,
       (100 * purchases // max(purchases) OVER (PARTITION BY cluster_label))::INT AS bar_share
FROM ({SEGMENT_PRODUCT_AFFINITY_SQL}) QUALIFY place <= 8
"""
