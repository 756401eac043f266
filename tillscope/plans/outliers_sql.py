"""DuckDB SQL equivalents of the stored outlier run queries, using their default arguments."""

from tillscope.plans.shared_sql import BASKETS, LATEST_RUNS

OUTLIERS_WITH_TOTALS_SQL = f"""
WITH {LATEST_RUNS}, {BASKETS}
SELECT transaction_id, anomaly_score, is_outlier, customer_id, invoice_date, coalesce(n_items, 0) AS n_items,
       total_qty, total_value
FROM latest_scores JOIN transaction_headers USING (transaction_id) LEFT JOIN baskets USING (transaction_id)
"""

OUTLIER_REVIEW_LINES_SQL = f"""
WITH {LATEST_RUNS},
worst AS (
    SELECT transaction_id, anomaly_score, customer_id,
           row_number() OVER (ORDER BY anomaly_score, transaction_id)::INT AS place
    FROM latest_scores JOIN transaction_headers USING (transaction_id) WHERE is_outlier = 1 QUALIFY place <= 60
)
SELECT transaction_id, product_id, place, anomaly_score, customer_id, cluster_label, description, category,
       quantity, i.unit_price, quantity * i.unit_price AS line_total
FROM worst JOIN transaction_items i USING (transaction_id) JOIN products USING (product_id)
LEFT JOIN latest_members USING (customer_id)
"""

OUTLIER_REASON_ROWS_SQL = f"""
WITH {LATEST_RUNS},
flagged AS (SELECT *, nullif(reason_json, '') AS reasons FROM latest_scores WHERE is_outlier = 1),
named AS (
    SELECT *, unnest(if(len(json_keys(reasons)) > 0, json_keys(reasons), ['joint_combination'])) AS feature FROM flagged
)
SELECT transaction_id, feature, (reasons ->> feature)::DOUBLE AS z_score, anomaly_score FROM named
"""

OUTLIER_REASON_SUMMARY_SQL = f"""
WITH {LATEST_RUNS},
named AS (SELECT *, unnest(json_keys(nullif(reason_json, ''))) AS feature FROM latest_scores),
reasons AS (SELECT is_outlier, feature, (nullif(reason_json, '') ->> feature)::DOUBLE AS z_score FROM named)
SELECT feature, if(z_score < 0, 'low', 'high') AS direction, count(*) AS n_transactions,
       count(*) FILTER (is_outlier = 1) AS n_flagged, n_flagged / n_transactions AS flagged_share,
       avg(z_score) AS avg_z_score
FROM reasons GROUP BY feature, direction
"""

OUTLIER_FLAG_CHANGES_SQL = """
WITH last_two AS (
    SELECT run_id, row_number() OVER (ORDER BY created_at DESC, run_id DESC) AS age
    FROM mining_runs WHERE run_type = 'outlier' QUALIFY age <= 2 AND count(*) OVER () >= 2
),
changes AS (
    SELECT max(o.is_outlier) FILTER (age = 2) AS was_outlier, max(o.is_outlier) FILTER (age = 1) AS is_outlier,
           max(anomaly_score) FILTER (age = 1) - max(anomaly_score) FILTER (age = 2) AS score_change
    FROM past_outliers o JOIN last_two USING (run_id) GROUP BY transaction_id
)
SELECT was_outlier, is_outlier, count(*) AS n_transactions, avg(score_change) AS avg_score_change
FROM changes GROUP BY was_outlier, is_outlier
"""

OUTLIER_SCORE_HISTOGRAM_SQL = f"""
WITH {LATEST_RUNS},
ranges AS (SELECT is_outlier, min(anomaly_score) AS lo, max(anomaly_score) AS hi FROM latest_scores GROUP BY ALL),
binned AS (
    SELECT is_outlier, transaction_id,
           if(hi = lo, 0, least(floor((40 * (anomaly_score - lo)) / (hi - lo)), 39))::INT AS bin
    FROM latest_scores JOIN ranges USING (is_outlier)
)
SELECT is_outlier, bin, lo, hi, count(transaction_id) AS n
FROM (SELECT *, unnest(range(40))::INT AS bin FROM ranges) LEFT JOIN binned USING (is_outlier, bin) GROUP BY ALL
"""

OUTLIERS_BY_DAY_SQL = f"""
SELECT invoice_date::DATE AS invoice_day, count(*) AS n_scored, count(*) FILTER (is_outlier = 1) AS n_flagged,
       n_flagged / n_scored AS flagged_share, coalesce(sum(total_value) FILTER (is_outlier = 1), 0) AS flagged_value,
       coalesce(sum(total_value) FILTER (is_outlier <> 1), 0) AS normal_value, min(anomaly_score) AS min_score
FROM ({OUTLIERS_WITH_TOTALS_SQL}) GROUP BY invoice_day
"""

OUTLIER_RATE_BY_SEGMENT_SQL = f"""
WITH {LATEST_RUNS}
SELECT cluster_label, count(*) AS n_scored, count(*) FILTER (is_outlier = 1) AS n_flagged,
       n_flagged / n_scored AS flagged_share, count(DISTINCT customer_id) FILTER (is_outlier = 1) AS n_flagged_customers
FROM latest_scores JOIN transaction_headers USING (transaction_id) LEFT JOIN latest_members USING (customer_id)
GROUP BY cluster_label
"""

REFLAG_PAST_OUTLIERS_SQL = """
WITH sorted AS (
    SELECT run_id, list(anomaly_score ORDER BY anomaly_score) AS scores, count(*) - 1 AS steps
    FROM past_outliers GROUP BY run_id
),
cutoffs AS (
    SELECT run_id, scores[steps // 20 + 1] AS below,
           below + (steps % 20) / 20 * (coalesce(scores[steps // 20 + 2], below) - below) AS cutoff
    FROM sorted
)
SELECT run_id, transaction_id, anomaly_score, cutoff, (anomaly_score < cutoff)::INT AS is_outlier,
       o.is_outlier AS was_outlier
FROM past_outliers o JOIN cutoffs USING (run_id)
"""
