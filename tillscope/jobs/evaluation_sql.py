"""DuckDB SQL equivalent of the evaluation summary."""

from tillscope.plans.shared_sql import LATEST_RUNS

EVALUATION_SUMMARY_SQL = f"""
WITH {LATEST_RUNS},
segment_sizes AS (SELECT run_id, cluster_label, count(*) AS size FROM latest_members GROUP BY ALL),
sections AS (
    SELECT run_id AS association_run, count(lift) AS n_rules, coalesce(avg(lift), 0) AS avg_lift,
           coalesce(avg(confidence), 0) AS avg_conf
    FROM latest LEFT JOIN latest_rules USING (run_id) WHERE run_type = 'association' GROUP BY run_id
    UNION ALL BY NAME
    SELECT run_id AS clustering_run, count(size)::INT AS k,
           coalesce(string_agg(size::VARCHAR, ',' ORDER BY cluster_label), '') AS sizes
    FROM latest LEFT JOIN segment_sizes USING (run_id) WHERE run_type = 'clustering' GROUP BY run_id
    UNION ALL BY NAME
    SELECT run_id AS outlier_run, count(*) FILTER (is_outlier = 1) AS flagged, count(is_outlier) AS total
    FROM latest LEFT JOIN latest_scores USING (run_id) WHERE run_type = 'outlier' GROUP BY run_id
)
SELECT max(COLUMNS(*)) FROM sections
"""
