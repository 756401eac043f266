"""DuckDB SQL equivalents of the association mining job outputs."""

from tillscope.plans.shared_sql import PRODUCT_MINING

MINE_ASSOCIATION_RULES_SQL = f"""
WITH RECURSIVE {PRODUCT_MINING}
SELECT antecedent, consequent, support, confidence, lift, leverage, conviction FROM rules WHERE 4 * n >= n_left
"""

APPEND_MINING_RUNS_SQL = f"""
WITH RECURSIVE {PRODUCT_MINING},
attempts(attempt, min_support, min_confidence) AS (VALUES (1, 0.015, 0.25), (2, 0.02, 0.3), (3, 0.9, 0.3)),
all_runs AS (
    SELECT run_id AS run_name, (params_json ->> 'min_support')::DOUBLE AS min_support,
           (SELECT count(*) FROM past_itemsets WHERE run_id = m.run_id) AS n_itemsets,
           (SELECT count(*) FROM past_rules WHERE run_id = m.run_id) AS n_rules, 0 AS attempt, created_at
    FROM mining_runs m WHERE run_type = 'association'
    UNION ALL
    SELECT 'new_' || attempt, min_support::DOUBLE, (SELECT count(*) FROM itemsets WHERE n >= min_support * total),
           (SELECT count(*) FROM rules WHERE n >= min_support * total AND n >= min_confidence * n_left), attempt, NULL
    FROM attempts
)
SELECT run_name, min_support, n_itemsets, n_rules,
       row_number() OVER (ORDER BY attempt DESC, created_at DESC, run_name DESC) = 1 AS is_latest
FROM all_runs WHERE attempt = 0 OR n_itemsets > 0
"""
