"""DuckDB SQL equivalents of the rule graph queries for the latest association run."""

from tillscope.plans.shared_sql import LATEST_RUNS

_EDGES = f"""
{LATEST_RUNS},
links AS (SELECT *, unnest(right_ids) AS target_id FROM (SELECT *, unnest(left_ids) AS source_id FROM latest_rules)),
edges AS (
    SELECT source_id, target_id, count(*) AS n_rules, arg_max(support, place) AS support,
           arg_max(confidence, place) AS confidence, arg_max(lift, place) AS lift
    FROM links GROUP BY source_id, target_id
)
"""

RULE_GRAPH_EDGES_SQL = f"WITH {_EDGES} SELECT * FROM edges"

RULE_GRAPH_FILTERED_SQL = f"""
WITH {_EDGES},
displayed AS (SELECT * FROM links WHERE place IN (SELECT place FROM strong_rules ORDER BY place LIMIT 9))
SELECT * EXCLUDE (n_rules) FROM edges SEMI JOIN displayed USING (source_id, target_id)
"""

RULE_GRAPH_NODES_SQL = f"""
WITH {LATEST_RUNS},
nodes AS (SELECT DISTINCT unnest(left_ids || right_ids) AS product_id FROM latest_rules)
SELECT n.product_id, left(coalesce(description, n.product_id), 36) AS label,
       if(p.product_id IS NULL, '', category) AS category,
       coalesce((SELECT max(support) FROM latest_itemsets WHERE list_contains(ids, n.product_id)), 0.03) AS support
FROM nodes n LEFT JOIN products p ON p.product_id = n.product_id
"""
