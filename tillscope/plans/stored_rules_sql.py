"""DuckDB SQL versions of the queries on stored association runs, using their default arguments."""

from tillscope.plans.segments_sql import SEGMENT_TOP_PRODUCTS_SQL
from tillscope.plans.shared_sql import LATEST_RUNS


def matching_baskets_cte(
    itemsets_sql: str, items_table: str = "transaction_items"
) -> str:
    """Build the ``holders`` CTE, which pairs each itemset from ``itemsets_sql`` with every basket containing it."""
    return f"""
holders AS (
    SELECT ids, transaction_id
    FROM (SELECT ids, unnest(ids) AS product_id FROM (SELECT DISTINCT * FROM ({itemsets_sql})) AS wanted(ids))
    JOIN {items_table} USING (product_id)
    GROUP BY ids, transaction_id HAVING count(*) = len(ids)
)
"""


def rule_metrics_sql(rules_table: str, items_table: str) -> str:
    """Build the final CTEs and SELECT that score rules (``left_ids``, ``right_ids``) against ``items_table``."""
    return f"""
{matching_baskets_cte(f"SELECT unnest([left_ids, right_ids, left_ids || right_ids]) FROM {rules_table}", items_table)},
holder_counts AS (SELECT ids, count(*) AS n FROM holders GROUP BY ids),
counted AS (
    SELECT r.* EXCLUDE (left_ids, right_ids), coalesce(a.n, 0) AS n_antecedent, coalesce(b.n, 0) AS n_both,
           c.n AS n_consequent, (SELECT nullif(count(DISTINCT transaction_id), 0) FROM {items_table}) AS total
    FROM {rules_table} r
    LEFT JOIN holder_counts a ON a.ids = left_ids
    LEFT JOIN holder_counts b ON b.ids = left_ids || right_ids
    LEFT JOIN holder_counts c ON c.ids = right_ids
)
SELECT * EXCLUDE (n_consequent, total), n_both / total AS support,
       n_both / nullif(n_antecedent, 0) AS confidence, confidence / (n_consequent / total) AS lift,
       coalesce(1000 * n_both >= 15 * total AND 4 * n_both >= n_antecedent, false) AS still_holds
FROM counted
"""


LATEST_RULES_LABELLED_SQL = f"""
WITH {LATEST_RUNS}
SELECT place, array_to_string(left_ids, ', ') AS antecedent_str, array_to_string(right_ids, ', ') AS consequent_str,
       antecedent_str || ' → ' || consequent_str AS rule_label, support, confidence, lift, leverage, conviction
FROM latest_rules
"""

LATEST_ITEMSETS_LABELLED_SQL = f"""
WITH {LATEST_RUNS},
set_members AS (SELECT *, unnest(ids) AS product_id, generate_subscripts(ids, 1) AS slot FROM latest_itemsets)
SELECT itemset, row_number() OVER (ORDER BY support DESC, itemset)::INT AS place, itemset_size, support,
       string_agg(coalesce(product_id || ' · ' || left(description, 36), product_id), '; ' ORDER BY slot) AS labels
FROM set_members LEFT JOIN products USING (product_id) GROUP BY itemset, itemset_size, support
"""

TOP_RULES_PER_RUN_SQL = """
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY lift DESC, antecedent, consequent)::INT AS place,
       array_to_string(from_json(antecedent, '["VARCHAR"]'), ', ') || ' → '
           || array_to_string(from_json(consequent, '["VARCHAR"]'), ', ') AS rule_label,
       support, confidence, lift
FROM past_rules JOIN mining_runs USING (run_id)
WHERE run_type = 'association' AND lift >= 1.5 AND confidence >= 0.25 QUALIFY place <= 9
"""

RULE_CHANGES_BETWEEN_RUNS_SQL = """
WITH steps AS (
    SELECT run_id, lag(run_id) OVER (ORDER BY created_at, run_id) AS previous_run_id
    FROM mining_runs WHERE run_type = 'association' QUALIFY previous_run_id IS NOT NULL
),
compared AS (
    SELECT s.run_id, antecedent, consequent, previous_run_id,
           max(r.confidence) FILTER (r.run_id = s.run_id) AS confidence,
           max(r.lift) FILTER (r.run_id = s.run_id) AS lift,
           max(r.confidence) FILTER (r.run_id = previous_run_id) AS previous_confidence,
           max(r.lift) FILTER (r.run_id = previous_run_id) AS previous_lift
    FROM steps s JOIN past_rules r ON r.run_id IN (s.run_id, previous_run_id) GROUP BY ALL
)
SELECT run_id, antecedent, consequent, previous_run_id,
       CASE WHEN previous_lift IS NULL THEN 'new' WHEN lift IS NULL THEN 'gone' ELSE 'kept' END AS status,
       confidence, lift, previous_confidence, previous_lift
FROM compared
"""

RESCORE_PAST_RULES_SQL = f"""
WITH {LATEST_RUNS},
stored AS (SELECT antecedent, consequent, lift AS past_lift, left_ids, right_ids FROM latest_rules),
{rule_metrics_sql("stored", "transaction_items")}
"""

CROSS_SELL_SUGGESTIONS_SQL = f"""
WITH {LATEST_RUNS},
owners AS (
    SELECT customer_id, list(DISTINCT product_id) AS owned
    FROM transaction_headers JOIN transaction_items USING (transaction_id)
    WHERE customer_id IS NOT NULL GROUP BY customer_id
),
offers AS (SELECT *, unnest(right_ids) AS product_id FROM owners JOIN strong_rules ON list_has_all(owned, left_ids))
SELECT customer_id, product_id, count(*) AS n_rules, max(confidence) AS best_confidence, max(lift) AS best_lift
FROM offers WHERE NOT list_contains(owned, product_id) GROUP BY customer_id, product_id
"""

SEGMENT_BUNDLE_UPTAKE_SQL = f"""
WITH {LATEST_RUNS}, {matching_baskets_cte("SELECT ids FROM latest_itemsets")},
labelled AS (
    SELECT transaction_id, cluster_label FROM transaction_headers JOIN latest_members USING (customer_id)
    WHERE transaction_id IN (SELECT transaction_id FROM transaction_items)
),
sizes AS (SELECT cluster_label, count(*) AS size FROM labelled GROUP BY cluster_label),
held AS (SELECT ids, cluster_label, count(*) AS n FROM holders JOIN labelled USING (transaction_id) GROUP BY ALL),
cells AS (
    SELECT itemset, ids, unnest((SELECT list(sizes) FROM sizes), recursive := true)
    FROM latest_itemsets WHERE len(ids) > 1
)
SELECT itemset, cluster_label, coalesce(n, 0) AS n_baskets, n_baskets / size AS support,
       support / (sum(n) OVER bundle / sum(size) OVER bundle) AS uptake
FROM cells LEFT JOIN held USING (ids, cluster_label)
WINDOW bundle AS (PARTITION BY itemset)
"""

SEGMENT_PRODUCT_RULES_SQL = f"""
WITH {LATEST_RUNS}
SELECT cluster_label, product_id, antecedent, consequent, top.place, purchases,
       CASE WHEN product_id IN left_ids THEN 'antecedent' WHEN product_id IN right_ids THEN 'consequent' END AS side,
       confidence, lift
FROM ({SEGMENT_TOP_PRODUCTS_SQL}) top LEFT JOIN strong_rules ON list_contains(left_ids || right_ids, product_id)
"""
