"""Brute-force DuckDB reference queries for market basket analysis, using the default thresholds."""

from tillscope.plans.shared_sql import (
    BASKETS,
    CLEANING,
    LATEST_RUNS,
    PRODUCT_MINING,
    mining_ctes,
)
from tillscope.plans.stored_rules_sql import rule_metrics_sql

_CATEGORY_LINES = """
SELECT 0, transaction_id, category FROM transaction_items JOIN products USING (product_id) WHERE category IS NOT NULL
"""
_SEGMENT_LINES = """
SELECT cluster_label, transaction_id, product_id
FROM transaction_items JOIN transaction_headers USING (transaction_id) JOIN latest_members USING (customer_id)
"""
_DATED_ITEMS = "transaction_items JOIN transaction_headers USING (transaction_id)"
_MONTH_LINES = f"SELECT date_trunc('month', invoice_date)::DATE, transaction_id, product_id FROM {_DATED_ITEMS}"
_TRAINING_LINES = f"SELECT 0, transaction_id, product_id FROM {_DATED_ITEMS} WHERE invoice_date < '2023-12-01'"
_RETURN_LINES = """
SELECT 0, invoice_no, stock_code FROM tidied
WHERE invoice_no LIKE 'C%' AND NOT regexp_matches(stock_code, '^(AMAZON|POST|DOT|GIFT|M|DCGS)', 'i')
"""
_PAIRS = """
counted AS (SELECT transaction_id, product_id, count(*) OVER (PARTITION BY product_id) AS n FROM transaction_items),
pairs AS (
    SELECT a.product_id, b.product_id AS partner_id, a.n AS n_product, b.n AS n_partner, count(*) AS n_together,
           (SELECT count(DISTINCT transaction_id) FROM transaction_items) AS total
    FROM counted a JOIN counted b ON a.transaction_id = b.transaction_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.n, b.n
)
"""

TRANSACTION_BASKETS_SQL = f"""
WITH {BASKETS}
SELECT transaction_id, product_ids, len(product_ids)::INT AS basket_size FROM baskets
"""

MINE_FREQUENT_ITEMSETS_SQL = f"""
WITH RECURSIVE {PRODUCT_MINING}
SELECT array_to_string(items, ', ') AS itemset, len(items)::INT AS itemset_size, n AS n_baskets, n / total AS support
FROM itemsets
"""

MINE_RULES_BY_LIFT_SQL = f"""
WITH RECURSIVE {PRODUCT_MINING}
SELECT antecedent, consequent, support, confidence, lift, leverage, conviction
FROM rules WHERE 2 * n * total >= 3 * n_left * n_right
"""

MINE_CATEGORY_RULES_SQL = f"""
WITH RECURSIVE {mining_ctes(_CATEGORY_LINES, "0.02")}
SELECT antecedent, consequent, support, confidence, lift, leverage, conviction FROM rules WHERE 10 * n >= 3 * n_left
"""

MINE_RULES_PER_SEGMENT_SQL = f"""
WITH RECURSIVE {LATEST_RUNS}, {mining_ctes(_SEGMENT_LINES, "0.015", min_baskets=5)}
SELECT segment AS cluster_label, antecedent, consequent, n AS n_baskets, support, confidence, lift
FROM rules WHERE 4 * n >= n_left
"""

MINE_RULES_PER_MONTH_SQL = f"""
WITH RECURSIVE {mining_ctes(_MONTH_LINES, "0.015", min_baskets=5)}
SELECT segment AS month_start, antecedent, consequent, n AS n_baskets, support, confidence, lift
FROM rules WHERE 4 * n >= n_left
"""

MINE_RETURN_RULES_SQL = f"""
WITH RECURSIVE {CLEANING}, {mining_ctes(_RETURN_LINES, "0.015", min_baskets=5)}
SELECT antecedent, consequent, n AS n_baskets, support, confidence, lift FROM rules WHERE 4 * n >= n_left
"""

VALIDATE_RULES_ON_LATER_SALES_SQL = f"""
WITH RECURSIVE {mining_ctes(_TRAINING_LINES, "0.015")},
later AS (SELECT * FROM {_DATED_ITEMS} WHERE invoice_date >= '2023-12-01'),
learnt AS (
    SELECT antecedent, consequent, confidence AS earlier_confidence, lift AS earlier_lift, left_ids, right_ids
    FROM rules WHERE 4 * n >= n_left
),
{rule_metrics_sql("learnt", "later")}
"""

SWEEP_RULE_THRESHOLDS_SQL = f"""
WITH RECURSIVE {PRODUCT_MINING},
set_counts AS (
    SELECT permille, count(*) AS n_itemsets FROM (SELECT *, unnest([15, 20, 30]) AS permille FROM itemsets)
    WHERE 1000 * n >= permille * total GROUP BY permille
),
rule_figures AS (
    SELECT permille, pct, count(*) AS n_rules, avg(confidence) AS avg_conf, avg(lift) AS avg_lift
    FROM (SELECT *, unnest([25, 30]) AS pct FROM (SELECT *, unnest([15, 20, 30]) AS permille FROM rules))
    WHERE 1000 * n >= permille * total AND 100 * n >= pct * n_left GROUP BY permille, pct
),
grid(permille, pct) AS (VALUES (15, 25), (15, 30), (20, 25), (20, 30), (30, 25), (30, 30))
SELECT permille AS min_support_permille, pct AS min_confidence_pct, coalesce(n_itemsets, 0) AS n_itemsets,
       coalesce(n_rules, 0) AS n_rules, coalesce(avg_conf, 0) AS avg_conf, coalesce(avg_lift, 0) AS avg_lift
FROM grid LEFT JOIN set_counts USING (permille) LEFT JOIN rule_figures USING (permille, pct)
"""

PRODUCT_PAIR_AFFINITY_SQL = f"""
WITH {_PAIRS}
SELECT product_id, partner_id,
       row_number() OVER (PARTITION BY product_id ORDER BY n_together DESC, partner_id)::INT AS place, n_together,
       n_together / total AS support, n_together / n_product AS confidence, confidence / (n_partner / total) AS lift
FROM pairs QUALIFY place <= 8
"""

PRODUCT_BUNDLE_GROUPS_SQL = f"""
WITH RECURSIVE {_PAIRS},
links AS (
    SELECT product_id, partner_id FROM pairs
    WHERE n_together >= 3 AND 2000 * n_together >= total AND 4 * n_together >= least(n_product, n_partner)
      AND 2 * n_together * total >= 3 * n_product * n_partner
),
reached(product_id, other_id) AS (
    SELECT product_id, product_id FROM links
    UNION
    SELECT r.product_id, l.partner_id FROM reached r JOIN links l ON l.product_id = r.other_id
)
SELECT product_id, min(other_id) AS bundle_id, count(*) AS bundle_size,
       (SELECT count(*) FROM links l WHERE l.product_id = r.product_id) AS n_links
FROM reached r GROUP BY product_id
"""
