"""DuckDB batch queries that compute the expected final state of the streaming tables."""

from tillscope.plans.customers_sql import RFM
from tillscope.plans.raw_exports_sql import CLEAN_INVOICE_LINES_SQL
from tillscope.plans.sales_sql import DAILY_REVENUE_SQL
from tillscope.plans.shared_sql import LATEST_RUNS
from tillscope.plans.stored_rules_sql import matching_baskets_cte

STREAM_CLEAN_INVOICE_LINES_SQL = CLEAN_INVOICE_LINES_SQL

STREAM_DAILY_REVENUE_SQL = DAILY_REVENUE_SQL

STREAM_CUSTOMER_RFM_SQL = f"WITH {RFM} SELECT * FROM rfm"

STREAM_RULE_CONFIDENCE_SQL = f"""
WITH {LATEST_RUNS}, {matching_baskets_cte("SELECT unnest([left_ids, right_ids]) FROM strong_rules")}
SELECT antecedent, consequent, date_trunc('month', invoice_date)::DATE AS month_start, count(*) AS n_antecedent,
       count(c.transaction_id) AS n_both, n_both / n_antecedent AS confidence
FROM strong_rules
JOIN holders a ON a.ids = left_ids
JOIN transaction_headers h ON h.transaction_id = a.transaction_id
LEFT JOIN holders c ON c.ids = right_ids AND c.transaction_id = a.transaction_id
GROUP BY antecedent, consequent, month_start
"""
