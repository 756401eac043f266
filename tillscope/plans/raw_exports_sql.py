"""DuckDB SQL equivalents of the raw export queries."""

from tillscope.plans.shared_sql import CLEANING

# Keyword patterns for each category, in order of precedence.
KEYWORD_CATEGORY = """
CASE WHEN regexp_matches(lower(description), 'cup|cake|bowl|heart|frame|ceramic|glass|star') THEN 'Home'
     WHEN regexp_matches(lower(description), 'mug|lunch bag|tea set|colander|jam') THEN 'Kitchen'
     WHEN regexp_matches(lower(description), 'toy|teddy|puzzle|doll|spaceboy|jumbo bag') THEN 'Toys'
     WHEN regexp_matches(lower(description), 'pencil|wrap|card|craft|sticker|notebook') THEN 'Stationery'
     WHEN regexp_matches(lower(description), 'bag|bunting|hottie|tote') THEN 'Bags'
     WHEN regexp_matches(lower(description), 'chocolate|biscuit|popcorn|tea|coffee|sugar|milk') THEN 'Food'
     ELSE 'Misc'
END
"""

CLEAN_INVOICE_LINES_SQL = f"WITH {CLEANING} SELECT * FROM clean"

CATEGORIZE_DESCRIPTIONS_SQL = (
    f"SELECT line_no, {KEYWORD_CATEGORY} AS category FROM invoice_lines"
)

PRODUCT_RETURN_RATES_SQL = f"""
WITH {CLEANING}
SELECT stock_code,
       coalesce(sum(quantity) FILTER (invoice_no NOT LIKE 'C%'), 0)::BIGINT AS sold_qty,
       coalesce(sum(abs(quantity::BIGINT)) FILTER (invoice_no LIKE 'C%'), 0)::BIGINT AS returned_qty,
       count(DISTINCT invoice_no) FILTER (invoice_no LIKE 'C%') AS n_return_invoices,
       returned_qty / nullif(sold_qty, 0) AS return_rate
FROM dated
WHERE line_no = first_line AND invoice_no IS NOT NULL AND quantity IS NOT NULL
  AND NOT regexp_matches(stock_code, '^(AMAZON|POST|DOT|GIFT|M|DCGS)', 'i') AND (invoice_no LIKE 'C%' OR quantity > 0)
GROUP BY stock_code
"""
