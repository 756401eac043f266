"""DuckDB SQL for the items after a quarantine release: clean the manual export once, parsing common date formats."""

from tillscope.plans.shared_sql import cleaning_ctes

_DATE_FORMATS = [
    *(
        sep.join(order)
        for order in (("%Y", "%m", "%d"), ("%m", "%d", "%Y"), ("%d", "%m", "%Y"))
        for sep in "/-."
    ),
    *(
        pattern.format(month)
        for pattern in ("%d {} %Y", "%d-{}-%Y", "{} %d %Y", "{} %d, %Y")
        for month in ("%B", "%b")
    ),
]
_TIME_FORMATS = ["", " %H:%M", " %H:%M:%S", " %I:%M%p", " %I:%M:%S%p"]
_NORMALISED_DATE_TEXT = r"regexp_replace(regexp_replace(upper(invoice_date), '(\d)T(\d)', '\1 \2'), ' +([AP]M)$', '\1')"
_FREE_FORM_DATE = rf"""
CASE WHEN regexp_matches(invoice_date, '\d{{4}}') AND NOT regexp_matches(invoice_date, '[\t-\r]')
     THEN try_strptime({_NORMALISED_DATE_TEXT}, {[date + time for date in _DATE_FORMATS for time in _TIME_FORMATS]})
END
"""

RELEASE_QUARANTINED_LINES_SQL = f"""
WITH {cleaning_ctes("manual_invoice_lines", _FREE_FORM_DATE)}
SELECT invoice_no AS transaction_id, stock_code AS product_id, quantity, unit_price,
       first_value(invoice_date) OVER (PARTITION BY invoice_no ORDER BY stock_code) AS invoice_date
FROM clean QUALIFY unit_price IS NOT NULL
"""
