"""DuckDB SQL for the control totals of a CSV ingestion."""

INTAKE_CSV_FILES_SQL = r"""
WITH numbered AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header FROM csv_lines WHERE line_text != ''
),
split AS (
    SELECT *, list_transform(
               regexp_extract_all(
                   ',' || if(is_header, regexp_replace(line_text, '^\x{FEFF}', ''), line_text),
                   ',("(?:[^"]|"")*"|[^,]*)', 1
               ),
               lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
           ) AS fields
    FROM numbered
),
files AS (
    SELECT file_name, fields AS names, list_filter(
               ['InvoiceNo', 'StockCode', 'Description', 'Quantity',
                'InvoiceDate', 'UnitPrice', 'CustomerID', 'Country'],
               lambda name: list_position(fields, name) IS NULL
           ) AS missing
    FROM (SELECT DISTINCT file_name FROM csv_lines) LEFT JOIN (FROM split WHERE is_header) USING (file_name)
),
checked AS (
    SELECT file_name, fields[list_position(names, 'Quantity')] AS quantity,
           fields[list_position(names, 'UnitPrice')] AS price, fields[list_position(names, 'CustomerID')] AS customer,
           len(missing) = 0 AND len(regexp_extract_all(line_text, '"')) % 2 = 0 AND len(fields) <= len(names)
           AND (quantity IS NULL OR regexp_full_match(quantity, '[+-]?\d+') AND try_cast(quantity AS INT) IS NOT NULL)
           AND (price IS NULL OR regexp_full_match(price, '[+-]?(\d+\.?\d*|\.\d+)')) AS accepted
    FROM split JOIN files USING (file_name) WHERE NOT is_header
)
SELECT file_name, coalesce(array_to_string(missing, ', '), '') AS missing_columns,
       count(*) FILTER (accepted) AS n_accepted, count(*) FILTER (NOT accepted) AS n_rejected,
       coalesce(sum(try_cast(quantity AS INT)) FILTER (accepted), 0)::BIGINT AS total_quantity,
       coalesce(sum(try_cast(quantity AS INT) * try_cast(price AS DOUBLE)) FILTER (accepted), 0) AS total_value,
       count(DISTINCT customer) FILTER (accepted) AS n_customers
FROM files LEFT JOIN checked USING (file_name) GROUP BY file_name, missing
"""
