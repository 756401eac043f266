"""DuckDB SQL for formatting display table cells. DuckDB's ``printf`` rounds based on the exact binary value."""

from tillscope.plans.shared_sql import LATEST_RUNS

FORMAT_DISPLAY_TABLES_SQL = rf"""
WITH {LATEST_RUNS}
SELECT 'rules' AS table_name, antecedent || '|' || consequent AS row_key,
       unnest(['support', 'confidence', 'lift']) AS column_name,
       unnest([printf('%.3f', support), printf('%.2f', confidence), printf('%.2f', lift)]) AS cell
FROM latest_rules
UNION ALL
SELECT 'customers', customer_id, unnest(['distance_to_centroid', 'rfm_r', 'rfm_f', 'rfm_m']),
       unnest([
           printf('%.2f', distance_to_centroid), printf('%.0f', rfm_r), printf('%.0f', rfm_f),
           if(rfm_m < 0, '£-', '£')
           || ltrim(reverse(regexp_replace(reverse(printf('%.0f', abs(rfm_m))), '(\d\d\d)', '\1,', 'g')), ',')
       ])
FROM latest_members
"""
