"""The expected results of the CSV table queries, in DuckDB SQL."""

from starloom.queries.common_sql import (
    parse_date_sql,
    parse_double_sql,
    latest_first_order,
    parse_integer_sql,
)

_LATEST_CHANGE = latest_first_order(
    "Order_Date", "Buyers_Name", "Item_Type", "Units_Sold", "Unit_Cost_Est", "Paid_Y_N"
)

WITH_SHEETS = f"""
WITH
lines AS (
    SELECT 'sheet_lines' AS source_table, line_text FROM sheet_lines
    UNION ALL SELECT 'sheet_change_lines', line_text FROM sheet_change_lines),
split AS (
    SELECT source_table, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda raw: nullif(if(raw[1] = '"', replace(raw[2:-2], '""', '"'), raw), '')) AS field
    FROM lines WHERE trim(line_text, ' ') <> ''),
records AS (
    SELECT source_table, field[1] AS Cust_ID, field[2] AS Buyers_Name, field[3] AS Item_Type,
           {parse_date_sql("field[4]")} AS Order_Date,
           {parse_integer_sql("field[5]", "INT")} AS Units_Sold,
           {parse_double_sql("field[6]")} AS Unit_Cost_Est, field[7] AS Paid_Y_N
    FROM split),
loaded AS (SELECT * EXCLUDE (source_table) FROM records WHERE source_table = 'sheet_lines'),
corrected_once AS (
    SELECT * REPLACE (if(Cust_ID = 'C-100001', 50, Units_Sold) AS Units_Sold) FROM loaded),
corrected AS (
    SELECT * REPLACE (if(Cust_ID = 'C-100002', 100, Units_Sold) AS Units_Sold) FROM corrected_once),
changes AS (
    SELECT * EXCLUDE (source_table) FROM records WHERE source_table = 'sheet_change_lines'
    QUALIFY Cust_ID IS NULL
         OR row_number() OVER (PARTITION BY Cust_ID ORDER BY {_LATEST_CHANGE}) = 1)
"""


def _merged_cte(target_cte: str) -> str:
    return f"""merged AS (
    SELECT changes.*, 'updated' AS merge_action FROM changes JOIN {target_cte} USING (Cust_ID)
    UNION ALL SELECT *, 'inserted' FROM changes ANTI JOIN {target_cte} USING (Cust_ID)
    UNION ALL SELECT *, 'kept' FROM {target_cte} ANTI JOIN changes USING (Cust_ID))"""


SHEET_TABLE_MAINTENANCE = f"""{WITH_SHEETS}, {_merged_cte("corrected")}
SELECT * EXCLUDE (merge_action) FROM merged
"""

SHEET_CSV_LOAD = f"{WITH_SHEETS} SELECT * FROM loaded"

SHEET_UPDATE_ROWS = f"{WITH_SHEETS} SELECT * FROM corrected"

SHEET_VERSION_AS_OF = f"{WITH_SHEETS} SELECT * FROM corrected_once"

SHEET_CHANGE_MERGE = f"""{WITH_SHEETS}, {_merged_cte("loaded")} SELECT * FROM merged"""

SHEET_VERSION_DIFF = f"""{WITH_SHEETS}, {_merged_cte("loaded")}
SELECT * EXCLUDE (merge_action), count(*) - count(merge_action) AS copies_before,
       count(merge_action) AS copies_after
FROM (SELECT * FROM merged UNION ALL SELECT *, NULL FROM loaded)
GROUP BY ALL HAVING copies_before <> copies_after
"""

SHEET_TYPE_INFERENCE = f"""{WITH_SHEETS},
cells AS (
    SELECT source_table, unnest(field[:7]) AS cell,
           unnest(['Cust_ID', 'Buyers_Name', 'Item_Type', 'Order_Date', 'Units_Sold',
                   'Unit_Cost_Est', 'Paid_Y_N']) AS column_name, is_record
    FROM (SELECT *, true AS is_record FROM split
          UNION ALL SELECT unnest(['sheet_lines', 'sheet_change_lines']), [], false)),
fits AS (
    SELECT source_table, column_name, count(*) FILTER (is_record) AS records, count(cell) AS filled,
           count({parse_integer_sql("cell", "INT")}) AS ints,
           count({parse_integer_sql("cell", "BIGINT")}) AS bigints,
           count({parse_double_sql("cell")}) AS doubles, count({parse_date_sql("cell")}) AS dates
    FROM cells GROUP BY ALL)
SELECT source_table, column_name,
       CASE filled WHEN 0 THEN 'string' WHEN ints THEN 'int' WHEN bigints THEN 'bigint'
                   WHEN doubles THEN 'double' WHEN dates THEN 'date' ELSE 'string'
       END AS inferred_type,
       records - filled AS empty_fields,
       filled - CASE column_name WHEN 'Order_Date' THEN dates WHEN 'Units_Sold' THEN ints
                                 WHEN 'Unit_Cost_Est' THEN doubles ELSE filled END AS misfit_fields
FROM fits
"""

# Commit timestamps are nondeterministic, so the expected result omits them.
SHEET_HISTORY_WITHOUT_TIMES = f"""{WITH_SHEETS}, {_merged_cte("corrected")}
SELECT 0::BIGINT AS version, 'WRITE' AS operation, count(*) AS rows_inserted,
       0::BIGINT AS rows_updated, count(*) AS rows_total
FROM loaded
UNION ALL SELECT 1, 'UPDATE', 0, count(*) FILTER (Cust_ID = 'C-100001'), count(*) FROM loaded
UNION ALL SELECT 2, 'UPDATE', 0, count(*) FILTER (Cust_ID = 'C-100002'), count(*) FROM loaded
UNION ALL SELECT 3, 'MERGE', count(*) FILTER (merge_action = 'inserted'),
                 count(*) FILTER (merge_action = 'updated'), count(*)
          FROM merged
"""
