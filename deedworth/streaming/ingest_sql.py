"""DuckDB reference query for the ledger after all deed files are ingested."""

from deedworth.plans.loading_sql import CHECKED_LINES

FILE_LEDGER = f"""
WITH {CHECKED_LINES}
SELECT lines.file_name, count(*) AS total_lines,
       count(*) FILTER (lines.line_no > 0 AND lines.line_text = '') AS empty_lines,
       count(checked.line_id) - count(reason) AS accepted_lines, count(reason) AS rejected_lines
FROM deed_csv_lines lines LEFT JOIN checked ON lines.line_id = checked.line_id GROUP BY 1
"""
