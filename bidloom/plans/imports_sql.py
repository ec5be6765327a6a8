"""DuckDB reference queries for the `plans.imports` results that need no workbook parsing."""

from bidloom.plans.common_sql import parse_date_sql

REPORT_FILE_DATES = f"""
SELECT file_id, account_id, file_name, {parse_date_sql("digits")} AS report_date
FROM (SELECT *, regexp_extract(file_name, '[0-9]{{8}}') AS digits FROM workbook_files)
WHERE folder = 'queue' AND file_name LIKE '%.xlsx' AND report_date IS NOT NULL"""
