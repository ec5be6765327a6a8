"""DuckDB reference queries for `plans.exports`."""

from bidloom.plans.common_sql import (
    COUNT_FIELDS,
    DOUBLE_FIELDS,
    FIELDS,
    HISTORY_CTE,
    ID_FIELDS,
    parse_date_sql,
)

_HEADERS = {
    name: (
        "click-through rate" if name == "click_through_rate" else name.replace("_", " ")
    )
    for name in (*FIELDS, "report_date")
}
_CANONICAL_HEADERS_SQL = str(list(_HEADERS.values()))
_TYPED_SOURCE_COLUMNS = dict.fromkeys(DOUBLE_FIELDS, "number") | dict.fromkeys(
    COUNT_FIELDS, "whole"
)
_FIELD_LIST = ", ".join(FIELDS)


def _pivot(source_columns: dict[str, str]) -> str:
    return ", ".join(
        f"max({source_columns.get(field, 'repaired')}) FILTER (name = '{_HEADERS[field]}') AS {field}"
        for field in FIELDS
    )


# CTEs for the sheets, and for the history after the latest valid sheets overwrite their snapshots.
SHEETS_CTE = rf"""{HISTORY_CTE}, header_cells AS (
    SELECT sheet_id, place::INT AS column_position, h.name AS header, lower(h.name) AS name, h.kind
    FROM (SELECT *, unnest(headers) AS h, generate_subscripts(headers, 1) AS place FROM sheet_files)
), sheets AS (
    SELECT *, {parse_date_sql("regexp_extract(file_name, '[0-9]{8}')")} AS report_date,
        sheet_id IN (
            SELECT sheet_id FROM header_cells GROUP BY sheet_id, name HAVING count(name) > 1
        ) AS has_clash
    FROM sheet_files
), lines AS (
    SELECT DISTINCT * FROM sheet_rows
), cell_values AS (
    SELECT sheet_id, source_row, column_position, header, name, cells[column_position] AS raw,
        CASE WHEN regexp_full_match(raw, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
              AND isfinite(try_cast(raw AS DOUBLE)) THEN try_cast(raw AS DOUBLE) END AS number,
        try_cast(round(number) AS BIGINT) AS whole,
        name = 'id' OR name LIKE '% id' AS is_id,
        CASE WHEN is_id AND kind = 'float' THEN try_cast(trunc(number) AS BIGINT)::VARCHAR
             ELSE raw END AS repaired
    FROM lines LEFT JOIN header_cells USING (sheet_id)
), conformed AS (
    SELECT sheet_id, source_row, account_id, report_date, {_pivot(_TYPED_SOURCE_COLUMNS)}
    FROM cell_values JOIN sheets USING (sheet_id) WHERE NOT has_clash GROUP BY 1, 2, 3, 4
), standing AS (
    SELECT sheet_id, account_id, report_date FROM sheets
    WHERE report_date IS NOT NULL AND NOT has_clash AND sheet_id IN (SELECT sheet_id FROM lines)
    QUALIFY row_number() OVER (
        PARTITION BY account_id, report_date ORDER BY arrived_at DESC, sheet_id DESC) = 1
), updated AS (
    SELECT * FROM conformed SEMI JOIN standing USING (sheet_id)
    UNION ALL BY NAME
    SELECT * FROM history ANTI JOIN standing USING (account_id, report_date)
)"""

NORMALIZE_HEADERS = f"""{SHEETS_CTE}
SELECT sheet_id, column_position, header,
    CASE WHEN name IN {_CANONICAL_HEADERS_SQL} THEN translate(name, ' -', '__') ELSE header END AS column_name,
    coalesce(name IN {_CANONICAL_HEADERS_SQL}, false) AS is_canonical
FROM header_cells"""

HEADER_AUDIT = f"""{SHEETS_CTE}, listed AS (
    SELECT *, [lower(h.name) FOR h IN headers IF h.name IS NOT NULL] AS given FROM sheets
)
SELECT sheet_id, account_id, len(headers)::INT AS n_headers,
    len([c FOR c IN {_CANONICAL_HEADERS_SQL} IF list_contains(given, c)])::INT AS n_matched,
    list_sort([c FOR c IN {_CANONICAL_HEADERS_SQL} IF NOT list_contains(given, c)]) AS missing,
    [h.name FOR h IN headers IF NOT list_contains({_CANONICAL_HEADERS_SQL}, lower(h.name))] AS unknown,
    has_clash
FROM listed"""

COMPLETE_COLUMNS = f"""{SHEETS_CTE}
SELECT sheet_id, source_row, {_pivot({})},
    coalesce(list_sort(list(name || '=' || repaired)
        FILTER (NOT name IN {_CANONICAL_HEADERS_SQL} AND repaired IS NOT NULL)), []) AS extra
FROM cell_values JOIN sheets USING (sheet_id) WHERE NOT has_clash GROUP BY 1, 2"""

REPAIR_IDS = f"""{SHEETS_CTE}
SELECT sheet_id, source_row, column_position, header, raw AS raw_value, repaired
FROM cell_values WHERE is_id AND raw IS NOT NULL"""

ID_PREVIEW = f"""{SHEETS_CTE}
SELECT sheet_id, source_row, {", ".join(ID_FIELDS)} FROM conformed
QUALIFY row_number() OVER (PARTITION BY sheet_id ORDER BY source_row) <= 3"""

CONFORM_EXPORTS = f"{SHEETS_CTE} SELECT * FROM conformed"

STAMP_REPORT_DATE = f"{CONFORM_EXPORTS} WHERE report_date IS NOT NULL"

METRICS_OR_NULL = f"""{SHEETS_CTE}
SELECT sheet_id, source_row, impressions, clicks, orders, spend, sales FROM conformed"""

METRICS_OR_ZERO = f"""{SHEETS_CTE}
SELECT sheet_id, source_row, coalesce(spend, 0) AS spend, coalesce(sales, 0) AS sales,
    coalesce(clicks, 0) AS clicks, coalesce(orders, 0) AS orders
FROM conformed"""

METRIC_CAST_AUDIT = f"""{SHEETS_CTE}, wanted AS (
    SELECT sheet_id, source_row,
        unnest(['impressions', 'clicks', 'orders', 'spend', 'sales']) AS name
    FROM lines SEMI JOIN sheets USING (sheet_id)
), found AS (
    SELECT *, CASE WHEN name IN ('spend', 'sales') THEN number ELSE whole END AS parsed
    FROM cell_values
    QUALIFY row_number() OVER (
        PARTITION BY sheet_id, source_row, name ORDER BY column_position) = 1
)
SELECT sheet_id, name AS metric, count(*) FILTER (raw IS NULL) AS n_absent,
    count(parsed) AS n_parsed, count(raw) FILTER (parsed IS NULL) AS n_bad,
    coalesce(sum(parsed), 0) AS total
FROM wanted LEFT JOIN found USING (sheet_id, source_row, name) GROUP BY 1, 2"""

UNION_SNAPSHOTS = f"""{SHEETS_CTE}
SELECT sheet_id AS source_id, account_id, report_date, source_row, {_FIELD_LIST}, extra
FROM conformed JOIN (SELECT sheet_id, source_row, extra FROM ({COMPLETE_COLUMNS}))
    USING (sheet_id, source_row)
WHERE report_date IS NOT NULL
UNION ALL BY NAME
SELECT *, []::VARCHAR[] AS extra FROM history"""

SNAPSHOT_WRITE = f"""{SHEETS_CTE}
SELECT account_id, report_date, sheet_id,
    CASE WHEN sheet_id IS NULL THEN 'kept' WHEN existed THEN 'replaced' ELSE 'added' END AS outcome,
    count(*) AS n_rows, count(DISTINCT campaign_id) AS n_campaigns,
    coalesce(sum(clicks) FILTER (entity = 'Campaign'), 0)::BIGINT AS total_clicks,
    coalesce(sum(spend) FILTER (entity = 'Campaign'), 0) AS total_spend
FROM updated
LEFT JOIN (SELECT DISTINCT account_id, report_date, true AS existed FROM history)
    USING (account_id, report_date)
GROUP BY 1, 2, 3, 4"""

HISTORY_RESET = """
WITH accounts AS (
    SELECT account_id, max(report_date) < max(max(report_date)) OVER () - 7 AS erased
    FROM ad_history GROUP BY account_id
)
SELECT report_date,
    count(DISTINCT account_id) FILTER (erased) AS accounts_removed,
    count(*) FILTER (erased) AS rows_removed,
    count(DISTINCT account_id) FILTER (NOT erased) AS accounts_left,
    count(*) FILTER (NOT erased) AS rows_left
FROM ad_history JOIN accounts USING (account_id) GROUP BY report_date"""

HISTORY_SCAN = f"""{SHEETS_CTE}, filled AS (
    SELECT sheet_id, name, count(raw) AS n FROM cell_values GROUP BY ALL
)
SELECT name AS column_name, count(*) AS n_snapshots, min(report_date) AS first_date,
    max(report_date) AS last_date, count(DISTINCT kind) AS n_kinds, sum(n)::BIGINT AS n_filled,
    (SELECT count(*) FROM lines SEMI JOIN standing USING (sheet_id)) - n_filled AS n_null
FROM header_cells JOIN standing USING (sheet_id) JOIN filled USING (sheet_id, name)
WHERE name != 'report date' GROUP BY name"""
