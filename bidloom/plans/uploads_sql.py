"""DuckDB SQL equivalents of the queries in `plans.uploads`."""

from bidloom.plans.common_sql import (
    IS_BIDDABLE,
    ENTITY,
    HISTORY_CTE,
    ID_FIELDS,
    IS_KNOWN_ENTITY,
    ENTITY_ID_EXPR,
    UPLOAD_FIELDS,
    newest,
    parse_date_sql,
    null_safe_join_condition,
)

AMOUNT_PATTERN = r"'[0-9]+(\.[0-9]+)?'"
_TRIMMED = ", ".join(
    f"nullif(trim({name}, ' '), '') AS {name}" for name in UPLOAD_FIELDS
)

# Trim and deduplicate upload rows, convert blanks to null, and lowercase operation and state.
UPLOADS_CTE = f"""{HISTORY_CTE}, trimmed AS (
    SELECT DISTINCT * REPLACE ({_TRIMMED}) FROM upload_rows
), uploads AS (
    SELECT * REPLACE (lower(operation) AS operation, lower(state) AS state) FROM trimmed
)"""

_VALIDATED_CTE = f"""{UPLOADS_CTE}, judged AS (
    SELECT *, CASE
        WHEN operation IS NULL THEN 'ignored'
        WHEN operation NOT IN ('create', 'update', 'archive') THEN 'bad_operation'
        WHEN product || entity || campaign_id IS NULL OR operation = 'create' AND CASE entity
            WHEN 'Campaign'
                THEN campaign_name || start_date || targeting_type || state || daily_budget
            WHEN 'Ad Group' THEN ad_group_id || ad_group_name || ad_group_default_bid || state
            WHEN 'Keyword' THEN ad_group_id || keyword_text || match_type || state
            WHEN 'Product Ad' THEN ad_group_id || sku || state
            ELSE '' END IS NULL THEN 'missing_field'
        WHEN operation != 'create' AND ({ENTITY_ID_EXPR} IS NULL
            OR NOT regexp_full_match(concat({", ".join(ID_FIELDS)}), '[0-9]+')) THEN 'bad_id'
        WHEN start_date IS NOT NULL AND {parse_date_sql("start_date")} IS NULL
            OR end_date IS NOT NULL AND {parse_date_sql("end_date")} IS NULL
            OR NOT regexp_full_match(daily_budget, {AMOUNT_PATTERN})
            OR NOT regexp_full_match(ad_group_default_bid, {AMOUNT_PATTERN})
            OR NOT regexp_full_match(bid, {AMOUNT_PATTERN})
            OR NOT regexp_full_match(percentage, '[0-9]+') THEN 'bad_format'
        WHEN state NOT IN ('enabled', 'paused', 'archived')
            OR lower(targeting_type) NOT IN ('manual', 'auto')
            OR entity = 'Keyword' AND lower(match_type) NOT IN ('exact', 'phrase', 'broad')
            OR NOT {IS_KNOWN_ENTITY} THEN 'bad_value'
        ELSE 'valid' END AS verdict
    FROM uploads
)"""

_LAST_AMOUNTS = ", ".join(
    f"""coalesce(arg_max(c.{name}::DOUBLE, turn) FILTER (c.operation = 'update'), s.{name})
        AS {name}"""
    for name in ("bid", "daily_budget", "ad_group_default_bid")
)
_STATE_ENTITY_KEY = ", ".join(f"s.{name}" for name in ENTITY.split(", "))

UPLOAD_VALIDATION = (
    f"{_VALIDATED_CTE} SELECT upload_id, source_row, account_id, verdict FROM judged"
)

UPLOAD_PARENT_LINKS = f"""{UPLOADS_CTE}, children AS (
    SELECT upload_id, source_row, account_id, entity,
        CASE WHEN entity IN ('Ad Group', 'Bidding Adjustment') THEN 'Campaign'
             ELSE 'Ad Group' END AS parent,
        CASE parent WHEN 'Campaign' THEN campaign_id ELSE ad_group_id END AS parent_id
    FROM uploads WHERE operation = 'create' AND {IS_KNOWN_ENTITY} AND entity != 'Campaign'
), traced AS (
    SELECT *, regexp_full_match(parent_id, '[0-9]+') AS is_real,
        EXISTS (
            FROM history WHERE account_id = c.account_id AND entity = c.parent
                AND {ENTITY_ID_EXPR} = c.parent_id
        ) AS in_history,
        (
            SELECT min(source_row) FROM uploads WHERE upload_id = c.upload_id
                AND operation = 'create' AND entity = c.parent AND {ENTITY_ID_EXPR} = c.parent_id
        ) AS creating_row
    FROM children c
)
SELECT upload_id, source_row, account_id, entity, parent_id,
    CASE WHEN parent_id IS NULL THEN 'no_id' WHEN is_real AND in_history THEN 'existing'
         WHEN is_real THEN 'unknown' WHEN creating_row < source_row THEN 'linked'
         WHEN creating_row > source_row THEN 'misordered' ELSE 'unresolved' END AS status,
    CASE WHEN status IN ('linked', 'misordered') THEN creating_row END AS parent_row
FROM traced"""

UPLOAD_MERGE = f"""{_VALIDATED_CTE}, reported AS (
    SELECT * REPLACE (lower(state) AS state) FROM history
    WHERE entity IN ('Campaign', 'Ad Group') OR {IS_BIDDABLE} {newest(ENTITY)}
), pending AS (
    SELECT c.* REPLACE (if(c.operation = 'archive', 'archived', c.state) AS state),
        row_number() OVER (ORDER BY submitted_at, upload_id, c.source_row) AS turn
    FROM judged c JOIN reported s ON {null_safe_join_condition(ENTITY, "c", "s")}
    WHERE verdict = 'valid' AND c.operation != 'create' AND submitted_at::DATE >= s.report_date
        AND s.state IS DISTINCT FROM 'archived'
), applied AS (
    SELECT * FROM pending
    QUALIFY count(*) FILTER (state = 'archived') OVER (PARTITION BY {ENTITY} ORDER BY turn
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
)
SELECT {_STATE_ENTITY_KEY}, coalesce(arg_max(c.state, turn), s.state) AS state, {_LAST_AMOUNTS},
    count(turn) AS n_applied
FROM reported s LEFT JOIN applied c ON {null_safe_join_condition(ENTITY, "c", "s")}
GROUP BY {_STATE_ENTITY_KEY}, s.state, s.bid, s.daily_budget, s.ad_group_default_bid"""
