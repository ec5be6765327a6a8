"""DuckDB SQL equivalents of the queries in `plans.state`."""

from bidloom.plans.common_sql import (
    ENTITY,
    HISTORY_CTE,
    newest,
    null_safe_join_condition,
)
from bidloom.plans.exports_sql import SHEETS_CTE

_NAMES_CTE = f"""{HISTORY_CTE}, mentions AS (
    SELECT account_id, report_date, source_row, unnest(['campaign', 'ad_group']) AS level,
        unnest([campaign_id, ad_group_id]) AS entity_id,
        unnest([campaign_name, ad_group_name]) AS name
    FROM history
), known_names AS (
    SELECT account_id, level, entity_id,
        first(name ORDER BY report_date DESC, source_row DESC) AS name,
        max(report_date) AS report_date, count(DISTINCT name) AS n_names
    FROM mentions WHERE entity_id IS NOT NULL AND name != '' GROUP BY 1, 2, 3
)"""

LATEST_ENTITY_STATE = f"{HISTORY_CTE} SELECT * FROM history {newest(ENTITY)}"
KEYWORD_SCOPE = f"{HISTORY_CTE} SELECT * FROM keyword_rows"
LATEST_KEYWORD_STATE = f"{HISTORY_CTE} SELECT * FROM keywords"
LATEST_NAMES = f"{_NAMES_CTE} SELECT * FROM known_names"

LATEST_CAMPAIGN_NAME = f"""{_NAMES_CTE}
SELECT account_id, entity_id AS campaign_id, name AS campaign_name
FROM known_names WHERE level = 'campaign'"""

LATEST_AD_GROUP_NAME = f"""{_NAMES_CTE}
SELECT account_id, entity_id AS ad_group_id, name AS ad_group_name
FROM known_names WHERE level = 'ad_group'"""

STALE_ENTITIES = f"""{HISTORY_CTE}, entities AS (
    SELECT *, min(report_date) OVER (PARTITION BY {ENTITY}) AS first_seen
    FROM history {newest(ENTITY)}
)
SELECT {ENTITY}, first_seen, report_date AS last_seen, count(*) AS n_reports_missed, state, spend
FROM entities JOIN (SELECT DISTINCT account_id, report_date AS day FROM history) USING (account_id)
WHERE day > report_date GROUP BY ALL"""

LATEST_STATE_UPSERT = f"""{SHEETS_CTE}, was AS (
    SELECT * FROM history {newest(ENTITY)}
), stands AS (
    SELECT * FROM updated {newest(ENTITY)}
), entities AS (
    SELECT {ENTITY} FROM was UNION SELECT {ENTITY} FROM stands
)
SELECT e.*,
    CASE WHEN was.source_row IS NULL THEN 'inserted' WHEN s.source_row IS NULL THEN 'deleted'
         WHEN s.sheet_id IS NULL AND s.report_date = was.report_date THEN 'kept'
         ELSE 'updated' END AS outcome,
    s.report_date, s.source_row, s.state, s.bid, s.clicks, s.spend
FROM entities e
LEFT JOIN was ON {null_safe_join_condition(ENTITY, "e", "was")}
LEFT JOIN stands s ON {null_safe_join_condition(ENTITY, "e", "s")}"""
