"""DuckDB reference queries for `plans.quality`."""

from bidloom.plans.common_sql import (
    IS_BIDDABLE,
    COUNT_FIELDS,
    ENTITY,
    HISTORY_CTE,
    ID_FIELDS,
    IS_KNOWN_ENTITY,
    ENTITY_ID_EXPR,
    exact,
    over,
    parse_date_sql,
)

_VALIDATION_CHECKS = {
    "bad_entity": f"entity IS NULL OR NOT {IS_KNOWN_ENTITY}",
    "missing_id": f"campaign_id IS NULL OR {ENTITY_ID_EXPR} IS NULL",
    "bad_id": " OR ".join(
        f"NOT regexp_full_match({name}, '[0-9]+')" for name in ID_FIELDS
    ),
    "bad_value": """state NOT IN ('enabled', 'paused', 'archived')
        OR targeting_type NOT IN ('manual', 'auto')
        OR entity = 'Keyword' AND match_type NOT IN ('exact', 'phrase', 'broad')""",
    "bad_date": " OR ".join(
        f"{name} IS NOT NULL AND {parse_date_sql(name)} IS NULL"
        for name in ("start_date", "end_date")
    ),
    "bad_metric": " OR ".join(
        f"{name} < 0 OR NOT isfinite({name}::DOUBLE)"
        for name in (*COUNT_FIELDS, "spend", "sales")
    ),
    "clicks_over_impressions": "clicks > impressions",
}
_RATIOS = {
    "click_through_rate": over("clicks", "impressions"),
    "conversion_rate": over("orders", "clicks"),
    "acos": over("spend", "sales"),
    "cpc": over("spend", "clicks"),
    "roas": over("sales", "spend"),
}

DATA_FRESHNESS = """
WITH loaded AS (
    SELECT account_id, report_date, max(loaded_at)::DATE - report_date AS delay,
        report_date - lag(report_date) OVER (PARTITION BY account_id ORDER BY report_date) AS step
    FROM ad_history GROUP BY 1, 2
)
SELECT account_id, min(report_date) AS first_date, max(report_date) AS last_date,
    count(*) AS n_days, last_date - first_date + 1 - n_days AS n_missing_days,
    coalesce(max(step) - 1, 0) AS longest_gap,
    (SELECT max(report_date) FROM ad_history) - last_date AS days_behind,
    count(*) FILTER (delay > 1) AS n_late_days
FROM loaded GROUP BY 1"""

HISTORY_VALIDATION = " UNION ALL ".join(
    f"""
    SELECT account_id, report_date, source_row, '{check_name}' AS problem, entity, campaign_id
    FROM ad_history WHERE {condition}"""
    for check_name, condition in _VALIDATION_CHECKS.items()
)

HIERARCHY_ORPHANS = f"""
WITH judged AS (
    SELECT account_id, report_date, source_row, entity, campaign_id, ad_group_id,
        NOT EXISTS (
            FROM ad_history p WHERE p.entity = 'Campaign' AND p.account_id = c.account_id
                AND p.report_date = c.report_date AND p.campaign_id = c.campaign_id
        ) AS missing_campaign,
        entity NOT IN ('Ad Group', 'Bidding Adjustment') AND NOT EXISTS (
            FROM ad_history p WHERE p.entity = 'Ad Group' AND p.account_id = c.account_id
                AND p.report_date = c.report_date AND p.campaign_id = c.campaign_id
                AND p.ad_group_id = c.ad_group_id
        ) AS missing_ad_group
    FROM ad_history c WHERE {IS_KNOWN_ENTITY} AND entity != 'Campaign'
)
SELECT * FROM judged WHERE missing_campaign OR missing_ad_group"""

CAMPAIGN_RECONCILIATION = f"""{HISTORY_CTE}
SELECT account_id, report_date, campaign_id,
    (sum(coalesce(clicks, 0)) FILTER (entity = 'Campaign'))::BIGINT AS own_clicks,
    (sum(coalesce({exact("spend")}, 0)) FILTER (entity = 'Campaign'))::DOUBLE AS own_spend,
    (sum(coalesce(clicks, 0)) FILTER ({IS_BIDDABLE}))::BIGINT AS child_clicks,
    (sum(coalesce({exact("spend")}, 0)) FILTER ({IS_BIDDABLE}))::DOUBLE AS child_spend,
    CASE WHEN own_clicks IS NULL THEN 'no_campaign_row' WHEN child_clicks IS NULL THEN 'no_children'
         WHEN own_clicks = child_clicks AND own_spend = child_spend THEN 'equal'
         ELSE 'different' END AS status
FROM history WHERE campaign_id IS NOT NULL AND (entity = 'Campaign' OR {IS_BIDDABLE})
GROUP BY 1, 2, 3"""

EXPORTED_RATIO_AUDIT = HISTORY_CTE + " UNION ALL ".join(
    f"""
    SELECT account_id, report_date, '{name}' AS ratio, count(gap) AS n_compared,
        count(*) FILTER (gap > 0.0051) AS n_off, max(gap) AS max_gap
    FROM (SELECT *, abs({name} - {ratio_expr}) AS gap FROM history) GROUP BY 1, 2"""
    for name, ratio_expr in _RATIOS.items()
)

ENTITY_KEY_COLLISIONS = f"""{HISTORY_CTE}
SELECT {ENTITY}, report_date, count(*) AS n_rows, max(source_row) AS kept_row,
    CASE WHEN count(DISTINCT (ad_id, placement)) > 1 THEN 'siblings'
         WHEN count(DISTINCT (state, bid, impressions, clicks, orders, spend, sales)) > 1
         THEN 'conflict' ELSE 'repeat' END AS cause
FROM history GROUP BY {ENTITY}, report_date HAVING count(*) > 1"""

DAMAGED_ID_RECOVERY = r"""
WITH ids AS (
    SELECT account_id, id_column, id, count(*) AS n_rows
    FROM (UNPIVOT ad_history ON campaign_id, ad_group_id, keyword_id INTO NAME id_column VALUE id)
    GROUP BY ALL
), damaged AS (
    SELECT *, replace(split_part(id, 'E', 1), '.', '') AS digits, try_cast(id[-2:] AS INT) AS power
    FROM ids WHERE regexp_full_match(id, '[1-9]\.[0-9]{1,14}E\+[0-9]{2}')
), spans AS (
    SELECT *,
        rpad('1', (least(power, 19) - len(digits) + 16)::INT, '0')::HUGEINT AS unit
    FROM damaged
), whole AS (
    SELECT *, try_cast(id AS HUGEINT) * 100000000000000 AS scaled
    FROM ids WHERE regexp_full_match(id, '[1-9][0-9]{0,17}')
)
SELECT d.account_id, d.id_column, d.id AS damaged_id, d.n_rows, count(w.id) AS n_candidates,
    CASE WHEN count(w.id) = 1 THEN min(w.id) END AS recovered_id
FROM spans d LEFT JOIN whole w ON w.account_id = d.account_id AND w.id_column = d.id_column
    AND 20 * (w.scaled - try_cast(d.digits AS HUGEINT) * d.unit) < 10 * d.unit
    AND 20 * (try_cast(d.digits AS HUGEINT) * d.unit - w.scaled)
        <= CASE WHEN len(w.id) <= d.power THEN 1 ELSE 10 END * d.unit
GROUP BY 1, 2, 3, 4"""
