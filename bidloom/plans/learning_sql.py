"""DuckDB reference queries for the actuals that `plans.learning` reports with its predictions."""

from bidloom.plans.common_sql import HISTORY_CTE, KEYWORD_KEY, null_safe_join_condition

_CUTOFF = "(SELECT max(report_date) - 7 FROM history)"

ORDERS_IN_HELD_OUT_WEEK = f"""{HISTORY_CTE}
SELECT k.account_id, k.campaign_id, k.ad_group_id, k.keyword_id,
    CASE WHEN later.report_date IS NOT NULL
         THEN coalesce(later.orders, 0) > coalesce(k.orders, 0) END AS ordered
FROM keyword_days k LEFT JOIN keyword_days later
    ON {null_safe_join_condition(KEYWORD_KEY, "k", "later")} AND later.report_date = k.report_date + 7
WHERE k.report_date = {_CUTOFF}"""

SPEND_IN_HELD_OUT_WEEK = f"""{HISTORY_CTE}, week AS (
    SELECT account_id, campaign_id, report_date + unnest(range(1, 8))::INT AS report_date,
        spend AS cutoff_spend
    FROM campaign_days WHERE report_date = {_CUTOFF} AND spend IS NOT NULL
)
SELECT account_id, campaign_id, report_date AS forecast_date, cutoff_spend, spend AS actual_spend
FROM week LEFT JOIN campaign_days USING (account_id, campaign_id, report_date)"""

RATED_KEYWORDS = f"""{HISTORY_CTE}
SELECT {KEYWORD_KEY},
    CASE WHEN (impressions >= 1000 AND clicks >= 0 AND clicks <= impressions) IS NOT TRUE
         THEN 'unrated' WHEN keyword_id[-1] IN ('0', '5') THEN 'test' ELSE 'train' END AS role,
    CASE WHEN role != 'unrated' THEN clicks / impressions END AS actual_ctr
FROM keywords WHERE keyword_text IS NOT NULL"""
