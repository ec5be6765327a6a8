"""DuckDB reference queries for `plans.performance`."""

from bidloom.plans.common_sql import (
    IS_BIDDABLE,
    HISTORY_CTE,
    KEYWORD_KEY,
    METRIC_SUMS,
    exact,
    newest,
    over,
)

_TIE_BREAKERS = "campaign_id NULLS FIRST, ad_group_id NULLS FIRST, keyword_id"

HIERARCHY_ROLLUP = f"""{HISTORY_CTE}, targets AS (
    SELECT h.* REPLACE (c.portfolio_id AS portfolio_id)
    FROM history h LEFT JOIN campaign_days c USING (account_id, report_date, campaign_id)
    WHERE h.{IS_BIDDABLE}
), summed AS (
    SELECT account_id, report_date,
        CASE WHEN grouping(portfolio_id) = 1 THEN 'account'
             WHEN grouping(campaign_id) = 1 THEN 'portfolio'
             WHEN grouping(ad_group_id) = 1 THEN 'campaign' ELSE 'ad_group' END AS level,
        portfolio_id, campaign_id, ad_group_id, count(*) AS n_targets, {METRIC_SUMS}
    FROM targets GROUP BY account_id, report_date, ROLLUP (portfolio_id, campaign_id, ad_group_id)
)
SELECT *, {over("spend", "sales")} AS acos FROM summed"""

MATCH_TYPE_CUBE = f"""{HISTORY_CTE}, campaigns AS (
    SELECT * FROM campaign_days {newest("account_id, campaign_id")}
), described AS (
    SELECT k.* REPLACE (
        coalesce(lower(k.match_type), 'unknown') AS match_type,
        coalesce(lower(c.bidding_strategy), 'unknown') AS bidding_strategy,
        coalesce(lower(k.state), 'unknown') AS state)
    FROM keywords k LEFT JOIN campaigns c USING (account_id, campaign_id)
), summed AS (
    SELECT match_type, bidding_strategy, state, count(*) AS n_keywords, {METRIC_SUMS}
    FROM described GROUP BY CUBE (match_type, bidding_strategy, state) HAVING count(*) > 0
)
SELECT *, {over("clicks", "impressions")} AS ctr, {over("orders", "clicks")} AS cr,
    {over("spend", "sales")} AS acos
FROM summed"""

SKU_AND_PLACEMENT_PERFORMANCE = f"""{HISTORY_CTE}, members AS (
    SELECT *, 'sku' AS dimension, sku AS item FROM history
    WHERE entity = 'Product Ad' AND ad_id IS NOT NULL {newest("account_id, ad_id")}
    UNION ALL
    SELECT *, 'placement', placement FROM history
    WHERE entity = 'Bidding Adjustment' AND campaign_id IS NOT NULL
    {newest("account_id, campaign_id, placement")}
), summed AS (
    SELECT account_id, dimension, item, count(*) AS n_members,
        count(DISTINCT campaign_id) AS n_campaigns, {METRIC_SUMS}
    FROM members GROUP BY 1, 2, 3
)
SELECT *, {over("spend", "sales")} AS acos,
    {over("spend", f"sum({exact('spend')}) OVER w")} AS spend_share
FROM summed WINDOW w AS (PARTITION BY account_id, dimension)"""

WASTED_SPEND_TOP = f"""{HISTORY_CTE}
SELECT {KEYWORD_KEY}, (row_number() OVER (w ORDER BY spend DESC, {_TIE_BREAKERS}))::INT AS position,
    keyword_text, clicks, spend, sum(spend) OVER w AS campaign_waste
FROM keywords WHERE spend > 0 AND (sales IS NULL OR sales <= 0)
WINDOW w AS (PARTITION BY account_id, campaign_id) QUALIFY position <= 5"""

SPEND_CONCENTRATION = f"""{HISTORY_CTE}, spending AS (
    SELECT {KEYWORD_KEY}, {exact("spend")} AS amount,
        sum(amount) OVER (PARTITION BY account_id) AS total
    FROM keywords WHERE amount > 0
)
SELECT {KEYWORD_KEY}, amount::DOUBLE AS spend, row_number() OVER w AS position,
    (sum(amount) OVER w)::DOUBLE / total::DOUBLE AS cumulative_share,
    sum(amount) OVER w - amount < 0.8 * total AS in_core
FROM spending WINDOW w AS (PARTITION BY account_id ORDER BY amount DESC, {_TIE_BREAKERS})"""
