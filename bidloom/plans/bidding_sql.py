"""DuckDB reference queries for the `plans.bidding` results that have a closed-form solution."""

from bidloom.plans.common_sql import (
    IS_BIDDABLE,
    HISTORY_CTE,
    KEYWORD_KEY,
    LABELLED_CTE,
    exact,
    newest,
    null_safe_join_condition,
)

_EFFECTIVE_BIDS_CTE = f"""{LABELLED_CTE}, default_bids AS (
    SELECT * FROM history WHERE entity = 'Ad Group' AND ad_group_default_bid IS NOT NULL
    {newest("account_id, ad_group_id, report_date")}
), effective AS (
    SELECT t.account_id, t.report_date, t.source_row, t.entity, t.campaign_id, t.ad_group_id,
        t.keyword_id, t.product_targeting_id,
        coalesce(t.bid, d.ad_group_default_bid) AS effective_bid,
        CASE WHEN t.bid IS NOT NULL THEN 'own' WHEN effective_bid IS NOT NULL THEN 'default'
             ELSE 'none' END AS bid_source,
        CASE WHEN t.bid IS NOT NULL THEN t.report_date ELSE d.report_date END AS bid_date
    FROM history t ASOF LEFT JOIN default_bids d ON d.account_id = t.account_id
        AND d.ad_group_id = t.ad_group_id AND t.report_date >= d.report_date
    WHERE t.{IS_BIDDABLE}
)"""

_DAILY_SPEND_CTE = f"""{HISTORY_CTE}, spent AS (
    SELECT account_id, campaign_id, today.report_date, {exact("today.daily_budget")} AS budget,
        {exact("today.spend")} - {exact("eve.spend")} AS amount
    FROM campaign_days today JOIN campaign_days eve USING (account_id, campaign_id)
    WHERE eve.report_date = today.report_date - 1 AND amount >= 0
)"""


def _asof_join_sql(alias: str, offset_days: int) -> str:
    return f"""ASOF LEFT JOIN keyed {alias}
        ON {alias}.keyword = c.keyword AND c.report_date + ({offset_days}) >= {alias}.report_date"""


EFFECTIVE_BIDS = f"{_EFFECTIVE_BIDS_CTE} SELECT * FROM effective"

BID_CHANGE_SHEET = f"""{_EFFECTIVE_BIDS_CTE}, targets AS (
    SELECT *, CASE entity WHEN 'Keyword' THEN keyword_id ELSE product_targeting_id END AS target_id
    FROM current_labelled
    WHERE {IS_BIDDABLE} AND regexp_full_match(campaign_id, '[0-9]+')
        AND regexp_full_match(ad_group_id, '[0-9]+') AND regexp_full_match(target_id, '[0-9]+')
    {newest("account_id, entity, target_id")}
), moves AS (
    SELECT account_id, report_date, source_row, effective_bid AS old_bid,
        {exact("effective_bid")}::DOUBLE AS base,
        greatest(round_even(effective_bid * 100 * 0.1, 0), 1) / 100 AS move
    FROM effective WHERE effective_bid >= 0.02
)
SELECT account_id, 'Sponsored Products' AS product, entity, 'update' AS operation, campaign_id,
    ad_group_id, target_id,
    CASE recommendation WHEN 'SUPERSTAR' THEN 'raise' ELSE 'lower' END AS direction, old_bid,
    printf('%.2f', CASE direction WHEN 'raise' THEN base + move
                                  ELSE greatest(base - move, 0.01) END) AS bid
FROM targets JOIN moves USING (account_id, report_date, source_row)
WHERE recommendation IN ('SUPERSTAR', 'HIGH_ACOS') AND coalesce(lower(state), '') != 'archived'"""

BID_CHANGE_EFFECT = f"""{HISTORY_CTE}, keyed AS (
    SELECT * REPLACE ({exact("spend")} AS spend, {exact("sales")} AS sales),
        dense_rank() OVER (ORDER BY {KEYWORD_KEY}) AS keyword,
        lag(bid) OVER (PARTITION BY {KEYWORD_KEY} ORDER BY report_date) AS old_bid,
        CASE WHEN max(report_date) OVER (PARTITION BY {KEYWORD_KEY}) >= report_date + 6
             THEN 1 END AS complete
    FROM keyword_days
)
SELECT c.account_id, c.campaign_id, c.ad_group_id, c.keyword_id, c.report_date, c.old_bid,
    c.bid AS new_bid, eve.clicks - past.clicks AS clicks_before,
    (eve.spend - past.spend)::DOUBLE AS spend_before,
    (eve.sales - past.sales)::DOUBLE AS sales_before,
    c.complete * (later.clicks - eve.clicks) AS clicks_after,
    c.complete * (later.spend - eve.spend)::DOUBLE AS spend_after,
    c.complete * (later.sales - eve.sales)::DOUBLE AS sales_after
FROM keyed c {_asof_join_sql("past", -8)} {_asof_join_sql("eve", -1)} {_asof_join_sql("later", 6)}
WHERE c.bid != c.old_bid"""

BID_ELASTICITY = f"""{HISTORY_CTE}, observed AS (
    SELECT d.*, ln(d.bid) AS x, ln(d.impressions - eve.impressions) AS y
    FROM keyword_days d JOIN keyword_days eve
        ON {null_safe_join_condition(KEYWORD_KEY, "d", "eve")} AND eve.report_date = d.report_date - 1
    WHERE d.bid > 0 AND d.impressions > eve.impressions
), centred AS (
    SELECT {KEYWORD_KEY}, x - avg(x) OVER w AS dx, y - avg(y) OVER w AS dy
    FROM observed WINDOW w AS (PARTITION BY {KEYWORD_KEY}) QUALIFY count(DISTINCT bid) OVER w >= 2
)
SELECT account_id, campaign_id, count(DISTINCT ({KEYWORD_KEY})) AS n_keywords,
    count(*) AS n_observations, round(sum(dx * dy) / sum(dx * dx), 8) AS elasticity
FROM centred GROUP BY 1, 2"""

BUDGET_PACING = f"""{_DAILY_SPEND_CTE}
SELECT account_id, campaign_id, count(*) AS n_days,
    count(*) FILTER (amount >= budget) AS n_at_budget, count(*) FILTER (amount = 0) AS n_idle,
    sum(amount)::DOUBLE AS total_spend, sum(budget)::DOUBLE AS total_budget,
    total_spend / total_budget AS utilization
FROM spent WHERE budget > 0 GROUP BY 1, 2"""

SPEND_ANOMALIES = f"""{_DAILY_SPEND_CTE}, usual AS (
    SELECT *, (amount * 100)::DOUBLE AS cents, median(cents) OVER w AS middle
    FROM spent WINDOW w AS (PARTITION BY account_id, campaign_id) QUALIFY count(*) OVER w >= 7
), spread AS (
    SELECT *, median(abs(cents - middle)) OVER (PARTITION BY account_id, campaign_id) AS deviation
    FROM usual
)
SELECT account_id, campaign_id, report_date, cents / 100 AS day_spend, middle / 100 AS median_spend,
    deviation / 100 AS mad, (cents - middle) / deviation AS score
FROM spread WHERE deviation > 0 AND abs(cents - middle) > 5 * deviation"""

# Campaigns eligible for budget reallocation. Their new budgets have no closed-form solution.
FUNDED_CAMPAIGNS = f"""{HISTORY_CTE}
SELECT account_id, campaign_id, daily_budget AS old_budget, sales / spend AS roas
FROM campaign_days SEMI JOIN current_rows USING (account_id, report_date)
WHERE lower(state) = 'enabled' AND daily_budget > 0 AND spend > 0 AND sales > 0"""
