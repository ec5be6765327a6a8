"""DuckDB reference queries for `plans.changes`."""

from bidloom.plans.bidding_sql import EFFECTIVE_BIDS
from bidloom.plans.classes_sql import CAMPAIGN_LABEL, CLASSES_CTE
from bidloom.plans.common_sql import (
    IS_BIDDABLE,
    DOUBLE_FIELDS,
    ENTITY,
    HISTORY_CTE,
    KEYWORD_KEY,
    LABELLED_CTE,
    exact,
    newest,
    over,
    null_safe_join_condition,
)
from bidloom.plans.exports_sql import SHEETS_CTE

_CHANGED_FIELDS = ", ".join(
    f"CASE WHEN old.{name} IS DISTINCT FROM new.{name} THEN '{name}' END"
    for name in "ad_group_default_bid ad_group_name bid campaign_name daily_budget state".split()
)
_COALESCED_ENTITY_KEY = ", ".join(
    f"coalesce(new.{k}, old.{k}) AS {k}" for k in ENTITY.split(", ")
)
_TARGET_DAYS_CTE = f"""{LABELLED_CTE}, target_days AS (
    SELECT * FROM labelled WHERE {IS_BIDDABLE} {newest(f"{ENTITY}, report_date")}
)"""
_METRICS_ARRAY = f"""[impressions::VARCHAR, clicks::VARCHAR, orders::VARCHAR,
    {exact("spend")}::VARCHAR, {exact("sales")}::VARCHAR]::VARCHAR"""

DAILY_INCREMENTS = f"""{HISTORY_CTE}
SELECT {KEYWORD_KEY}, report_date, lag(report_date) OVER w AS previous_date,
    impressions - lag(impressions) OVER w AS new_impressions,
    clicks - lag(clicks) OVER w AS new_clicks, orders - lag(orders) OVER w AS new_orders,
    ({exact("spend")} - lag({exact("spend")}) OVER w)::DOUBLE AS new_spend,
    ({exact("sales")} - lag({exact("sales")}) OVER w)::DOUBLE AS new_sales,
    coalesce(new_impressions < 0, false) AS restarted
FROM keyword_days WINDOW w AS (PARTITION BY {KEYWORD_KEY} ORDER BY report_date)"""

SNAPSHOT_CHANGES = f"""{HISTORY_CTE}, steps AS (
    SELECT account_id, report_date AS later,
        lag(report_date) OVER (PARTITION BY account_id ORDER BY report_date) AS earlier
    FROM history GROUP BY account_id, report_date QUALIFY earlier IS NOT NULL
), tracked AS (
    SELECT * FROM history
    WHERE entity IN ('Campaign', 'Ad Group', 'Negative Keyword') OR {IS_BIDDABLE}
    {newest(f"{ENTITY}, report_date")}
), old AS (
    SELECT * FROM tracked JOIN steps USING (account_id) WHERE report_date = earlier
), new AS (
    SELECT * FROM tracked JOIN steps USING (account_id) WHERE report_date = later
)
SELECT {_COALESCED_ENTITY_KEY}, coalesce(new.later, old.later) AS report_date,
    coalesce(new.earlier, old.earlier) AS previous_date,
    CASE WHEN old.later IS NULL THEN 'added' WHEN new.later IS NULL THEN 'removed'
         ELSE 'changed' END AS change_type,
    CASE WHEN change_type = 'changed' THEN concat_ws(',', {_CHANGED_FIELDS}) END AS changed_fields
FROM old FULL JOIN new ON {null_safe_join_condition(f"{ENTITY}, later", "old", "new")}
WHERE changed_fields IS DISTINCT FROM ''"""

BID_VERSIONS = f"""{HISTORY_CTE}, marked AS (
    SELECT *, row_number() OVER w = 1 OR bid IS DISTINCT FROM lag(bid) OVER w
        OR state IS DISTINCT FROM lag(state) OVER w AS starts
    FROM keyword_days WINDOW w AS (PARTITION BY {KEYWORD_KEY} ORDER BY report_date)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY {KEYWORD_KEY} ORDER BY report_date)::INT AS version
    FROM marked
)
SELECT {KEYWORD_KEY}, version, min(report_date) AS valid_from,
    lead(min(report_date)) OVER (PARTITION BY {KEYWORD_KEY} ORDER BY version) AS valid_to,
    bid, state, count(*) AS n_reports
FROM numbered GROUP BY {KEYWORD_KEY}, version, bid, state"""

CLASS_TREND = f"""{CLASSES_CTE}, keywords_then AS (
    SELECT {KEYWORD_KEY}, day, arg_max(lenient_class, report_date) AS label
    FROM classed_days
    JOIN (SELECT DISTINCT account_id, report_date AS day FROM history) USING (account_id)
    WHERE report_date <= day GROUP BY ALL
), campaigns_then AS (
    SELECT account_id, campaign_id, day, count(*) FILTER (label = 'weak') AS n_weak,
        count(*) FILTER (label = 'strong') AS n_strong
    FROM keywords_then GROUP BY ALL
)
SELECT account_id, day AS report_date, 'keyword' AS level, label, count(*) AS n
FROM keywords_then GROUP BY ALL
UNION ALL
SELECT account_id, day, 'campaign', {CAMPAIGN_LABEL}, count(*) FROM campaigns_then GROUP BY ALL"""

RECOMMENDATION_TRANSITIONS = f"""{_TARGET_DAYS_CTE}, moves AS (
    SELECT {ENTITY}, recommendation AS to_label,
        lag(recommendation) OVER (PARTITION BY {ENTITY} ORDER BY report_date) AS from_label
    FROM target_days QUALIFY from_label IS NOT NULL
)
SELECT account_id, from_label, to_label, count(*) AS n_moves,
    count(DISTINCT ({ENTITY})) AS n_targets,
    count(*) / sum(count(*)) OVER (PARTITION BY account_id, from_label) AS share
FROM moves GROUP BY 1, 2, 3"""

RECOMMENDATION_STREAKS = f"""{_TARGET_DAYS_CTE}, streaks AS (
    SELECT * FROM target_days
    QUALIFY count(DISTINCT recommendation) OVER (
        PARTITION BY {ENTITY} ORDER BY report_date DESC) = 1
)
SELECT {ENTITY}, recommendation, min(report_date) AS since_date, max(report_date) AS last_date,
    count(*) AS n_reports,
    ({exact("last(spend ORDER BY report_date)")}
        - {exact("first(spend ORDER BY report_date)")})::DOUBLE AS spend_since
FROM streaks WHERE recommendation != 'NORMAL' GROUP BY {ENTITY}, recommendation"""

ADVICE_FOLLOW_THROUGH = f"""{_TARGET_DAYS_CTE}, priced AS (
    SELECT t.*, effective_bid FROM target_days t
    JOIN ({EFFECTIVE_BIDS}) USING (account_id, report_date, source_row)
), onsets AS (
    SELECT *, CASE recommendation WHEN 'SUPERSTAR' THEN 1 WHEN 'HIGH_ACOS' THEN -1 END AS advised
    FROM priced WINDOW w AS (PARTITION BY {ENTITY} ORDER BY report_date)
    QUALIFY recommendation IS DISTINCT FROM lag(recommendation) OVER w
), cases AS (
    SELECT c.account_id, c.recommendation, advised,
        list(sign(later.effective_bid - c.effective_bid)) AS moves,
        arg_max(later.recommendation, later.report_date) AS last_label
    FROM onsets c LEFT JOIN priced later
        ON {null_safe_join_condition(ENTITY, "c", "later")} AND later.report_date > c.report_date
        AND later.report_date <= c.report_date + 7
    WHERE advised IS NOT NULL GROUP BY 1, 2, 3, c.report_date, c.source_row
)
SELECT account_id, recommendation,
    CASE WHEN list_contains(moves, advised) THEN 'followed'
         WHEN list_contains(moves, -advised) THEN 'opposed'
         WHEN list_contains(moves, 0) THEN 'ignored' ELSE 'unobserved' END AS response,
    count(*) AS n_cases, count(*) FILTER (last_label = recommendation) AS n_same_advice
FROM cases GROUP BY 1, 2, 3"""

RESTATEMENT_IMPACT = f"""{SHEETS_CTE}, restating AS (
    SELECT * FROM conformed SEMI JOIN history USING (account_id, report_date)
), sides AS (
    SELECT *, 1 AS side FROM restating
    UNION ALL BY NAME
    SELECT *, -1 AS side FROM history
    JOIN (SELECT DISTINCT sheet_id, account_id, report_date FROM restating)
        USING (account_id, report_date)
), entities AS (
    SELECT sheet_id, report_date, {ENTITY},
        arg_max({_METRICS_ARRAY}, source_row) FILTER (side = -1) AS old,
        arg_max({_METRICS_ARRAY}, source_row) FILTER (side = 1) AS new,
        sum(side * {exact("spend")}) FILTER (entity = 'Campaign') AS spend,
        sum(side * {exact("sales")}) FILTER (entity = 'Campaign') AS sales
    FROM sides GROUP BY sheet_id, report_date, {ENTITY}
)
SELECT sheet_id, account_id, report_date,
    count(*) FILTER (old IS NULL) AS n_added, count(*) FILTER (new IS NULL) AS n_removed,
    count(*) FILTER (old != new) AS n_changed, count(*) FILTER (old = new) AS n_same,
    coalesce(sum(spend), 0)::DOUBLE AS spend_change, coalesce(sum(sales), 0)::DOUBLE AS sales_change
FROM entities GROUP BY 1, 2, 3"""

CAMPAIGN_ROLLING_WEEK = f"""{HISTORY_CTE}, running AS (
    SELECT account_id, campaign_id, report_date, {exact("spend")} AS spend,
        {exact("sales")} AS sales
    FROM campaign_days
)
SELECT d.account_id, d.campaign_id, d.report_date,
    (d.spend - w.spend)::DOUBLE AS week_spend, (d.sales - w.sales)::DOUBLE AS week_sales,
    (w.spend - p.spend)::DOUBLE AS prior_spend, (w.sales - p.sales)::DOUBLE AS prior_sales,
    {over("week_spend", "week_sales")} AS week_acos,
    {over("prior_spend", "prior_sales")} AS prior_acos
FROM running d
ASOF LEFT JOIN running w ON w.account_id = d.account_id AND w.campaign_id = d.campaign_id
    AND d.report_date - 7 >= w.report_date
ASOF LEFT JOIN running p ON p.account_id = d.account_id AND p.campaign_id = d.campaign_id
    AND d.report_date - 14 >= p.report_date"""

_MONTHLY_DELTAS = ", ".join(
    f"(sum(gain) FILTER (metric = '{name}'))::{'DOUBLE' if name in DOUBLE_FIELDS else 'BIGINT'} AS {name}"
    for name in ("impressions", "clicks", "orders", "spend", "sales")
)

MONTHLY_PERFORMANCE = f"""{HISTORY_CTE}, reports AS (
    SELECT account_id, campaign_id, report_date, year(report_date) AS year,
        impressions, clicks, orders, {exact("spend")} AS spend, {exact("sales")} AS sales,
        report_date = min(report_date) OVER (PARTITION BY account_id, campaign_id)
            AND report_date > first_report AS is_new
    FROM campaign_days
    JOIN (SELECT account_id, min(report_date) AS first_report FROM history GROUP BY 1)
        USING (account_id)
), known AS (
    SELECT *, lag(total) OVER w AS earlier, year > lag(year) OVER w AS opens_year
    FROM (UNPIVOT reports ON impressions, clicks, orders, spend, sales INTO NAME metric VALUE total)
    WINDOW w AS (PARTITION BY account_id, campaign_id, metric ORDER BY report_date)
), years AS (
    SELECT account_id, campaign_id, year, arg_max(total < earlier, metric) AS restarted
    FROM known WHERE opens_year AND metric IN ('clicks', 'impressions') GROUP BY ALL
), gains AS (
    SELECT account_id, campaign_id, report_date, metric,
        CASE WHEN is_new OR opens_year AND restarted THEN total ELSE total - earlier END AS gain
    FROM known LEFT JOIN years USING (account_id, campaign_id, year)
), summed AS (
    SELECT account_id, campaign_id, date_trunc('month', report_date)::DATE AS month,
        count(DISTINCT report_date) AS n_reports, {_MONTHLY_DELTAS}
    FROM reports LEFT JOIN gains USING (account_id, campaign_id, report_date) GROUP BY 1, 2, 3
)
SELECT *, {over("spend", "sales")} AS acos FROM summed"""

KEYWORD_COHORTS = f"""{HISTORY_CTE}, waits AS (
    SELECT account_id, date_trunc('week', min(report_date))::DATE AS cohort_week,
        min(report_date) FILTER (orders > 0) - min(report_date) AS wait
    FROM keyword_rows GROUP BY {KEYWORD_KEY}
)
SELECT account_id, cohort_week, count(*) AS n_keywords, count(wait) AS n_ordered,
    count(*) FILTER (wait <= 7) AS n_within_7_days,
    count(*) FILTER (wait <= 14) AS n_within_14_days, median(wait)::DOUBLE AS median_wait
FROM waits GROUP BY 1, 2"""
