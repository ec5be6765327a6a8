"""DuckDB SQL for the final results of the `plans.streams` queries that do not parse workbooks."""

from bidloom.plans.classes_sql import CLASSES_CTE
from bidloom.plans.common_sql import ENTITY, HISTORY_CTE, RULES, newest
from bidloom.plans.exports_sql import SHEETS_CTE
from bidloom.plans.reports_sql import TREND_TOTALS
from bidloom.plans.uploads_sql import AMOUNT_PATTERN, UPLOADS_CTE

STREAM_DAILY_TREND = f"""{SHEETS_CTE}
SELECT {TREND_TOTALS} FROM updated WHERE entity = 'Campaign' GROUP BY 1, 2"""

STREAM_LATEST_STATE = f"""{HISTORY_CTE}
SELECT {ENTITY}, report_date, source_row, state, bid, impressions, clicks, orders, spend, sales,
    min(report_date) OVER w AS first_date, count(*) OVER w AS n_rows
FROM history WINDOW w AS (PARTITION BY {ENTITY}) {newest(ENTITY)}"""

STREAM_CLASS_SUMMARY = f"{CLASSES_CTE} SELECT * FROM class_sizes"

STREAM_REBUILD_ALERTS = f"""
SELECT DISTINCT account_id, campaign_id, date_trunc('week', report_date)::DATE AS week_start,
    'REBUILD_CAMPAIGN' AS recommendation
FROM ad_history WHERE campaign_id IS NOT NULL AND {RULES["REBUILD_CAMPAIGN"]}"""

STREAM_UPLOAD_CONFIRMATION = f"""{UPLOADS_CTE}, requests AS (
    SELECT upload_id, source_row, account_id, keyword_id, submitted_at::DATE AS day,
        try_cast(bid AS DOUBLE) AS requested_bid
    FROM uploads WHERE entity = 'Keyword' AND operation = 'update'
        AND regexp_full_match(keyword_id, '[0-9]+') AND regexp_full_match(bid, {AMOUNT_PATTERN})
)
SELECT upload_id, r.source_row, r.account_id, r.keyword_id, requested_bid,
    min(h.report_date) AS confirmed_date, (min(h.report_date) - day)::INT AS days_to_confirm
FROM requests r LEFT JOIN history h ON h.entity = 'Keyword' AND h.account_id = r.account_id
    AND h.keyword_id = r.keyword_id AND abs(h.bid - requested_bid) < 0.001
    AND h.report_date - day BETWEEN 1 AND 7
GROUP BY 1, 2, 3, 4, 5, day"""
