"""DuckDB reference queries for the `plans.reports` results that need no workbook parsing."""

from bidloom.plans.advice_sql import CLEAN_CAMPAIGN_FILTER, FAILING_CAMPAIGN_FILTER
from bidloom.plans.classes_sql import CLASSES_CTE
from bidloom.plans.common_sql import HISTORY_CTE

TREND_TOTALS = """account_id, report_date,
    coalesce(sum(spend), 0) AS total_spend, coalesce(sum(sales), 0) AS total_sales,
    coalesce(sum(clicks), 0)::BIGINT AS total_clicks,
    coalesce(sum(orders), 0)::BIGINT AS total_orders"""

_TABLES = {
    "recommendations": "current_labelled",
    "failing_campaign_families": f"current_labelled {FAILING_CAMPAIGN_FILTER}",
    "clean_campaign_families": f"current_labelled {CLEAN_CAMPAIGN_FILTER}",
    "superstar_targets": "current_labelled WHERE recommendation = 'SUPERSTAR'",
    "good_campaigns": "scorecard WHERE campaign_class = 'good'",
    "weak_campaigns": "scorecard WHERE campaign_class = 'weak'",
    "strong_keywords": "detail WHERE keyword_class = 'strong'",
    "weak_keywords": "detail WHERE keyword_class = 'weak'",
    "daily_trend": f"(SELECT {TREND_TOTALS} FROM history WHERE entity = 'Campaign' GROUP BY 1, 2)",
    "class_summary": "class_sizes",
}

DAILY_TREND = f"""{HISTORY_CTE}
SELECT {TREND_TOTALS}, max(report_date) OVER (PARTITION BY account_id) AS latest_date
FROM history WHERE entity = 'Campaign' GROUP BY 1, 2"""

LATEST_REPORT_DATE = """
SELECT account_id, max(report_date) AS latest_date
FROM ad_history WHERE entity = 'Campaign' GROUP BY 1"""

REPORT_BUNDLE = CLASSES_CTE + " UNION ALL ".join(
    f"""
    SELECT account_id, {position} AS position, '{name}' AS table_name, count(*) AS n_rows,
        {"count(DISTINCT campaign_id)" if position <= 8 else "NULL"} AS n_campaigns
    FROM (SELECT * FROM {source_sql}) GROUP BY account_id"""
    for position, (name, source_sql) in enumerate(_TABLES.items(), start=1)
)

REPORT_COUNTS = f"""
WITH contents AS ({REPORT_BUNDLE})
SELECT account_id, table_name || '_rows' AS metric, n_rows AS n FROM contents
UNION ALL
SELECT account_id, replace(table_name, '_families', 's'), n_campaigns
FROM contents WHERE table_name LIKE '%families'"""
