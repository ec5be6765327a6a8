"""DuckDB reference queries for `plans.classes`."""

from bidloom.plans.common_sql import KEYWORD_KEY, LABELLED_CTE, exact, newest, over

_DISPLAY_COLUMNS = f"""{exact("spend")}::DOUBLE AS spend, {exact("sales")}::DOUBLE AS sales,
    {exact(over("clicks * 100", "impressions"), 1)}::DOUBLE AS ctr_pct,
    {exact(over("orders * 100", "clicks"), 1)}::DOUBLE AS cr_pct,
    {exact(over("spend * 100", "sales"), 1)}::DOUBLE AS acos_pct"""

CAMPAIGN_LABEL = (
    "CASE WHEN n_weak = 0 THEN 'good' WHEN n_strong = 0 THEN 'weak' ELSE 'medium' END"
)


def _backfill_name_sql(level: str) -> str:
    return f"""coalesce(k.{level}_name, (
        SELECT first(h.{level}_name ORDER BY h.report_date DESC, h.source_row DESC) FROM history h
        WHERE h.account_id = k.account_id AND h.{level}_id = k.{level}_id AND h.{level}_name != ''
    )) AS {level}_name"""


def _build_ranking_query(table: str, level: str, label: str, *order: str) -> str:
    order_by = ", ".join(f"{key} NULLS FIRST" for key in order)
    return f"""{CLASSES_CTE}
    SELECT * EXCLUDE ({level}_class),
        row_number() OVER (PARTITION BY account_id ORDER BY {order_by}) AS position
    FROM {table} WHERE {level}_class = '{label}'"""


# CTEs that classify keywords and campaigns.
CLASSES_CTE = f"""{LABELLED_CTE}, classed_days AS (
    SELECT * EXCLUDE (acos),
        {over("clicks", "impressions")} AS ctr, {over("orders", "clicks")} AS cr,
        {over("spend", "sales")} AS cost,
        clicks / nullif(impressions, 0) AS any_ctr, orders / nullif(clicks, 0) AS any_cr,
        spend / nullif(sales, 0) AS any_cost,
        CASE WHEN coalesce(ctr, 0) < 0.003 AND coalesce(cr, 0) < 0.05
              AND coalesce(impressions, 0) < 1000 AND coalesce(cost, 1) > 0.40 THEN 'weak'
             WHEN ctr >= 0.006 AND cr >= 0.15 AND impressions >= 3000 AND cost < 0.30 THEN 'strong'
             ELSE 'medium' END AS lenient_class,
        CASE WHEN any_ctr < 0.003 AND any_cr < 0.05 AND impressions < 1000 AND any_cost > 0.40
             THEN 'weak'
             WHEN any_ctr >= 0.006 AND any_cr >= 0.15 AND impressions >= 3000 AND any_cost < 0.30
             THEN 'strong' ELSE 'medium' END AS strict_class
    FROM keyword_days
), classed AS (
    SELECT * FROM classed_days {newest(KEYWORD_KEY)}
), campaigns AS (
    SELECT account_id, campaign_id, count(*) AS n_keywords,
        count(*) FILTER (lenient_class = 'weak') AS n_weak,
        count(*) FILTER (lenient_class = 'strong') AS n_strong,
        {CAMPAIGN_LABEL} AS campaign_class
    FROM classed GROUP BY 1, 2
), class_sizes AS (
    SELECT account_id, 'keyword' AS level, lenient_class AS label, count(*) AS n
    FROM classed GROUP BY ALL
    UNION ALL
    SELECT account_id, 'campaign', campaign_class, count(*) FROM campaigns GROUP BY ALL
), detail AS (
    SELECT {KEYWORD_KEY}, {_backfill_name_sql("campaign")}, {_backfill_name_sql("ad_group")},
        keyword_text, match_type, state, report_date, impressions, clicks, orders, {_DISPLAY_COLUMNS},
        strict_class AS keyword_class
    FROM classed k
), scorecard AS (
    SELECT account_id, campaign_id, campaign_name, count(*) AS n_keywords,
        count(*) FILTER (keyword_class = 'weak') AS n_weak,
        count(*) FILTER (keyword_class = 'strong') AS n_strong,
        coalesce(sum(impressions), 0)::BIGINT AS total_impressions,
        coalesce(sum(clicks), 0)::BIGINT AS total_clicks,
        coalesce(sum(orders), 0)::BIGINT AS total_orders,
        coalesce(sum({exact("spend")}), 0)::DOUBLE AS total_spend,
        coalesce(sum({exact("sales")}), 0)::DOUBLE AS total_sales,
        {exact(over("total_spend * 100", "total_sales"), 1)}::DOUBLE AS acos_pct,
        {CAMPAIGN_LABEL} AS campaign_class
    FROM detail GROUP BY 1, 2, 3
)"""

KEYWORD_CLASSES = f"""{CLASSES_CTE}
SELECT {KEYWORD_KEY}, report_date, ctr, cr, cost AS acos, lenient_class, strict_class FROM classed"""

CLASS_SUMMARY = f"""{CLASSES_CTE}
SELECT *, n * 100 / sum(n) OVER (PARTITION BY account_id, level) AS pct FROM class_sizes"""

KEYWORD_CLASS_COUNTS = f"""{CLASSES_CTE}
SELECT account_id, label, n FROM class_sizes WHERE level = 'keyword'"""

CAMPAIGN_CLASS_COUNTS = f"""{CLASSES_CTE}
SELECT account_id, label, n FROM class_sizes WHERE level = 'campaign'"""

KEYWORD_CLASS_LENIENT = (
    f"{CLASSES_CTE} SELECT {KEYWORD_KEY}, lenient_class AS keyword_class FROM classed"
)
KEYWORD_CLASS_STRICT = (
    f"{CLASSES_CTE} SELECT {KEYWORD_KEY}, strict_class AS keyword_class FROM classed"
)
CAMPAIGN_CLASS = f"{CLASSES_CTE} SELECT * FROM campaigns"
DISPLAY_METRICS = f"{CLASSES_CTE} SELECT account_id, report_date, source_row, {_DISPLAY_COLUMNS} FROM history"
BACKFILL_CAMPAIGN_NAME = (
    f"{CLASSES_CTE} SELECT {KEYWORD_KEY}, campaign_name FROM detail"
)
BACKFILL_AD_GROUP_NAME = (
    f"{CLASSES_CTE} SELECT {KEYWORD_KEY}, ad_group_name FROM detail"
)
KEYWORD_DETAIL = f"{CLASSES_CTE} SELECT * FROM detail"
CAMPAIGN_SCORECARD = f"{CLASSES_CTE} SELECT * FROM scorecard"

_KEYWORD_IDS = ("campaign_id", "ad_group_id", "keyword_id")
_CAMPAIGN_COLUMNS = ("campaign_id", "campaign_name")

WEAK_KEYWORDS = _build_ranking_query(
    "detail", "keyword", "weak", "campaign_name", "ad_group_name", *_KEYWORD_IDS
)
STRONG_KEYWORDS = _build_ranking_query(
    "detail", "keyword", "strong", "acos_pct", *_KEYWORD_IDS
)
GOOD_CAMPAIGNS = _build_ranking_query(
    "scorecard", "campaign", "good", "acos_pct", *_CAMPAIGN_COLUMNS
)
WEAK_CAMPAIGNS = _build_ranking_query(
    "scorecard", "campaign", "weak", "acos_pct DESC", *_CAMPAIGN_COLUMNS
)
