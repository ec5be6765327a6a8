"""Shared DuckDB SQL fragments and helpers for the other `*_sql` modules.

The SQL is a straightforward reference implementation. It shares no optimizations or constants
with the Spark code, so the two can be validated against each other.
"""

UPLOAD_FIELDS = (
    """product entity operation campaign_id ad_group_id portfolio_id ad_id keyword_id
    product_targeting_id campaign_name ad_group_name start_date end_date targeting_type state
    daily_budget sku ad_group_default_bid bid keyword_text match_type bidding_strategy placement
    percentage product_targeting_expression""".split()
)
REPORTED_FIELDS = (
    """impressions clicks click_through_rate spend sales orders units conversion_rate
    acos cpc roas date""".split()
)
FIELDS = UPLOAD_FIELDS + REPORTED_FIELDS
DOUBLE_FIELDS = (
    """daily_budget ad_group_default_bid bid percentage click_through_rate spend sales
    conversion_rate acos cpc roas""".split()
)
COUNT_FIELDS = ["impressions", "clicks", "orders", "units"]
ID_FIELDS = [name for name in FIELDS if name.endswith("_id")]

ENTITY = (
    "account_id, entity, campaign_id, ad_group_id, keyword_id, product_targeting_id"
)
KEYWORD_KEY = "account_id, campaign_id, ad_group_id, keyword_id"
IS_BIDDABLE = "entity IN ('Keyword', 'Product Targeting')"
IS_KNOWN_ENTITY = """entity IN ('Campaign', 'Bidding Adjustment', 'Ad Group', 'Keyword',
    'Negative Keyword', 'Product Ad', 'Product Targeting')"""
ENTITY_ID_EXPR = """CASE WHEN entity = 'Ad Group' THEN ad_group_id
    WHEN entity IN ('Keyword', 'Negative Keyword') THEN keyword_id
    WHEN entity = 'Product Ad' THEN ad_id
    WHEN entity = 'Product Targeting' THEN product_targeting_id ELSE campaign_id END"""
WORDS = r"regexp_extract_all(lower(keyword_text), '[^\t-\r\x{85}\p{Z}]+')"
PHRASE = f"array_to_string({WORDS}, ' ')"


def newest(keys: str) -> str:
    """Build a QUALIFY clause that keeps the latest row per key."""
    order_by = "report_date DESC, source_row DESC"
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1"


def null_safe_join_condition(keys: str, left: str, right: str) -> str:
    """Build a null-safe equality condition on the join keys."""
    return " AND ".join(
        f"{left}.{k} IS NOT DISTINCT FROM {right}.{k}" for k in keys.split(", ")
    )


def exact(expr: str, scale: int = 2) -> str:
    """Build SQL that casts a double to DECIMAL(30, 8), then rounds it to `scale` places."""
    return f"round(({expr})::DECIMAL(30, 8), {scale})"


def over(numerator: str, denominator: str) -> str:
    """Build SQL that divides as doubles, returning null unless the denominator is positive."""
    return f"CASE WHEN {denominator} > 0 THEN ({numerator})::DOUBLE / ({denominator})::DOUBLE END"


def parse_date_sql(expr: str) -> str:
    """Build SQL that parses a YYYYMMDD string as a date, returning null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') AND {expr} >= '0001'
        THEN try_strptime({expr}, '%Y%m%d')::DATE END"""


METRIC_SUMS = f"""coalesce(sum(impressions), 0)::BIGINT AS impressions,
    coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(orders), 0)::BIGINT AS orders,
    coalesce(sum({exact("spend")}), 0)::DOUBLE AS spend,
    coalesce(sum({exact("sales")}), 0)::DOUBLE AS sales"""

# Shared CTEs over the history table. Queries can append more CTEs or select from these directly.
HISTORY_CTE = f"""
WITH RECURSIVE history AS (
    SELECT * EXCLUDE (loaded_at)
        REPLACE ({", ".join(f"CASE WHEN isfinite({c}) THEN {c} END AS {c}" for c in DOUBLE_FIELDS)})
    FROM ad_history
), current_rows AS (
    SELECT * FROM history QUALIFY report_date = max(report_date) OVER (PARTITION BY account_id)
), keyword_rows AS (
    SELECT * FROM history WHERE {IS_BIDDABLE} AND keyword_id IS NOT NULL
), keyword_days AS (
    SELECT * FROM keyword_rows {newest(f"{KEYWORD_KEY}, report_date")}
), keywords AS (
    SELECT * FROM keyword_rows {newest(KEYWORD_KEY)}
), campaign_days AS (
    SELECT * FROM history WHERE entity = 'Campaign' AND campaign_id IS NOT NULL
    {newest("account_id, campaign_id, report_date")}
), rated AS (
    SELECT *, {over("clicks", "impressions")} AS ctr_calc, {over("orders", "clicks")} AS cr_calc,
        {over("spend", "sales")} AS acos_calc
    FROM history
)"""

RULES = {
    "REBUILD_CAMPAIGN": "entity = 'Campaign' AND clicks > 20 AND coalesce(orders, 0) = 0",
    "SKIP": f"NOT {IS_BIDDABLE}",
    "SUPERSTAR": f"""{IS_BIDDABLE} AND impressions >= 3000 AND ctr_calc >= 0.01 AND cr_calc >= 0.12
        AND acos_calc < 0.30""",
    "HIGH_ACOS": "acos_calc >= 0.40",
    "LOW_CR": "ctr_calc >= 0.003 AND cr_calc < 0.05",
    "LOW_CTR": "impressions >= 1000 AND ctr_calc < 0.003",
    "NO_IMPRESSIONS": "coalesce(impressions, 0) = 0",
    "LOW_IMPRESSIONS": "impressions BETWEEN 1 AND 999",
}


def first_matching_rule_sql(rules: dict[str, str]) -> str:
    """Build a CASE expression that returns the first matching rule's label, or 'NORMAL'."""
    branches = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in rules.items()
    )
    return f"CASE {branches} ELSE 'NORMAL' END"


LABELLED_CTE = f"""{HISTORY_CTE}, labelled AS (
    SELECT *, {first_matching_rule_sql(RULES)} AS recommendation FROM rated
), current_labelled AS (
    SELECT * FROM labelled QUALIFY report_date = max(report_date) OVER (PARTITION BY account_id)
)"""
