"""DuckDB reference queries for `plans.advice`."""

from bidloom.plans.common_sql import (
    IS_BIDDABLE,
    LABELLED_CTE,
    RULES,
    first_matching_rule_sql,
)

_CAMPAIGN_WINDOW = "OVER (PARTITION BY account_id, report_date, campaign_id)"
_TRIAL_RULES = RULES | {
    "SUPERSTAR": f"""{IS_BIDDABLE} AND impressions >= 3000 AND ctr_calc >= 0.01 AND cr_calc >= 0.08
        AND acos_calc <= 0.40""",
    "HIGH_ACOS": "acos_calc > 0.50",
    "LOW_CR": "ctr_calc >= 0.0035 AND cr_calc < 0.05",
    "LOW_CTR": "impressions >= 1000 AND ctr_calc < 0.0035",
}

FAILING_CAMPAIGN_FILTER = f"""WHERE campaign_id IS NOT NULL
    QUALIFY bool_or(recommendation = 'REBUILD_CAMPAIGN') {_CAMPAIGN_WINDOW}"""
CLEAN_CAMPAIGN_FILTER = f"""WHERE campaign_id IS NOT NULL
    QUALIFY bool_and(recommendation IN ('NORMAL', 'SKIP')) {_CAMPAIGN_WINDOW}"""

AD_RATIOS = f"{LABELLED_CTE} SELECT * FROM rated"
RECOMMENDATIONS = f"{LABELLED_CTE} SELECT * FROM labelled"
RULE_REBUILD_CAMPAIGN = f"{RECOMMENDATIONS} WHERE {RULES['REBUILD_CAMPAIGN']}"
RULE_NOT_BIDDABLE = f"{RECOMMENDATIONS} WHERE {RULES['SKIP']}"
RULE_SUPERSTAR = f"{RECOMMENDATIONS} WHERE {RULES['SUPERSTAR']}"
RULE_HIGH_ACOS = f"{RECOMMENDATIONS} WHERE {RULES['HIGH_ACOS']}"
RULE_LOW_CR = f"{RECOMMENDATIONS} WHERE {RULES['LOW_CR']}"
RULE_LOW_CTR = f"{RECOMMENDATIONS} WHERE {RULES['LOW_CTR']}"
RULE_NO_IMPRESSIONS = f"{RECOMMENDATIONS} WHERE {RULES['NO_IMPRESSIONS']}"
RULE_LOW_IMPRESSIONS = f"{RECOMMENDATIONS} WHERE {RULES['LOW_IMPRESSIONS']}"
SUPERSTAR_TARGETS = RULE_SUPERSTAR
FAILING_CAMPAIGN_FAMILIES = f"{RECOMMENDATIONS} {FAILING_CAMPAIGN_FILTER}"
CLEAN_CAMPAIGN_FAMILIES = f"{RECOMMENDATIONS} {CLEAN_CAMPAIGN_FILTER}"

CLEAN_CAMPAIGN_IDS = f"""{LABELLED_CTE}
SELECT account_id, report_date, campaign_id FROM labelled WHERE campaign_id IS NOT NULL
EXCEPT
SELECT account_id, report_date, campaign_id FROM labelled
WHERE recommendation NOT IN ('NORMAL', 'SKIP')"""

RECOMMENDATION_COUNTS = f"""{LABELLED_CTE}
SELECT account_id, report_date, recommendation, count(*) AS n,
    row_number() OVER (
        PARTITION BY account_id, report_date ORDER BY count(*) DESC, recommendation
    )::INT AS position
FROM labelled GROUP BY 1, 2, 3"""

RULE_HITS = LABELLED_CTE + " UNION ALL ".join(
    f"""
    SELECT account_id, '{label}' AS rule_name, recommendation AS winner, count(*) AS n_rows
    FROM labelled WHERE {condition} GROUP BY ALL"""
    for label, condition in RULES.items()
)

THRESHOLD_WHAT_IF = f"""{LABELLED_CTE}
SELECT account_id, recommendation AS current_label, {first_matching_rule_sql(_TRIAL_RULES)} AS trial_label,
    count(*) AS n_rows, count(*) FILTER (report_date = newest) AS n_newest
FROM (SELECT *, max(report_date) OVER (PARTITION BY account_id) AS newest FROM labelled)
GROUP BY 1, 2, 3"""
