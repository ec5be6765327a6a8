"""DuckDB reference queries that compute exact results for `plans.keywords`."""

from bidloom.plans.common_sql import (
    HISTORY_CTE,
    PHRASE,
    METRIC_SUMS,
    WORDS,
    newest,
    over,
)

KEYWORD_NGRAM_PERFORMANCE = f"""{HISTORY_CTE}, terms AS (
    SELECT *, unnest(list_distinct(
        words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])) AS term
    FROM (SELECT *, {WORDS} AS words FROM keywords)
), summed AS (
    SELECT account_id, term, len(string_split(term, ' '))::INT AS n_words,
        count(*) AS n_keywords, {METRIC_SUMS}
    FROM terms GROUP BY 1, 2
)
SELECT *, {over("spend", "sales")} AS acos FROM summed"""

_CURRENT_BIDS_CTE = f"""{HISTORY_CTE}, bids AS (
    SELECT * REPLACE (lower(match_type) AS match_type), {PHRASE} AS phrase FROM current_rows
    WHERE entity = 'Keyword' AND ad_group_id IS NOT NULL AND keyword_id IS NOT NULL
    {newest("account_id, keyword_id")}
)"""

EXACT_MATCH_CANDIDATES = f"""{_CURRENT_BIDS_CTE}, summed AS (
    SELECT account_id, phrase, count(*) AS n_keywords, {METRIC_SUMS}
    FROM bids ANTI JOIN (FROM bids WHERE match_type = 'exact') USING (account_id, phrase)
    WHERE phrase != '' AND match_type IN ('broad', 'phrase') GROUP BY 1, 2
)
SELECT *, {over("spend", "sales")} AS acos FROM summed WHERE orders >= 3 AND acos < 0.30"""

DUPLICATE_KEYWORDS = f"""{_CURRENT_BIDS_CTE}
SELECT account_id, phrase, match_type, count(*) AS n_keywords,
    count(DISTINCT ad_group_id) AS n_ad_groups, count(DISTINCT campaign_id) AS n_campaigns,
    coalesce(sum(spend), 0) AS spend,
    first(keyword_id ORDER BY coalesce(orders, 0) DESC, keyword_id) AS best_keyword_id
FROM bids WHERE phrase != '' GROUP BY 1, 2, 3 HAVING n_ad_groups >= 2"""

NEGATIVE_KEYWORD_CONFLICTS = f"""{HISTORY_CTE}, live AS (
    SELECT *, {PHRASE} AS phrase FROM current_rows WHERE lower(state) = 'enabled' AND phrase != ''
)
SELECT account_id, report_date, k.source_row AS keyword_row, n.source_row AS negative_row,
    campaign_id, ad_group_id, k.keyword_id, k.keyword_text, n.keyword_text AS negative_text,
    k.impressions
FROM live k JOIN live n USING (account_id, report_date, campaign_id, ad_group_id)
WHERE k.entity = 'Keyword' AND n.entity = 'Negative Keyword' AND CASE lower(n.match_type)
    WHEN 'negative exact' THEN k.phrase = n.phrase
    WHEN 'negative phrase' THEN contains(' ' || k.phrase || ' ', ' ' || n.phrase || ' ') END"""

NEAR_DUPLICATE_KEYWORDS = f"""{HISTORY_CTE}, phrases AS (
    SELECT DISTINCT account_id, {PHRASE} AS phrase FROM history
    WHERE entity = 'Keyword' AND phrase != ''
), members AS (
    SELECT account_id, phrase, len(words) AS size, unnest(words) AS word
    FROM (SELECT *, list_distinct(string_split(phrase, ' ')) AS words FROM phrases)
)
SELECT account_id, a.phrase AS phrase_a, b.phrase AS phrase_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b USING (account_id, word) WHERE a.phrase < b.phrase
GROUP BY account_id, a.phrase, b.phrase, a.size, b.size HAVING similarity >= 0.75"""

CAMPAIGN_OVERLAP_GROUPS = f"""{HISTORY_CTE}, uses AS (
    SELECT DISTINCT account_id, campaign_id, nullif({PHRASE}, '') AS phrase FROM history
    WHERE entity = 'Keyword' AND campaign_id IS NOT NULL
), links AS (
    SELECT DISTINCT account_id, a.campaign_id AS reached, b.campaign_id AS neighbour
    FROM uses a JOIN uses b USING (account_id, phrase)
), reach AS (
    SELECT account_id, campaign_id, campaign_id AS reached FROM uses
    UNION
    SELECT account_id, campaign_id, neighbour FROM reach JOIN links USING (account_id, reached)
)
SELECT account_id, campaign_id, min(reached) AS group_id, count(*) AS group_size
FROM reach GROUP BY 1, 2"""

APPROX_FREQUENT_WORDS = f"""{HISTORY_CTE}
SELECT word, count(*) AS n_rows, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM (
    SELECT unnest(list_distinct({WORDS})) AS word FROM history
    WHERE entity = 'Keyword' AND spend > 0 AND coalesce(orders, 0) = 0
)
GROUP BY word QUALIFY n_rows * 200 >= n_total"""
