"""Keyword text analysis: n-gram performance, overlaps and negative keyword conflicts.

`snapshots` holds each account's current rows, as returned by `latest.get_latest_snapshots`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, concat, explode, expr, lower

from bidloom.functions.numbers import ratio
from bidloom.functions.rules import DEFAULT_RECOMMENDATION_THRESHOLDS
from bidloom.functions.text import is_one_of, phrase, words
from bidloom.operators.components import with_component
from bidloom.operators.joins import lookup
from bidloom.operators.latest import get_latest_keyword_state, newest
from bidloom.operators.metrics import from_cents, nullify_non_finite, to_cents, totals
from bidloom.operators.similarity import find_similar_phrases
from bidloom.runtime import checkpoint
from bidloom.schema import CAMPAIGN_KEY, MATCH_TYPES, METRICS, MONEY_METRICS


def _word_ngrams(length_sql: str) -> Column:
    """Return the distinct space-joined n-grams of `words`, where n is given by `length_sql`."""
    return expr(f"""array_distinct(transform(
        slice(words, 1, greatest(size(words) - {length_sql} + 1, 0)),
        (word, i) -> array_join(slice(words, i + 1, {length_sql}), ' ')))""")


def _get_distinct_phrases(history: DataFrame, *group_keys: str) -> DataFrame:
    """Return the distinct keyword phrases in each group.

    Keyword texts repeat daily, so they are deduplicated first. Without the checkpoint, the
    optimizer would remove that step as redundant and tokenize every row.
    """
    distinct_texts = (
        history.filter("entity = 'Keyword'")
        .select(*group_keys, "keyword_text")
        .distinct()
    )
    return (
        checkpoint(distinct_texts)
        .select(*group_keys, phrase("keyword_text").alias("phrase"))
        .distinct()
    )


def compute_keyword_ngram_performance(history: DataFrame) -> DataFrame:
    """Aggregate each account's latest keyword metrics by unigram and bigram."""
    terms = concat(array_distinct("words"), _word_ngrams("2"))
    return (
        to_cents(get_latest_keyword_state(history), *MONEY_METRICS)
        .withColumn("words", words("keyword_text"))
        .withColumn("term", explode(terms))
        .groupBy("account_id", "term")
        .agg(
            expr("if(contains(term, ' '), 2, 1) AS n_words"),
            expr("count(*) AS n_keywords"),
            *totals(*METRICS),
        )
        .withColumn("acos", ratio("spend", "sales"))
        .transform(from_cents, *MONEY_METRICS)
    )


def _get_current_keywords(snapshots: DataFrame) -> DataFrame:
    """Return deduplicated keywords with a non-empty `phrase` from the latest snapshots."""
    keywords = snapshots.filter(
        "entity = 'Keyword' AND ad_group_id IS NOT NULL AND keyword_id IS NOT NULL"
    )
    return (
        nullify_non_finite(newest(keywords, ["account_id", "keyword_id"]))
        .withColumns(
            {"phrase": phrase("keyword_text"), "match_type": lower("match_type")}
        )
        .filter("phrase != ''")
    )


def exact_match_candidates(
    snapshots: DataFrame,
    min_orders: int = 3,
    max_acos: float = DEFAULT_RECOMMENDATION_THRESHOLDS.star_acos,
) -> DataFrame:
    """Find phrases that convert at low ACOS on broad or phrase match but have no exact keyword."""
    return (
        to_cents(_get_current_keywords(snapshots), *MONEY_METRICS)
        .filter(is_one_of("match_type", MATCH_TYPES))
        .groupBy("account_id", "phrase")
        .agg(
            expr("bool_or(match_type = 'exact') AS has_exact"),
            expr("count(*) AS n_keywords"),
            *totals(*METRICS),
        )
        .withColumn("acos", ratio("spend", "sales"))
        .filter(f"NOT has_exact AND orders >= {min_orders} AND acos < {max_acos}")
        .drop("has_exact")
        .transform(from_cents, *MONEY_METRICS)
    )


def find_duplicate_keywords(snapshots: DataFrame) -> DataFrame:
    """Find phrases that an account targets with the same match type in multiple ad groups."""
    orders_desc_key = (
        "struct(-cast(coalesce(orders, 0) AS decimal(19, 0)) AS rank, keyword_id)"
    )
    return (
        _get_current_keywords(snapshots)
        .groupBy("account_id", "phrase", "match_type")
        .agg(
            expr("count(*) AS n_keywords"),
            expr("count(DISTINCT ad_group_id) AS n_ad_groups"),
            expr("count(DISTINCT campaign_id) AS n_campaigns"),
            *totals("spend"),
            expr(f"min({orders_desc_key}).keyword_id AS best_keyword_id"),
        )
        .filter("n_ad_groups > 1")
    )


def negative_keyword_conflicts(snapshots: DataFrame) -> DataFrame:
    """Pair each current keyword with the negative keywords in its ad group that block it.

    Keywords are exploded into n-grams of only the lengths found among their ad group's negatives.
    The n-gram is part of the join key, so only conflicting pairs are generated.
    """
    ad_group_key = [*CAMPAIGN_KEY, "ad_group_id"]
    enabled_keywords = checkpoint(
        snapshots.filter(
            "entity IN ('Keyword', 'Negative Keyword') AND lower(state) = 'enabled'"
        ).select(
            *ad_group_key,
            "report_date",
            "source_row",
            "entity",
            "keyword_id",
            "keyword_text",
            "impressions",
            lower("match_type").alias("match_type"),
            words("keyword_text").alias("words"),
        )
    ).filter("size(words) > 0")
    negatives = enabled_keywords.filter(
        "entity = 'Negative Keyword' AND match_type IN ('negative exact', 'negative phrase')"
    ).selectExpr(
        *ad_group_key,
        "match_type = 'negative exact' AS exact",
        "size(words) AS length",
        "array_join(words, ' ') AS run",
        "source_row AS negative_row",
        "keyword_text AS negative_text",
    )
    negative_lengths = negatives.select(*ad_group_key, "exact", "length").distinct()
    ngrams = (
        lookup(
            enabled_keywords.filter("entity = 'Keyword'"),
            negative_lengths,
            ad_group_key,
            "inner",
        )
        .filter("NOT exact OR length = size(words)")
        .withColumn("run", explode(_word_ngrams("length")))
    )
    return lookup(
        ngrams, negatives.drop("length"), [*ad_group_key, "exact", "run"], "inner"
    ).selectExpr(
        "account_id",
        "report_date",
        "source_row AS keyword_row",
        "negative_row",
        "campaign_id",
        "ad_group_id",
        "keyword_id",
        "keyword_text",
        "negative_text",
        "impressions",
    )


def find_near_duplicate_keywords(
    history: DataFrame, threshold: float = 0.75
) -> DataFrame:
    """Find pairs of keyword phrases within an account whose word overlap meets `threshold`."""
    return find_similar_phrases(_get_distinct_phrases(history, "account_id"), threshold)


def group_overlapping_campaigns(history: DataFrame) -> DataFrame:
    """Group an account's campaigns that share a keyword phrase, directly or transitively.

    Campaigns sharing a phrase are linked only to the one with the smallest ID, not pairwise.
    """
    campaign_phrases = checkpoint(
        _get_distinct_phrases(history.filter("campaign_id IS NOT NULL"), *CAMPAIGN_KEY)
    )
    hub_campaigns = (
        campaign_phrases.filter("phrase != ''")
        .groupBy("account_id", "phrase")
        .agg(expr("min(campaign_id) AS b"), expr("count(*) AS n_campaigns"))
        .filter("n_campaigns > 1")
    )
    edges = lookup(
        campaign_phrases, hub_campaigns, ["account_id", "phrase"], "inner"
    ).selectExpr("account_id", "campaign_id AS a", "b")
    campaigns = checkpoint(
        with_component(
            campaign_phrases.select(*CAMPAIGN_KEY).distinct(), "campaign_id", edges
        )
    )
    groups = campaigns.groupBy("account_id", "component").agg(
        expr("min(campaign_id) AS group_id"), expr("count(*) AS group_size")
    )
    return lookup(campaigns, groups, ["account_id", "component"]).drop("component")
