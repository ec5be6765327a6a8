"""Queries that assign recommendations to ad history rows, then filter or aggregate by them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bidloom.functions.rules import (
    DEFAULT_RECOMMENDATION_THRESHOLDS,
    GROWTH_RECOMMENDATION_THRESHOLDS,
    NO_ACTION_LABELS,
    RecommendationThresholds,
)
from bidloom.operators import advice, sketches
from bidloom.sources.tables import ad_history, read_latest_exports


def ad_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add click-through rate, conversion rate and advertising cost of sales (ACoS) to each row."""
    return advice.compute_ad_ratios(ad_history(spark, data_dir))


def recommendations(
    spark: SparkSession,
    data_dir: str,
    limits: RecommendationThresholds = DEFAULT_RECOMMENDATION_THRESHOLDS,
) -> DataFrame:
    """Return each row with its ratios and highest-priority matching recommendation."""
    return advice.recommend(ad_history(spark, data_dir), limits)


def rule_rebuild_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaign rows with over 20 clicks and no orders (action: rebuild the campaign)."""
    return advice.filter_by_rule(ad_history(spark, data_dir), "REBUILD_CAMPAIGN")


def rule_not_biddable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-biddable rows, which get no keyword recommendation."""
    return advice.filter_by_rule(ad_history(spark, data_dir), "SKIP")


def rule_high_acos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with an ACoS of 40% or more (action: lower the bid)."""
    return advice.filter_by_rule(ad_history(spark, data_dir), "HIGH_ACOS")


def rule_low_cr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with clicks but a low conversion rate (action: check the price or listing)."""
    return advice.filter_by_rule(ad_history(spark, data_dir), "LOW_CR")


def rule_low_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with many impressions but a low CTR (action: change the main image)."""
    return advice.filter_by_rule(ad_history(spark, data_dir), "LOW_CTR")


def rule_no_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with no impressions (action: change the keyword)."""
    return advice.filter_by_rule(ad_history(spark, data_dir), "NO_IMPRESSIONS")


def rule_low_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with fewer than 1,000 impressions (action: refine the keyword)."""
    return advice.filter_by_rule(ad_history(spark, data_dir), "LOW_IMPRESSIONS")


def superstar_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top-performing keywords and product targets (action: raise the bid)."""
    return advice.filter_by_rule(ad_history(spark, data_dir), "SUPERSTAR")


def failing_campaign_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows belonging to campaigns with over 20 clicks and no orders."""
    return advice.failing_families(recommendations(spark, data_dir))


def clean_campaign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of campaigns with no rows requiring action, per snapshot."""
    return advice.find_healthy_campaign_ids(recommendations(spark, data_dir))


def clean_campaign_families(
    spark: SparkSession, data_dir: str, allowed: Sequence[str] = NO_ACTION_LABELS
) -> DataFrame:
    """Return all rows belonging to campaigns with no rows requiring action."""
    return advice.clean_families(recommendations(spark, data_dir), allowed)


def recommendation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per snapshot and recommendation, ranked by descending count."""
    return advice.count_recommendations(recommendations(spark, data_dir))


def rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rule's matches independently, grouped by the recommendation that took priority."""
    return advice.rule_hits(ad_history(spark, data_dir))


def threshold_what_if(
    spark: SparkSession,
    data_dir: str,
    current: RecommendationThresholds = DEFAULT_RECOMMENDATION_THRESHOLDS,
    trial: RecommendationThresholds = GROWTH_RECOMMENDATION_THRESHOLDS,
) -> DataFrame:
    """Count rows by their recommendations under the `current` and `trial` thresholds."""
    return advice.compare_thresholds(ad_history(spark, data_dir), current, trial)


def review_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Return a deterministic sample of five current rows per account and recommendation."""
    return sketches.sample_for_review(read_latest_exports(spark, data_dir), seed=seed)


def approx_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate CTR, conversion rate and ACoS quantiles per date, for evaluating thresholds."""
    return sketches.estimate_ratio_quantiles(ad_history(spark, data_dir))
