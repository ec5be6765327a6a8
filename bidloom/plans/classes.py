"""Queries that classify keywords and campaigns and list the members of each class."""

from pyspark.sql import DataFrame, SparkSession

from bidloom.operators import classes, worklists
from bidloom.operators.metrics import nullify_non_finite, with_display_metrics
from bidloom.schema import KEYWORD_KEY, MONEY_METRICS, ROW_KEY
from bidloom.sources.tables import ad_history


def keyword_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each keyword's latest row as weak, medium or strong (lenient and strict rules)."""
    return classes.keyword_classes(ad_history(spark, data_dir))


def keyword_class_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's lenient class, used in summaries. No traffic counts as weak."""
    classified = keyword_classes(spark, data_dir)
    return classified.selectExpr(*KEYWORD_KEY, "lenient_class AS keyword_class")


def keyword_class_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's strict class, used in worklists. No traffic counts as medium."""
    classified = keyword_classes(spark, data_dir)
    return classified.selectExpr(*KEYWORD_KEY, "strict_class AS keyword_class")


def campaign_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each campaign as good, weak or medium from its weak and strong keyword counts."""
    return classes.classify_campaigns(keyword_classes(spark, data_dir))


def _get_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return classes.unpivot_class_counts(
        classes.count_classes_by_account(campaign_class(spark, data_dir))
    )


def keyword_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keywords per account and class."""
    return _get_class_counts(spark, data_dir).filter("level = 'keyword'").drop("level")


def campaign_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count campaigns per account and class."""
    return _get_class_counts(spark, data_dir).filter("level = 'campaign'").drop("level")


def class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of keywords and campaigns in each class, per account."""
    return classes.class_summary(keyword_classes(spark, data_dir))


def display_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's amounts rounded to cents and ratios as percentages to one decimal place."""
    display_df = with_display_metrics(nullify_non_finite(ad_history(spark, data_dir)))
    return display_df.select(*ROW_KEY, *MONEY_METRICS, "ctr_pct", "cr_pct", "acos_pct")


def backfill_campaign_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's campaign name, backfilled with the latest known name if missing."""
    keywords = worklists.named_keywords(ad_history(spark, data_dir), ["campaign"])
    return keywords.select(*KEYWORD_KEY, "campaign_name")


def backfill_ad_group_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's ad group name, backfilled with the latest known name if missing."""
    keywords = worklists.named_keywords(ad_history(spark, data_dir), ["ad_group"])
    return keywords.select(*KEYWORD_KEY, "ad_group_name")


def keyword_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one display row per keyword with its names, latest metrics, percentages and class."""
    return worklists.keyword_detail(
        worklists.named_keywords(ad_history(spark, data_dir))
    )


def campaign_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate keyword details into counts, totals, ACoS and class per campaign."""
    keywords = worklists.named_keywords(ad_history(spark, data_dir), ["campaign"])
    return worklists.campaign_scorecard(worklists.keyword_detail(keywords))


def weak_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each account's keywords that fail every threshold, ordered by campaign and ad group."""
    return worklists.weak_keywords(keyword_detail(spark, data_dir))


def strong_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each account's strong keywords by ascending ACoS."""
    return worklists.strong_keywords(keyword_detail(spark, data_dir))


def good_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each account's campaigns with no weak keywords by ascending ACoS."""
    return worklists.good_campaigns(campaign_scorecard(spark, data_dir))


def weak_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each account's campaigns with weak keywords and no strong ones by descending ACoS."""
    return worklists.weak_campaigns(campaign_scorecard(spark, data_dir))
