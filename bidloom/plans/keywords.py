"""Queries for keyword text analysis."""

from pyspark.sql import DataFrame, SparkSession

from bidloom.operators import keywords, sketches
from bidloom.sources.tables import ad_history, read_latest_exports


def keyword_ngram_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metrics by unigram and bigram to find terms worth adding or blocking."""
    return keywords.compute_keyword_ngram_performance(ad_history(spark, data_dir))


def duplicate_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keywords duplicated across ad groups, where an account bids against itself."""
    return keywords.find_duplicate_keywords(read_latest_exports(spark, data_dir))


def exact_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find broad- or phrase-match terms that convert at low ACoS but lack an exact keyword."""
    return keywords.exact_match_candidates(read_latest_exports(spark, data_dir))


def negative_keyword_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keywords blocked by a negative keyword in the same ad group."""
    return keywords.negative_keyword_conflicts(read_latest_exports(spark, data_dir))


def near_duplicate_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keyword text pairs within an account whose word sets have high Jaccard similarity."""
    return keywords.find_near_duplicate_keywords(ad_history(spark, data_dir))


def campaign_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group campaigns into connected components linked by shared keywords."""
    return keywords.group_overlapping_campaigns(ad_history(spark, data_dir))


def approx_distinct_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of keywords and texts with impressions, per week and overall."""
    return sketches.estimate_distinct_keywords(ad_history(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent words in keywords with spend but no orders."""
    return sketches.find_frequent_non_converting_words(ad_history(spark, data_dir))
