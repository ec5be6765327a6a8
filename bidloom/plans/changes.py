"""Queries that track entity changes across reports."""

from pyspark.sql import DataFrame, SparkSession

from bidloom.operators import changes, classes, trend
from bidloom.runtime import new_work_dir
from bidloom.sources.files import write_table
from bidloom.sources.tables import ad_history, read_export_sheets


def daily_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deltas of each keyword's cumulative metrics since its previous report."""
    return changes.daily_increments(ad_history(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive snapshots to find added or removed entities and changed settings."""
    return changes.snapshot_changes(ad_history(spark, data_dir))


def bid_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each keyword's bid and state, and return the written rows."""
    versions = changes.bid_versions(ad_history(spark, data_dir))
    return write_table(versions, output or new_work_dir(spark, "bid-versions"))


def class_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keywords and campaigns per class as of each report date."""
    return classes.class_trend(ad_history(spark, data_dir))


def recommendation_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between recommendations for keywords and targets."""
    return changes.recommendation_transitions(ad_history(spark, data_dir))


def recommendation_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length and spend of the current recommendation streak per keyword or target."""
    return changes.recommendation_streaks(ad_history(spark, data_dir))


def advice_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether bid recommendations were followed within a week and how many persisted."""
    return changes.advice_follow_through(ad_history(spark, data_dir))


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each restated sheet's entities and totals with the stored snapshot for its date."""
    return changes.compute_restatement_impact(
        *read_export_sheets(spark, data_dir), ad_history(spark, data_dir)
    )


def campaign_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's trailing 7 days with the prior 7 days, for each report date."""
    return trend.campaign_rolling_week(ad_history(spark, data_dir))


def monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum metric deltas per campaign and calendar month, handling resets of cumulative totals."""
    return trend.monthly_performance(ad_history(spark, data_dir))


def keyword_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group keywords into cohorts by first-seen week and measure time to first order."""
    return trend.keyword_cohorts(ad_history(spark, data_dir))
