"""Queries on bids and budgets."""

from pyspark.sql import DataFrame, SparkSession

from bidloom.jobs.uploads import write_bid_sheets
from bidloom.models import elasticity
from bidloom.models.bidding import optimize_bids
from bidloom.operators import bids, budgets
from bidloom.runtime import new_work_dir
from bidloom.sources.tables import ad_history, read_latest_exports


def effective_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bid for each keyword and target row, falling back to the ad group default."""
    return bids.effective_bids(ad_history(spark, data_dir))


def bid_change_sheet(
    spark: SparkSession, data_dir: str, output: str | None = None, step: float = 0.10
) -> DataFrame:
    """Write upload sheets that raise SUPERSTAR and lower HIGH_ACOS bids, and return the changes."""
    changes = bids.compute_bid_changes(
        read_latest_exports(spark, data_dir), ad_history(spark, data_dir), step
    )
    return write_bid_sheets(changes, output or new_work_dir(spark, "bid-sheets"))


def bid_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare clicks, spend and sales in the week before and the week after each bid change."""
    return bids.bid_change_effect(ad_history(spark, data_dir))


def bid_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elasticity of daily impressions with respect to keyword bids, per campaign."""
    return elasticity.bid_elasticity(ad_history(spark, data_dir))


def bid_optimization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bids that maximize expected sales, subject to each budget and a 40% ACoS cap."""
    return optimize_bids(ad_history(spark, data_dir))


def budget_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days on which each campaign exhausted its daily budget or had no spend."""
    return budgets.budget_pacing(ad_history(spark, data_dir))


def budget_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate each account's daily budget toward campaigns with a higher return on ad spend."""
    return budgets.reallocate_budgets(read_latest_exports(spark, data_dir))


def spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a campaign's spend is an outlier relative to its median daily spend."""
    return budgets.spend_anomalies(ad_history(spark, data_dir))
