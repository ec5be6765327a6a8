"""Queries that break down ad spend and performance."""

from pyspark.sql import DataFrame, SparkSession

from bidloom.operators import performance
from bidloom.sources.tables import ad_history


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up keyword and target metrics by ad group, campaign, portfolio and account per date."""
    return performance.hierarchy_rollup(ad_history(spark, data_dir))


def match_type_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube keyword metrics by match type, bidding strategy and state across all accounts."""
    return performance.match_type_cube(ad_history(spark, data_dir))


def sku_and_placement_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest metrics by SKU and by placement."""
    return performance.compute_sku_and_placement_performance(
        ad_history(spark, data_dir)
    )


def wasted_spend_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's five highest-spend keywords with no sales."""
    return performance.get_top_wasted_spend(ad_history(spark, data_dir))


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each account's keywords by spend and flag those making up the top 80% of spend."""
    return performance.spend_concentration(ad_history(spark, data_dir))
