"""Queries that train and evaluate models on the ad history."""

from pyspark.sql import DataFrame, SparkSession

from bidloom.models import click_rate, forecast, propensity, segments, shrinkage
from bidloom.runtime import new_work_dir
from bidloom.sources.files import write_table
from bidloom.sources.tables import ad_history


def conversion_rate_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth keyword conversion rates so low click counts do not trigger bad recommendations."""
    return shrinkage.shrink_conversion_rates(ad_history(spark, data_dir))


def keyword_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster keywords into six performance segments and save the centroids."""
    output = output or new_work_dir(spark, "segments")
    return segments.segment_keywords(ad_history(spark, data_dir), f"{output}/centres")


def order_propensity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each keyword's seven-day order probability, using the last week as a holdout."""
    output = output or new_work_dir(spark, "propensity")
    return propensity.predict_orders(ad_history(spark, data_dir), output)


def spend_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast seven days of cumulative spend per campaign, using the last week as a holdout."""
    output = output or new_work_dir(spark, "forecast")
    forecast_df = write_table(
        forecast.forecast_spend(ad_history(spark, data_dir)), f"{output}/forecast"
    )
    forecast.compute_forecast_error(forecast_df).write.parquet(f"{output}/error")
    return forecast_df


def new_keyword_ctr(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each keyword's click-through rate from its words and match type."""
    output = output or new_work_dir(spark, "click-rates")
    return click_rate.predict_click_rates(ad_history(spark, data_dir), output)
