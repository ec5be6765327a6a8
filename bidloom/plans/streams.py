"""Streaming queries that process all available input and then stop.

Rerunning a query with the same `output` processes only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from bidloom.runtime import new_work_dir
from bidloom.sources.tables import ad_history, sheet_rows, stream_table
from bidloom.streaming.alerts import RebuildAlertStream
from bidloom.streaming.confirmations import ConfirmationStream
from bidloom.streaming.ingest import IngestStream
from bidloom.streaming.state import ClassSummaryStream, LatestStateStream
from bidloom.streaming.trend import TrendStream


def stream_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest new workbooks into the history and return each snapshot's source file and totals."""
    job = IngestStream(spark, output or new_work_dir(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "workbook_files"))


def stream_daily_trend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the daily totals as sheets arrive, overwriting the totals of corrected dates."""
    output = output or new_work_dir(spark, "stream")
    job = TrendStream(spark, output, lambda: sheet_rows(spark, data_dir))
    job.seed(ad_history(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "sheet_files"))


def stream_latest_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest state of each entity, handling late and out-of-order rows."""
    job = LatestStateStream(spark, output or new_work_dir(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "ad_history"))


def stream_class_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the counts per class as keywords and campaigns are reclassified."""
    job = ClassSummaryStream(spark, output or new_work_dir(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "ad_history"))


def stream_rebuild_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit one alert per week for each campaign with more than 20 clicks and no orders."""
    job = RebuildAlertStream(spark, output or new_work_dir(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "ad_history"))


def stream_upload_confirmation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match submitted bid changes to the later reports that confirm they were applied."""
    job = ConfirmationStream(spark, output or new_work_dir(spark, "stream"))
    return job.catch_up(
        stream_table(spark, data_dir, "upload_rows"),
        stream_table(spark, data_dir, "ad_history"),
    )
