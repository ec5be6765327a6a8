"""Emit alerts as soon as a row that triggers one arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from bidloom.functions.dates import week_start
from bidloom.functions.rules import (
    DEFAULT_RECOMMENDATION_THRESHOLDS,
    RecommendationThresholds,
    build_recommendation_rules,
)
from bidloom.operators.latest import filter_campaign_rows
from bidloom.schema import CAMPAIGN_KEY, build_ddl
from bidloom.streaming.base import StreamJob

_ALERT_LABEL = "REBUILD_CAMPAIGN"


class RebuildAlertStream(StreamJob):
    """Appends one alert per campaign and report week when a row has many clicks and no orders.

    The state store deduplicates alerts, and the file sink commits each batch exactly once.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        thresholds: RecommendationThresholds = DEFAULT_RECOMMENDATION_THRESHOLDS,
    ):
        super().__init__(spark, root)
        self.limits = thresholds

    def writer(self, history: DataFrame) -> DataStreamWriter:
        return (
            filter_campaign_rows(history)
            .filter(build_recommendation_rules(self.limits)[_ALERT_LABEL])
            .select(*CAMPAIGN_KEY, week_start("report_date").alias("week_start"))
            .dropDuplicates()
            .withColumn("recommendation", lit(_ALERT_LABEL))
            .writeStream.format("parquet")
            .option("path", f"{self.root}/alerts")
        )

    def read(self) -> DataFrame:
        """Return all alerts emitted so far."""
        schema = f"{build_ddl(*CAMPAIGN_KEY)}, week_start date, recommendation string"
        return self.spark.read.schema(schema).parquet(f"{self.root}/alerts")
