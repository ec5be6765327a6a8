"""Base class for streaming jobs: output directory, checkpoint location and trigger setup."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the streaming plan and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint. Trigger at interval `every` or, if unset, stop once caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, and return the result."""
        self.start(*streams).awaitTermination()
        return self.read()
