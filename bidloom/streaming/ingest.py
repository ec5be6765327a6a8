"""Ingest workbooks into the history store as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from bidloom.jobs.ingest import DATED, MANIFEST, manifests, queued, store, with_status
from bidloom.operators.trend import build_campaign_aggregates
from bidloom.schema import SNAPSHOT_KEY
from bidloom.sources.history import History
from bidloom.sources.workbooks import read_workbooks
from bidloom.streaming.base import StreamJob


class IngestStream(StreamJob):
    """Loads a stream of deliveries into the history at `root`.

    For each account and day, the file with the latest arrival time is kept regardless of batch
    order: each batch's files are ranked against the snapshots already stored.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.history = History(spark, root)

    def writer(self, deliveries: DataFrame) -> DataStreamWriter:
        return queued(deliveries).writeStream.foreachBatch(self._load)

    def _load(self, batch: DataFrame, batch_id: int) -> None:
        stored_files = self.history.days().selectExpr(
            *SNAPSHOT_KEY,
            "loaded_at AS arrived_at",
            "source_file AS file_name",
            "source_id AS file_id",
        )
        with read_workbooks(batch, only=DATED) as (files, rows):
            conflicting_files = stored_files.join(
                files.select(*SNAPSHOT_KEY).distinct(), list(SNAPSHOT_KEY)
            )
            files_with_status = with_status(
                files, ("arrived_at", "file_name", "file_id"), conflicting_files
            )
            store(files_with_status, rows, self.history, label=f"batch{batch_id}")

    def manifest(self) -> DataFrame:
        """Return each file's status at ingestion, dropping exact duplicates from replayed batches."""
        return (
            manifests(self.history).read("manifest", MANIFEST).drop("entry").distinct()
        )

    def read(self) -> DataFrame:
        """Return the current source file, row count and campaign totals of each stored snapshot."""
        return (
            self.history.read()
            .groupBy(*SNAPSHOT_KEY, expr("source_id AS file_id"))
            .agg(
                expr("count(*) AS n_rows"),
                *build_campaign_aggregates("clicks", "spend"),
            )
        )
