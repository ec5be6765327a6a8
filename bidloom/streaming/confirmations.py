"""Match submitted bid changes to the later reports that confirm they took effect."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr, to_date
from pyspark.sql.streaming import DataStreamWriter

from bidloom.functions.dates import is_in_dates
from bidloom.functions.text import is_amount, is_digits
from bidloom.operators.joins import broadcast_if_small, lookup
from bidloom.operators.metrics import nullify_non_finite
from bidloom.operators.uploads import UPLOAD_KEY, normalize_uploads
from bidloom.runtime import checkpoint
from bidloom.sources.files import list_names
from bidloom.sources.journal import KeyedTable
from bidloom.streaming.base import StreamJob

BID_TOLERANCE = 0.001
MAX_CONFIRMATION_DAYS = 7

_KEYWORD_KEY = ("account_id", "keyword_id")
_REPORTED_BIDS_SCHEMA = "account_id bigint, keyword_id string, day date, bid double"
_REQUESTED_BIDS_SCHEMA = (
    f"upload_id bigint, source_row bigint, {_REPORTED_BIDS_SCHEMA}, confirmed_date date"
)


def confirm_bids(requests: DataFrame, reported_bids: DataFrame) -> DataFrame:
    """Add `confirmed_date`, the earliest report date that confirms each requested bid.

    Reported bids are binned into bands as wide as the tolerance and aggregated to a daily min and
    max: if any bid in a band is within tolerance, one of those two is. Each request therefore joins
    to only a few rows per day, however many requests and reported bids its keyword has.
    """
    join_keys = [*_KEYWORD_KEY, "band"]
    band = f"rint(bid / {BID_TOLERANCE})"
    band_bounds = (
        reported_bids.withColumn("band", expr(band))
        .groupBy(*join_keys, expr("day AS report_date"))
        .agg(expr("min(bid) AS low"), expr("max(bid) AS high"))
    )
    is_confirmed = f"""datediff(report_date, day) BETWEEN 1 AND {MAX_CONFIRMATION_DAYS}
        AND least(abs(low - bid), abs(high - bid)) < {BID_TOLERANCE}"""
    return (
        requests.withColumn(
            "band", expr(f"explode(array({band} - 1, {band}, {band} + 1))")
        )
        .transform(lookup, band_bounds, join_keys)
        .groupBy(*requests.columns)
        .agg(expr(f"min(report_date) FILTER (WHERE {is_confirmed}) AS confirmed_date"))
    )


def _collect_offset_dates(df: DataFrame, offsets: range) -> set[datetime.date]:
    """Collect the distinct `day` values of `df`, shifted by each of `offsets` (in days)."""
    days = df.select(collect_set("day")).first()[0]
    return {day + datetime.timedelta(offset) for day in days for offset in offsets}


class ConfirmationStream(StreamJob):
    """Tracks every requested keyword bid and the first report that confirms it.

    Without a watermark, a stream-stream join could neither emit unconfirmed requests nor evict
    history rows from the state store. Reported bids are stored as Parquet instead, partitioned by
    day. A replayed batch appends duplicate bids, which does not affect any confirmation.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        keys = ["day", *UPLOAD_KEY]
        self.requests = KeyedTable(
            spark, f"{root}/requests", keys, _REQUESTED_BIDS_SCHEMA, folders="day"
        )
        self.reports = f"{root}/reports"

    def writer(self, uploads: DataFrame, history: DataFrame) -> DataStreamWriter:
        requests = (
            normalize_uploads(uploads)
            .filter("entity = 'Keyword' AND operation = 'update'")
            .filter(is_digits("keyword_id") & is_amount("bid"))
            .withColumns({"day": to_date("submitted_at"), "bid": expr("double(bid)")})
            .select(*UPLOAD_KEY, *_KEYWORD_KEY, "day", "bid")
        )
        reported_bids = (
            nullify_non_finite(
                history.filter("entity = 'Keyword' AND keyword_id IS NOT NULL")
            )
            .filter("bid IS NOT NULL")
            .selectExpr(*_KEYWORD_KEY, "report_date AS day", "bid")
        )
        bid_events = requests.unionByName(reported_bids, allowMissingColumns=True)
        return bid_events.writeStream.foreachBatch(self._match)

    def _reported(self, days: set[datetime.date]) -> DataFrame:
        partitions = {f"day={day}" for day in days}.intersection(
            list_names(self.spark, self.reports)
        )
        if not partitions:
            return self.spark.createDataFrame([], _REPORTED_BIDS_SCHEMA).limit(0)
        reader = self.spark.read.schema(_REPORTED_BIDS_SCHEMA).option(
            "basePath", self.reports
        )
        return reader.parquet(
            *(f"{self.reports}/{partition}" for partition in sorted(partitions))
        )

    def _match(self, batch: DataFrame, _batch_id: int) -> None:
        """Match new requests against stored reports, and existing requests against new reports.
        Only the day partitions within the one-week confirmation window are read.
        """
        batch = checkpoint(batch)
        new_requests = batch.filter("upload_id IS NOT NULL").distinct()
        new_reported_bids = batch.filter("upload_id IS NULL").drop(*UPLOAD_KEY)
        report_writer = new_reported_bids.hint("rebalance", "day").write.partitionBy(
            "day"
        )
        report_writer.mode("append").parquet(self.reports)
        existing_requests = (
            self.requests.read(
                is_in_dates(
                    "day",
                    _collect_offset_dates(
                        new_reported_bids, range(-MAX_CONFIRMATION_DAYS, 0)
                    ),
                )
            )
            .join(new_requests, list(UPLOAD_KEY), "left_anti")
            .filter("confirmed_date IS DISTINCT FROM day + 1")
            .withColumnRenamed("confirmed_date", "known_date")
        )
        updated_requests = (
            confirm_bids(existing_requests, new_reported_bids)
            .filter(
                "confirmed_date IS NOT NULL AND (confirmed_date < known_date) IS NOT FALSE"
            )
            .drop("known_date")
        )
        requested_keywords = broadcast_if_small(
            new_requests.select(*_KEYWORD_KEY).distinct()
        )
        reported_bids = self._reported(
            _collect_offset_dates(new_requests, range(1, MAX_CONFIRMATION_DAYS + 1))
        )
        candidate_bids = lookup(
            reported_bids, requested_keywords, _KEYWORD_KEY, "left_semi"
        )
        self.requests.upsert(
            updated_requests.unionByName(confirm_bids(new_requests, candidate_bids))
        )

    def read(self) -> DataFrame:
        """Return one row per request, confirmed or not."""
        return self.requests.read().selectExpr(
            *UPLOAD_KEY,
            *_KEYWORD_KEY,
            "bid AS requested_bid",
            "confirmed_date",
            "datediff(confirmed_date, day) AS days_to_confirm",
        )
