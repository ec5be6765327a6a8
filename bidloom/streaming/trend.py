"""Incrementally update the daily totals as export sheets arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr
from pyspark.sql.streaming import DataStreamWriter

from bidloom.functions.dates import extract_file_date, is_in_dates
from bidloom.operators.joins import broadcast_if_small, lookup
from bidloom.operators.metrics import nullify_non_finite
from bidloom.operators.sheets import conform_sheets, get_latest_valid_sheets
from bidloom.operators.trend import TREND_METRICS, build_campaign_aggregates
from bidloom.schema import SNAPSHOT_KEY, build_ddl
from bidloom.sources.journal import KeyedTable
from bidloom.streaming.base import StreamJob

_TREND_SCHEMA = f"""{build_ddl(*SNAPSHOT_KEY)}, total_spend double, total_sales double, total_clicks bigint,
    total_orders bigint, has_campaigns boolean, loaded_at timestamp_ntz, sheet_id bigint"""


def _aggregate_daily_totals(df: DataFrame, *lineage_columns: str) -> DataFrame:
    return df.groupBy(*SNAPSHOT_KEY, *lineage_columns).agg(
        *build_campaign_aggregates(*TREND_METRICS),
        expr("bool_or(entity <=> 'Campaign') AS has_campaigns"),
    )


class TrendStream(StreamJob):
    """Maintains the daily trend from a stream of sheets; `sheet_rows` loads their rows.

    A correction must replace a day's totals, which a streaming sum cannot express. Each day thus
    records its source sheet, even if it has no campaigns, and only a newer sheet overwrites it.
    """

    def __init__(
        self, spark: SparkSession, root: str, sheet_rows: Callable[[], DataFrame]
    ):
        super().__init__(spark, root)
        self.sheet_rows = sheet_rows
        self.table = KeyedTable(
            spark, f"{root}/trend", SNAPSHOT_KEY, _TREND_SCHEMA, folders="report_date"
        )

    def seed(self, history: DataFrame) -> None:
        """Initialize the table from `history`, unless it already exists."""
        if not self.table.exists():
            self.table.replace(
                _aggregate_daily_totals(
                    nullify_non_finite(history.filter("entity = 'Campaign'"))
                )
            )

    def writer(self, sheet_files: DataFrame) -> DataStreamWriter:
        return sheet_files.writeStream.foreachBatch(self._replace_days)

    def _replace_days(self, batch: DataFrame, _batch_id: int) -> None:
        """Upsert totals from newer sheets, pushing down sheet ID and date filters to skip files."""
        dates = collect_set(extract_file_date("file_name"))
        min_sheet_id, max_sheet_id, dates = batch.select(
            F.min("sheet_id"), F.max("sheet_id"), dates
        ).first()
        candidate_rows = self.sheet_rows().filter(
            col("sheet_id").between(min_sheet_id, max_sheet_id)
        )
        rows = lookup(
            candidate_rows,
            broadcast_if_small(batch.select("sheet_id")),
            ["sheet_id"],
            "semi",
        )
        exports = conform_sheets(get_latest_valid_sheets(batch, rows), rows)
        stored_totals = self.table.read(is_in_dates("report_date", dates))
        stored_versions = stored_totals.selectExpr(
            *SNAPSHOT_KEY, "(loaded_at, sheet_id) AS standing"
        )
        self.table.upsert(
            _aggregate_daily_totals(exports, "loaded_at", "sheet_id")
            .join(stored_versions, list(SNAPSHOT_KEY), "left")
            .filter("standing IS NULL OR (loaded_at, sheet_id) > standing")
            .drop("standing")
        )

    def read(self) -> DataFrame:
        """Return the totals for each day that has a Campaign row."""
        daily_totals = self.table.read().filter("has_campaigns")
        return daily_totals.drop("has_campaigns", "loaded_at", "sheet_id")
