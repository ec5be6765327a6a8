"""Query or import directories of daily Parquet snapshots maintained by advertisers.

The root directory has one folder per account, named by its ID, with `.parquet` files at any depth.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from bidloom.operators.joins import lookup
from bidloom.operators.metrics import zero_missing
from bidloom.operators.ordering import first_per_key
from bidloom.operators.trend import build_campaign_aggregates
from bidloom.runtime import checkpoint
from bidloom.schema import SNAPSHOT_KEY
from bidloom.sources.drop_folders import list_deliveries
from bidloom.sources.files import write_table
from bidloom.sources.history import History
from bidloom.sources.journal import Journal
from bidloom.sources.snapshots import inspect_snapshots, read_snapshot_rows

_STATUS_SQL = """
    CASE WHEN error IS NOT NULL THEN 'unreadable' WHEN n_rows = 0 THEN 'empty'
         WHEN report_date IS NULL THEN 'bad_date' WHEN file_id != winner THEN 'superseded'
         WHEN existed THEN 'replaced' ELSE 'added' END"""
_REASON_SQL = """
    CASE status WHEN 'empty' THEN 'the file has no rows'
                WHEN 'bad_date' THEN 'the rows do not share one report date'
                WHEN 'superseded' THEN 'a later file stands for this account and date'
                ELSE error END"""


def scan_snapshot_dirs(
    spark: SparkSession, snapshot_root: str
) -> tuple[DataFrame, DataFrame]:
    """Return a typed DataFrame of all readable snapshots and a DataFrame of unreadable files.

    Files are read in place and nothing is written. Columns are aligned by name, and unknown
    columns are kept as strings in `extra`.
    """
    deliveries_df = list_deliveries(spark, snapshot_root)
    files_df = inspect_snapshots(deliveries_df)
    unreadable_df = files_df.filter("error IS NOT NULL").selectExpr(
        "file_id", "account_id", "file_name AS path", "error AS reason"
    )
    return read_snapshot_rows(files_df, deliveries_df), unreadable_df


def _with_status(files_df: DataFrame, history: History) -> DataFrame:
    latest_first = [desc("arrived_at"), desc("file_id")]
    existing_df = history.days().selectExpr(*SNAPSHOT_KEY, "true AS existed")
    latest_files_df = (
        first_per_key(
            files_df.filter("report_date IS NOT NULL"), SNAPSHOT_KEY, latest_first
        )
        .join(existing_df, list(SNAPSHOT_KEY), "left")
        .selectExpr(*SNAPSHOT_KEY, "file_id AS winner", "existed")
    )
    return checkpoint(
        lookup(files_df, latest_files_df, SNAPSHOT_KEY).withColumn(
            "status", expr(_STATUS_SQL)
        )
    )


def migrate_deliveries(deliveries_df: DataFrame, history: History) -> DataFrame:
    """Load the latest snapshot per account and date, fully replacing any existing snapshot.

    Writes and returns a manifest with each file's `status` and, if it was skipped, the `reason`.
    Snapshot totals and each account's `history_rows` are read back from the history table.
    """
    files_df = _with_status(inspect_snapshots(deliveries_df), history)
    selected_df = files_df.filter("status IN ('added', 'replaced')")
    history.save_files(
        selected_df,
        "file_id",
        lambda new_files_df: read_snapshot_rows(new_files_df, deliveries_df),
    )
    totals_df = (
        history.snapshots(selected_df)
        .groupBy(expr("source_id AS file_id"))
        .agg(*build_campaign_aggregates("clicks", "spend"))
    )
    manifest_df = (
        files_df.join(totals_df, "file_id", "left")
        .transform(lookup, history.sizes(), ["account_id"])
        .transform(zero_missing, "history_rows")
        .selectExpr(
            "file_id",
            "account_id",
            "file_name AS path",
            "report_date",
            "status",
            "n_rows",
            "total_clicks",
            "total_spend",
            "history_rows",
            f"{_REASON_SQL} AS reason",
        )
    )
    with Journal(history.spark, f"{history.journal.root}/migrations").new_entry(
        "run"
    ) as dataset_path:
        return write_table(manifest_df, dataset_path("manifest"))


def migrate_snapshot_dirs(
    spark: SparkSession, snapshot_root: str, history_root: str
) -> DataFrame:
    """Run `migrate_deliveries` on the files under `snapshot_root` without modifying them."""
    return migrate_deliveries(
        list_deliveries(spark, snapshot_root), History(spark, history_root)
    )
