"""Queries that read incoming workbooks and snapshots and ingest them into a history table."""

from pyspark.sql import DataFrame, SparkSession

from bidloom.jobs import ingest, migration, screening
from bidloom.jobs.nightly import NightlyImport
from bidloom.runtime import new_work_dir
from bidloom.schema import EXPORT_COLUMNS
from bidloom.sources.history import History
from bidloom.sources.snapshots import inspect_snapshots, read_snapshot_rows
from bidloom.sources.tables import snapshot_files, get_table_path, workbook_files

_FILE = ("file_id", "account_id", "file_name", "report_date")
_SNAPSHOT_ROW = ("source_id AS file_id", "account_id", "source_row", "report_date")
SNAPSHOT_COLUMNS = (*_SNAPSHOT_ROW, *EXPORT_COLUMNS)


def workbook_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the campaign sheets of all readable workbooks into one typed table, preserving IDs."""
    output = output or new_work_dir(spark, "workbooks")
    rows_df = screening.scan_workbooks(workbook_files(spark, data_dir), output)
    return rows_df.selectExpr("file_id", "account_id", "source_row", *EXPORT_COLUMNS)


def report_file_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List queued workbooks with the report date from the file name, skipping undated files."""
    queued_df = ingest.queued(workbook_files(spark, data_dir))
    return queued_df.filter("report_date IS NOT NULL").select(*_FILE)


def bulk_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest all dated workbooks into the history at `output` and return each file's status."""
    history = History(spark, output or new_work_dir(spark, "history"))
    manifest_df = ingest.ingest_deliveries(workbook_files(spark, data_dir), history)
    return manifest_df.select(*_FILE, "status", "n_rows")


def newest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest loadable file, which its report would use as input."""
    manifest_df = ingest.preview_import(workbook_files(spark, data_dir))
    return ingest.newest_loaded(manifest_df).select(*_FILE, "n_rows")


def scheduled_ingest_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill nightly imports into the history at `output`; return one row per account and run."""
    nightly_import = NightlyImport(
        History(spark, output or new_work_dir(spark, "history"))
    )
    nightly_import.catch_up(workbook_files(spark, data_dir))
    return nightly_import.runs()


def snapshot_tree_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all readable Parquet snapshots into one typed table, handling schema drift."""
    files_df = snapshot_files(spark, data_dir)
    return read_snapshot_rows(inspect_snapshots(files_df), files_df).selectExpr(
        *SNAPSHOT_COLUMNS
    )


def snapshot_migration(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate Parquet snapshots into a history copy at `output` and return each file's status."""
    history = History(spark, output or new_work_dir(spark, "history"))
    history.start_on(get_table_path(data_dir, "ad_history"))
    return migration.migrate_deliveries(snapshot_files(spark, data_dir), history).drop(
        "reason"
    )
