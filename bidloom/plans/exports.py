"""Queries that conform, audit and store raw export sheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bidloom.jobs import erasure, screening
from bidloom.operators import conform, sheets
from bidloom.operators.metrics import nullify_non_finite, zero_missing
from bidloom.operators.trend import TREND_METRICS, build_campaign_aggregates
from bidloom.runtime import new_work_dir
from bidloom.schema import EXPORT_COLUMNS, METRICS, ROW_KEY, SNAPSHOT_KEY
from bidloom.sources import tables
from bidloom.sources.archive import SheetArchive
from bidloom.sources.history import History

_ROW = ("sheet_id", "source_row")
_UNKNOWN_CELLS = """sort_array(transform(
    map_entries(coalesce(extra, map())), e -> concat(e.key, '=', e.value))) AS extra"""


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each sheet's headers to their normalized column names."""
    return sheets.map_headers_to_columns(tables.sheet_files(spark, data_dir))


def header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing canonical columns, unknown columns and header collisions per sheet."""
    return sheets.audit_headers(tables.sheet_files(spark, data_dir))


def complete_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with all canonical columns as strings and unknown cells as `header=value`."""
    completed_df = sheets.complete_sheet_columns(
        *tables.read_export_sheets(spark, data_dir)
    )
    return completed_df.selectExpr(*_ROW, *EXPORT_COLUMNS, _UNKNOWN_CELLS)


def repair_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ID cells, canonical or not, before and after removing float formatting."""
    return sheets.extract_id_cells(*tables.read_export_sheets(spark, data_dir))


def id_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs in the first three rows of each sheet."""
    return sheets.preview_ids(*tables.read_export_sheets(spark, data_dir))


def stamp_report_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conformed rows with the report date from the file name, skipping undated sheets."""
    df = sheets.conform_sheets(*tables.read_export_sheets(spark, data_dir))
    return df.filter("report_date IS NOT NULL").selectExpr(
        *_ROW, *SNAPSHOT_KEY, *EXPORT_COLUMNS
    )


def metrics_or_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each row's five metrics to numeric types, returning null for unparseable values."""
    return sheets.conform_sheets(*tables.read_export_sheets(spark, data_dir)).select(
        *_ROW, *METRICS
    )


def metrics_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four trend metrics, filling missing or unparseable values with 0."""
    metrics_df = metrics_or_null(spark, data_dir).select(*_ROW, *TREND_METRICS)
    return zero_missing(metrics_df, *TREND_METRICS)


def metric_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, parsed and unparseable metric values per sheet."""
    return sheets.audit_metric_casts(*tables.read_export_sheets(spark, data_dir))


def conform_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write raw sheets in the typed canonical schema with report dates and return the rows."""
    output = output or new_work_dir(spark, "conformed")
    conformed_df = screening.conform_exports(
        *tables.read_export_sheets(spark, data_dir), output
    )
    return conformed_df.selectExpr(*_ROW, *SNAPSHOT_KEY, *EXPORT_COLUMNS)


def union_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored history with dated sheets, whose numeric columns arrive as strings."""
    sheets_df = sheets.complete_sheet_columns(
        *tables.read_export_sheets(spark, data_dir)
    )
    dated_df = sheets_df.filter("report_date IS NOT NULL").withColumnRenamed(
        "sheet_id", "source_id"
    )
    combined_df = conform.union_snapshots(
        [tables.ad_history(spark, data_dir), dated_df]
    )
    return combined_df.selectExpr(
        "source_id", *ROW_KEY, *EXPORT_COLUMNS, _UNKNOWN_CELLS
    )


def snapshot_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write new, late and corrected sheets to a history copy and summarize each stored snapshot."""
    history = History(spark, output or new_work_dir(spark, "history"))
    original_df = tables.ad_history(spark, data_dir)
    if not history.exists():
        history.save(original_df)
    files_df, rows_df = tables.read_export_sheets(spark, data_dir)
    history.save_sheets(sheets.get_latest_valid_sheets(files_df, rows_df), rows_df)
    totals_df = (
        nullify_non_finite(history.read())
        .groupBy(*SNAPSHOT_KEY, expr("source_id AS sheet_id"))
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(DISTINCT campaign_id) AS n_campaigns"),
            *build_campaign_aggregates("clicks", "spend"),
        )
    )
    existing_keys_df = original_df.selectExpr(
        *SNAPSHOT_KEY, "true AS existed"
    ).distinct()
    outcome = "CASE WHEN sheet_id IS NULL THEN 'kept' WHEN existed THEN 'replaced' ELSE 'added' END"
    return totals_df.join(existing_keys_df, list(SNAPSHOT_KEY), "left").selectExpr(
        *SNAPSHOT_KEY,
        "sheet_id",
        f"{outcome} AS outcome",
        "n_rows",
        "n_campaigns",
        "total_clicks",
        "total_spend",
    )


def history_reset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete inactive accounts from a copy of the history and return counts per report date."""
    history_path = output or new_work_dir(spark, "history")
    history = History(spark, history_path)
    history.start_on(tables.get_table_path(data_dir, "ad_history"))
    return erasure.erase_accounts(
        spark, history_path, erasure.find_inactive_accounts(history.days())
    )


def history_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive snapshots with differing schemas and report the completeness of each column."""
    archive = SheetArchive(spark, output or new_work_dir(spark, "archive"))
    archive.save(*tables.read_export_sheets(spark, data_dir))
    return archive.coverage()
