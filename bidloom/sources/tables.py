"""Schemas and readers for the input tables of a data directory, each stored as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bidloom.operators.latest import get_latest_snapshots
from bidloom.schema import (
    EXPORT_COLUMNS,
    ROW_KEY,
    SNAPSHOT_KEY,
    UPLOAD_COLUMNS,
    build_ddl,
)
from bidloom.sources.files import BATCH_BYTES, create_file_stream_reader, is_folder
from bidloom.sources.history import History

SCHEMAS = {
    "ad_history": build_ddl(*ROW_KEY, "loaded_at", *EXPORT_COLUMNS),
    "workbook_files": """file_id bigint, account_id bigint, folder string, file_name string,
        arrived_at timestamp_ntz, content binary""",
    "sheet_files": """sheet_id bigint, account_id bigint, file_name string,
        arrived_at timestamp_ntz, headers array<struct<name: string, kind: string>>""",
    "sheet_rows": "sheet_id bigint, source_row bigint, cells array<string>",
    "snapshot_files": """file_id bigint, account_id bigint, path string,
        modified_at timestamp_ntz, content binary""",
    "upload_rows": f"""upload_id bigint, source_row bigint, account_id bigint,
        submitted_at timestamp_ntz, {", ".join(f"{name} string" for name in UPLOAD_COLUMNS)}""",
}


@dataclass(frozen=True)
class StoredHistory:
    """Pass in place of a data directory to query the history store written by the import jobs."""

    root: str


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    if isinstance(data_dir, StoredHistory):
        raise ValueError(
            f"This query reads the files of {name}, so it needs a data folder."
        )
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as stored, using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read an input table as a file stream."""
    path = get_table_path(data_dir, name)
    if not is_folder(spark, path):
        # The streaming file source accepts a single file only as a glob pattern.
        path = f"{data_dir}/{{{name}.parquet}}"
    return (
        create_file_stream_reader(spark, batch_bytes)
        .schema(SCHEMAS[name])
        .parquet(path)
    )


def ad_history(spark: SparkSession, data_dir: str | StoredHistory) -> DataFrame:
    """Read the daily exports of all accounts."""
    if isinstance(data_dir, StoredHistory):
        return History(spark, data_dir.root).read()
    return read_table(spark, data_dir, "ad_history")


def history_days(spark: SparkSession, data_dir: str | StoredHistory) -> DataFrame:
    """Return each export's account and date, possibly repeated. `StoredHistory` avoids a row scan."""
    if isinstance(data_dir, StoredHistory):
        return History(spark, data_dir.root).days().select(*SNAPSHOT_KEY)
    return ad_history(spark, data_dir).select(*SNAPSHOT_KEY)


def read_latest_exports(
    spark: SparkSession, data_dir: str | StoredHistory
) -> DataFrame:
    """Read the rows for each account's latest report date."""
    return get_latest_snapshots(
        ad_history(spark, data_dir), history_days(spark, data_dir)
    )


def snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accounts' snapshot files as deliveries, including their binary content."""
    return read_table(spark, data_dir, "snapshot_files").selectExpr(
        "file_id",
        "account_id",
        "'' AS folder",
        "path AS file_name",
        "modified_at AS arrived_at",
        "content",
    )


def workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered workbook files, including their binary content."""
    return read_table(spark, data_dir, "workbook_files")


def sheet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the metadata and headers of the raw export sheets."""
    return read_table(spark, data_dir, "sheet_files")


def sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of the raw export sheets, deduplicating redelivered rows."""
    return read_table(spark, data_dir, "sheet_rows").distinct()


def read_export_sheets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw export sheets as (files, rows)."""
    return sheet_files(spark, data_dir), sheet_rows(spark, data_dir)


def upload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of the uploaded change sheets, deduplicating redelivered rows."""
    return read_table(spark, data_dir, "upload_rows").distinct()
