"""Data quality jobs that write valid records and quarantine the rest with a rejection reason."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bidloom.operators.quality import with_problems
from bidloom.operators.sheets import find_sheets_with_duplicate_headers, conform_sheets
from bidloom.runtime import run_concurrently
from bidloom.sources.files import write_partitioned, write_table
from bidloom.sources.workbooks import read_workbooks


def _write_rows(
    valid_df: DataFrame, rejected_df: DataFrame, output_path: str
) -> DataFrame:
    write_tasks = [
        lambda: write_table(valid_df, f"{output_path}/rows"),
        lambda: rejected_df.write.parquet(f"{output_path}/set_aside"),
    ]
    return run_concurrently(valid_df.sparkSession, write_tasks)[0]


def conform_exports(
    files_df: DataFrame, rows_df: DataFrame, output_path: str
) -> DataFrame:
    """Write conformed sheet rows to `rows` and list sheets with duplicate headers in `set_aside`."""
    return _write_rows(
        conform_sheets(files_df, rows_df),
        find_sheets_with_duplicate_headers(files_df),
        output_path,
    )


def scan_workbooks(deliveries_df: DataFrame, output_path: str) -> DataFrame:
    """Write conformed workbook rows to `rows` and list unreadable files in `set_aside`."""
    with read_workbooks(deliveries_df) as (files_df, rows_df):
        unreadable_df = files_df.filter("error IS NOT NULL").selectExpr(
            "file_id", "account_id", "folder", "file_name", "error AS reason"
        )
        conformed_df = conform_sheets(files_df.filter("error IS NULL"), rows_df)
        return _write_rows(
            conformed_df.withColumnRenamed("sheet_id", "file_id"),
            unreadable_df,
            output_path,
        )


def quarantine_history(history_df: DataFrame, output_path: str) -> DataFrame:
    """Write every row, with its `problems`, under `outcome=sound` or `outcome=quarantine`."""
    outcome = expr("if(problems IS NULL, 'sound', 'quarantine')")
    return write_partitioned(
        with_problems(history_df).withColumn("outcome", outcome), output_path, "outcome"
    )
