"""Erase advertisers from the shared history table to offboard or reset their accounts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from bidloom.jobs.latest_state import report_states
from bidloom.runtime import checkpoint
from bidloom.sources.history import History


def find_inactive_accounts(days_df: DataFrame, max_inactive_days: int = 7) -> DataFrame:
    """Return accounts whose last `report_date` lags the global max by over `max_inactive_days`."""
    last_seen_df = checkpoint(
        days_df.groupBy("account_id").agg(expr("max(unix_date(report_date)) AS day"))
    )
    latest_day = last_seen_df.select(F.max("day")).first()[0] or 0
    return last_seen_df.filter(col("day") < latest_day - max_inactive_days).select(
        "account_id"
    )


def erase_accounts(
    spark: SparkSession, history_root: str, accounts: DataFrame | Sequence[int]
) -> DataFrame:
    """Rewrite the history table and its latest-state tables without the rows of `accounts`.

    Returns the removed and remaining account and row counts for every previously stored date.
    Remaining counts are read back from the rewritten table. Unknown or duplicate accounts are
    harmless, and an interrupted run can be retried. Active files contain no erased rows afterwards,
    but old files are not deleted: the rows stay on disk until the `obsolete_folders` are removed.
    """
    if not isinstance(accounts, DataFrame):
        accounts = spark.createDataFrame(
            [(account_id,) for account_id in accounts], "account_id bigint"
        )
    history = History(spark, history_root)
    erased_days_df = history.erase(accounts)
    for state in report_states(history):
        if state.table.exists():
            state.follow(history)

    removed_df = erased_days_df.groupBy("report_date").agg(
        expr("count(*) AS accounts_removed"), expr("sum(n_rows) AS rows_removed")
    )
    remaining_df = (
        history.read()
        .groupBy("report_date")
        .agg(
            expr("count(DISTINCT account_id) AS accounts_left"),
            expr("count(*) AS rows_left"),
        )
    )
    return removed_df.join(remaining_df, "report_date", "full").fillna(0)


def obsolete_folders(spark: SparkSession, history_root: str) -> list[str]:
    """List unreferenced history folders left by an erasure, a compaction or an interrupted job.

    These are safe to delete while no job is using the history table.
    """
    history = History(spark, history_root)
    tables = [history, *(state.table for state in report_states(history))]
    return [folder for table in tables for folder in table.obsolete_folders()]
