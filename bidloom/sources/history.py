"""Export history, stored as compressed Parquet and partitioned by report date."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, struct

from bidloom.functions.dates import is_in_dates
from bidloom.functions.text import is_one_of
from bidloom.operators.conform import add_missing_columns, pack_unknown_columns
from bidloom.operators.joins import broadcast_if_small, fits_broadcast, lookup
from bidloom.operators.sheets import history_rows
from bidloom.runtime import checkpoint
from bidloom.schema import EXPORT_COLUMNS, ROW_KEY, SNAPSHOT_KEY, build_ddl
from bidloom.sources.files import qualify_path, read_text_file, write_note
from bidloom.sources.journal import Journal

SOURCE_COLUMNS = ("source_id", "source_file", "loaded_at")
STORED_COLUMNS = (*ROW_KEY, *EXPORT_COLUMNS, "extra", *SOURCE_COLUMNS)

_ROW_SCHEMA = build_ddl(*STORED_COLUMNS)
_SNAPSHOT_SCHEMA = f"{build_ddl(*SNAPSHOT_KEY, *SOURCE_COLUMNS)}, n_rows bigint"
_REPLACED_SCHEMA = f"{build_ddl(*SNAPSHOT_KEY)}, replaced_entry string"


def _summarize_snapshots(rows: DataFrame) -> DataFrame:
    """Return each snapshot's source and row count, pre-aggregating to avoid sorting all rows."""
    return (
        rows.groupBy(*SNAPSHOT_KEY, *SOURCE_COLUMNS)
        .count()
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.max(struct(*SOURCE_COLUMNS)).alias("source"), expr("sum(count) AS n_rows")
        )
        .select(*SNAPSHOT_KEY, "source.*", "n_rows")
    )


class History:
    """A merge-on-read store with at most one snapshot per account and date, replaced in full.

    A date partition holds many accounts, so rewriting it for one correction would be expensive,
    and an interrupted write would lose other accounts' rows. Each save therefore appends its data
    (`rows`), snapshot metadata (`days`) and tombstones (`replaced`), which readers use to exclude
    superseded snapshots. Spark broadcasts the tombstones while their files are small and shuffles
    otherwise; `compact` clears them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.journal = Journal(spark, root)

    def saves(self) -> list[str]:
        """Return the journal entry names since the last compaction, oldest first."""
        return self.journal.entries_since("base")

    def exists(self) -> bool:
        """Return whether the history has ever been written."""
        return bool(self.saves())

    def read(self) -> DataFrame:
        """Return all current rows, or an empty, typed DataFrame if nothing has been saved."""
        return self._rows().selectExpr(*STORED_COLUMNS)

    def read_after(self, entry: str) -> DataFrame:
        """Read the current snapshots written after the given journal entry."""
        return self._rows().filter(col("entry") > entry).selectExpr(*STORED_COLUMNS)

    def days(self) -> DataFrame:
        """Return each current snapshot's source, `n_rows` and `entry`, reading only metadata."""
        entries = self.saves()
        return self._standing(
            self.journal.read("days", _SNAPSHOT_SCHEMA, entries), entries
        )

    def snapshots(self, snapshot_keys_df: DataFrame) -> DataFrame:
        """Read the rows for the given (account, date) pairs, using partition pruning."""
        join_keys = [*SNAPSHOT_KEY, "entry"]
        metadata_df = self.days().join(
            snapshot_keys_df, list(SNAPSHOT_KEY), "left_semi"
        )
        matched_keys_df, can_broadcast = fits_broadcast(metadata_df.select(*join_keys))
        entries, dates = matched_keys_df.select(
            collect_set("entry"), collect_set("report_date")
        ).first()
        rows = self._rows().filter(
            is_one_of("entry", entries) & is_in_dates("report_date", dates)
        )
        rows = lookup(
            rows,
            matched_keys_df.hint("broadcast" if can_broadcast else "merge"),
            join_keys,
            "left_semi",
        )
        return rows.selectExpr(*STORED_COLUMNS)

    def sizes(self) -> DataFrame:
        """Return the number of stored days and rows per account."""
        return (
            self.days()
            .groupBy("account_id")
            .agg(expr("count(*) AS history_days"), expr("sum(n_rows) AS history_rows"))
        )

    def start_on(self, path: str) -> None:
        """Initialize the history as a shallow clone of a conformed Parquet table.

        The source table is read in place and never modified. It must remain unchanged until
        `compact` has copied its rows. This is a no-op if the history already exists.
        """
        if self.exists():
            return
        with self.journal.new_entry("base") as get_path:
            _summarize_snapshots(
                self.spark.read.schema(_ROW_SCHEMA).parquet(path)
            ).write.parquet(get_path("days"))
            write_note(self.spark, get_path("origin"), qualify_path(self.spark, path))

    def save(self, rows: DataFrame) -> None:
        """Save conformed rows, replacing the snapshot for each (account, date) they contain."""
        rows = add_missing_columns(pack_unknown_columns(rows), STORED_COLUMNS)
        self._write(rows, _summarize_snapshots(rows), on_top=self.exists())

    def save_files(
        self,
        files_df: DataFrame,
        id_column: str,
        read_rows: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Save the conformed rows of files, without reading those whose snapshots are current.

        `files_df` must have at most one file per account and date, with `file_name`, `arrived_at`
        and `n_rows` columns.
        """
        source_exprs = dict(
            zip(SOURCE_COLUMNS, map(expr, (id_column, "file_name", "arrived_at")))
        )
        join_keys = [*SNAPSHOT_KEY, *SOURCE_COLUMNS]
        new_files_df = checkpoint(
            files_df.withColumns(source_exprs).join(self.days(), join_keys, "left_anti")
        )
        if not new_files_df.isEmpty():
            metadata_df = new_files_df.select(*join_keys, "n_rows")
            self._write(
                read_rows(new_files_df.drop(*SOURCE_COLUMNS)),
                metadata_df,
                on_top=self.exists(),
            )

    def save_sheets(self, files_df: DataFrame, rows: DataFrame) -> None:
        """Conform and save raw sheets using `save_files`."""
        self.save_files(
            files_df, "sheet_id", lambda new_files_df: history_rows(new_files_df, rows)
        )

    def compact(self) -> None:
        """Rewrite the current rows as one journal entry. Earlier entries are no longer read."""
        self._write(self.read(), self.days().drop("entry"), on_top=False)

    def erase(self, accounts_df: DataFrame) -> DataFrame:
        """Remove the given accounts through compaction and return their snapshot metadata.

        Compaction is skipped if the accounts have no snapshots.
        """
        accounts_df = broadcast_if_small(accounts_df.select("account_id").distinct())
        erased_df = lookup(self.days(), accounts_df, ["account_id"], "left_semi")
        if not erased_df.isEmpty():
            exclude_accounts = partial(
                lookup, table=accounts_df, keys=["account_id"], how="left_anti"
            )
            self._write(
                exclude_accounts(self.read()),
                exclude_accounts(self.days().drop("entry")),
                on_top=False,
            )
        return erased_df

    def obsolete_folders(self) -> list[str]:
        """List directories that predate the last compaction or belong to uncommitted writes."""
        return self.journal.folders_outside(
            ["rows", "days", "replaced", "origin"], self.saves()
        )

    def reset(self) -> None:
        """Reset the history to empty. Existing files are retained but no longer read."""
        self.journal.append("base")

    def _rows(self) -> DataFrame:
        entries = self.saves()
        rows = self.journal.read("rows", _ROW_SCHEMA, entries)
        for entry in self.journal.holding("origin", entries):
            path = read_text_file(self.spark, self.journal.folder("origin", entry))
            origin_df = self.spark.read.schema(_ROW_SCHEMA).parquet(path)
            rows = rows.unionByName(origin_df.withColumn("entry", lit(entry)))
        return self._standing(rows, entries)

    def _standing(self, df: DataFrame, entries: list[str]) -> DataFrame:
        tombstones_df = self.journal.read("replaced", _REPLACED_SCHEMA, entries)
        tombstones_df = tombstones_df.selectExpr(
            *SNAPSHOT_KEY, "replaced_entry AS entry"
        )
        return lookup(df, tombstones_df, [*SNAPSHOT_KEY, "entry"], "left_anti")

    def _write(self, rows: DataFrame, metadata_df: DataFrame, on_top: bool) -> None:
        # Rebalance to avoid small files while still splitting large dates across many tasks.
        # Sort by account to enable data skipping for single-account reads.
        sorted_df = (
            rows.selectExpr(*STORED_COLUMNS)
            .hint("rebalance", "report_date")
            .sortWithinPartitions("report_date", "account_id")
        )
        writers = {
            "rows": sorted_df.write.partitionBy("report_date"),
            "days": metadata_df.write,
        }
        if on_top:
            existing_df = self.days().selectExpr(
                *SNAPSHOT_KEY, "entry AS replaced_entry"
            )
            writers["replaced"] = existing_df.join(
                metadata_df, list(SNAPSHOT_KEY), "left_semi"
            ).write
        self.journal.append("saved" if on_top else "base", **writers)
