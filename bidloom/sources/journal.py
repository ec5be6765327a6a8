"""Append-only Parquet datasets with atomic commits, so any job can be interrupted and rerun.

    <root>/<dataset>/entry=<number>_<label>_<token>/...    data, written first by regular Spark jobs
    <root>/_committed/<number>_<label>_<token>             empty commit marker, written last

Readers see only committed entries. Nothing is overwritten or deleted: an interrupted job leaves an
orphaned folder that readers ignore, and a DataFrame stays pinned to the entries it was created from.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from bidloom.operators.joins import lookup
from bidloom.operators.ordering import first_per_key
from bidloom.runtime import run_concurrently
from bidloom.sources.files import list_names, write_note


def _parse_label(entry: str) -> str:
    return entry.partition("_")[2].rpartition("_")[0]


class Journal:
    """Commit log for the datasets under one root. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def entries(self) -> list[str]:
        """Return the committed entries, oldest first."""
        return list_names(self.spark, f"{self.root}/_committed")

    def labels(self) -> list[str]:
        """Return the labels of the committed entries, oldest first."""
        return list(map(_parse_label, self.entries()))

    def entries_since(self, label: str) -> list[str]:
        """Return the latest entry with `label` and all later ones, or all if none has that label."""
        names = self.entries()
        return names[
            max(
                (i for i, n in enumerate(names) if _parse_label(n) == label), default=0
            ) :
        ]

    @contextmanager
    def new_entry(self, label: str) -> Iterator[Callable[[str], str]]:
        """Yield a function that maps a dataset to its output path, and commit the entry on success."""
        initial_entries = self.entries()
        entry = f"{len(initial_entries) + 1:08d}_{label}_{uuid.uuid4().hex[:12]}"
        yield lambda dataset: self.folder(dataset, entry)
        if self.entries() != initial_entries:
            raise RuntimeError(
                f"Another job changed {self.root} meanwhile; run this one again."
            )
        write_note(self.spark, f"{self.root}/_committed/{entry}")

    def append(self, label: str, **datasets: DataFrameWriter) -> None:
        """Write the named datasets concurrently and commit them as one entry."""
        with self.new_entry(label) as get_path:
            writes = (
                partial(writer.parquet, get_path(name))
                for name, writer in datasets.items()
            )
            run_concurrently(self.spark, writes)

    def folder(self, dataset: str, entry: str) -> str:
        """Return the path of an entry's partition in a dataset."""
        return f"{self.root}/{dataset}/entry={entry}"

    def holding(self, dataset: str, entries: Sequence[str]) -> list[str]:
        """Return the subset of `entries` that wrote to `dataset`."""
        partitions = set(list_names(self.spark, f"{self.root}/{dataset}"))
        return [entry for entry in entries if f"entry={entry}" in partitions]

    def folders_outside(
        self, datasets: Sequence[str], entries: Sequence[str]
    ) -> list[str]:
        """Return the partition paths of `datasets`, committed or not, excluding those of `entries`."""
        excluded = {f"entry={entry}" for entry in entries}
        return [
            f"{self.root}/{dataset}/{name}"
            for dataset in datasets
            for name in list_names(self.spark, f"{self.root}/{dataset}")
            if name.startswith("entry=") and name not in excluded
        ]

    def read(
        self, dataset: str, schema: str, entries: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a dataset from `entries` (default: all), with an `entry` column. May be empty."""
        entries = self.holding(dataset, self.entries() if entries is None else entries)
        schema = f"{schema}, entry string"
        if not entries:
            # limit(0) marks the relation as empty, so the optimizer can prune joins and unions.
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{dataset}"
        )
        return reader.parquet(*(self.folder(dataset, entry) for entry in entries))


class KeyedTable:
    """Merge-on-read table with one row per key, stored as a base snapshot plus a change log.

    An upsert writes only the changed rows. After `max_changes` upserts the table is compacted into
    a new base, which bounds the read cost. Key comparison is null-safe. `folders` optionally names
    a key column to partition by, which enables partition pruning on filtered reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        schema: str,
        max_changes: int = 20,
        folders: str | None = None,
    ):
        self.journal = Journal(spark, root)
        self.keys = keys
        self.schema = schema
        self.max_changes = max_changes
        self.folders = folders

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        if not self.folders:
            return rows.write
        return rows.hint("rebalance", self.folders).write.partitionBy(self.folders)

    def exists(self) -> bool:
        """Return whether the table has any committed entries."""
        return bool(self.journal.entries())

    def read(self, only: Column | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by `only`, a predicate on the key columns."""
        entries = self.journal.entries_since("base")
        base = self.journal.read("base", self.schema, entries).drop("entry")
        changes = self.journal.read(
            "changes", f"{self.schema}, deleted boolean", entries
        )
        if only is not None:
            base = base.filter(only)
            changes = changes.filter(only)
        latest = first_per_key(changes, self.keys, [desc("entry")]).filter(
            "deleted IS NOT TRUE"
        )
        unchanged = lookup(
            base, changes.select(*self.keys), self.keys, "left_anti", nulls_match=True
        )
        merged = unchanged.unionByName(latest.drop("deleted", "entry"))
        return merged.select(StructType.fromDDL(self.schema).names)

    def obsolete_folders(self) -> list[str]:
        """Return the folders that `read` no longer uses."""
        return self.journal.folders_outside(
            ["base", "changes"], self.journal.entries_since("base")
        )

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with `rows`."""
        self.journal.append("base", base=self._writer(rows))

    def upsert(self, rows: DataFrame) -> None:
        """Insert or update `rows` (one per key), deleting the keys where `deleted` is true.

        Repeating the last call is idempotent, so a stream can safely replay its last batch.
        """
        self.journal.append("change", changes=self._writer(rows))
        if len(self.journal.entries_since("base")) > self.max_changes:
            self.replace(self.read())
