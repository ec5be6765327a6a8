"""An archive of raw snapshots with varying schemas, readable as a single table."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    try_element_at,
    zeroifnull,
)

from bidloom.functions.dates import is_in_dates
from bidloom.functions.text import to_sql_literals
from bidloom.operators.joins import lookup
from bidloom.operators.ordering import first_per_key
from bidloom.operators.sheets import get_latest_valid_sheets
from bidloom.runtime import checkpoint, run_concurrently
from bidloom.schema import EXPORT_COLUMNS, HEADERS, ROW_KEY, SNAPSHOT_KEY, build_ddl
from bidloom.sources.journal import Journal

# Lowercase canonical header -> column name.
_COLUMN_BY_HEADER = {HEADERS[name].lower(): name for name in EXPORT_COLUMNS}

_SNAPSHOT_SCHEMA = (
    f"{build_ddl(*SNAPSHOT_KEY)}, columns array<struct<name: string, kind: string>>"
)
_ROW_SCHEMA = f"{build_ddl(*ROW_KEY)}, {', '.join(f'{name} string' for name in EXPORT_COLUMNS)}, {build_ddl('extra')}"


def _group_dates_by_headers(sheets_df: DataFrame) -> dict[frozenset[str], list]:
    """Group report dates by the set of canonical headers present in their sheets."""
    headers_df = (
        sheets_df.selectExpr("report_date", "explode_outer(columns.name) AS name")
        .groupBy("report_date")
        .agg(
            expr(
                f"collect_set(name) FILTER (WHERE name IN ({to_sql_literals(_COLUMN_BY_HEADER)}))"
            )
        )
    )
    dates_by_headers = defaultdict(list)
    for date, headers in headers_df.collect():
        dates_by_headers[frozenset(headers)].append(date)
    return dates_by_headers


class SheetArchive:
    """Snapshots partitioned by date, each partition storing only the canonical columns present.

    All cells are stored as strings to avoid type conflicts between dates. Non-null values of
    unknown columns go into the `extra` map, so any number of them can be stored and one
    advertiser's new column does not widen the schema for all accounts.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.journal = Journal(spark, root)

    def save(self, files_df: DataFrame, rows: DataFrame) -> None:
        """Save the latest valid sheet per account and date, replacing any earlier snapshot."""
        columns_expr = """filter(
            transform(headers, (h, i) -> (lower(h.name) AS name, h.kind AS kind, i AS position)),
            c -> c.name != 'report date') AS columns"""
        cells_expr = """map_from_entries(filter(
            transform(columns, c -> (c.name AS name, get(cells, c.position) AS cell)),
            c -> c.cell IS NOT NULL)) AS cells"""
        extra_expr = f"map_filter(cells, (name, cell) -> name NOT IN ({to_sql_literals(_COLUMN_BY_HEADER)})) AS extra"
        sheets_df = checkpoint(
            get_latest_valid_sheets(files_df, rows).selectExpr(
                "sheet_id", *SNAPSHOT_KEY, columns_expr
            )
        )
        layouts = _group_dates_by_headers(sheets_df)
        cells_df = lookup(rows, sheets_df, ["sheet_id"], "inner").selectExpr(
            *ROW_KEY, cells_expr
        )
        cells_df = checkpoint(cells_df) if len(layouts) > 1 else cells_df

        def write_layout(path: str, headers: frozenset[str], dates: list) -> None:
            canonical_exprs = (
                f"cells['{h}'] AS {name}"
                for h, name in _COLUMN_BY_HEADER.items()
                if h in headers
            )
            layout_df = cells_df.filter(is_in_dates("report_date", dates))
            output_df = layout_df.selectExpr(*ROW_KEY, *canonical_exprs, extra_expr)
            output_df.hint("rebalance", "report_date").write.parquet(
                path, partitionBy="report_date"
            )

        with self.journal.new_entry("saved") as get_path:
            writes = [
                partial(write_layout, f"{get_path('rows')}/layout={layout_id}", *layout)
                for layout_id, layout in enumerate(layouts.items())
            ]
            run_concurrently(
                self.spark,
                [*writes, partial(sheets_df.write.parquet, get_path("snapshots"))],
            )

    def _snapshots(self) -> DataFrame:
        snapshots_df = self.journal.read("snapshots", _SNAPSHOT_SCHEMA)
        return first_per_key(snapshots_df, SNAPSHOT_KEY, [desc("entry")])

    def table(self, extra_headers: Sequence[str] = ()) -> DataFrame:
        """Read all snapshots aligned by column name, extracting `extra_headers` as columns."""
        rows = self.journal.read("rows", _ROW_SCHEMA)
        if len(self.journal.entries()) > 1:
            join_keys = [*SNAPSHOT_KEY, "entry"]
            rows = lookup(
                rows, self._snapshots().select(*join_keys), join_keys, "left_semi"
            )
        extra_columns = (
            try_element_at("extra", lit(header.lower())).alias(header)
            for header in extra_headers
        )
        return rows.select(*ROW_KEY, *EXPORT_COLUMNS, "extra", *extra_columns)

    def coverage(self) -> DataFrame:
        """Profile each source column: its date range and snapshot, type and null counts."""
        header_stats_df = (
            self._snapshots()
            .select("report_date", inline("columns"))
            .groupBy("name")
            .agg(
                expr("count(*) AS n_snapshots"),
                expr("min(report_date) AS first_date"),
                expr("max(report_date) AS last_date"),
                expr("count(DISTINCT kind) AS n_kinds"),
            )
        )
        rows = self.table()
        canonical_counts_df = rows.select(
            *(count(name).alias(header) for header, name in _COLUMN_BY_HEADER.items())
        )
        extra_counts_df = (
            rows.selectExpr("explode(map_keys(extra)) AS name").groupBy("name").count()
        )
        n_rows = rows.selectExpr("count(*)").scalar()
        return (
            header_stats_df.join(
                extra_counts_df.union(
                    canonical_counts_df.unpivot([], None, "name", "count")
                ),
                "name",
                "left",
            )
            .withColumn("n_filled", zeroifnull("count"))
            .withColumn("n_null", n_rows - col("n_filled"))
            .withColumnRenamed("name", "column_name")
            .drop("count")
        )
