"""Tests for scanning and migrating Parquet snapshot directories, including corrupt files."""

import datetime
import math

import pyarrow as pa

from bidloom.jobs.migration import migrate_snapshot_dirs, scan_snapshot_dirs
from bidloom.sources.history import History
from tests.builders import campaign, day, write_files, history, make_parquet_snapshot
from tests.compare import collect_sorted_rows


def test_scan_casts_parquet_values_like_workbook_cells(spark, tmp_path):
    late_evening_utc = datetime.datetime(2026, 4, 2, 23, 30, tzinfo=datetime.UTC)
    numeric_data = {
        "Ad ID": [2.5e14 + 0.5, math.nan, 1e19],
        "SKU": [1e21, 1.5e-9, 20260101.0],
        "CLICKS": [2.5, -2.5, math.inf],
        "Brand ID": [7.9, None, None],
        "Report Date": pa.array(
            [late_evening_utc, None, late_evening_utc], pa.timestamp("ns", "Asia/Tokyo")
        ),
    }
    mixed_data = {
        "ad id": [2**53 + 1, None, None],
        "SKU": [True, None, None],
        "Clicks": ["1,200", " 7 ", None],
        "Clicks ": [False, None, None],
        "Bid": pa.nulls(3),
        "report date": ["2026-04-01", "2026-02-30", "20260401"],
    }
    files = {
        "1/_ü a.parquet": make_parquet_snapshot(numeric_data, row_group_size=2),
        "2/2026/04/01/b.parquet": make_parquet_snapshot(mixed_data),
        "2/clash.parquet": make_parquet_snapshot({"Bid": [1], "BID": [2]}),
        "2/cut.parquet": make_parquet_snapshot(mixed_data)[:-9],
        "2/nothing.parquet": b"",
        "2/other.PARQUET": make_parquet_snapshot(mixed_data),
    }
    rows_df, unreadable_df = scan_snapshot_dirs(spark, write_files(tmp_path, files))
    assert collect_sorted_rows(
        rows_df,
        "account_id",
        "source_row",
        "report_date",
        "ad_id",
        "sku",
        "clicks",
        "extra",
    ) == [
        (1, 1, day(2), "250000000000000", "1" + "0" * 21, 3, {"brand id": "7"}),
        (1, 2, None, None, "0.0000000015", -3, {}),
        (1, 3, day(2), None, "20260101", None, {}),
        (2, 1, day(1), str(2**53 + 1), None, None, {"clicks ": "false"}),
        (2, 2, None, None, None, 7, {}),
        (2, 3, None, None, None, None, {}),
    ]
    failed_paths = collect_sorted_rows(unreadable_df.filter("reason != ''"), "path")
    assert failed_paths == [("clash.parquet",), ("cut.parquet",), ("nothing.parquet",)]


def test_scan_of_empty_directory_returns_empty_dataframe_with_schema(spark, tmp_path):
    rows_df, _ = scan_snapshot_dirs(spark, str(tmp_path))
    assert rows_df.collect() == [] and ("clicks", "bigint") in rows_df.dtypes


def test_migration_reports_status_per_file_and_is_idempotent(spark, tmp_path):
    def make_snapshot(*dates, clicks=5):
        n_rows = len(dates)
        return make_parquet_snapshot(
            {
                "Report Date": dates,
                "Entity": ["Campaign"] * n_rows,
                "Clicks": [clicks] * n_rows,
            }
        )

    files = {
        "1/a.parquet": make_snapshot(day(1)),
        "1/delivery=1/b.parquet": make_snapshot(day(3), clicks=99),
        "1/x/delivery=2/b.parquet": make_snapshot(day(3), day(3)),
        "1/c.parquet": make_snapshot(day(4), day(5)),
        "1/d.parquet": make_snapshot(day(4), None),
        "3/e.parquet": make_snapshot(),
        "3/f.parquet": b"PAR1",
    }
    store = History(spark, tmp_path / "history")
    store.save(
        history(spark, [campaign(), campaign(), campaign(on=2), campaign(account_id=2)])
    )
    snapshot_root = write_files(tmp_path / "trees", files)
    manifest_df = migrate_snapshot_dirs(spark, snapshot_root, store.journal.root)
    assert collect_sorted_rows(
        manifest_df, "path", "status", "n_rows", "total_clicks", "history_rows"
    ) == [
        ("a.parquet", "replaced", 1, 5, 4),
        ("b.parquet", "superseded", 1, None, 4),
        ("c.parquet", "bad_date", 2, None, 4),
        ("d.parquet", "bad_date", 2, None, 4),
        ("e.parquet", "empty", 0, None, 0),
        ("f.parquet", "unreadable", None, None, 0),
        ("x/b.parquet", "added", 2, 10, 4),
    ]
    assert manifest_df.filter("(reason IS NULL) = (total_clicks IS NULL)").isEmpty()
    migrate_snapshot_dirs(spark, snapshot_root, store.journal.root)
    assert len(store.saves()) == 2
    stored_rows = collect_sorted_rows(
        store.read(), "account_id", "day(report_date)", "source_file"
    )
    assert stored_rows == [
        (1, 1, "a.parquet"),
        (1, 2, None),
        *[(1, 3, "x/b.parquet")] * 2,
        (2, 1, None),
    ]
