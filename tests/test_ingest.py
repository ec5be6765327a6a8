"""Tests for drop folder ingestion. The invalid files are intentionally malformed."""

import os

import pytest
from bidloom.jobs.screening import scan_workbooks
from bidloom.sources.drop_folders import DELIVERY_LOG, list_deliveries
from tests.builders import (
    make_campaign_workbook,
    day,
    make_delivery,
    write_files,
    make_dataframe,
    workbook,
)
from tests.compare import collect_sorted_rows

QUEUED_FILES = {
    "report_20260401.xlsx": (make_campaign_workbook(1), "loaded"),
    "a_20260402.xlsx": (make_campaign_workbook(7, 7, 7), "superseded"),
    "b_20260402.xlsx": (workbook([["clicks"], [2]], shared=False), "loaded"),
    "c_20260402.xlsx": (b"", "unreadable"),
    "_ü 50%: 20260403_20260430.xlsx": (
        workbook([["Clicks", "Notes"], [3, "new"]]),
        "loaded",
    ),
    "broken_20260404.xlsx": (b"<html>Sign in</html>", "unreadable"),
    "other_20260405.xlsx": (workbook([["Clicks"], [5]], sheet="Other"), "unreadable"),
    "clash_20260405.xlsx": (workbook([["Clicks", "CLICKS"], [5, 6]]), "unreadable"),
    "blank_20260406.xlsx": (make_campaign_workbook(), "empty"),
    "report.xlsx": (make_campaign_workbook(8), "no_date"),
    "report_20261340.xlsx": (make_campaign_workbook(9), "bad_date"),
}
IGNORED_PATHS = [
    "queue/a_20260407.csv",
    "queue/a_20260407.XLSX",
    "queue/old/a_20260407.xlsx",
    "note.txt",
]


def read_stored_clicks(store):
    return collect_sorted_rows(store.read(), "day(report_date)", "clicks")


def test_overwritten_file_is_listed_as_new_delivery(spark, tmp_path):
    def write_and_get_delivery(content, mtime):
        write_files(tmp_path, {"1/queue/a.xlsx": content})
        os.utime(tmp_path / "1/queue/a.xlsx", (mtime, mtime))
        return list_deliveries(spark, tmp_path.as_uri()).first()

    original = write_and_get_delivery(b"1", 3600)
    unchanged = write_and_get_delivery(b"1", 3600)
    replaced = write_and_get_delivery(b"2", 7200)
    assert original.file_id == unchanged.file_id != replaced.file_id
    assert original.arrived_at.isoformat() == "1970-01-01T01:00:00"


def test_delivery_log_takes_precedence_over_filesystem_metadata(spark, tmp_path):
    write_files(
        tmp_path, {"1/queue/delivery=5/blob": b"", "1/queue/delivery=6/b.xlsx": b""}
    )
    log_entry = make_delivery(5, "x" * 300 + ".xlsx", b"", arrived=-30_000)
    make_dataframe(spark, "workbook_files", [log_entry]).write.parquet(
        f"{tmp_path}/{DELIVERY_LOG}"
    )
    logged, unlogged = (
        list_deliveries(spark, str(tmp_path)).orderBy("file_id").collect()
    )
    assert (logged.file_name, logged.arrived_at) == (
        log_entry["file_name"],
        log_entry["arrived_at"],
    )
    assert (unlogged.folder, unlogged.file_name) == ("queue", "b.xlsx")
