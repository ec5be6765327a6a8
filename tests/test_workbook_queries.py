"""Test workbook and snapshot queries against a file-by-file Python reference implementation."""

import datetime
import io
import math
import re
import zipfile
from collections import Counter, defaultdict
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal
from functools import cached_property
from xml.dom import minidom

import pytest
from pyarrow import parquet

from bidloom.plans import imports, streams
from bidloom.plans.advice_sql import RECOMMENDATIONS
from bidloom.plans.reports_sql import REPORT_BUNDLE
from bidloom.schema import COLUMN_TYPES, EXPORT_COLUMNS, HEADERS, ID_COLUMNS, SHEET_NAME
from tests.builders import write_tables
from tests.compare import assert_same_rows, run_sql


def read_raw_rows(content):
    """Parse the campaign sheet into {row number: {column letters: text or Decimal}}."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(path, tag):
        name = path[1:] if path.startswith("/") else f"xl/{path}"
        return minidom.parseString(archive.read(name)).getElementsByTagName(tag)

    def get_text(node, tag):
        return "".join(
            c.data for t in node.getElementsByTagName(tag) for c in t.childNodes
        )

    targets = {}
    for rel in find_elements("_rels/workbook.xml.rels", "Relationship"):
        for key in (rel.getAttribute("Id"), rel.getAttribute("Type").split("/")[-1]):
            targets[key] = rel.getAttribute("Target")
    sheet_rel_ids = {
        s.getAttribute("name"): s.getAttribute("r:id")
        for s in find_elements("workbook.xml", "sheet")
    }
    shared_strings = (
        find_elements(targets["sharedStrings"], "si")
        if "sharedStrings" in targets
        else []
    )
    rows = defaultdict(dict)
    for cell in find_elements(targets[sheet_rel_ids[SHEET_NAME]], "c"):
        letters, row_number = re.fullmatch(
            r"([A-Z]+)(\d+)", cell.getAttribute("r")
        ).groups()
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if cell_type in ("s", "inlineStr"):
            rows[int(row_number)][letters] = get_text(
                shared_strings[int(raw_value)] if raw_value else cell, "t"
            )
        elif raw_value and cell_type != "e":
            rows[int(row_number)][letters] = Decimal(raw_value)
    return rows


def cast_cell_value(value, column):
    dtype = COLUMN_TYPES[column]
    if isinstance(value, str) and dtype != "string":
        is_number = re.fullmatch(
            r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", value, re.ASCII
        )
        value = Decimal(value) if is_number else None
    if not isinstance(value, Decimal):
        return value
    if dtype == "double":
        return float(value) if math.isfinite(value) else None
    if dtype == "string" and column not in ID_COLUMNS:
        return f"{value.normalize():f}"
    if abs(value) >= 2**63:
        return None
    return (
        int(value.to_integral_value(ROUND_HALF_UP))
        if dtype == "bigint"
        else str(int(value))
    )


@dataclass
class ReferenceFile:
    file_id: int
    account_id: int
    folder: str
    file_name: str
    arrived_at: datetime.datetime
    content: bytes

    def __post_init__(self):
        self.queued = self.folder == "queue" and self.file_name.endswith(".xlsx")
        self.digits = re.search("[0-9]{8}", self.file_name)
        try:
            self.date = self.digits and datetime.date.fromisoformat(self.digits[0])
        except ValueError:
            self.date = None

    @cached_property
    def rows(self):
        """The typed rows, or None if the file is unreadable."""
        try:
            rows = read_raw_rows(self.content)
        except (zipfile.BadZipFile, KeyError):
            return None
        headers = rows.pop(1, {})
        letters_by_header = {
            header.lower(): letters for letters, header in headers.items()
        }
        if len(letters_by_header) < len(headers):
            return None
        return [
            {"account_id": self.account_id, "source_row": row_number}
            | {
                c: cast_cell_value(
                    cells.get(letters_by_header.get(HEADERS[c].lower())), c
                )
                for c in EXPORT_COLUMNS
            }
            for row_number, cells in rows.items()
        ]

    def status(self, latest_files):
        if not self.date:
            return "bad_date" if self.digits else "no_date"
        if not self.rows:
            return "unreadable" if self.rows is None else "empty"
        return (
            "loaded"
            if latest_files[self.account_id, self.date] is self
            else "superseded"
        )


def load(files, order=lambda file: (file.file_name, file.file_id)):
    """Return the last valid queued file for each (account, date), using `order` as the sort key."""
    valid_files = (file for file in files if file.queued and file.date and file.rows)
    return {
        (file.account_id, file.date): file for file in sorted(valid_files, key=order)
    }


def flatten_daily_rows(daily_files):
    return [
        row | {"report_date": date}
        for (_, date), file in daily_files.items()
        for row in file.rows
    ]


@pytest.fixture(scope="module")
def files(data_dir):
    records = parquet.read_table(f"{data_dir}/workbook_files.parquet").to_pylist()
    return [ReferenceFile(**record) for record in records]


def replay_report(files, initial_history, run_date):
    """Return the file each report analyses, keyed by (account, date), and the updated history."""
    stored_files = load(files)
    sorted_files = sorted(files, key=lambda file: (file.arrived_at, file.file_id))
    undated_files = (
        f for f in sorted_files if (f.folder, f.file_name) == ("input", "report.xlsx")
    )
    fallbacks = {file.account_id: file for file in undated_files}
    for account in fallbacks.keys() - {account for account, _ in stored_files}:
        if fallbacks[account].rows:
            stored_files[account, run_date] = fallbacks[account]
    analysed_files = {
        key: stored_files[key] for key in dict(sorted(stored_files)).items()
    }
    unchanged_rows = [
        row
        for row in initial_history
        if (row["account_id"], row["report_date"]) not in stored_files
    ]
    return analysed_files, unchanged_rows + flatten_daily_rows(stored_files)


def test_workbook_scan(spark, data_dir, files):
    expected = [
        (file.file_id, *row.values()) for file in files for row in file.rows or []
    ]
    assert_same_rows(imports.workbook_scan(spark, data_dir).collect(), expected)


def test_bulk_ingest(spark, data_dir, files):
    latest_files = load(files)
    expected = [
        (f.file_id, f.account_id, f.file_name, f.date, f.status(latest_files), n_rows)
        for f in files
        if f.queued
        for n_rows in [len(f.rows) if f.date and f.rows is not None else None]
    ]
    assert_same_rows(imports.bulk_ingest(spark, data_dir).collect(), expected)


def test_newest_report(spark, data_dir, files):
    latest_files = {
        account: file for (account, _), file in sorted(load(files).items())
    }.values()
    expected = [
        (f.file_id, f.account_id, f.file_name, f.date, len(f.rows))
        for f in latest_files
    ]
    assert_same_rows(imports.newest_report(spark, data_dir).collect(), expected)


def test_scheduled_ingest_runs(spark, data_dir, files):
    expected = []
    for account in {file.account_id for file in files}:
        account_files = [
            file for file in files if file.account_id == account and file.queued
        ]
        stored, failed = {}, []
        for date in sorted({file.arrived_at.date() for file in account_files}):
            attempted = failed + [
                file for file in account_files if file.arrived_at.date() == date
            ]
            failed = [file for file in attempted if not (file.date and file.rows)]
            loaded = load(attempted)
            stored |= loaded
            counts = (len(attempted), len(attempted) - len(failed), len(failed))
            latest_file_id = loaded[max(loaded)].file_id if loaded else None
            expected.append(
                (
                    account,
                    date,
                    *counts,
                    latest_file_id,
                    len(stored),
                    len(flatten_daily_rows(stored)),
                )
            )
    assert_same_rows(imports.scheduled_ingest_runs(spark, data_dir).collect(), expected)


def test_stream_ingest_handles_out_of_order_files_across_runs(
    spark, data_dir, files, tmp_path
):
    files_table = parquet.read_table(f"{data_dir}/workbook_files.parquet").sort_by(
        "arrived_at"
    )
    (tmp_path / "workbook_files.parquet").mkdir()
    for part, batch in enumerate([files_table[25:], files_table[:25]]):
        parquet.write_table(batch, tmp_path / f"workbook_files.parquet/{part}.parquet")
        daily_df = streams.stream_ingest(spark, str(tmp_path), output=f"{tmp_path}/job")

    def sum_campaign_metric(file, column, start):
        return sum(
            (row[column] or 0 for row in file.rows if row["entity"] == "Campaign"),
            start,
        )

    latest_files = load(
        files, lambda file: (file.arrived_at, file.file_name, file.file_id)
    )
    expected = [
        (
            *key,
            file.file_id,
            len(file.rows),
            sum_campaign_metric(file, "clicks", 0),
            sum_campaign_metric(file, "spend", 0.0),
        )
        for key, file in latest_files.items()
    ]
    assert_same_rows(daily_df.collect(), expected)


def get_expected_report_contents(analysed_files, history, tmp_path):
    report_dates = dict(analysed_files.keys())
    snapshot_dir = write_tables(
        tmp_path / "snapshots", ad_history=flatten_daily_rows(analysed_files)
    )
    _, snapshot_results = run_sql(snapshot_dir, REPORT_BUNDLE)
    _, history_results = run_sql(
        write_tables(tmp_path, ad_history=history), REPORT_BUNDLE
    )
    tables = [t for t in snapshot_results if t[1] <= 4] + [
        t for t in history_results if t[1] > 4
    ]
    return [(t[0], report_dates[t[0]], *t[1:4]) for t in tables if t[0] in report_dates]


def read_snapshot_rows(file):
    """Return the typed rows of a Parquet snapshot, or None if it is unreadable."""

    def cast_value(value, column):
        if type(value) in (int, float) and math.isfinite(value):
            return cast_cell_value(
                Decimal(value if column in ID_COLUMNS else repr(value)), column
            )
        return cast_cell_value(value, column) if isinstance(value, str) else None

    def parse_date(value):
        try:
            text = value if isinstance(value, str) else str(value)[:10]
            return datetime.datetime.strptime(text, "%Y-%m-%d").date()
        except ValueError:
            return None

    try:
        table = parquet.ParquetFile(io.BytesIO(file["content"])).read()
    except (ValueError, OSError):
        return None
    headers = [header.lower() for header in table.column_names]
    if len(set(headers)) < len(headers):
        return None
    return [
        {
            "account_id": file["account_id"],
            "source_row": n,
            "report_date": parse_date(row.get("report date")),
        }
        | {
            column: cast_value(row.get(HEADERS[column].lower()), column)
            for column in EXPORT_COLUMNS
        }
        for n, row in enumerate(table.rename_columns(headers).to_pylist(), start=1)
    ]


def test_snapshot_scan_and_migration(spark, sample_dir):
    files = parquet.read_table(f"{sample_dir}/snapshot_files.parquet").to_pylist()
    files.sort(key=lambda file: (file["modified_at"], file["file_id"]))
    rows_by_file = {
        file["file_id"]: read_snapshot_rows(file)
        for file in files
        if file["path"].endswith(".parquet")
    }
    expected = [
        (file_id, *row.values())
        for file_id, rows in rows_by_file.items()
        for row in rows or []
    ]
    assert_same_rows(imports.snapshot_tree_scan(spark, sample_dir).collect(), expected)

    def count_by_account_date(rows):
        return Counter((row["account_id"], row["report_date"]) for row in rows or [])

    initial_counts = count_by_account_date(
        parquet.read_table(f"{sample_dir}/ad_history.parquet").to_pylist()
    )
    key_by_file = {
        file_id: key
        for file_id, rows in rows_by_file.items()
        if len(counts := count_by_account_date(rows)) == 1
        for key in counts
    }
    latest_file_ids = {key: file_id for file_id, key in key_by_file.items() if key[1]}
    expected_counts = dict(initial_counts) | {
        key: len(rows_by_file[file_id]) for key, file_id in latest_file_ids.items()
    }
    manifest = imports.snapshot_migration(spark, sample_dir).collect()
    assert sorted(row.file_id for row in manifest) == sorted(rows_by_file)
    assert {
        row.file_id: row.status for row in manifest if row.total_clicks is not None
    } == {
        file_id: "replaced" if key in initial_counts else "added"
        for key, file_id in latest_file_ids.items()
    }
    for row in manifest:
        assert row.history_rows == sum(
            n for key, n in expected_counts.items() if key[0] == row.account_id
        )
