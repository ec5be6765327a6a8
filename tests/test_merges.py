"""Tests for jobs that merge into stored state or split their input, including reruns."""

import csv
from bidloom.jobs.screening import quarantine_history
from bidloom.jobs.uploads import PendingState, validate_uploads
from bidloom.operators.uploads import judge
from bidloom.plans.bidding import bid_change_sheet
from bidloom.plans.uploads_sql import UPLOAD_MERGE
from bidloom.schema import HEADERS, PRODUCT, ROW_KEY, UPLOAD_COLUMNS
from bidloom.sources import tables
from tests.builders import make_dataframe, history, keyword, make_timestamp
from tests.compare import (
    assert_matches_sql,
    read_rows_in_file_order,
    collect_sorted_rows,
)


def uploads(spark, *changes):
    metadata = {
        "upload_id": 1,
        "account_id": 1,
        "submitted_at": make_timestamp(5),
        "product": PRODUCT,
    }
    base_row = keyword() | metadata | {"operation": "update"}
    rows = [
        base_row | {"source_row": n} | change
        for n, change in enumerate(changes, start=2)
    ]
    return make_dataframe(spark, "upload_rows", rows)


def test_merge_handles_out_of_order_and_duplicate_uploads(spark, odd_dir, tmp_path):
    uploads_df = tables.upload_rows(spark, odd_dir)
    state = PendingState(spark, tmp_path)
    state.start_from(tables.ad_history(spark, odd_dir))
    state.merge(uploads_df.filter("upload_id >= 15"))
    state.merge(uploads_df.filter("upload_id < 25"))
    assert_matches_sql(state.read(), odd_dir, UPLOAD_MERGE)
    assert not state.read().filter("n_applied > 1").isEmpty()


def test_merge_records_unapplied_changes_with_reason(spark, tmp_path):
    state = PendingState(spark, tmp_path)
    state.start_from(history(spark, [keyword(on=5, state="Enabled", bid=1.0)]))
    changes = [
        {"bid": "2.00"},
        {"bid": "$3"},
        {"bid": "4.00", "keyword_id": "999"},
        {"bid": "5.00", "submitted_at": make_timestamp(4)},
        {"bid": "6.00", "operation": "archive"},
        {"state": "enabled"},
    ]
    state.merge(uploads(spark, *changes))
    assert collect_sorted_rows(state.read(), "state", "bid", "n_applied") == [
        ("archived", 2.0, 2)
    ]
    reasons = dict(collect_sorted_rows(state.set_aside(), "source_row", "reason"))
    assert reasons == {
        3: "bad_format",
        4: "unmatched",
        5: "before_report",
        7: "after_archive",
    }


def test_validate_uploads_reports_invalid_fields_and_preserves_valid_row_order(
    spark, tmp_path
):
    invalid_changes = [
        {"operation": "create"},
        {"keyword_id": " "},
        {"percentage": "35%"},
        {"state": "on"},
    ]
    validate_uploads(
        uploads(spark, *invalid_changes, *[{}] * 20).repartition(5), f"{tmp_path}/out"
    )
    rejected = read_rows_in_file_order(tmp_path / "out/outcome=quarantine")
    assert [(row["verdict"], row["faulty_field"]) for row in rejected] == [
        ("missing_field", "keyword_text"),
        ("bad_id", "keyword_id"),
        ("bad_format", "percentage"),
        ("bad_value", "state"),
    ]
    valid = read_rows_in_file_order(tmp_path / "out/outcome=valid")
    assert [row["source_row"] for row in valid] == list(range(6, 26))


def test_bid_sheets_are_valid_uploads_that_change_only_the_bid(
    spark, odd_dir, tmp_path
):
    changes = bid_change_sheet(spark, odd_dir, output=f"{tmp_path}/out").collect()
    for change in changes:
        assert 0.01 <= float(change.bid) != change.old_bid
        assert (float(change.bid) > change.old_bid) == (change.direction == "raise")
    rows = []
    for csv_path in tmp_path.glob("out/account_id=*/*.csv"):
        headers, *records = csv.reader(csv_path.read_text().splitlines())
        assert headers == [HEADERS[name] for name in UPLOAD_COLUMNS]
        rows += [
            {column: cell for column, cell in zip(UPLOAD_COLUMNS, record) if cell}
            for record in records
        ]
    assert [len(row) for row in rows] == [7] * len(changes)
    assert set(
        collect_sorted_rows(
            judge(make_dataframe(spark, "upload_rows", rows)), "verdict"
        )
    ) == {("valid",)}


def test_every_history_row_is_either_valid_or_quarantined(spark, odd_dir, tmp_path):
    history_df = tables.ad_history(spark, odd_dir)
    written_df = quarantine_history(history_df, f"{tmp_path}/out")
    assert collect_sorted_rows(written_df, *ROW_KEY) == collect_sorted_rows(
        history_df, *ROW_KEY
    )
    outcomes = set(collect_sorted_rows(written_df, "outcome", "problems IS NULL"))
    assert outcomes == {("sound", True), ("quarantine", False)}
