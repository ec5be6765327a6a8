"""Tests for the history store, keyed tables and the sheet archive."""

import pytest
from pyarrow import parquet
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error

from bidloom.operators.conform import conform_table, with_report_date
from bidloom.operators.latest import get_latest_entity_state
from bidloom.operators.sheets import get_latest_valid_sheets
from bidloom.operators.trend import daily_trend
from bidloom.sources.archive import SheetArchive
from bidloom.sources.history import History
from bidloom.sources.journal import Journal, KeyedTable
from tests.builders import campaign, day, history, make_export_sheets
from tests.compare import collect_sorted_rows


def clicks(df):
    return collect_sorted_rows(df, "account_id", "day(report_date)", "clicks")


@pytest.fixture
def store(spark, tmp_path):
    return History(spark, tmp_path / "history")


def test_latest_state_uses_most_recent_snapshot(spark, store):
    for day_number, click_counts in {1: [10, 20, 30], 2: [15, 25, 30, 5]}.items():
        rows = [
            (1, "Campaign", f"C{n}", count)
            for n, count in enumerate(click_counts, start=1)
        ]
        df = spark.createDataFrame(
            rows, ["account_id", "Entity", "Campaign Id", "Clicks"]
        )
        store.save(with_report_date(conform_table(df), day(day_number)))
    assert store.read().count() == 7
    latest_rows = collect_sorted_rows(
        get_latest_entity_state(store.read()),
        "campaign_id",
        "day(report_date)",
        "clicks",
    )
    assert latest_rows == [("C1", 2, 15), ("C2", 2, 25), ("C3", 2, 30), ("C4", 2, 5)]


@pytest.mark.parametrize("was_used", [False, True])
def test_new_or_reset_history_is_empty_with_schema(spark, store, was_used):
    if was_used:
        store.save(history(spark, [campaign()]))
        store.reset()
    trend_df = daily_trend(store.read())
    assert trend_df.collect() == []
    assert ("total_clicks", "bigint") in trend_df.dtypes


def test_save_overwrites_only_matching_account_and_date(spark, store, tmp_path):
    rows = [campaign(clicks=1), campaign(clicks=2), campaign(on=2, clicks=3)]
    store.save(history(spark, [*rows, campaign(clicks=4, account_id=2)]))
    original_df = store.read()
    store.save(history(spark, [campaign(clicks=8)]))
    store.save(history(spark, [campaign(clicks=9)]))
    expected = [(1, 1, 9), (1, 2, 3), (2, 1, 4)]
    assert clicks(store.read()) == expected
    assert clicks(store.snapshots(history(spark, [campaign()]))) == [(1, 1, 9)]
    assert collect_sorted_rows(store.sizes()) == [(1, 2, 2), (2, 1, 1)]
    assert original_df.count() == 4

    store.compact()
    assert clicks(store.read()) == expected
    assert all("entry=00000004_" in path for path in store.read().inputFiles())
    assert list(tmp_path.glob("history/rows/*/report_date=2026-04-02/*.snappy.parquet"))


def test_shallow_clone_does_not_modify_source(spark, store, tmp_path):
    source_path = str(tmp_path / "origin")
    source_df = history(spark, [campaign(clicks=1), campaign(on=2, clicks=2)])
    source_df.write.partitionBy("report_date").parquet(source_path)
    store.start_on(source_path)
    store.save(history(spark, [campaign(clicks=9)]))
    store.start_on(source_path)
    assert clicks(store.read()) == [(1, 1, 9), (1, 2, 2)]
    assert clicks(spark.read.parquet(source_path)) == [(1, 1, 1), (1, 2, 2)]


def test_failed_save_leaves_history_unchanged(spark, store):
    store.save(history(spark, [campaign(clicks=1)]))
    failing_df = history(spark, [campaign(clicks=2)]).withColumn(
        "sku", raise_error("disk full").cast("string")
    )
    with pytest.raises(SparkRuntimeException, match="disk full"):
        store.save(failing_df)
    assert clicks(store.read()) == [(1, 1, 1)]


def test_save_sheets_is_idempotent(spark, store):
    files_df, rows_df = make_export_sheets(
        spark, ("a_20260401", {"Clicks": "int"}, [["3"], ["4"]])
    )
    for _ in range(2):
        store.save_sheets(get_latest_valid_sheets(files_df, rows_df), rows_df)
    assert clicks(store.read()) == [(1, 1, 3), (1, 1, 4)]
    assert len(store.journal.entries()) == 1


def test_journal_rejects_later_commit_from_concurrent_writer(spark, tmp_path):
    journal = Journal(spark, tmp_path)
    with pytest.raises(RuntimeError, match="Another job"), journal.new_entry(
        "slow"
    ) as get_path:
        spark.range(5).write.parquet(get_path("ids"))
        journal.append("quick", ids=spark.range(1).write)
    assert collect_sorted_rows(journal.read("ids", "id bigint"), "id") == [(0,)]


def test_keyed_table_applies_changes_in_order_across_compaction(spark, tmp_path):
    schema = "key string, value int"
    table = KeyedTable(spark, tmp_path, ["key"], schema, max_changes=3)

    def upsert_and_read(*rows):
        table.upsert(spark.createDataFrame(rows, f"{schema}, deleted boolean"))
        return collect_sorted_rows(table.read())

    table.replace(spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], schema))
    assert upsert_and_read((None, 2, None), ("b", 0, True)) == [(None, 2), ("a", 1)]
    assert upsert_and_read((None, 0, True), ("b", 3, False)) == [("a", 1), ("b", 3)]
    assert upsert_and_read(("c", 4, None)) == [("a", 1), ("b", 3), ("c", 4)]
    assert len(table.journal.entries_since("base")) == 1


def test_archive_aligns_columns_by_name_without_data_loss(spark, tmp_path):
    archive = SheetArchive(spark, tmp_path)
    assert archive.table().collect() == []
    assert archive.table().select("spend").dtypes == [("spend", "string")]
    first_sheet = ("20260401", {"Spend": "int", "SKU": "text"}, [["5", "007"]])
    superseded_sheet = ("20260402", {"Gone": "text"}, [["x"]])
    second_sheet = (
        "20260402",
        {"Notes (v1.2)": "text", "SPEND": "text"},
        [["late", "$2"]],
    )
    archive.save(*make_export_sheets(spark, first_sheet, superseded_sheet))
    archive.save(*make_export_sheets(spark, second_sheet))
    archived_rows = collect_sorted_rows(
        archive.table(["Notes (v1.2)"]), "report_date", "spend", "sku", "`Notes (v1.2)`"
    )
    assert archived_rows == [(day(1), "5", "007", None), (day(2), "$2", None, "late")]
    stored_columns = {
        tuple(parquet.read_schema(path).names[2:-1])
        for path in tmp_path.glob("rows/**/*.parquet")
    }
    assert stored_columns == {("sku", "spend"), (), ("spend",)}


def test_archive_supports_very_wide_sheets(spark, tmp_path):
    archive = SheetArchive(spark, tmp_path)
    wide_sheet = (
        "20260401",
        {f"Note {n}": "text" for n in range(2500)} | {"Bid": "int"},
        [["x"] * 2501],
    )
    archive.save(
        *make_export_sheets(
            spark, wide_sheet, ("20260403", {"BID": "float"}, [[""], [None]])
        )
    )
    coverage = {row.column_name: row[1:] for row in archive.coverage().collect()}
    assert len(coverage) == 2501
    assert coverage["bid"] == (2, day(1), day(3), 2, 2, 1)
    assert coverage["note 7"] == (1, day(1), day(1), 1, 1, 2)
