"""Test that streams match batch results regardless of order, micro-batch boundaries or restarts."""

import os
import random

import pytest
from pyarrow import parquet
from pyspark.errors import StreamingQueryException

from bidloom.sources.journal import KeyedTable
from bidloom.sources.tables import SCHEMAS, stream_table
from bidloom.streaming.alerts import RebuildAlertStream
from bidloom.streaming.state import ClassSummaryStream
from tests.builders import (
    make_arrow_table,
    campaign,
    day,
    make_dataframe,
    history_rows,
    keyword,
    metrics,
    make_timestamp,
)
from tests.compare import (
    QUERIES,
    SQL_BY_QUERY,
    assert_matches_sql,
    read_rows_in_file_order,
    collect_sorted_rows,
)

STREAM_INPUT_TABLES = {
    "stream_daily_trend": ["sheet_files"],
    "stream_latest_state": ["ad_history"],
    "stream_class_summary": ["ad_history"],
    "stream_rebuild_alerts": ["ad_history"],
    "stream_upload_confirmation": ["ad_history", "upload_rows"],
}
NUM_RUNS = 3


def append_table_file(folder, table_name, part, arrow_table):
    """Append a Parquet file to a table, backdating its mtime a year before the previous part's."""
    path = folder / f"{table_name}.parquet" / f"{part}.parquet"
    path.parent.mkdir(exist_ok=True)
    parquet.write_table(arrow_table, path)
    mtime = (50 - part) * 365 * 86_400
    os.utime(path, (mtime, mtime))


@pytest.mark.parametrize("name", STREAM_INPUT_TABLES)
def test_matches_sql_after_out_of_order_batches_crash_and_restarts(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    tables = {
        table: parquet.read_table(f"{odd_dir}/{table}.parquet") for table in SCHEMAS
    }
    for table in tables.keys() - STREAM_INPUT_TABLES[name]:
        append_table_file(tmp_path, table, 0, tables[table])

    def run_stream():
        return QUERIES[name](spark, str(tmp_path), output=f"{tmp_path}/job")

    def upsert_then_crash(table, df, original_upsert=KeyedTable.upsert):
        original_upsert(table, df)
        raise InterruptedError

    for part in range(NUM_RUNS):
        for table in STREAM_INPUT_TABLES[name]:
            permutation = random.Random(0).sample(
                range(len(tables[table])), len(tables[table])
            )
            append_table_file(
                tmp_path, table, part, tables[table].take(permutation[part::NUM_RUNS])
            )
        if part == 1 and name != "stream_rebuild_alerts":
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(KeyedTable, "upsert", upsert_then_crash)
                run_stream()
        run_stream()
    assert_matches_sql(run_stream(), odd_dir, SQL_BY_QUERY[name])


def make_stream_feeder(spark, job, folder):
    def feed_batch(part, *rows):
        append_table_file(
            folder,
            "ad_history",
            part,
            make_arrow_table("ad_history", history_rows(rows)),
        )
        return job.catch_up(stream_table(spark, str(folder), "ad_history"))

    return feed_batch


def test_class_summary_drops_empty_classes_and_ignores_stale_rows(spark, tmp_path):
    feed_batch = make_stream_feeder(
        spark, ClassSummaryStream(spark, tmp_path / "job"), tmp_path
    )
    assert collect_sorted_rows(feed_batch(0, keyword(on=2)), "label") == [
        ("weak",),
        ("weak",),
    ]
    feed_batch(1, keyword(on=3, **metrics(3000, 60, 9, 25, 100)))
    assert collect_sorted_rows(feed_batch(2, keyword(on=1)), "label") == [
        ("good",),
        ("strong",),
    ]


def test_alerts_are_emitted_immediately_and_deduplicated_per_week(spark, tmp_path):
    feed_batch = make_stream_feeder(
        spark, RebuildAlertStream(spark, tmp_path / "job"), tmp_path
    )
    assert feed_batch(0, campaign(on=6, clicks=20)).count() == 0
    assert collect_sorted_rows(
        feed_batch(1, campaign(on=12, clicks=21)), "day(week_start)"
    ) == [(6,)]
    alerts_df = feed_batch(2, campaign(on=7, clicks=22), campaign(on=13, clicks=23))
    assert set(collect_sorted_rows(alerts_df, "day(week_start)")) == {(6,), (13,)}


def corrupt_files(paths):
    """Corrupt the given files so that any micro-batch that reads them fails."""
    assert paths
    for path in paths:
        path.write_bytes(b"spoilt")


def test_micro_batch_recomputes_only_affected_buckets(spark, tmp_path):
    job = ClassSummaryStream(spark, tmp_path / "job")
    feed_batch = make_stream_feeder(spark, job, tmp_path)
    feed_batch(
        0,
        *(
            keyword(account_id=a, campaign_id=str(c))
            for a in range(5)
            for c in range(5)
        ),
    )
    affected_filters = {
        "keywords": "account_id = 1 AND campaign_id = '1'",
        "campaigns": "account_id = 1",
    }
    for name, condition in affected_filters.items():
        affected_bucket = (
            f"bucket={getattr(job, name).read().filter(condition).first().bucket}"
        )
        corrupt_files(
            [
                f
                for f in tmp_path.glob(f"job/{name}/**/*.parquet")
                if f.parent.name != affected_bucket
            ]
        )
    counts_df = feed_batch(1, keyword(on=2, **metrics(3000, 60, 9, 25, 100))).filter(
        "account_id = 1"
    )
    assert collect_sorted_rows(counts_df, "label", "n") == [
        ("good", 1),
        ("strong", 1),
        ("weak", 4),
        ("weak", 4),
    ]


def test_upload_confirmation_reads_only_the_week_after_submission(spark, tmp_path):
    def run_stream():
        return QUERIES["stream_upload_confirmation"](
            spark, str(tmp_path), output=f"{tmp_path}/job"
        )

    reports = history_rows(keyword(on=date, bid=0.5) for date in (1, 10, 12, 18))
    append_table_file(
        tmp_path, "ad_history", 0, make_arrow_table("ad_history", reports)
    )
    append_table_file(tmp_path, "upload_rows", 0, make_arrow_table("upload_rows", []))
    run_stream()
    corrupt_files(
        [
            f
            for f in tmp_path.glob("job/reports/**/*.parquet")
            if f.parent.name != f"day={day(12)}"
        ]
    )
    request = {
        "upload_id": 1,
        "source_row": 2,
        "account_id": 1,
        "submitted_at": make_timestamp(10),
    }
    request |= {
        "entity": "Keyword",
        "operation": "update",
        "keyword_id": "3",
        "bid": "0.50",
    }
    append_table_file(
        tmp_path, "upload_rows", 1, make_arrow_table("upload_rows", [request])
    )
    assert collect_sorted_rows(run_stream(), "days_to_confirm") == [(2,)]


def test_daily_trend_prunes_unrelated_sheet_and_date_partitions(spark, tmp_path):
    def ingest_sheet(sheet_id):
        headers = [
            {"name": "Entity", "kind": "text"},
            {"name": "Clicks", "kind": "int"},
        ]
        sheet = {
            "sheet_id": sheet_id,
            "account_id": 1,
            "file_name": f"2026040{sheet_id}",
        }
        files = [sheet | {"arrived_at": make_timestamp(9), "headers": headers}]
        append_table_file(
            tmp_path, "sheet_files", sheet_id, make_arrow_table("sheet_files", files)
        )
        return QUERIES["stream_daily_trend"](
            spark, str(tmp_path), output=f"{tmp_path}/job"
        )

    rows = [
        {"sheet_id": n, "source_row": 2, "cells": ["Campaign", f"{n}0"]} for n in (1, 2)
    ]
    writer = make_dataframe(spark, "sheet_rows", rows).write.partitionBy("sheet_id")
    writer.parquet(f"{tmp_path}/sheet_rows.parquet")
    append_table_file(tmp_path, "ad_history", 0, make_arrow_table("ad_history", []))
    assert collect_sorted_rows(ingest_sheet(1), "total_clicks") == [(10,)]
    corrupt_files(
        [
            *tmp_path.glob("*/sheet_id=1/*.parquet"),
            *tmp_path.glob(f"job/**/*={day(1)}/*.parquet"),
        ]
    )
    ingest_sheet(2)
    (partition_dir,) = tmp_path.glob(f"job/**/*={day(2)}")
    assert [row["total_clicks"] for row in read_rows_in_file_order(partition_dir)] == [
        20
    ]
