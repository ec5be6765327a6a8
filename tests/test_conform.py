"""Tests for conforming raw sheets and tables with schema drift to the canonical schema."""

import pytest

from bidloom.jobs.screening import conform_exports
from bidloom.operators.conform import (
    conform_table,
    pack_unknown_columns,
    with_report_date,
    union_snapshots,
)
from bidloom.operators.sheets import history_rows
from bidloom.schema import COLUMN_TYPES
from bidloom.sources import tables
from tests.builders import day, make_export_sheets
from tests.compare import collect_sorted_rows


def test_conform_adds_missing_columns_and_normalizes_float_id(spark):
    headers = ["Product", "Entity", "Campaign ID", "Clicks"]
    raw_df = spark.createDataFrame(
        [("Sponsored Products", "Campaign", 2.71828e10, 112)], headers
    )
    conformed_df = conform_table(raw_df)
    assert conformed_df.dtypes == list(COLUMN_TYPES.items())
    non_null_values = [value for value in conformed_df.first() if value is not None]
    assert non_null_values == ["Sponsored Products", "Campaign", "27182800000", 112]


def test_headers_match_case_insensitively_and_unknown_columns_are_kept_as_strings(
    spark,
):
    headers = ["campaign id", "CLICKS", "Bid ", "Brand ID", "Notes (v1.2) `x`"]
    conformed_df = conform_table(
        spark.createDataFrame([("007", "12.7", 0.5, 1.5e3, 7)], headers)
    )
    assert conformed_df.columns[-3:] == headers[-3:]
    extra = {"bid ": "0.5", "brand id": "1500", "notes (v1.2) `x`": "7"}
    packed_df = pack_unknown_columns(conformed_df)
    assert collect_sorted_rows(packed_df, "campaign_id", "clicks", "bid", "extra") == [
        ("007", 13, None, extra)
    ]


def test_only_float_ids_are_normalized(spark):
    ids = [(123.0, "007"), (-1.0, "1.23E+10"), (float("nan"), ""), (None, None)]
    conformed_df = conform_table(spark.createDataFrame(ids, ["Ad ID", "Keyword ID"]))
    actual = set(collect_sorted_rows(conformed_df, "ad_id", "keyword_id"))
    assert actual == {("123", "007"), ("-1", "1.23E+10"), (None, ""), (None, None)}


def test_conform_rejects_headers_mapping_to_same_column(spark):
    with pytest.raises(ValueError, match="campaign_id"):
        conform_table(spark.createDataFrame([(1, 2)], ["Campaign ID", "campaign_id"]))


def test_with_report_date_overwrites_existing_date(spark):
    df = conform_table(spark.createDataFrame([("1999-01-01",)], ["Report Date"]))
    assert collect_sorted_rows(with_report_date(df, day(5)), "report_date") == [
        (day(5),)
    ]
    assert collect_sorted_rows(
        with_report_date(df), "report_date = current_date()"
    ) == [(True,)]


def test_union_snapshots_handles_schema_drift(spark):
    first_df = spark.createDataFrame([(5, 1)], ["Spend", "Notes"])
    second_df = spark.createDataFrame(
        [("nan", 2.5, "late")], ["spend", "Sales", "notes"]
    )
    actual = collect_sorted_rows(
        union_snapshots([first_df, second_df]), "spend", "sales", "notes"
    )
    assert set(actual) == {(5.0, None, "1"), (None, 2.5, "late")}


def test_conform_is_idempotent(spark, odd_dir):
    conformed_df = history_rows(*tables.read_export_sheets(spark, odd_dir))
    reconformed_df = conform_table(conformed_df).select(*conformed_df.columns)
    assert reconformed_df.dtypes == conformed_df.dtypes
    assert collect_sorted_rows(reconformed_df) == collect_sorted_rows(conformed_df)


def test_conform_exports_keeps_unknown_columns_and_rejects_duplicate_headers(
    spark, tmp_path
):
    valid_sheet = (
        "a_20260401",
        {"Clicks": "int", "Notes": "text", "ID": "float"},
        [["3", "hi", "4E+1"]],
    )
    invalid_sheet = ("b_20260401", {"Clicks": "int", "CLICKS": "int"}, [["1", "2"]])
    conform_exports(
        *make_export_sheets(spark, valid_sheet, invalid_sheet), str(tmp_path)
    )
    written = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/rows"), "clicks", "extra"
    )
    assert written == [(3, {"notes": "hi", "id": "40"})]
    rejected = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/set_aside"), "sheet_id", "reason"
    )
    assert rejected == [(2, "two headers are equal ignoring case")]
