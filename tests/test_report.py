"""Tests for report exports and related CLI commands."""

import pytest

from bidloom import cli
from bidloom.functions.rules import GROWTH_RECOMMENDATION_THRESHOLDS
from bidloom.operators import advice
from bidloom.sources.history import History
from tests.builders import (
    campaign,
    make_campaign_workbook,
    day,
    write_files,
    history,
    keyword,
    metrics,
)
from tests.compare import collect_sorted_rows

DAILY_REPORT_COMMAND = (
    "report --drop @/drop --history @/history --output @/out --incremental"
)
EDGE_CASE_NAMES = [
    'a "b", c',
    "two\nlines",
    "two\r\nlines",
    " padded ",
    "back\\",
    "#木製",
    "007",
    None,
]


def test_clean_families_excludes_campaign_with_superstar_unless_allowed(spark):
    superstar_keyword = keyword(**metrics(3000, 60, 9, 25, 100))
    history_df = history(
        spark, [campaign("1"), superstar_keyword, campaign("2"), campaign(None)]
    )
    labelled_df = advice.recommend(history_df)
    assert collect_sorted_rows(advice.clean_families(labelled_df), "campaign_id") == [
        ("2",)
    ]
    allowed_df = advice.clean_families(labelled_df, ["SKIP", "SUPERSTAR"])
    assert collect_sorted_rows(allowed_df, "campaign_id") == [("1",), ("1",), ("2",)]


@pytest.fixture
def command(spark, tmp_path, monkeypatch):
    """Return a CLI runner that replaces `@` with the test's temporary directory."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda line: cli.main(line.replace("@", str(tmp_path)).split())


def test_legend_lists_every_label_with_configured_thresholds(spark):
    history_df = history(spark, [keyword(), keyword(), campaign()])
    legend = advice.build_recommendation_legend(
        advice.recommend(history_df, GROWTH_RECOMMENDATION_THRESHOLDS),
        GROWTH_RECOMMENDATION_THRESHOLDS,
    ).collect()
    assert [
        (row.priority, row.recommendation, row.action, row.n_rows) for row in legend
    ] == [
        (1, "REBUILD_CAMPAIGN", "rebuild_campaign", 0),
        (2, "SKIP", "no_action", 1),
        (3, "SUPERSTAR", "raise_bid", 0),
        (4, "HIGH_ACOS", "lower_bid", 0),
        (5, "LOW_CR", "review_price_or_listing", 0),
        (6, "LOW_CTR", "change_main_image", 0),
        (7, "NO_IMPRESSIONS", "change_keyword", 2),
        (8, "LOW_IMPRESSIONS", "refine_keyword", 0),
        (9, "NORMAL", "keep_watching", 0),
    ]
    assert legend[3].condition == "Its cost of sales is above 50%."
    assert (
        len({row.condition for row in legend})
        == len({row.advice for row in legend})
        == 9
    )


@pytest.mark.parametrize("name", ["watch", "nightly"])
def test_recurring_ingestion_loads_late_files_and_corrections_once(
    spark, tmp_path, command, name
):
    store = History(spark, tmp_path / "history")

    def run_ingestion(files):
        write_files(tmp_path / "drop/1/queue", files)
        command(f"{name} --drop @/drop --history @/history")
        return collect_sorted_rows(store.read(), "day(report_date)", "clicks")

    initial_files = {
        "z 20260402.xlsx": make_campaign_workbook(1, 2),
        "old/20260403.xlsx": make_campaign_workbook(9),
    }
    assert run_ingestion(initial_files) == [(2, 1), (2, 2)]
    late_files = {
        "late_20260401.xlsx": make_campaign_workbook(3),
        "delivery=5/fix_20260402.xlsx": make_campaign_workbook(4),
    }
    assert run_ingestion(late_files) == run_ingestion({}) == [(1, 3), (2, 4)]
    assert len(store.journal.entries()) == 2
