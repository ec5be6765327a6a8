"""Test queries on small synthetic inputs against hand-computed results.

Day 1 is Wednesday, 1 April 2026. Rows are numbered in input order, starting at 2.
"""

import datetime
import math
from itertools import accumulate

import pytest

from bidloom.operators.changes import compute_restatement_impact
from tests.builders import (
    campaign,
    day,
    history,
    history_rows,
    keyword,
    metrics,
    make_timestamp,
    make_export_sheets,
    write_tables,
)
from tests.compare import QUERIES, assert_same_rows, collect_sorted_rows

HIGH_PERFORMING_METRICS = metrics(3000, 60, 9, 25, 100)
HIGH_COST_METRICS = metrics(2000, 20, 2, 50, 100)
NORMAL = metrics(2000, 20, 1, 10, 50)


def ad_group(ad_group_id="2", on=1, **values):
    return campaign(on=on, entity="Ad Group", ad_group_id=ad_group_id, **values)


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on history rows and asserts on selected SQL expressions."""

    def assert_query_result(name, rows, columns, expected, **tables):
        data_dir = write_tables(tmp_path, ad_history=history_rows(rows), **tables)
        result = QUERIES[name](spark, data_dir).selectExpr(*columns.split())
        assert_same_rows(result.collect(), expected)

    return assert_query_result


def test_failing_campaign_families_returns_each_snapshot_row_once(check):
    rows = [
        campaign(clicks=21),
        campaign(clicks=30, orders=0),
        keyword(),
        keyword(on=2),
    ]
    rows += [
        campaign("7", clicks=20),
        campaign("8", clicks=99, orders=1),
        campaign(None, clicks=99),
    ]
    check("failing_campaign_families", rows, "source_row", [(2,), (3,), (4,)])


def test_increments_span_gaps_and_keep_negative_deltas(check):
    rows = [keyword(impressions=10, spend=1.005), keyword(on=4, impressions=99)]
    rows += [keyword(on=4, impressions=4, spend=2.0), keyword(on=5, spend=math.nan)]
    expected = [
        (1, None, None, None, False),
        (4, 1, -6, 0.99, True),
        (5, 4, None, None, False),
    ]
    columns = "day(report_date) day(previous_date) new_impressions new_spend restarted"
    check("daily_increments", rows, columns, expected)


def test_entity_missing_from_snapshot_is_removed_then_added(check):
    rows = [
        keyword(bid=1.0),
        keyword(on=2, bid=1.0, clicks=5),
        keyword(on=4, state="paused"),
    ]
    rows += [
        {"entity": "Product Ad", "report_date": day(5)},
        keyword(on=8),
        keyword(on=9, bid=math.nan),
    ]
    expected = [
        (4, 2, "changed", "bid,state"),
        (5, 4, "removed", None),
        (8, 5, "added", None),
    ]
    columns = "day(report_date) day(previous_date) change_type changed_fields"
    check("snapshot_changes", rows, columns, expected)


def test_reverted_bid_starts_new_version_but_gap_does_not(check):
    bids = [(1, 1.0), (5, 1.0), (6, None), (7, math.inf), (8, 3.0), (8, 1.0)]
    expected = [(1, 1, 6, 1.0, 2), (2, 6, 8, None, 2), (3, 8, None, 1.0, 1)]
    columns = "version day(valid_from) day(valid_to) bid n_reports"
    check(
        "bid_versions", [keyword(on=n, bid=bid) for n, bid in bids], columns, expected
    )


def test_class_trend_forward_fills_missing_keywords(check):
    rows = [
        keyword("3"),
        keyword("4"),
        campaign(on=2),
        keyword("3", on=3, **HIGH_PERFORMING_METRICS),
    ]
    expected = [
        (n, *counts)
        for n in (1, 2)
        for counts in [("keyword", "weak", 2), ("campaign", "weak", 1)]
    ]
    expected += [
        (3, "keyword", "weak", 1),
        (3, "keyword", "strong", 1),
        (3, "campaign", "medium", 1),
    ]
    check("class_trend", rows, "day(report_date) level label n", expected)


def test_counts_recommendation_transitions_and_distinct_targets(check):
    rows = [
        keyword("3", on=n, **values)
        for n, values in {
            1: HIGH_PERFORMING_METRICS,
            2: HIGH_PERFORMING_METRICS,
            9: HIGH_PERFORMING_METRICS,
            10: HIGH_COST_METRICS,
        }.items()
    ]
    rows += [
        keyword("4", on=1, **HIGH_PERFORMING_METRICS),
        keyword("4", on=2, **HIGH_COST_METRICS),
        keyword("5", **NORMAL),
    ]
    expected = [
        ("SUPERSTAR", "SUPERSTAR", 2, 1, 0.5),
        ("SUPERSTAR", "HIGH_ACOS", 2, 2, 0.5),
    ]
    check(
        "recommendation_transitions",
        rows,
        "from_label to_label n_moves n_targets share",
        expected,
    )


def test_streak_starts_at_last_recommendation_change(check):
    days = {
        1: HIGH_COST_METRICS,
        2: NORMAL,
        3: HIGH_COST_METRICS,
        9: HIGH_COST_METRICS | {"spend": 45.5},
    }
    rows = [keyword(on=n, **values) for n, values in days.items()]
    rows += [
        keyword("4", on=1, **HIGH_PERFORMING_METRICS),
        keyword("4", on=2, **NORMAL),
    ]
    columns = (
        "keyword_id recommendation day(since_date) day(last_date) n_reports spend_since"
    )
    check("recommendation_streaks", rows, columns, [("3", "HIGH_ACOS", 3, 9, 2, -4.5)])


def test_each_new_bid_recommendation_counts_as_one_case(check):
    targets = {
        "raised, then lowered": [
            (1, NORMAL, 1.0),
            (2, HIGH_PERFORMING_METRICS, 1.0),
            (3, HIGH_PERFORMING_METRICS, 1.1),
            (9, NORMAL, 0.9),
        ],
        "default lowered": [(1, HIGH_COST_METRICS, None), (4, HIGH_COST_METRICS, None)],
        "raised when costly": [
            (1, HIGH_COST_METRICS, 1.0),
            (8, HIGH_COST_METRICS, 1.2),
        ],
        "lowered too late": [
            (1, HIGH_COST_METRICS, 1.0),
            (2, NORMAL, 1.0),
            (9, NORMAL, 0.5),
        ],
        "next seen too late": [
            (1, HIGH_PERFORMING_METRICS, 1.0),
            (9, HIGH_PERFORMING_METRICS, 2.0),
        ],
        "not seen again": [(1, NORMAL, 1.0), (9, HIGH_PERFORMING_METRICS, 1.0)],
    }
    rows = [
        keyword(name, n, bid=bid, **m)
        for name, days in targets.items()
        for n, m, bid in days
    ]
    rows += [
        ad_group(ad_group_default_bid=0.8),
        ad_group(on=3, ad_group_default_bid=0.6),
    ]
    expected = [
        ("SUPERSTAR", "followed", 1, 0),
        ("HIGH_ACOS", "followed", 1, 1),
        ("HIGH_ACOS", "opposed", 1, 1),
        ("HIGH_ACOS", "ignored", 1, 0),
        ("SUPERSTAR", "unobserved", 2, 0),
    ]
    check(
        "advice_follow_through",
        rows,
        "recommendation response n_cases n_same_advice",
        expected,
    )


def test_monthly_deltas_distinguish_counter_resets_corrections_and_new_campaigns(check):
    dates = [datetime.date(2025, 12, 30) + datetime.timedelta(n) for n in (0, 1, 2, 12)]
    # Cumulative impressions and spend on 30 and 31 December, and on 1 and 11 January.
    totals = {
        "corrected": [(900, 100.0), (950, 106.8), (990, 105.33), (2000, 216.0)],
        "restarted": [(900, 18.0), (950, 20.0), (30, 25.0), (60, 26.0)],
        "restart seen late": [(900, 18.0), (800, 17.0), (None, 2.0), (60, 6.0)],
        "new": [None, None, (10, 50.0), (30, 55.0)],
        "one report": [(900, 18.0), None, None, (None, None)],
    }
    rows = [
        campaign(name, report_date=date, impressions=values[0], spend=values[1])
        for name, series in totals.items()
        for date, values in zip(dates, series)
        if values
    ]
    expected = [
        ("corrected", 12, 50, 6.8),
        ("corrected", 1, 1050, 109.2),
        ("restarted", 12, 50, 2.0),
        ("restarted", 1, 60, 26.0),
        ("restart seen late", 12, -100, -1.0),
        ("restart seen late", 1, 60, 6.0),
        ("new", 1, 30, 55.0),
        ("one report", 12, None, None),
        ("one report", 1, None, None),
    ]
    check(
        "monthly_performance",
        rows,
        "campaign_id month(month) impressions spend",
        expected,
    )


def test_restatement_compares_last_row_per_key_but_sums_all_rows(spark):
    stored = [
        campaign("1", spend=1.0),
        campaign("2", spend=2.0),
        campaign("3", spend=4.0),
    ]
    dtypes = {"Entity": "text", "Campaign ID": "text", "Spend": "float"}
    rows = [
        ["Campaign", *cells]
        for cells in (("1", "9"), ("1", "1.004"), ("2", None), ("4", "8"))
    ]
    incoming = make_export_sheets(
        spark, ("20260401", dtypes, rows), ("20260402", dtypes, rows)
    )
    impact = compute_restatement_impact(*incoming, history(spark, stored))
    assert collect_sorted_rows(impact) == [(1, 1, day(1), 1, 1, 1, 1, 11.0, 0.0)]


def test_rolling_week_uses_last_report_on_or_before_window_start(check):
    days = {1: (10.0, 10.0), 7: (15.0, 10.0), 9: (30.0, 50.0), 15: (45.0, 70.0)}
    rows = [
        campaign(on=n, spend=spend, sales=sales) for n, (spend, sales) in days.items()
    ]
    expected = [
        (1, *[None] * 4),
        (7, *[None] * 4),
        (9, 20.0, 0.5, None, None),
        (15, 30.0, 0.5, 5.0, None),
    ]
    columns = "day(report_date) week_spend week_acos prior_spend prior_acos"
    check("campaign_rolling_week", rows, columns, expected)


def test_cohorts_begin_on_mondays(check):
    rows = [
        keyword("3", on=6),
        keyword("3", on=13, orders=1),
        keyword("3", on=14, orders=2),
    ]
    rows += [
        keyword("4", on=12, orders=0),
        keyword("4", on=20, orders=1),
        keyword("5", on=7),
    ]
    rows += [keyword("6", on=13)]
    columns = "day(cohort_week) n_keywords n_ordered n_within_7_days n_within_14_days median_wait"
    check(
        "keyword_cohorts", rows, columns, [(6, 3, 2, 1, 2, 7.5), (13, 1, 0, 0, 0, None)]
    )


def test_rollup_treats_null_ids_as_separate_groups(check):
    rows = [campaign(portfolio_id="old", spend=99.0), campaign(portfolio_id="P")]
    rows += [
        keyword(spend=1.0),
        keyword(spend=2.0),
        keyword(campaign_id=None, spend=math.nan),
    ]
    expected = [
        ("account", None, None, None, 3, 3.0),
        ("portfolio", "P", None, None, 2, 3.0),
        ("campaign", "P", "1", None, 2, 3.0),
        ("ad_group", "P", "1", "2", 2, 3.0),
        ("portfolio", None, None, None, 1, 0.0),
        ("campaign", None, None, None, 1, 0.0),
        ("ad_group", None, None, "2", 1, 0.0),
    ]
    check(
        "hierarchy_rollup",
        rows,
        "level portfolio_id campaign_id ad_group_id n_targets spend",
        expected,
    )


def test_cube_distinguishes_unknown_values_from_subtotals(check):
    rows = [
        keyword(match_type="broad", clicks=99),
        keyword(on=2, match_type="EXACT", clicks=1),
    ]
    rows += [
        keyword(account_id=2, match_type="exact", clicks=2),
        campaign(bidding_strategy="Fixed"),
    ]
    expected = [
        (match_type, strategy, state, n_keywords, clicks)
        for match_type in ("exact", None)
        for strategy, n_keywords, clicks in [
            ("fixed", 1, 1),
            ("unknown", 1, 2),
            (None, 2, 3),
        ]
        for state in ("unknown", None)
    ]
    check(
        "match_type_cube",
        rows,
        "match_type bidding_strategy state n_keywords clicks",
        expected,
    )


def test_exact_match_candidates_aggregate_current_keywords_by_phrase(check):
    keywords = [
        ("Oak  Desk", "broad", 1, 10.0),
        ("oak desk", "Phrase", 2, 10.0),
        ("lamp", "broad", 9, 10.0),
        ("lamp", "exact", 0, 0.0),
        ("rug", "broad", 2, 1.0),
        ("sofa", "broad", 9, 30.0),
    ]
    rows = [
        keyword(
            str(n),
            2,
            keyword_text=text,
            match_type=match_type,
            orders=orders,
            spend=spend,
            sales=100.0,
        )
        for n, (text, match_type, orders, spend) in enumerate(keywords)
    ]
    rows += [keyword("9", 1, keyword_text="oak desk", match_type="exact")]
    check(
        "exact_match_candidates",
        rows,
        "phrase n_keywords orders acos",
        [("oak desk", 2, 3, 0.1)],
    )


def test_negative_keywords_match_whole_adjacent_words_within_ad_group(check):
    def make_row(text, match_type=None, **overrides):
        entity = "Negative Keyword" if match_type else "Keyword"
        return (
            keyword(
                entity=entity, keyword_text=text, match_type=match_type, state="Enabled"
            )
            | overrides
        )

    rows = [
        make_row("Red\xa0oak desk"),
        make_row("oak red desk"),
        make_row("red oaks"),
        make_row("red oak", state="paused"),
    ]
    rows += [
        make_row("red OAK", "Negative Phrase"),
        make_row("red oaks", "negative exact"),
    ]
    rows += [
        make_row("desk", "negative exact"),
        make_row("desk", "negative phrase", ad_group_id="9"),
    ]
    check(
        "negative_keyword_conflicts", rows, "keyword_row negative_row", [(2, 6), (4, 7)]
    )


def test_default_bid_is_inherited_as_of_report_date(check):
    rows = [keyword(on=1), keyword(on=2, bid=0.9), keyword(on=3, bid=math.nan)]
    defaults = [(2, 0.4), (2, 0.5), (3, None), (4, 0.7)]
    rows += [ad_group(on=n, ad_group_default_bid=bid) for n, bid in defaults]
    expected = [(1, None, "none", None), (2, 0.9, "own", 2), (3, 0.5, "default", 2)]
    check(
        "effective_bids",
        rows,
        "day(report_date) effective_bid bid_source day(bid_date)",
        expected,
    )


def test_bid_change_effect_requires_complete_following_week(check):
    days = {
        1: (1.0, 10),
        8: (1.0, 30),
        10: (2.0, 50),
        16: (2.0, 90),
        17: (3.0, 95),
        18: (None, 99),
    }
    rows = [keyword(on=n, bid=bid, clicks=clicks) for n, (bid, clicks) in days.items()]
    expected = [(10, 1.0, 2.0, 20, 60), (17, 2.0, 3.0, 60, None)]
    check(
        "bid_change_effect",
        rows,
        "day(report_date) old_bid new_bid clicks_before clicks_after",
        expected,
    )


def test_elasticity_uses_within_keyword_variation(check):
    # Doubling the bid doubles impressions for keyword 3 and quadruples them for keyword 4.
    series = {
        "3": {1: (1.0, 0), 2: (1.0, 10), 3: (2.0, 30), 5: (9.0, 999)},
        "4": {1: (5.0, 0), 2: (5.0, 100), 3: (10.0, 500), 4: (20.0, 500)},
        "5": {1: (1.0, 0), 2: (1.0, 7), 3: (1.0, 99)},
    }
    rows = [
        keyword(keyword_id, n, bid=bid, impressions=impressions)
        for keyword_id, days in series.items()
        for n, (bid, impressions) in days.items()
    ]
    check("bid_elasticity", rows, "n_keywords n_observations elasticity", [(2, 4, 1.5)])


def test_pacing_measures_only_consecutive_days_with_a_budget(check):
    days = {
        1: (0, 10),
        2: (10, 10),
        3: (10, 10),
        4: (5, 10),
        5: (10, 20),
        7: (50, 10),
        8: (60, 0),
    }
    rows = [
        campaign(on=n, spend=spend, daily_budget=budget)
        for n, (spend, budget) in days.items()
    ]
    columns = "n_days n_at_budget n_idle total_spend total_budget utilization"
    check("budget_pacing", rows, columns, [(3, 1, 1, 15.0, 40.0, 0.375)])


def test_flags_spend_more_than_five_mads_from_median(check):
    daily_spend_by_campaign = {
        "varied": [9, 10, 10, 10, 11, 5, 16],
        "steady": [10] * 7 + [99],
        "short": [9, 10, 11] * 2,
    }
    rows = [
        campaign(name, n, spend=total)
        for name, daily_spend in daily_spend_by_campaign.items()
        for n, total in enumerate(accumulate(daily_spend, initial=0), start=1)
    ]
    columns = "campaign_id day(report_date) day_spend median_spend mad score"
    check("spend_anomalies", rows, columns, [("varied", 8, 16.0, 10.0, 1.0, 6.0)])


def test_temporary_ids_resolve_only_within_same_upload(check):
    rows = [
        (1, "Ad Group", "new", "g"),
        (1, "Campaign", " new ", None),
        (1, "Keyword", "new", "g"),
        (1, "Keyword", "1", "2"),
        (1, "Product Ad", "1", "1"),
        (1, "Bidding Adjustment", " ", None),
        (2, "Keyword", "new", "g"),
    ]
    fields = ("upload_id", "entity", "campaign_id", "ad_group_id")
    common = {"account_id": 1, "submitted_at": make_timestamp(1), "operation": "Create"}
    uploads = [
        dict(zip(fields, row), source_row=n, **common) for n, row in enumerate(rows, 2)
    ]
    expected = [
        (2, "misordered", 3),
        (4, "linked", 2),
        (5, "existing", None),
        (6, "unknown", None),
    ]
    expected += [(7, "no_id", None), (8, "unresolved", None)]
    columns = "source_row status parent_row"
    check(
        "upload_parent_links", [ad_group()], columns, expected, upload_rows=uploads * 2
    )


def test_corrupted_id_is_recovered_only_with_unique_candidate(check):
    ids = [
        "1.24E+04",
        "1.24E+04",
        "12350",
        "12349",
        "012400",
        "2.0E+02",
        "195",
        "204",
        "9.9E+09",
    ]
    rows = [
        *map(keyword, ids),
        keyword("12400", account_id=2),
        keyword("1.0E+05"),
        keyword("99999"),
    ]
    expected = [
        ("1.24E+04", 2, 1, "12350"),
        ("2.0E+02", 1, 2, None),
        ("9.9E+09", 1, 0, None),
    ]
    expected += [("1.0E+05", 1, 1, "99999")]
    check(
        "damaged_id_recovery",
        rows,
        "damaged_id n_rows n_candidates recovered_id",
        expected,
    )
