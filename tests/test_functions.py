"""Edge case tests for parsing, rounding and business rules."""

import datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from bidloom.functions.dates import extract_file_date
from bidloom.functions.numbers import (
    cents,
    parse_count,
    parse_number,
    normalize_numeric_id,
    round_half_up,
    total,
)
from bidloom.functions.rules import (
    RecommendationThresholds,
    lenient_class,
    strict_class,
)
from bidloom.functions.text import is_one_of, words
from bidloom.operators.advice import recommend
from tests.builders import campaign, history, keyword, metrics

# (impressions, clicks, orders, spend, sales) -> (recommendation, lenient class, strict class)
BOUNDARY_CASES = {
    (2000, 20, 1, 10, 50): ("NORMAL", "medium", "medium"),
    (5000, 30, 6, 20, 100): ("NORMAL", "strong", "strong"),
    (3000, 60, 9, 25, 100): ("SUPERSTAR", "strong", "strong"),
    (5000, 50, 6, 29, 100): ("SUPERSTAR", "medium", "medium"),
    (2000, 20, 2, 40, 100): ("HIGH_ACOS", "medium", "medium"),
    (1000, 3, 0, 2.25, 0): ("LOW_CR", "medium", "medium"),
    (1000, 2, 0, 1.5, 0): ("LOW_CTR", "medium", "medium"),
    (0, 0, 0, 0, 0): ("NO_IMPRESSIONS", "weak", "medium"),
    (None, None, None, None, None): ("NO_IMPRESSIONS", "weak", "medium"),
    (999, 0, 0, 0, 0): ("LOW_IMPRESSIONS", "weak", "medium"),
    (900, 2, 0, 6, 10): ("HIGH_ACOS", "weak", "weak"),
    (900, 2, 0, 4, 10): ("HIGH_ACOS", "medium", "medium"),
    (4000, 40, 8, 30, 100): ("NORMAL", "medium", "medium"),
    (500, 5, 0, 1, 0): ("LOW_CR", "medium", "medium"),
    (5000, 50, 9, 5, -2): ("NORMAL", "medium", "strong"),
    (2000, 20, 2, float("nan"), 100): ("NORMAL", "medium", "medium"),
}


def assert_column_results(spark, column, expected, input_type="string"):
    input_df = spark.createDataFrame(
        [(value,) for value in expected], f"value {input_type}"
    )
    assert dict(input_df.select("value", column).collect()) == expected


def labels(df):
    return [row.recommendation for row in df.orderBy("source_row").collect()]


def test_recommendations_and_classes_at_threshold_boundaries(spark):
    labelled_df = recommend(
        history(spark, [keyword(**metrics(*values)) for values in BOUNDARY_CASES])
    )
    actual_df = labelled_df.orderBy("source_row").select(
        "recommendation", lenient_class(), strict_class()
    )
    assert actual_df.collect() == list(BOUNDARY_CASES.values())


def test_rebuild_campaign_requires_clicks_above_threshold_and_no_orders(spark):
    counts = [(20, 0), (21, 0), (21, None), (21, 1)]
    history_df = history(
        spark, [campaign(clicks=clicks, orders=orders) for clicks, orders in counts]
    )
    assert labels(recommend(history_df)) == [
        "SKIP",
        "REBUILD_CAMPAIGN",
        "REBUILD_CAMPAIGN",
        "SKIP",
    ]
    assert (
        labels(recommend(history_df, RecommendationThresholds(rebuild_clicks=21)))
        == ["SKIP"] * 4
    )


def test_null_entity_gets_recommendation_other_than_superstar(spark):
    history_df = history(
        spark, [metrics(2000, 20, 2, 40, 100), metrics(3000, 60, 9, 25, 100)]
    )
    assert labels(recommend(history_df)) == ["HIGH_ACOS", "NORMAL"]


def test_parse_number_accepts_only_finite_decimals(spark):
    invalid_inputs = [
        "1,200",
        "$5",
        "nan",
        "Infinity",
        "1e999",
        "",
        "5d",
        "0x1p3",
        "7\n",
        None,
    ]
    valid_cases = {" 7 ": 7.0, "+.5": 0.5, "5.": 5.0, "-1.5E2": -150.0}
    assert_column_results(
        spark, parse_number("value"), dict.fromkeys(invalid_inputs) | valid_cases
    )


def test_parse_count_rounds_half_away_from_zero_and_keeps_64_bit_precision(spark):
    expected = {
        "12": 12,
        "12.0": 12,
        "12.5": 13,
        "-12.5": -13,
        " 1e3 ": 1000,
        "nan": None,
    }
    edge_cases = {
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "1e-999999999": 0,
        "1e999999999": None,
    }
    assert_column_results(spark, parse_count("value"), expected | edge_cases)


def test_float_ids_are_normalized_to_integer_strings(spark):
    expected = {"1.458999e10": "14589990000", "-1.0": "-1", "12.9": "12", "-0.5": "0"}
    assert_column_results(
        spark,
        normalize_numeric_id("value"),
        expected | dict.fromkeys(["nan", str(2**63), "-1e19", "a1"]),
    )


def test_extract_file_date_parses_first_eight_digit_sequence(spark):
    date = datetime.date(2026, 4, 3)
    valid_cases = dict.fromkeys(
        ["a_20260403_20260430.xlsx", "v2_20260403061544.xlsx"], date
    )
    invalid_names = [
        "a.xlsx",
        "2026-04-03",
        "20261340",
        "20260229",
        "00000101",
        "123456789_20260403",
    ]
    assert_column_results(
        spark, extract_file_date("value"), valid_cases | dict.fromkeys(invalid_names)
    )


def test_words_splits_on_any_whitespace(spark):
    expected = {" Oak\xa0LAMP\t\nset　": ["oak", "lamp", "set"], " ": [], None: None}
    assert_column_results(spark, words("value"), expected)


def test_is_one_of_handles_quotes_and_backslashes(spark):
    assert_column_results(
        spark,
        is_one_of("value", ["it's", "a\\"]),
        {"it's": True, "a\\": True, "its": False},
    )


def test_round_half_up_tolerates_floating_point_error(spark):
    expected = {
        1.005: 1.01,
        -1.005: -1.01,
        2.675: 2.68,
        1.00499999: 1.0,
        1e8 + 0.125: 1e8 + 0.13,
    }
    assert_column_results(
        spark,
        round_half_up("value", 2),
        expected | {1e300: 1e300, float("inf"): None},
        "double",
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.decimals(-(10**6), 10**6, places=3), min_size=50, max_size=200))
def test_cents_matches_decimal_arithmetic(spark, amounts):
    expected = {
        float(a): float((a * 100).quantize(Decimal(1), ROUND_HALF_UP)) for a in amounts
    }
    assert_column_results(spark, cents("value"), expected, "double")


def test_total_overflow_does_not_affect_other_groups(spark):
    df = spark.createDataFrame(
        [(1, 2**62), (1, 2**62), (2, None)], "key int, value bigint"
    )
    assert dict(df.groupBy("key").agg(total("value")).collect()) == {1: None, 2: 0}
