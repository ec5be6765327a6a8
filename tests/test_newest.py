"""Tests for selecting the latest row per key and limiting the number of rows sorted."""

from pyspark.sql.functions import expr

from bidloom.operators import latest
from tests.test_task_memory import make_keyword_history


def test_older_snapshots_are_pruned_before_sorting_full_rows(spark, monkeypatch):
    sort_input_counts = []
    original_first_per_key = latest.first_per_key

    def first_per_key_spy(rows, keys, order):
        sort_input_counts.append(rows.count())
        return original_first_per_key(rows, keys, order)

    monkeypatch.setattr(latest, "first_per_key", first_per_key_spy)
    state_df = latest.get_latest_entity_state(make_keyword_history(spark, 1000, 40))
    assert sorted(row.source_row for row in state_df.collect()) == list(
        range(39_000, 40_000)
    )
    assert 1000 <= sum(sort_input_counts) < 1100


def test_keeps_all_keys_with_saturated_filter_duplicates_and_null_dates(
    spark, monkeypatch
):
    monkeypatch.setattr(latest, "_FILTER_WORDS", 32)
    date_with_nulls = expr(
        "if(source_row % 1000 < 10 OR source_row >= 2500, NULL, report_date)"
    )
    history_df = make_keyword_history(spark, 1000, 3).withColumn(
        "report_date", date_with_nulls
    )
    actual = sorted(
        row.source_row
        for row in latest.get_latest_entity_state(
            history_df.union(history_df)
        ).collect()
    )
    assert actual == list(range(1500, 2500))
