"""Tests that sketches and samples stay within their error bounds."""

from collections import Counter, defaultdict

import pytest

from bidloom.operators.sketches import sample_for_review
from bidloom.plans import advice, keywords
from bidloom.plans.common_sql import IS_BIDDABLE, LABELLED_CTE
from bidloom.sources.tables import read_latest_exports
from tests.builders import history, keyword
from tests.compare import collect_sorted_rows, run_sql


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    _, exact_rows = run_sql(
        data_dir,
        """SELECT date_trunc('week', report_date)::DATE, count(*),
            count(DISTINCT (account_id, keyword_id)), count(DISTINCT lower(keyword_text))
        FROM ad_history WHERE entity = 'Keyword' AND keyword_id IS NOT NULL AND impressions > 0
        GROUP BY ROLLUP (1)""",
    )
    approx_rows = keywords.approx_distinct_keywords(spark, data_dir).collect()
    assert {week: tuple(counts) for week, *counts in approx_rows} == {
        week: (n_rows, *(pytest.approx(count, rel=0.03) for count in counts))
        for week, n_rows, *counts in exact_rows
    }


def test_approx_quantiles_are_within_rank_error_bounds(spark, data_dir):
    _, exact_rows = run_sql(
        data_dir,
        f"""{LABELLED_CTE}, ratios AS (
            SELECT report_date, ctr_calc AS ctr, cr_calc AS cr, acos_calc AS acos
            FROM rated WHERE {IS_BIDDABLE})
        SELECT report_date, name, list(value)
        FROM (UNPIVOT ratios ON ctr, cr, acos) GROUP BY ALL""",
    )
    values_by_group = {(date, metric): values for date, metric, values in exact_rows}
    for date, metric, n, *estimates in advice.approx_ratio_quantiles(
        spark, data_dir
    ).collect():
        group_values = values_by_group.pop((date, metric))
        assert n == len(group_values) and estimates == sorted(estimates)
        for quantile, estimate in zip([0.1, 0.5, 0.9, 0.99], estimates):
            assert (
                sum(value < estimate for value in group_values)
                <= (quantile + 0.002) * n + 1
            )
            assert (
                sum(value <= estimate for value in group_values)
                >= (quantile - 0.002) * n - 1
            )
    assert not values_by_group


def test_stratified_sample_has_exact_sizes_and_is_independent_of_partitioning(
    spark, data_dir
):
    _, strata = run_sql(
        data_dir,
        f"""{LABELLED_CTE} SELECT account_id, recommendation, list(source_row)
        FROM current_labelled WHERE recommendation != 'SKIP' GROUP BY ALL""",
    )
    exports_df = read_latest_exports(spark, data_dir)
    sample_df = sample_for_review(exports_df)
    samples_by_stratum = defaultdict(list)
    for row in sample_df.collect():
        samples_by_stratum[row.account_id, row.recommendation].append(row)
    for account_id, label, source_rows in strata:
        sampled_rows = samples_by_stratum.pop((account_id, label))
        assert sorted(row.pick for row in sampled_rows) == list(
            range(1, min(len(source_rows), 5) + 1)
        )
        assert len({row.source_row for row in sampled_rows} & set(source_rows)) == len(
            sampled_rows
        )
        assert {row.n_stratum for row in sampled_rows} == {len(source_rows)}
    assert not samples_by_stratum
    assert collect_sorted_rows(
        sample_for_review(exports_df.repartition(7))
    ) == collect_sorted_rows(sample_df)
    assert collect_sorted_rows(
        sample_for_review(exports_df, seed=7)
    ) != collect_sorted_rows(sample_df)


def test_rows_are_sampled_uniformly(spark):
    rows = [
        keyword(account_id=account_id, source_row=n)
        for account_id in range(1000)
        for n in range(10)
    ]
    sample_counts = Counter(
        collect_sorted_rows(sample_for_review(history(spark, rows)), "source_row")
    )
    assert len(sample_counts) == 10 and all(
        430 < count < 570 for count in sample_counts.values()
    )
