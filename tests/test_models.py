"""Model tests for optimality against brute force, holdout accuracy and data leakage."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from bidloom.models.bidding import BidPolicy, select_optimal_bids, fit_response_curves
from bidloom.models.click_rate import predict_click_rates
from bidloom.models.forecast import forecast_spend
from bidloom.models.propensity import predict_orders
from bidloom.models.segments import segment_keywords
from bidloom.models.shrinkage import fit_beta_prior
from bidloom.operators.budgets import reallocate_budgets
from bidloom.plans import bidding, learning
from bidloom.plans.bidding_sql import FUNDED_CAMPAIGNS
from bidloom.plans.common_sql import IS_BIDDABLE, ENTITY, HISTORY_CTE, newest
from bidloom.plans.learning_sql import (
    ORDERS_IN_HELD_OUT_WEEK,
    RATED_KEYWORDS,
    SPEND_IN_HELD_OUT_WEEK,
)
from bidloom.plans.state_sql import LATEST_KEYWORD_STATE
from bidloom.schema import ENTITY_KEY, KEYWORD_KEY, METRICS, build_ddl
from bidloom.sources.tables import ad_history
from tests.builders import campaign, day, history, keyword
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def read_latest_keywords(data_dir):
    columns, rows = run_sql(data_dir, LATEST_KEYWORD_STATE)
    return pd.DataFrame(rows, columns=columns)


def replace_future_metrics(df, cutoff):
    is_after_cutoff = col("report_date") > cutoff
    return df.withColumns(
        {name: when(is_after_cutoff, 7).otherwise(col(name)) for name in METRICS}
    )


def log_gamma(x):
    """Compute log-gamma, keeping extended precision where doubles would lose small differences."""
    stirling = (x - 0.5) * np.log(x) - x + math.log(2 * math.pi) / 2 + 1 / (12 * x)
    return np.where(x > 1000, stirling, np.vectorize(math.lgamma)(x))


def assert_prior_maximizes_likelihood(counts, alpha, beta):
    clicks, orders = np.array(counts, np.longdouble).T

    def log_beta(a, b):
        return log_gamma(a) + log_gamma(b) - log_gamma(a + b)

    def log_likelihood(a, b):
        return np.mean(
            log_beta(orders + a, clicks - orders + b) - log_beta(*np.longdouble([a, b]))
        )

    global_grid = itertools.product(np.geomspace(1e-4, 1e6, 25), repeat=2)
    local_grid = itertools.product(
        alpha * np.linspace(0.8, 1.2, 9), beta * np.linspace(0.8, 1.2, 9)
    )
    assert (
        log_likelihood(alpha, beta)
        > max(log_likelihood(*p) for p in [*global_grid, *local_grid]) - 1e-4
    )


def test_shrinkage_uses_maximum_likelihood_prior(spark, data_dir):
    keywords_pdf = read_latest_keywords(data_dir).fillna({"orders": 0})
    counts = keywords_pdf.query("clicks > 0 and 0 <= orders <= clicks")[
        ["clicks", "orders"]
    ]
    actual_pdf = learning.conversion_rate_shrinkage(spark, data_dir).toPandas()
    assert sorted(actual_pdf[["clicks", "orders"]].values.tolist()) == sorted(
        counts.values.tolist()
    )
    [(alpha, beta)] = set(zip(actual_pdf.alpha, actual_pdf.beta))
    assert_prior_maximizes_likelihood(counts.values, alpha, beta)
    assert np.allclose(
        actual_pdf.smoothed_cr,
        (actual_pdf.orders + alpha) / (actual_pdf.clicks + alpha + beta),
    )
    assert (actual_pdf.low_cr == (actual_pdf.smoothed_cr < 0.05)).all()


@pytest.mark.parametrize(
    "counts",
    [
        [(5, 0), (900, 0)],
        [(3, 3)],
        [(10, 1)] * 3,
        [(50, 0), (50, 50)],
        [(10**7, 10**6), (10**7 + 9, 10**6 + 500), (2, 1)],
    ],
)
def test_fit_beta_prior_handles_degenerate_counts(spark, counts):
    keywords_df = spark.createDataFrame(counts, ["clicks", "orders"])
    assert_prior_maximizes_likelihood(counts, *fit_beta_prior(keywords_df))


def test_segmentation_converges_and_is_deterministic(spark, data_dir, tmp_path):
    segments_df = learning.keyword_segments(spark, data_dir, output=str(tmp_path))
    keywords_pdf = read_latest_keywords(data_dir).query(
        "impressions > 0 and clicks > 0"
    )
    joined_pdf = keywords_pdf.merge(segments_df.toPandas(), "outer", list(KEYWORD_KEY))
    features = np.log1p(joined_pdf[list(METRICS)].fillna(0).clip(lower=0))
    centroids = features.groupby(joined_pdf.segment).mean()
    assert len(joined_pdf) == len(keywords_pdf) and list(centroids.index) == list(
        range(6)
    )
    distances = np.linalg.norm(features.values[:, None] - centroids.values, axis=2)
    assert np.allclose(
        distances[np.arange(len(joined_pdf)), joined_pdf.segment], joined_pdf.distance
    )
    assert (distances.argmin(axis=1) == joined_pdf.segment).mean() >= 0.99
    saved_centroids = (
        spark.read.parquet(f"{tmp_path}/centres").orderBy("segment").toPandas()
    )
    assert np.allclose(saved_centroids[[f"log_{name}" for name in METRICS]], centroids)
    rerun_df = segment_keywords(
        ad_history(spark, data_dir).repartition(5), f"{tmp_path}/again"
    )
    assert collect_sorted_rows(rerun_df) == collect_sorted_rows(segments_df)


def test_segments_explain_most_of_the_variance(spark, large_dir):
    keywords_pdf = read_latest_keywords(large_dir).query(
        "impressions > 0 and clicks > 0"
    )
    features = np.log1p(keywords_pdf[list(METRICS)].fillna(0).clip(lower=0))
    distances = learning.keyword_segments(spark, large_dir).toPandas().distance
    assert (distances**2).mean() < 0.15 * features.var(ddof=0).sum()


@pytest.mark.parametrize("n_distinct, n_segments", [(1, 1), (3, 3), (8, 6)])
def test_near_identical_keywords_produce_no_empty_segments(
    spark, tmp_path, n_distinct, n_segments
):
    rows = [
        keyword(str(n), impressions=10**6 + n % n_distinct, clicks=1) for n in range(16)
    ]
    assignments = segment_keywords(
        history(spark, rows), f"{tmp_path}/centres"
    ).collect()
    assert {row.segment for row in assignments} == set(range(n_segments))


def test_order_propensity_meets_holdout_auc_threshold(spark, large_dir, tmp_path):
    scored_pdf = learning.order_propensity(
        spark, large_dir, output=str(tmp_path)
    ).toPandas()
    assert scored_pdf.probability.between(0, 1).all()
    labelled_pdf = scored_pdf.dropna(subset="ordered").astype({"ordered": bool})
    positive_ranks = labelled_pdf.probability.rank()[labelled_pdf.ordered]
    roc_auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(labelled_pdf) - len(positive_ranks)
    )
    assert roc_auc > 0.85
    saved_metrics = spark.read.parquet(f"{tmp_path}/quality").first()
    assert saved_metrics.roc_auc == pytest.approx(roc_auc, abs=0.01)


def test_order_propensity_has_correct_labels_and_no_future_leakage(
    spark, odd_dir, tmp_path
):
    history_df = ad_history(spark, odd_dir)
    scored_df = predict_orders(history_df, f"{tmp_path}/first")
    _, expected_labels = run_sql(odd_dir, ORDERS_IN_HELD_OUT_WEEK)
    assert_same_rows(scored_df.drop("probability").collect(), expected_labels)
    perturbed_df = predict_orders(
        replace_future_metrics(history_df, day(17)).repartition(5), f"{tmp_path}/second"
    )
    assert collect_sorted_rows(perturbed_df.drop("ordered")) == collect_sorted_rows(
        scored_df.drop("ordered")
    )


def test_order_propensity_defaults_to_half_without_training_data(spark, tmp_path):
    history_df = history(spark, [keyword(on=1), keyword(on=8, orders=1)])
    assert collect_sorted_rows(
        predict_orders(history_df, str(tmp_path)), "probability", "ordered"
    ) == [(0.5, True)]


def test_spend_forecast_beats_zero_spend_baseline(spark, large_dir, tmp_path):
    forecast_pdf = learning.spend_forecast(
        spark, large_dir, output=str(tmp_path)
    ).toPandas()
    absolute_error = (
        (forecast_pdf.forecast_spend - forecast_pdf.actual_spend).abs().sum()
    )
    relative_error = (
        absolute_error
        / (forecast_pdf.cutoff_spend - forecast_pdf.actual_spend).abs().sum()
    )
    assert relative_error < 0.55
    saved_metrics = (
        spark.read.parquet(f"{tmp_path}/error").where("forecast_date IS NULL").first()
    )
    assert saved_metrics.relative_error == pytest.approx(relative_error)


def test_spend_forecast_is_non_decreasing_and_has_no_future_leakage(spark, odd_dir):
    history_df = ad_history(spark, odd_dir)
    forecast_df = forecast_spend(history_df)
    _, expected_rows = run_sql(odd_dir, SPEND_IN_HELD_OUT_WEEK)
    assert_same_rows(forecast_df.drop("forecast_spend").collect(), expected_rows)
    forecast_pdf = forecast_df.orderBy("forecast_date").toPandas()
    for _, campaign_pdf in forecast_pdf.groupby(["account_id", "campaign_id"]):
        assert campaign_pdf.forecast_spend.is_monotonic_increasing
        assert (campaign_pdf.forecast_spend >= campaign_pdf.cutoff_spend).all()
    perturbed_df = forecast_spend(replace_future_metrics(history_df, day(17)))
    assert collect_sorted_rows(
        perturbed_df.drop("actual_spend")
    ) == collect_sorted_rows(forecast_df.drop("actual_spend"))


def test_ctr_model_beats_mean_baseline(spark, large_dir, tmp_path):
    scored_pdf = learning.new_keyword_ctr(
        spark, large_dir, output=str(tmp_path)
    ).toPandas()
    assert scored_pdf.predicted_ctr.between(0, 1).all()
    train_pdf = scored_pdf[scored_pdf.role == "train"]
    test_pdf = scored_pdf[scored_pdf.role == "test"]
    model_mae = (test_pdf.predicted_ctr - test_pdf.actual_ctr).abs().mean()
    baseline_mae = (train_pdf.actual_ctr.mean() - test_pdf.actual_ctr).abs().mean()
    assert model_mae < 0.85 * baseline_mae
    saved_metrics = spark.read.parquet(f"{tmp_path}/error").first()
    assert tuple(saved_metrics) == pytest.approx(
        (len(test_pdf), model_mae, baseline_mae)
    )


def test_ctr_train_test_split_matches_reference_sql(spark, odd_dir):
    scored_df = learning.new_keyword_ctr(spark, odd_dir).where(
        "predicted_ctr BETWEEN 0 AND 1"
    )
    _, expected_rows = run_sql(odd_dir, RATED_KEYWORDS)
    assert_same_rows(scored_df.drop("predicted_ctr").collect(), expected_rows)


def test_ctr_predictions_depend_only_on_tokens_and_training_data(spark, tmp_path):
    def predict(run_name, test_clicks):
        keyword_data = {
            "1": ("oak lamp", 90),
            "2": ("oak bowl", 80),
            "3": ("tin lamp", 2),
        }
        keyword_data |= {"4": ("tin bowl", 3), "5": ("tin", test_clicks)}
        keyword_data |= {
            "6": (" OAK  Lamp", None),
            "7": ("", None),
            "8": ("unseen", None),
        }
        rows = [
            keyword(keyword_id, keyword_text=text, impressions=1000, clicks=n_clicks)
            for keyword_id, (text, n_clicks) in keyword_data.items()
        ]
        scored_df = predict_click_rates(history(spark, rows), f"{tmp_path}/{run_name}")
        return dict(collect_sorted_rows(scored_df, "keyword_id", "predicted_ctr"))

    ctr_by_id = predict("first", test_clicks=1)
    assert (
        ctr_by_id["6"] == ctr_by_id["1"] > ctr_by_id["8"] > ctr_by_id["3"]
        and ctr_by_id["7"] > 0
    )
    assert predict("second", test_clicks=999) == ctr_by_id


def assert_budgets_match_bisection(plan_df):
    for _, account_pdf in plan_df.toPandas().groupby("account_id"):
        low, high = 1e-30, 1e30
        for _ in range(200):
            scale = math.sqrt(low * high)
            budgets = account_pdf.old_budget.values * (
                scale * account_pdf.roas.values
            ).clip(0.5, 2)
            low, high = (
                (scale, high)
                if budgets.sum() < account_pdf.old_budget.sum()
                else (low, scale)
            )
        assert np.allclose(account_pdf.new_budget, budgets, rtol=1e-9)


def test_budget_reallocation_matches_bisection(spark, sample_dir):
    plan_df = bidding.budget_reallocation(spark, sample_dir)
    _, expected_campaigns = run_sql(sample_dir, FUNDED_CAMPAIGNS)
    assert_same_rows(plan_df.drop("new_budget").collect(), expected_campaigns)
    assert_budgets_match_bisection(plan_df)


def test_budget_reallocation_handles_ties_plateaus_and_extreme_roas(spark):
    accounts = [
        [(10, 3)],
        [(10, 2), (30, 2)],
        [(10, 100), (20, 1)],
        [(1, 1e18), (50, 1), (50, 2)],
    ]
    rows = [
        campaign(
            str(n),
            account_id=account_id,
            state="Enabled",
            daily_budget=budget,
            spend=1,
            sales=sales,
        )
        for account_id, campaigns in enumerate(accounts)
        for n, (budget, sales) in enumerate(campaigns)
    ]
    plan_df = reallocate_budgets(history(spark, rows))
    assert plan_df.count() == len(rows)
    assert_budgets_match_bisection(plan_df)


@pytest.mark.parametrize("max_raise", [None, 1.5])
def test_optimal_bids_match_grid_search_sales(spark, max_raise):
    # Each case is (budget, ROAS per keyword at a bid of 10). The last two require cutting every
    # bid by more than half.
    elasticity = 0.8
    base_spend = np.array([10.0, 20.0, 5.0])
    cases = [
        (30.0, [6, 4, 3]),
        (500.0, [3.5, 2, 1.5]),
        (150.0, [30, 20, 25]),
        (15.0, [9, 0, 5]),
    ]
    cases += [(500.0, [1, 0.8, 0.5]), (3.0, [6, 4, 3])]
    rows = [
        (
            1,
            "Keyword",
            str(campaign_id),
            "2",
            str(keyword_id),
            None,
            budget,
            elasticity,
            10.0,
            unit_spend,
            10.0 * roas,
        )
        for campaign_id, (budget, roas_values) in enumerate(cases)
        for keyword_id, (unit_spend, roas) in enumerate(
            zip((base_spend / 10**1.8).tolist(), roas_values)
        )
    ]
    numeric_columns = (
        "daily_budget",
        "elasticity",
        "old_bid",
        "unit_spend",
        "unit_roas",
    )
    schema = ", ".join(
        [build_ddl(*ENTITY_KEY), *(f"{name} double" for name in numeric_columns)]
    )
    plan_pdf = select_optimal_bids(
        spark.createDataFrame(rows, schema), BidPolicy(max_raise=max_raise)
    ).toPandas()
    assert plan_pdf[plan_pdf.action == "pause"][
        ["campaign_id", "keyword_id"]
    ].values.tolist() == [["3", "1"]]
    assert plan_pdf.new_bid.max() <= 10 * (max_raise or 3)

    bid_multipliers = np.array(
        list(itertools.product(np.linspace(0, max_raise or 3, 101), repeat=3))
    )
    grid_spend = bid_multipliers ** (1 + elasticity) @ base_spend
    for (budget, roas_values), (_, campaign_pdf) in zip(
        cases, plan_pdf.groupby("campaign_id"), strict=True
    ):
        grid_sales = bid_multipliers**elasticity @ (base_spend * roas_values)
        assert campaign_pdf.new_spend.sum() <= min(
            budget, 0.4 * campaign_pdf.new_sales.sum()
        )
        is_feasible = grid_spend <= np.minimum(budget, 0.4 * grid_sales)
        assert campaign_pdf.new_sales.sum() > 0.995 * grid_sales[is_feasible].max()


def test_response_curves_normalize_daily_metrics_by_bid(spark):
    # Daily spend and sales are 10 and 40 at a bid of 1, and 40 and 80 at the ad group default of 2.
    snapshots = {1: (1.0, 0.0, 0.0), 2: (1.0, 10.0, 40.0), 4: (None, 90.0, 200.0)}
    rows = [
        *(
            keyword(on=n, state="enabled", bid=bid, spend=spend, sales=sales)
            for n, (bid, spend, sales) in snapshots.items()
        ),
        {"entity": "Ad Group", "ad_group_id": "2", "ad_group_default_bid": 2.0},
        keyword("new", on=4, state="Enabled", ad_group_id="9"),
        keyword("paused", on=4, state="paused", bid=1.0),
        keyword("gone", on=2, state="enabled", bid=1.0),
        campaign(on=4, daily_budget=50.0),
    ]
    curves_df = fit_response_curves(history(spark, rows), BidPolicy())
    curve_rows = collect_sorted_rows(
        curves_df, "keyword_id", "daily_budget", "old_bid", "unit_spend", "unit_roas"
    )
    assert curve_rows == [("3", 50.0, 2.0, 10.0, 4.0), ("new", 50.0, None, 0.0, 0.0)]
    plan_rows = collect_sorted_rows(
        select_optimal_bids(curves_df, BidPolicy()),
        "keyword_id",
        "old_spend",
        "old_sales",
        "new_bid",
    )
    assert plan_rows == [("3", 40.0, 80.0, 1.59), ("new", 0.0, 0.0, 0.02)]


def test_bid_optimization_covers_enabled_targets_within_budget_and_acos_limits(
    spark, data_dir
):
    plan = bidding.bid_optimization(spark, data_dir)
    _, enabled_targets = run_sql(
        data_dir,
        f"""{HISTORY_CTE} SELECT {ENTITY} FROM current_rows WHERE {IS_BIDDABLE}
        {newest(ENTITY)} AND lower(state) = 'enabled'""",
    )
    assert_same_rows(plan.select(*ENTITY_KEY).collect(), enabled_targets)
    plan = plan.toPandas()
    assert (
        (plan.action == "bid") == (plan.new_bid >= 0.02)
    ).all() and plan.new_sales.sum() > 0
    for _, campaign_pdf in plan.groupby(["account_id", "campaign_id"], dropna=False):
        assert campaign_pdf.new_spend.sum() <= 0.4 * campaign_pdf.new_sales.sum()
        assert (
            not campaign_pdf.new_spend.sum()
            > campaign_pdf.daily_budget.clip(lower=0).max()
        )
