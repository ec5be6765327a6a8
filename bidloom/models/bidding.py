"""Optimize bids to maximize each campaign's sales under budget and ACoS constraints.

At bid b, a target's clicks are proportional to b^e, where e is the campaign's elasticity, and its
cost per click is proportional to b. Daily spend is therefore `unit_spend` * b^(1+e), and ROAS is
`unit_roas` / b. At the optimum, marginal ROAS is equal across targets, which gives
b = scale * `unit_roas`. The scale equals every target's ACoS and is the only parameter to optimize
per campaign, regardless of campaign size.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lag, struct, zeroifnull

from bidloom.functions.numbers import finite_or_null
from bidloom.functions.rules import DEFAULT_RECOMMENDATION_THRESHOLDS
from bidloom.models.elasticity import bid_elasticity
from bidloom.operators.bids import MIN_BID, with_effective_bid
from bidloom.operators.joins import lookup
from bidloom.operators.latest import (
    filter_biddable_rows,
    campaign_days,
    build_daily_series,
    newest,
    get_latest_snapshots,
    date_ordered_window,
)
from bidloom.runtime import checkpoint
from bidloom.schema import CAMPAIGN_KEY, ENTITY_KEY, MONEY_METRICS

# Rounding down to cents and capping bid increases leave budget unspent, so larger scales are also
# searched. These set the number of trials and the maximum multiplier; most multipliers are near 1.
_TRIALS = 32
_LARGEST_TRIAL = 4


@dataclass(frozen=True)
class BidPolicy:
    """Bid optimization constraints, and priors for targets and campaigns with sparse history."""

    max_acos: float = DEFAULT_RECOMMENDATION_THRESHOLDS.high_acos
    # If set, caps a new bid at this multiple of the old bid. Decreases are not limited.
    max_raise: float | None = None
    # Spend at which a target's own ROAS and its campaign's ROAS are weighted equally.
    prior_spend: float = 20.0
    # Prior elasticity, and the observation count at which a campaign's estimate gets equal weight.
    usual_elasticity: float = 1.0
    prior_observations: int = 200


def _elasticity_sql(policy: BidPolicy) -> str:
    """Build SQL that floors a campaign's elasticity at zero and shrinks it toward the prior."""
    prior = policy.usual_elasticity
    prior_weight = policy.prior_observations
    weighted_sum = f"greatest(elasticity, 0) * n_observations + {prior * prior_weight}"
    return f"coalesce(({weighted_sum}) / (n_observations + {prior_weight}), {prior})"


def _aggregate_target_history(history: DataFrame, policy: BidPolicy) -> DataFrame:
    """Sum each target's spend deltas, sales deltas and bid-weighted days between reports."""
    previous_report = lag(struct("report_date", *MONEY_METRICS)).over(
        date_ordered_window(ENTITY_KEY)
    )
    valid_filter = """FILTER (
        WHERE spend >= before.spend AND sales >= before.sales AND effective_bid > 0)"""
    days = "datediff(report_date, before.report_date)"
    target_reports = with_effective_bid(history).select(
        *ENTITY_KEY, "report_date", "source_row", "effective_bid", *MONEY_METRICS
    )
    return (
        build_daily_series(checkpoint(target_reports), ENTITY_KEY)
        .withColumn("before", previous_report)
        .transform(lookup, bid_elasticity(history), CAMPAIGN_KEY, nulls_match=True)
        .withColumn("elasticity", expr(_elasticity_sql(policy)))
        .groupBy(*ENTITY_KEY, "elasticity")
        .agg(
            expr("max_by(effective_bid, report_date) AS old_bid"),
            expr(f"sum(spend - before.spend) {valid_filter} AS spent"),
            expr(f"sum(sales - before.sales) {valid_filter} AS sold"),
            expr(
                f"sum({days} * power(effective_bid, 1 + elasticity)) {valid_filter} AS paid_days"
            ),
            expr(
                f"sum({days} * power(effective_bid, elasticity)) {valid_filter} AS shown_days"
            ),
        )
    )


def fit_response_curves(history: DataFrame, policy: BidPolicy) -> DataFrame:
    """Fit a bid response curve for each enabled target in the latest snapshots.

    A curve consists of the daily `unit_spend` and smoothed `unit_roas` at a bid of 1, both 0 if
    unknown. Each row also includes `old_bid` and the campaign's `elasticity` and `daily_budget`.
    """
    latest_snapshots = get_latest_snapshots(history)
    enabled_targets = newest(filter_biddable_rows(latest_snapshots), ENTITY_KEY).filter(
        "lower(state) = 'enabled'"
    )
    target_stats = checkpoint(
        _aggregate_target_history(history, policy)
        .transform(
            lookup,
            enabled_targets.select(*ENTITY_KEY),
            ENTITY_KEY,
            "left_semi",
            nulls_match=True,
        )
        .withColumn("worth", expr("sold * try_divide(paid_days, shown_days)"))
    )
    campaign_roas = target_stats.groupBy(*CAMPAIGN_KEY).agg(
        expr("try_divide(sum(worth), sum(spent)) AS usual")
    )
    budgets = campaign_days(latest_snapshots).select(*CAMPAIGN_KEY, "daily_budget")
    smoothed_roas = f"try_divide(worth + {policy.prior_spend} * usual, spent + {policy.prior_spend})"
    return (
        lookup(target_stats, campaign_roas, CAMPAIGN_KEY, nulls_match=True)
        .transform(lookup, budgets, CAMPAIGN_KEY)
        .select(
            *ENTITY_KEY,
            "daily_budget",
            "elasticity",
            "old_bid",
            zeroifnull(finite_or_null("try_divide(spent, paid_days)")).alias(
                "unit_spend"
            ),
            zeroifnull(finite_or_null(smoothed_roas)).alias("unit_roas"),
        )
    )


def _expected_daily_metrics_sql(prefix: str) -> list[str]:
    bid = f"greatest({prefix}_bid, 0)"
    return [
        f"if(unit_spend > 0, unit_spend * power({bid}, 1 + elasticity), 0) AS {prefix}_spend",
        f"if(unit_spend > 0, unit_spend * unit_roas * power({bid}, elasticity), 0) AS {prefix}_sales",
    ]


def _with_scaled_bid(curves: DataFrame, policy: BidPolicy) -> DataFrame:
    """Add the bid at `scale`, rounded down to cents (null to pause), and expected daily metrics."""
    max_bid = f"if(old_bid > 0, old_bid * {policy.max_raise or 'NULL'}, NULL)"
    bid = f"rint(least(scale * unit_roas, {max_bid}) * 100 - 0.500001) / 100"
    new_bid = f"""CASE WHEN unit_spend = 0 THEN greatest(old_bid, {MIN_BID})
                       WHEN {bid} >= {MIN_BID} THEN {bid} END"""
    return curves.withColumn("new_bid", expr(new_bid)).selectExpr(
        "*", *_expected_daily_metrics_sql("new")
    )


def select_optimal_bids(curves: DataFrame, policy: BidPolicy) -> DataFrame:
    """Select bids from `fit_response_curves` output within each campaign's budget and ACoS limit.

    Targets whose optimal bid is below the minimum get a pause `action` and a null `new_bid`.
    Targets with no known spend keep their bid, floored at the minimum. A null budget is unlimited.
    """
    curves = checkpoint(curves)
    campaign_cols = [*CAMPAIGN_KEY, "daily_budget", "elasticity"]
    spend_at_scale_one = "sum(unit_spend * power(unit_roas, 1 + elasticity))"
    budget = "if(daily_budget < 0, 0, daily_budget)"
    budget_scale = (
        f"power(try_divide({budget}, {spend_at_scale_one}), 1 / (1 + elasticity))"
    )
    base_scales = curves.groupBy(campaign_cols).agg(
        expr(f"least({budget_scale}, {policy.max_acos}) AS scale")
    )
    multiplier = f"power({_LARGEST_TRIAL}, power(trial / {_TRIALS}, 3))"
    best_scales = (
        lookup(
            curves,
            base_scales.select(*CAMPAIGN_KEY, "scale"),
            CAMPAIGN_KEY,
            nulls_match=True,
        )
        .withColumn("trial", expr(f"explode(sequence(0, {_TRIALS}))"))
        .withColumn("scale", expr(f"scale * {multiplier}"))
        .transform(_with_scaled_bid, policy)
        .groupBy(*campaign_cols, "trial", "scale")
        .agg(expr("sum(new_spend) AS spend"), expr("sum(new_sales) AS sales"))
        .filter(
            f"trial = 0 OR spend * (1 + 1e-9) <= least({budget}, {policy.max_acos} * sales)"
        )
        .groupBy(*CAMPAIGN_KEY)
        .agg(expr("max(scale) AS scale"))
    )
    return _with_scaled_bid(
        lookup(curves, best_scales, CAMPAIGN_KEY, nulls_match=True), policy
    ).selectExpr(
        *ENTITY_KEY,
        "daily_budget",
        "nvl2(new_bid, 'bid', 'pause') AS action",
        "old_bid",
        *_expected_daily_metrics_sql("old"),
        "new_bid",
        "new_spend",
        "new_sales",
    )


def optimize_bids(history: DataFrame, policy: BidPolicy = BidPolicy()) -> DataFrame:
    """Return each current target's optimal bid, with old and new expected daily spend and sales."""
    return select_optimal_bids(fit_response_curves(history, policy), policy)
