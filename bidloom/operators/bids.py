"""Resolve effective bids, generate bid updates and measure the effect of past bid changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, date_add, expr, lag, last

from bidloom.functions.numbers import cents
from bidloom.functions.rules import (
    DEFAULT_RECOMMENDATION_THRESHOLDS,
    RecommendationThresholds,
)
from bidloom.functions.text import is_digits
from bidloom.operators.advice import recommend
from bidloom.operators.joins import lookup
from bidloom.operators.latest import (
    filter_biddable_rows,
    keyword_days,
    newest,
    date_ordered_window,
)
from bidloom.operators.metrics import from_cents, nullify_non_finite, to_cents
from bidloom.operators.trend import as_of
from bidloom.schema import ENTITY_KEY, KEYWORD_KEY, MONEY_METRICS, PRODUCT, ROW_KEY

AD_GROUP_KEY = ("account_id", "ad_group_id")

# The minimum bid that can still be lowered by one cent.
MIN_BID = 0.02


def _get_default_bids(history: DataFrame) -> DataFrame:
    ad_groups = history.filter("entity = 'Ad Group' AND ad_group_id IS NOT NULL")
    return nullify_non_finite(ad_groups).filter("ad_group_default_bid IS NOT NULL")


def with_effective_bid(history: DataFrame) -> DataFrame:
    """Return keyword and target rows with `effective_bid`: their own bid or the ad group default.

    Defaults are forward-filled once per ad group and day, which turns the as-of join into an
    equi-join. Rows with their own bid are never shuffled.
    """
    targets = nullify_non_finite(filter_biddable_rows(history))
    targets_without_bid = targets.filter("bid IS NULL")
    join_key = [*AD_GROUP_KEY, "report_date"]
    reported_default = expr("nvl2(amount, struct(amount, report_date), NULL)")
    default_bids = (
        _get_default_bids(history)
        .select(*join_key, "source_row", "ad_group_default_bid")
        .unionByName(targets_without_bid.select(*join_key), allowMissingColumns=True)
        .groupBy(*join_key)
        .agg(expr("max_by(ad_group_default_bid, source_row) AS amount"))
        .select(
            *join_key,
            last(reported_default, ignorenulls=True)
            .over(date_ordered_window(AD_GROUP_KEY))
            .alias("inherited"),
        )
    )
    explicit_bids = targets.filter("bid IS NOT NULL").selectExpr(
        *targets.columns,
        "bid AS effective_bid",
        "'own' AS bid_source",
        "report_date AS bid_date",
    )
    inherited_bids = lookup(targets_without_bid, default_bids, join_key).selectExpr(
        *targets.columns,
        "inherited.amount AS effective_bid",
        "nvl2(inherited, 'default', 'none') AS bid_source",
        "inherited.report_date AS bid_date",
    )
    return explicit_bids.unionByName(inherited_bids)


def effective_bids(history: DataFrame) -> DataFrame:
    """Return the effective bid, with its source and date, for each keyword and target row."""
    key_cols = dict.fromkeys((*ROW_KEY, *ENTITY_KEY))
    return with_effective_bid(history).select(
        *key_cols, "effective_bid", "bid_source", "bid_date"
    )


def with_current_bid(targets: DataFrame, history: DataFrame) -> DataFrame:
    """Add the effective bid as `old_bid` to targets from each account's latest snapshot."""
    default_bids = newest(_get_default_bids(history), AD_GROUP_KEY).selectExpr(
        *AD_GROUP_KEY, "ad_group_default_bid AS inherited"
    )
    return (
        lookup(nullify_non_finite(targets), default_bids, AD_GROUP_KEY)
        .withColumn("old_bid", coalesce("bid", "inherited"))
        .drop("inherited")
    )


def compute_bid_changes(
    snapshots: DataFrame,
    history: DataFrame,
    step_fraction: float = 0.10,
    thresholds: RecommendationThresholds = DEFAULT_RECOMMENDATION_THRESHOLDS,
) -> DataFrame:
    """Build updates that raise bids for `SUPERSTAR` targets and lower them for `HIGH_ACOS` targets.

    Each bid changes by `step_fraction` (at least one cent) and never falls below one cent.
    Recommendations use each account's latest snapshot; only default bids are read from `history`.
    """
    target_key = ["account_id", "entity", "target_id"]
    valid_targets = (
        recommend(filter_biddable_rows(snapshots), thresholds)
        .withColumn(
            "target_id",
            expr("if(entity = 'Keyword', keyword_id, product_targeting_id)"),
        )
        .filter(
            is_digits("campaign_id") & is_digits("ad_group_id") & is_digits("target_id")
        )
    )
    targets_to_update = newest(valid_targets, target_key).filter(
        "recommendation IN ('SUPERSTAR', 'HIGH_ACOS') AND lower(state) IS DISTINCT FROM 'archived'"
    )
    new_cents = (
        "if(direction = 'raise', old_cents + move, greatest(old_cents - move, 1))"
    )
    return (
        with_current_bid(targets_to_update, history)
        .filter(f"old_bid >= {MIN_BID}")
        .withColumns(
            {
                "direction": expr("if(recommendation = 'SUPERSTAR', 'raise', 'lower')"),
                "old_cents": cents("old_bid"),
                "move": expr(f"greatest(rint(old_bid * 100 * {step_fraction}), 1)"),
            }
        )
        .selectExpr(
            "account_id",
            f"'{PRODUCT}' AS product",
            "entity",
            "'update' AS operation",
            "campaign_id",
            "ad_group_id",
            "target_id",
            "direction",
            "old_bid",
            f"format_string('%.2f', least({new_cents}, 1e308) / 100) AS bid",
        )
    )


def bid_change_effect(history: DataFrame) -> DataFrame:
    """Compute keyword clicks, spend and sales for the week before and after each bid change."""
    metrics = ("clicks", *MONEY_METRICS)
    before_cols = {
        f"{m}_before": expr(f"try_subtract(eve.{m}, week_before.{m})") for m in metrics
    }
    after_cols = {
        f"{m}_after": expr(
            f"if(week_is_over, try_subtract(week_after.{m}, eve.{m}), NULL)"
        )
        for m in metrics
    }
    window = date_ordered_window(KEYWORD_KEY)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        to_cents(keyword_days(history), *MONEY_METRICS)
        .withColumns(
            {
                "old_bid": lag("bid").over(window),
                "week_before": as_of(KEYWORD_KEY, metrics, -8),
                "eve": as_of(KEYWORD_KEY, metrics, -1),
                "week_after": as_of(KEYWORD_KEY, metrics, 6),
                "week_is_over": F.max("report_date").over(unbounded_window)
                >= date_add("report_date", 6),
            }
        )
        .filter("bid != old_bid")
        .withColumns(before_cols | after_cols)
        .selectExpr(
            *KEYWORD_KEY,
            "report_date",
            "old_bid",
            "bid AS new_bid",
            *before_cols,
            *after_cols,
        )
        .transform(
            from_cents,
            *(f"{m}_{period}" for m in MONEY_METRICS for period in ("before", "after")),
        )
    )
