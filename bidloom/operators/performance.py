"""Spend and performance aggregates by hierarchy level, setting, product and keyword."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from bidloom.functions.numbers import ratio
from bidloom.operators.joins import lookup
from bidloom.operators.latest import (
    filter_biddable_rows,
    campaign_days,
    filter_campaign_rows,
    get_latest_keyword_state,
    newest,
)
from bidloom.operators.metrics import from_cents, to_cents, totals, with_ratios
from bidloom.operators.ordering import top_n_per_key, with_running_totals
from bidloom.runtime import checkpoint
from bidloom.schema import (
    CAMPAIGN_KEY,
    KEYWORD_KEY,
    METRICS,
    MONEY_METRICS,
    SNAPSHOT_KEY,
)


def hierarchy_rollup(history_df: DataFrame) -> DataFrame:
    """Roll up keywords and targets per snapshot by ad group, campaign, portfolio and account."""
    campaign_day_key = [*SNAPSHOT_KEY, "campaign_id"]
    ad_group_totals_df = (
        to_cents(filter_biddable_rows(history_df), *MONEY_METRICS)
        .groupBy(*campaign_day_key, "ad_group_id")
        .agg(expr("count(*) AS n_targets"), *totals(*METRICS))
    )
    portfolios_df = campaign_days(history_df).select(*campaign_day_key, "portfolio_id")
    hierarchy = ["portfolio_id", "campaign_id", "ad_group_id"]
    grouping_sets = [
        [*SNAPSHOT_KEY, *hierarchy[:depth]] for depth in range(len(hierarchy) + 1)
    ]
    level_sql = "elt(1 + bit_count(grouping_id()), 'ad_group', 'campaign', 'portfolio', 'account')"
    return (
        lookup(ad_group_totals_df, portfolios_df, campaign_day_key)
        .groupingSets(grouping_sets, *SNAPSHOT_KEY, *hierarchy)
        .agg(expr(f"{level_sql} AS level"), *totals("n_targets", *METRICS))
        .select(*SNAPSHOT_KEY, "level", *hierarchy, "n_targets", *METRICS)
        .withColumn("acos", ratio("spend", "sales"))
        .transform(from_cents, *MONEY_METRICS)
    )


def match_type_cube(history_df: DataFrame) -> DataFrame:
    """Cube keyword metrics across all accounts by match type, bidding strategy and state."""
    dimensions = ["match_type", "bidding_strategy", "state"]
    keyword_totals_df = (
        to_cents(get_latest_keyword_state(history_df), *MONEY_METRICS)
        .groupBy(*CAMPAIGN_KEY, "match_type", "state")
        .agg(expr("count(*) AS n_keywords"), *totals(*METRICS))
    )
    campaigns_df = newest(filter_campaign_rows(history_df), CAMPAIGN_KEY)
    return (
        lookup(
            keyword_totals_df,
            campaigns_df.select(*CAMPAIGN_KEY, "bidding_strategy"),
            CAMPAIGN_KEY,
        )
        .withColumns(
            {name: expr(f"coalesce(lower({name}), 'unknown')") for name in dimensions}
        )
        .cube(*dimensions)
        .agg(*totals("n_keywords", *METRICS))
        .transform(with_ratios)
        .transform(from_cents, *MONEY_METRICS)
    )


def compute_sku_and_placement_performance(history_df: DataFrame) -> DataFrame:
    """Aggregate the latest metrics by SKU and by placement, with each one's share of spend."""
    ads_df = newest(
        history_df.filter("entity = 'Product Ad' AND ad_id IS NOT NULL"),
        ["account_id", "ad_id"],
    ).selectExpr(*CAMPAIGN_KEY, *METRICS, "'sku' AS dimension", "sku AS item")
    adjustments_df = newest(
        history_df.filter("entity = 'Bidding Adjustment' AND campaign_id IS NOT NULL"),
        [*CAMPAIGN_KEY, "placement"],
    ).selectExpr(
        *CAMPAIGN_KEY, *METRICS, "'placement' AS dimension", "placement AS item"
    )
    dimension_key = ["account_id", "dimension"]
    item_totals_df = checkpoint(
        to_cents(ads_df.unionByName(adjustments_df), *MONEY_METRICS)
        .groupBy(*dimension_key, "item")
        .agg(
            expr("count(*) AS n_members"),
            expr("count(DISTINCT campaign_id) AS n_campaigns"),
            *totals(*METRICS),
        )
    )
    total_spend_df = item_totals_df.groupBy(*dimension_key).agg(
        expr("sum(spend) AS all_spend")
    )
    return (
        lookup(item_totals_df, total_spend_df, dimension_key)
        .withColumns(
            {
                "acos": ratio("spend", "sales"),
                "spend_share": ratio("spend", "all_spend"),
            }
        )
        .drop("all_spend")
        .transform(from_cents, *MONEY_METRICS)
    )


def get_top_wasted_spend(history_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return each campaign's highest-spending keywords with no sales.

    ACoS is undefined for these keywords, so the high-ACoS rule never flags them.
    """
    no_sales_df = checkpoint(
        get_latest_keyword_state(history_df)
        .filter("spend > 0 AND coalesce(sales, 0) <= 0")
        .select(*KEYWORD_KEY, "keyword_text", "clicks", "spend")
    )
    campaign_waste_df = no_sales_df.groupBy(*CAMPAIGN_KEY).agg(
        expr("sum(spend) AS campaign_waste")
    )
    order = [desc("spend"), "ad_group_id", "keyword_id"]
    top_keywords_df = top_n_per_key(no_sales_df, CAMPAIGN_KEY, order, limit)
    return lookup(
        top_keywords_df, campaign_waste_df, CAMPAIGN_KEY, nulls_match=True
    ).select(
        *KEYWORD_KEY, "position", "keyword_text", "clicks", "spend", "campaign_waste"
    )


def spend_concentration(history_df: DataFrame, core_share: float = 0.8) -> DataFrame:
    """Rank keywords by spend per account and flag those covering the top `core_share` of spend."""
    keyword_spend_df = checkpoint(
        to_cents(get_latest_keyword_state(history_df), "spend")
        .filter("spend > 0")
        .select(*KEYWORD_KEY, "spend")
    )
    total_spend_df = keyword_spend_df.groupBy("account_id").agg(
        expr("sum(spend) AS all_spend")
    )
    order = [desc("spend"), "campaign_id", "ad_group_id", "keyword_id"]
    ranked_df = with_running_totals(
        keyword_spend_df, ["account_id"], order, {"position": "1", "spent": "spend"}
    )
    core_fraction = Fraction(str(core_share))
    return (
        lookup(ranked_df, total_spend_df, ["account_id"])
        .selectExpr(
            *KEYWORD_KEY,
            "spend",
            "position",
            "spent / all_spend AS cumulative_share",
            f"(spent - spend) * {core_fraction.denominator} < all_spend * {core_fraction.numerator} AS in_core",
        )
        .transform(from_cents, "spend")
    )
