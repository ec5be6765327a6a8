"""Business rules for row-level recommendations and keyword and campaign classification.

CTR is clicks per impression, CR orders per click, and ACoS (advertising cost of sales) spend per
unit of sales.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from bidloom.functions.text import to_sql_literals
from bidloom.schema import BIDDABLE_ENTITIES

# Numerator and denominator of each ratio.
RATIOS = {
    "ctr": ("clicks", "impressions"),
    "cr": ("orders", "clicks"),
    "acos": ("spend", "sales"),
}

# Maps each label to its (action code, description), highest priority first.
ACTIONS = {
    "REBUILD_CAMPAIGN": ("rebuild_campaign", "Stop this campaign and build it afresh."),
    "SKIP": ("no_action", "Do nothing here; this row has no bid to adjust."),
    "SUPERSTAR": ("raise_bid", "Raise the bid to win more of this traffic."),
    "HIGH_ACOS": ("lower_bid", "Lower the bid until the sales are worth their cost."),
    "LOW_CR": (
        "review_price_or_listing",
        "Review the price and the listing; visitors do not buy.",
    ),
    "LOW_CTR": ("change_main_image", "Change the main image; shoppers pass the ad by."),
    "NO_IMPRESSIONS": (
        "change_keyword",
        "Change the keyword to one that shoppers search for.",
    ),
    "LOW_IMPRESSIONS": (
        "refine_keyword",
        "Refine the keyword so that it reaches more shoppers.",
    ),
    "NORMAL": ("keep_watching", "Keep watching; nothing needs to change yet."),
}

# Labels that require no action.
NO_ACTION_LABELS = ("NORMAL", "SKIP")


@dataclass(frozen=True)
class RecommendationThresholds:
    """Thresholds for the recommendation rules."""

    rebuild_clicks: int = 20
    star_impressions: int = 3000
    star_ctr: float = 0.01
    star_cr: float = 0.12
    star_acos: float = 0.30
    star_acos_inclusive: bool = False
    high_acos: float = 0.40
    high_acos_inclusive: bool = True
    low_cr: float = 0.05
    low_ctr: float = 0.003
    low_impressions: int = 1000


@dataclass(frozen=True)
class ClassificationThresholds:
    """Thresholds for classifying a keyword as weak or strong."""

    weak_impressions: int = 1000
    weak_ctr: float = 0.003
    weak_cr: float = 0.05
    weak_acos: float = 0.40
    strong_impressions: int = 3000
    strong_ctr: float = 0.006
    strong_cr: float = 0.15
    strong_acos: float = 0.30


DEFAULT_RECOMMENDATION_THRESHOLDS = RecommendationThresholds()
DEFAULT_CLASSIFICATION_THRESHOLDS = ClassificationThresholds()

# For advertisers who accept a higher cost of sales in return for growth.
GROWTH_RECOMMENDATION_THRESHOLDS = RecommendationThresholds(
    star_cr=0.08,
    star_acos=0.40,
    star_acos_inclusive=True,
    high_acos=0.50,
    high_acos_inclusive=False,
    low_ctr=0.0035,
)


def _first_matching_label(conditions: Mapping[str, str], otherwise: str) -> Column:
    branches = " ".join(
        f"WHEN {cond} THEN '{label}'" for label, cond in conditions.items()
    )
    return expr(f"CASE {branches} ELSE '{otherwise}' END")


def build_recommendation_rules(
    thresholds: RecommendationThresholds = DEFAULT_RECOMMENDATION_THRESHOLDS,
) -> dict[str, str]:
    """Return each label's SQL condition in priority order. Requires the `*_calc` ratio columns."""
    is_biddable = f"entity IN ({to_sql_literals(BIDDABLE_ENTITIES)})"
    star_acos_op = "<=" if thresholds.star_acos_inclusive else "<"
    high_acos_op = ">=" if thresholds.high_acos_inclusive else ">"
    return {
        "REBUILD_CAMPAIGN": f"""entity = 'Campaign' AND clicks > {thresholds.rebuild_clicks}
            AND coalesce(orders, 0) = 0""",
        "SKIP": f"NOT {is_biddable}",
        "SUPERSTAR": f"""{is_biddable} AND impressions >= {thresholds.star_impressions}
            AND ctr_calc >= {thresholds.star_ctr} AND cr_calc >= {thresholds.star_cr}
            AND acos_calc {star_acos_op} {thresholds.star_acos}""",
        "HIGH_ACOS": f"acos_calc {high_acos_op} {thresholds.high_acos}",
        "LOW_CR": f"ctr_calc >= {thresholds.low_ctr} AND cr_calc < {thresholds.low_cr}",
        "LOW_CTR": f"impressions >= {thresholds.low_impressions} AND ctr_calc < {thresholds.low_ctr}",
        "NO_IMPRESSIONS": "coalesce(impressions, 0) = 0",
        "LOW_IMPRESSIONS": f"impressions > 0 AND impressions < {thresholds.low_impressions}",
    }


def describe_recommendation_rules(
    thresholds: RecommendationThresholds = DEFAULT_RECOMMENDATION_THRESHOLDS,
) -> dict[str, str]:
    """Describe when each label applies, assuming no higher-priority rule matches."""

    def format_percent(value: float) -> str:
        return f"{100 * value:g}%"

    star_acos_op = "at most" if thresholds.star_acos_inclusive else "below"
    high_acos_op = "at least" if thresholds.high_acos_inclusive else "above"
    min_impressions = thresholds.low_impressions
    min_ctr = format_percent(thresholds.low_ctr)
    min_cr = format_percent(thresholds.low_cr)
    return {
        "REBUILD_CAMPAIGN": f"A campaign has over {thresholds.rebuild_clicks} clicks and no order.",
        "SKIP": "The row is neither a keyword nor a product target.",
        "SUPERSTAR": (
            f"It has at least {thresholds.star_impressions} impressions, {format_percent(thresholds.star_ctr)}"
            f" click-through and {format_percent(thresholds.star_cr)} conversion, and its cost of sales is"
            f" {star_acos_op} {format_percent(thresholds.star_acos)}."
        ),
        "HIGH_ACOS": f"Its cost of sales is {high_acos_op} {format_percent(thresholds.high_acos)}.",
        "LOW_CR": f"It has at least {min_ctr} click-through but under {min_cr} conversion.",
        "LOW_CTR": f"It has at least {min_impressions} impressions but under {min_ctr} click-through.",
        "NO_IMPRESSIONS": "It has no impressions.",
        "LOW_IMPRESSIONS": f"It has some impressions, but fewer than {min_impressions}.",
        "NORMAL": "No other condition holds.",
    }


def get_recommendation_label(
    thresholds: RecommendationThresholds = DEFAULT_RECOMMENDATION_THRESHOLDS,
) -> Column:
    """Return the label of the first matching rule, or NORMAL. A null condition does not match."""
    return _first_matching_label(
        build_recommendation_rules(thresholds), otherwise="NORMAL"
    )


def _classify_keyword(
    thresholds: ClassificationThresholds,
    ratio_sql: Mapping[str, str],
    weak_test_must_be: str,
) -> Column:
    is_weak = f"""impressions < {thresholds.weak_impressions} AND {ratio_sql["ctr"]} < {thresholds.weak_ctr}
        AND {ratio_sql["cr"]} < {thresholds.weak_cr} AND {ratio_sql["acos"]} > {thresholds.weak_acos}"""
    is_strong = f"""impressions >= {thresholds.strong_impressions}
        AND {ratio_sql["ctr"]} >= {thresholds.strong_ctr} AND {ratio_sql["cr"]} >= {thresholds.strong_cr}
        AND {ratio_sql["acos"]} < {thresholds.strong_acos}"""
    conditions = {"weak": f"({is_weak}) IS {weak_test_must_be}", "strong": is_strong}
    return _first_matching_label(conditions, otherwise="medium")


def lenient_class(
    thresholds: ClassificationThresholds = DEFAULT_CLASSIFICATION_THRESHOLDS,
) -> Column:
    """Classify a keyword for summaries. Null metrics count as weak, so zero traffic is weak."""
    ratio_sql = {
        name: f"if({d} > 0, {n} / {d}, NULL)" for name, (n, d) in RATIOS.items()
    }
    return _classify_keyword(thresholds, ratio_sql, weak_test_must_be="NOT FALSE")


def strict_class(
    thresholds: ClassificationThresholds = DEFAULT_CLASSIFICATION_THRESHOLDS,
) -> Column:
    """Classify a keyword for worklists: weak only if all four metrics are non-null and weak."""
    ratio_sql = {name: f"try_divide({n}, {d})" for name, (n, d) in RATIOS.items()}
    return _classify_keyword(thresholds, ratio_sql, weak_test_must_be="TRUE")


def classify_campaign(
    weak_count_col: str = "n_weak", strong_count_col: str = "n_strong"
) -> Column:
    """Classify a campaign: good if no keyword is weak, else weak if none is strong, else medium."""
    return _first_matching_label(
        {"good": f"{weak_count_col} = 0", "weak": f"{strong_count_col} = 0"},
        otherwise="medium",
    )
