"""Keyword and campaign classification, with counts per class."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag

from bidloom.functions.rules import (
    DEFAULT_CLASSIFICATION_THRESHOLDS,
    RATIOS,
    ClassificationThresholds,
    classify_campaign,
    lenient_class,
    strict_class,
)
from bidloom.operators.latest import (
    keyword_days,
    get_latest_keyword_state,
    date_ordered_window,
)
from bidloom.operators.metrics import totals, with_ratios
from bidloom.schema import CAMPAIGN_KEY, KEYWORD_KEY, SNAPSHOT_KEY

KEYWORD_LABELS = ("weak", "medium", "strong")
CAMPAIGN_LABELS = ("weak", "medium", "good")

# Wide-format count columns for all six classes: column -> (level, label).
CLASS_COUNT_COLUMNS = {f"n_{label}": ("keyword", label) for label in KEYWORD_LABELS} | {
    f"n_{label}_campaigns": ("campaign", label) for label in CAMPAIGN_LABELS
}


def keyword_classes(
    history: DataFrame,
    thresholds: ClassificationThresholds = DEFAULT_CLASSIFICATION_THRESHOLDS,
) -> DataFrame:
    """Return each keyword's latest ratios with its lenient and strict classes."""
    return with_ratios(get_latest_keyword_state(history)).select(
        *KEYWORD_KEY,
        "report_date",
        *RATIOS,
        lenient_class(thresholds).alias("lenient_class"),
        strict_class(thresholds).alias("strict_class"),
    )


def keyword_count_aggs(class_column: str) -> list[Column]:
    """Return aggregate expressions for the total, weak and strong keyword counts."""
    return [
        expr("count(*) AS n_keywords"),
        expr(f"count_if({class_column} = 'weak') AS n_weak"),
        expr(f"count_if({class_column} = 'strong') AS n_strong"),
    ]


def classify_campaigns(keywords: DataFrame) -> DataFrame:
    """Classify each campaign by the `lenient_class` of its keywords."""
    return (
        keywords.groupBy(*CAMPAIGN_KEY)
        .agg(*keyword_count_aggs("lenient_class"))
        .withColumn("campaign_class", classify_campaign())
    )


def count_classes_by_account(campaigns: DataFrame) -> DataFrame:
    """Aggregate `classify_campaigns` output into keyword and campaign class counts per account."""
    return (
        campaigns.selectExpr(
            "*",
            "n_keywords - n_weak - n_strong AS n_medium",
            *(
                f"int(campaign_class = '{label}') AS n_{label}_campaigns"
                for label in CAMPAIGN_LABELS
            ),
        )
        .groupBy("account_id")
        .agg(*totals(*CLASS_COUNT_COLUMNS))
    )


def unpivot_class_counts(
    class_counts: DataFrame, keys: Sequence[str] = ("account_id",)
) -> DataFrame:
    """Unpivot class counts into rows of `level`, `label` and `n`, omitting empty classes."""
    stack_args = ", ".join(
        f"'{level}', '{label}', {name}"
        for name, (level, label) in CLASS_COUNT_COLUMNS.items()
    )
    stack_sql = f"stack({len(CLASS_COUNT_COLUMNS)}, {stack_args}) AS (level, label, n)"
    return class_counts.selectExpr(*keys, stack_sql).filter("n > 0")


def with_class_percentages(class_counts: DataFrame) -> DataFrame:
    """Add `pct`, each class's percentage within its account and level."""
    return class_counts.selectExpr(
        "*", "n * 100 / sum(n) OVER (PARTITION BY account_id, level) AS pct"
    )


def class_summary(keywords: DataFrame) -> DataFrame:
    """Return keyword and campaign class counts and percentages for each account."""
    return with_class_percentages(
        unpivot_class_counts(count_classes_by_account(classify_campaigns(keywords)))
    )


def _with_class_count_deltas(
    entities: DataFrame, keys: Sequence[str], level: str
) -> DataFrame:
    """Add class count deltas for `level`: +1 for an entity's new `label`, -1 for its old one."""
    deltas = {
        name: expr(f"int(label = '{label}') - int(previous <=> '{label}')")
        for name, (column_level, label) in CLASS_COUNT_COLUMNS.items()
        if column_level == level
    }
    return entities.withColumn(
        "previous", lag("label").over(date_ordered_window(keys))
    ).withColumns(deltas)


def class_trend(
    history: DataFrame,
    thresholds: ClassificationThresholds = DEFAULT_CLASSIFICATION_THRESHOLDS,
) -> DataFrame:
    """Compute class counts as of each report date.

    Only class transitions are rolled up the hierarchy, and cumulative sums reconstruct the
    counts. This avoids rescanning history for each date.
    """
    keywords = keyword_days(history).withColumn("label", lenient_class(thresholds))
    campaign_window = date_ordered_window(CAMPAIGN_KEY)
    campaigns = (
        _with_class_count_deltas(keywords, KEYWORD_KEY, "keyword")
        .filter("label IS DISTINCT FROM previous")
        .groupBy(*CAMPAIGN_KEY, "report_date")
        .agg(*totals(*(f"n_{label}" for label in KEYWORD_LABELS)))
        .withColumns(
            {
                label: F.sum(f"n_{label}").over(campaign_window)
                for label in ("weak", "strong")
            }
        )
        .withColumn("label", classify_campaign("weak", "strong"))
    )
    account_window = date_ordered_window(["account_id"])
    class_counts = (
        _with_class_count_deltas(campaigns, CAMPAIGN_KEY, "campaign")
        .unionByName(history.select(*SNAPSHOT_KEY), allowMissingColumns=True)
        .groupBy(*SNAPSHOT_KEY)
        .agg(*totals(*CLASS_COUNT_COLUMNS))
        .withColumns(
            {name: F.sum(name).over(account_window) for name in CLASS_COUNT_COLUMNS}
        )
    )
    return unpivot_class_counts(class_counts, SNAPSHOT_KEY)
