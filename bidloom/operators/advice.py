"""Row-level recommendations, and the campaign filters and summaries derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, desc, expr, row_number

from bidloom.functions.rules import (
    ACTIONS,
    DEFAULT_RECOMMENDATION_THRESHOLDS,
    NO_ACTION_LABELS,
    RecommendationThresholds,
    describe_recommendation_rules,
    get_recommendation_label,
    build_recommendation_rules,
)
from bidloom.functions.text import is_one_of, to_sql_literals
from bidloom.operators.joins import broadcast_if_small, lookup
from bidloom.operators.metrics import nullify_non_finite, with_ratios
from bidloom.schema import EXPORT_COLUMNS, ROW_KEY, SNAPSHOT_KEY

# Groups all rows of one campaign in one snapshot (a campaign "family").
SNAPSHOT_CAMPAIGN_KEY = (*SNAPSHOT_KEY, "campaign_id")


def compute_ad_ratios(history: DataFrame) -> DataFrame:
    """Return export rows with `ctr_calc`, `cr_calc` and `acos_calc` recomputed from the metrics."""
    return with_ratios(
        nullify_non_finite(history.select(*ROW_KEY, *EXPORT_COLUMNS)), suffix="_calc"
    )


def recommend(
    history: DataFrame,
    thresholds: RecommendationThresholds = DEFAULT_RECOMMENDATION_THRESHOLDS,
) -> DataFrame:
    """Add a `recommendation` column with the label of each row's highest-priority matching rule."""
    return compute_ad_ratios(history).withColumn(
        "recommendation", get_recommendation_label(thresholds)
    )


def filter_by_rule(
    history: DataFrame,
    label: str,
    thresholds: RecommendationThresholds = DEFAULT_RECOMMENDATION_THRESHOLDS,
) -> DataFrame:
    """Return labelled rows that match the given rule, even if a higher-priority rule applies."""
    return recommend(history, thresholds).filter(
        build_recommendation_rules(thresholds)[label]
    )


def superstars(labelled: DataFrame) -> DataFrame:
    """Return the keywords and targets whose bids should be raised."""
    return labelled.filter("recommendation = 'SUPERSTAR'")


def find_failing_campaign_ids(labelled: DataFrame) -> DataFrame:
    """Return the IDs of campaigns with many clicks and no orders, per snapshot."""
    failing_campaigns = labelled.filter(
        "entity = 'Campaign' AND recommendation = 'REBUILD_CAMPAIGN'"
    )
    return (
        failing_campaigns.filter("campaign_id IS NOT NULL")
        .select(*SNAPSHOT_CAMPAIGN_KEY)
        .distinct()
    )


def find_healthy_campaign_ids(
    labelled: DataFrame, allowed: Sequence[str] = NO_ACTION_LABELS
) -> DataFrame:
    """Return the IDs of campaigns whose rows all have an allowed label, per snapshot.

    `SUPERSTAR` also requires action, so campaigns with that label are excluded by default.
    """
    return (
        labelled.filter("campaign_id IS NOT NULL")
        .groupBy(*SNAPSHOT_CAMPAIGN_KEY)
        .agg(bool_and(is_one_of("recommendation", allowed)).alias("clean"))
        .filter("clean")
        .drop("clean")
    )


def _filter_by_campaigns(labelled: DataFrame, campaigns: DataFrame) -> DataFrame:
    return lookup(
        labelled, broadcast_if_small(campaigns), SNAPSHOT_CAMPAIGN_KEY, "left_semi"
    )


def failing_families(labelled: DataFrame) -> DataFrame:
    """Return all rows of failing campaigns, across entity types."""
    return _filter_by_campaigns(labelled, find_failing_campaign_ids(labelled))


def clean_families(
    labelled: DataFrame, allowed: Sequence[str] = NO_ACTION_LABELS
) -> DataFrame:
    """Return all rows of campaigns that require no action, across entity types."""
    return _filter_by_campaigns(labelled, find_healthy_campaign_ids(labelled, allowed))


def count_recommendations(labelled: DataFrame) -> DataFrame:
    """Count rows per snapshot and label, and rank each snapshot's labels by descending count."""
    rank_window = Window.partitionBy(*SNAPSHOT_KEY).orderBy(desc("n"), "recommendation")
    return (
        labelled.groupBy(*SNAPSHOT_KEY, "recommendation")
        .agg(expr("count(*) AS n"))
        .withColumn("position", row_number().over(rank_window))
    )


def build_recommendation_legend(
    labelled: DataFrame,
    thresholds: RecommendationThresholds = DEFAULT_RECOMMENDATION_THRESHOLDS,
) -> DataFrame:
    """Return the rule condition, recommended action and row count for each snapshot and label."""
    conditions = describe_recommendation_rules(thresholds)
    stack_args = ", ".join(
        f"{priority}, {to_sql_literals([label, action, conditions[label], advice])}, {label}"
        for priority, (label, (action, advice)) in enumerate(ACTIONS.items(), start=1)
    )
    columns = "priority, recommendation, action, condition, advice, n_rows"
    return (
        labelled.groupBy(*SNAPSHOT_KEY)
        .agg(
            *(
                expr(f"count_if(recommendation = '{label}') AS {label}")
                for label in ACTIONS
            )
        )
        .sortWithinPartitions(*SNAPSHOT_KEY)
        .selectExpr(
            *SNAPSHOT_KEY, f"stack({len(ACTIONS)}, {stack_args}) AS ({columns})"
        )
    )


def rule_hits(
    history: DataFrame,
    thresholds: RecommendationThresholds = DEFAULT_RECOMMENDATION_THRESHOLDS,
) -> DataFrame:
    """Count each rule's matches regardless of priority, grouped by account and assigned label."""
    rules = build_recommendation_rules(thresholds)
    matched_labels = ", ".join(f"if({label}, '{label}', NULL)" for label in rules)
    return (
        recommend(history, thresholds)
        .selectExpr(
            "account_id",
            "recommendation AS winner",
            *(
                f"({predicate}) IS TRUE AS {label}"
                for label, predicate in rules.items()
            ),
        )
        .groupBy("account_id", "winner", *rules)
        .agg(expr("count(*) AS n_rows"))
        .withColumn(
            "rule_name", expr(f"explode(array_compact(array({matched_labels})))")
        )
        .groupBy("account_id", "rule_name", "winner")
        .agg(expr("sum(n_rows) AS n_rows"))
    )


def compare_thresholds(
    history: DataFrame,
    current: RecommendationThresholds,
    trial: RecommendationThresholds,
) -> DataFrame:
    """Count rows by label under two sets of thresholds, overall and on each account's latest date."""
    label_cols = {
        "current_label": get_recommendation_label(current),
        "trial_label": get_recommendation_label(trial),
    }
    return (
        compute_ad_ratios(history)
        .withColumns(label_cols)
        .groupBy(*SNAPSHOT_KEY, *label_cols)
        .agg(expr("count(*) AS n"))
        .withColumn(
            "newest_date", F.max("report_date").over(Window.partitionBy("account_id"))
        )
        .groupBy("account_id", *label_cols)
        .agg(
            expr("sum(n) AS n_rows"),
            expr("sum(if(report_date = newest_date, n, 0)) AS n_newest"),
        )
    )
