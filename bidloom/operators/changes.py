"""Change detection between consecutive reports for metrics, settings and recommendations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    last,
    lead,
    max_by,
    row_number,
    struct,
    try_subtract,
)

from bidloom.functions.rules import (
    DEFAULT_RECOMMENDATION_THRESHOLDS,
    RecommendationThresholds,
)
from bidloom.functions.text import is_one_of
from bidloom.operators.advice import recommend
from bidloom.operators.bids import with_effective_bid
from bidloom.operators.joins import broadcast_if_small, lookup
from bidloom.operators.latest import (
    filter_biddable_rows,
    build_daily_series,
    keyword_days,
    aggregate_over_days,
    build_report_calendar,
    date_ordered_window,
)
from bidloom.operators.metrics import from_cents, nullify_non_finite, to_cents
from bidloom.operators.sheets import conform_sheets, with_sheet_metadata
from bidloom.operators.trend import build_campaign_aggregates
from bidloom.runtime import checkpoint
from bidloom.schema import ENTITY_KEY, KEYWORD_KEY, METRICS, MONEY_METRICS, SNAPSHOT_KEY

# Entity types uniquely identified by the entity key, and their advertiser-configured columns.
TRACKED_ENTITIES = (
    "Campaign",
    "Ad Group",
    "Keyword",
    "Negative Keyword",
    "Product Targeting",
)
SETTINGS = (
    "ad_group_default_bid",
    "ad_group_name",
    "bid",
    "campaign_name",
    "daily_budget",
    "state",
)


def daily_increments(history: DataFrame) -> DataFrame:
    """Compute the change in each keyword's cumulative metrics since its previous report."""
    keyword_window = date_ordered_window(KEYWORD_KEY)
    return (
        to_cents(keyword_days(history), *MONEY_METRICS)
        .select(
            *KEYWORD_KEY,
            "report_date",
            lag("report_date").over(keyword_window).alias("previous_date"),
            *(
                try_subtract(metric, lag(metric).over(keyword_window)).alias(
                    f"new_{metric}"
                )
                for metric in METRICS
            ),
        )
        .transform(from_cents, "new_spend", "new_sales")
        .withColumn("restarted", expr("(new_impressions < 0) IS TRUE"))
    )


def snapshot_changes(history: DataFrame) -> DataFrame:
    """Build a change feed of entity additions, removals and settings updates for each report.

    Each row is compared with the entity's adjacent rows and the account's adjacent reports. An
    entity is removed if absent from the next report, and added if absent from the previous one.
    """
    tracked = nullify_non_finite(history.filter(is_one_of("entity", TRACKED_ENTITIES)))
    entity_window = date_ordered_window(ENTITY_KEY)
    changed_fields_sql = ", ".join(
        f"if({name} <=> before.{name}, NULL, '{name}')" for name in SETTINGS
    )
    return (
        build_daily_series(tracked, ENTITY_KEY)
        .withColumns(
            {
                "before": lag(struct("report_date", *SETTINGS)).over(entity_window),
                "seen_next": lead("report_date").over(entity_window),
            }
        )
        .withColumn(
            "fields",
            expr(f"if(before IS NULL, '', concat_ws(',', {changed_fields_sql}))"),
        )
        .transform(lookup, build_report_calendar(history), SNAPSHOT_KEY)
        .withColumns(
            {
                "added": expr("before.report_date IS DISTINCT FROM previous_report"),
                "removed": expr("seen_next IS DISTINCT FROM next_report"),
            }
        )
        .filter("added OR removed OR fields != ''")
        .selectExpr(
            *ENTITY_KEY,
            """stack(2,
                report_date, previous_report,
                CASE WHEN added THEN 'added' WHEN fields != '' THEN 'changed' END,
                if(added, NULL, fields),
                next_report, report_date, if(removed, 'removed', NULL), NULL
            ) AS (report_date, previous_date, change_type, changed_fields)""",
        )
        .filter("change_type IS NOT NULL")
    )


def bid_versions(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each keyword's bid and state, with validity date ranges."""
    keyword_window = date_ordered_window(KEYWORD_KEY)
    unbounded_window = keyword_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    next_version_start = coalesce(
        lead("report").over(keyword_window), expr("last_report + 1")
    )
    return (
        keyword_days(history)
        .withColumns(
            {
                "before": lag(struct("bid", "state")).over(keyword_window),
                "report": row_number().over(keyword_window),
                "last_report": count("report_date").over(unbounded_window),
            }
        )
        .filter("before IS DISTINCT FROM struct(bid, state)")
        .select(
            *KEYWORD_KEY,
            row_number().over(keyword_window).alias("version"),
            expr("report_date AS valid_from"),
            lead("report_date").over(keyword_window).alias("valid_to"),
            "bid",
            "state",
            (next_version_start - col("report")).alias("n_reports"),
        )
    )


def _get_daily_labels(
    history: DataFrame, thresholds: RecommendationThresholds
) -> DataFrame:
    """Return one row per target and date, with its current and previous recommendation labels."""
    return build_daily_series(
        recommend(filter_biddable_rows(history), thresholds), ENTITY_KEY
    ).withColumn(
        "previous_label", lag("recommendation").over(date_ordered_window(ENTITY_KEY))
    )


def recommendation_transitions(
    history: DataFrame,
    thresholds: RecommendationThresholds = DEFAULT_RECOMMENDATION_THRESHOLDS,
) -> DataFrame:
    """Count recommendation label transitions between reports for keywords and targets."""
    return (
        _get_daily_labels(history, thresholds)
        .filter("previous_label IS NOT NULL")
        .withColumnsRenamed(
            {"previous_label": "from_label", "recommendation": "to_label"}
        )
        .groupBy(*ENTITY_KEY, "from_label", "to_label")
        .agg(expr("count(*) AS n_moves"))
        .groupBy("account_id", "from_label", "to_label")
        .agg(expr("sum(n_moves) AS n_moves"), expr("count(*) AS n_targets"))
        .withColumn(
            "share",
            expr("n_moves / sum(n_moves) OVER (PARTITION BY account_id, from_label)"),
        )
    )


def recommendation_streaks(
    history: DataFrame,
    thresholds: RecommendationThresholds = DEFAULT_RECOMMENDATION_THRESHOLDS,
) -> DataFrame:
    """Compute the length and spend of each keyword's or target's current recommendation streak."""
    entity_window = date_ordered_window(ENTITY_KEY)
    streak_start = expr(
        "if(recommendation <=> previous_label, NULL, struct(report, report_date, spend))"
    )
    return (
        to_cents(_get_daily_labels(history, thresholds), "spend")
        .withColumns(
            {
                "report": row_number().over(entity_window),
                "seen_next": lead("report_date").over(entity_window),
            }
        )
        .withColumn("start", last(streak_start, ignorenulls=True).over(entity_window))
        .filter("seen_next IS NULL AND recommendation != 'NORMAL'")
        .selectExpr(
            *ENTITY_KEY,
            "recommendation",
            "start.report_date AS since_date",
            "report_date AS last_date",
            "report - start.report + 1L AS n_reports",
            "spend - start.spend AS spend_since",
        )
        .transform(from_cents, "spend_since")
    )


def advice_follow_through(
    history: DataFrame,
    days: int = 7,
    thresholds: RecommendationThresholds = DEFAULT_RECOMMENDATION_THRESHOLDS,
) -> DataFrame:
    """Count how often bid recommendations were followed within `days`, and how many persisted.

    A case is a report where a target is labelled `SUPERSTAR` or `HIGH_ACOS` and did not have that
    label on its previous report, if any. The response is `followed` if a report in the next `days`
    days shows the effective bid moved in the recommended direction, else `opposed` if one shows
    it moved the other way, else `ignored`. With no bid to compare, it is `unobserved`. A
    recommendation persisted if the last of those reports has the same label.
    """
    response_sql = """
        CASE WHEN if(recommendation = 'SUPERSTAR', highest > bid, lowest < bid) THEN 'followed'
             WHEN highest > bid OR lowest < bid THEN 'opposed'
             WHEN highest = bid THEN 'ignored' ELSE 'unobserved' END AS response"""
    effective_bids = with_effective_bid(history).withColumn("bid", col("effective_bid"))
    labelled = recommend(effective_bids, thresholds)
    recommendations = labelled.select(
        *ENTITY_KEY, "report_date", "source_row", "bid", "recommendation"
    )
    lookahead_aggs = {
        "lowest": "min(bid)",
        "highest": "max(bid)",
        "last_label": "last(recommendation)",
    }
    return (
        build_daily_series(checkpoint(recommendations), ENTITY_KEY)
        .withColumn(
            "previous_label",
            lag("recommendation").over(date_ordered_window(ENTITY_KEY)),
        )
        .withColumns(
            {
                name: aggregate_over_days(agg, ENTITY_KEY, 1, days)
                for name, agg in lookahead_aggs.items()
            }
        )
        .filter("recommendation IN ('SUPERSTAR', 'HIGH_ACOS')")
        .filter("recommendation IS DISTINCT FROM previous_label")
        .groupBy("account_id", "recommendation", expr(response_sql))
        .agg(
            expr("count(*) AS n_cases"),
            expr("count_if(last_label = recommendation) AS n_same_advice"),
        )
    )


def _aggregate_entity_metrics(df: DataFrame, *source_keys: str) -> DataFrame:
    """Return each entity's last metrics per snapshot and its contribution to campaign totals."""
    return (
        to_cents(df, *MONEY_METRICS)
        .groupBy(*source_keys, *ENTITY_KEY, "report_date")
        .agg(
            max_by(struct(*METRICS), "source_row").alias("metrics"),
            *build_campaign_aggregates(*MONEY_METRICS),
        )
    )


def compute_restatement_impact(
    files: DataFrame, raw_rows: DataFrame, history: DataFrame
) -> DataFrame:
    """Summarize the differences between each raw sheet and the stored snapshot it would replace.

    The removed count is the stored count minus the matched count, which avoids duplicating a
    snapshot for each sheet that restates it. Sheets with no snapshot in `history` are omitted.
    """
    files = with_sheet_metadata(files)
    incoming_keys = broadcast_if_small(files.select(*SNAPSHOT_KEY).distinct())
    stored_metrics = checkpoint(
        _aggregate_entity_metrics(
            lookup(history, incoming_keys, SNAPSHOT_KEY, "left_semi")
        )
    )
    stored_totals = stored_metrics.groupBy(*SNAPSHOT_KEY).agg(
        expr("count(*) AS n_stored"),
        *(expr(f"sum(total_{name}) AS stored_{name}") for name in MONEY_METRICS),
    )
    restatement_files = lookup(
        files, stored_totals.select(*SNAPSHOT_KEY), SNAPSHOT_KEY, "left_semi"
    )
    join_keys = [*ENTITY_KEY, "report_date"]
    diff_summary = (
        _aggregate_entity_metrics(
            conform_sheets(restatement_files, raw_rows), "sheet_id"
        )
        .transform(
            lookup,
            stored_metrics.selectExpr(*join_keys, "metrics AS was"),
            join_keys,
            nulls_match=True,
        )
        .groupBy("sheet_id", *SNAPSHOT_KEY)
        .agg(
            expr("count_if(was IS NULL) AS n_added"),
            expr("count_if(was != metrics) AS n_changed"),
            expr("count_if(was = metrics) AS n_same"),
            *(expr(f"sum(total_{name}) AS {name}") for name in MONEY_METRICS),
        )
    )
    return (
        lookup(diff_summary, stored_totals, SNAPSHOT_KEY, "inner")
        .selectExpr(
            "sheet_id",
            *SNAPSHOT_KEY,
            "n_added",
            "n_stored - n_changed - n_same AS n_removed",
            "n_changed",
            "n_same",
            *(f"{name} - stored_{name} AS {name}_change" for name in MONEY_METRICS),
        )
        .transform(from_cents, "spend_change", "sales_change")
    )
