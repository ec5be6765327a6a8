"""Report job: ingest delivered files, analyse the latest export and write the report tables."""

import datetime
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, count_if, desc, expr, lit, to_date

from bidloom.functions.rules import (
    DEFAULT_RECOMMENDATION_THRESHOLDS,
    DEFAULT_CLASSIFICATION_THRESHOLDS,
    NO_ACTION_LABELS,
    RecommendationThresholds,
    ClassificationThresholds,
    classify_campaign,
    lenient_class,
    strict_class,
)
from bidloom.functions.text import is_one_of
from bidloom.jobs.ingest import (
    DATED,
    MANIFEST_TYPES,
    newest_loaded,
    queued,
    store,
    with_status,
)
from bidloom.jobs.latest_state import latest_keywords_and_names
from bidloom.jobs.nightly import NightlyImport
from bidloom.operators import advice, worklists
from bidloom.operators.classes import class_summary, keyword_count_aggs
from bidloom.operators.joins import broadcast_if_small, lookup
from bidloom.operators.metrics import zero_missing
from bidloom.operators.ordering import first_per_key
from bidloom.operators.trend import daily_trend
from bidloom.runtime import checkpoint, run_once, run_concurrently
from bidloom.schema import CAMPAIGN_KEY, ROW_KEY, SNAPSHOT_KEY
from bidloom.sources.drop_folders import (
    FALLBACK_NAME,
    INPUT_FOLDER,
    QUEUE_FOLDER,
    list_deliveries,
)
from bidloom.sources.history import History
from bidloom.sources.reports import ReportFolder
from bidloom.sources.workbooks import read_workbooks


def export_report(
    get_snapshots: Callable[[], DataFrame],
    history_df: DataFrame,
    output: ReportFolder,
    recommendation_thresholds: RecommendationThresholds = DEFAULT_RECOMMENDATION_THRESHOLDS,
    classification_thresholds: ClassificationThresholds = DEFAULT_CLASSIFICATION_THRESHOLDS,
    get_latest_rows: Callable[[], DataFrame] | None = None,
    accounts_df: DataFrame | None = None,
) -> DataFrame:
    """Export the ten report tables and the legend with `ReportFolder.export`.

    The first four tables hold recommendations for `get_snapshots()`, one snapshot per account. The
    rest are derived from `history_df`. Shared intermediate results are computed once. If given,
    `get_latest_rows()` replaces `history_df` where only the latest row per keyword and name is
    needed. Both getters are evaluated lazily, so they block only the tables that depend on them.
    """
    get_latest_rows = get_latest_rows or (lambda: history_df)
    get_recommendations = run_once(
        lambda: checkpoint(advice.recommend(get_snapshots(), recommendation_thresholds))
    )
    get_keywords = run_once(
        lambda: checkpoint(worklists.named_keywords(get_latest_rows()))
    )
    get_keyword_detail = run_once(
        lambda: worklists.keyword_detail(get_keywords(), classification_thresholds)
    )
    get_scorecard = run_once(lambda: worklists.campaign_scorecard(get_keyword_detail()))

    def make_sorted_builder(
        transform: Callable[[DataFrame], DataFrame],
    ) -> Callable[[], DataFrame]:
        return lambda: transform(get_recommendations()).sortWithinPartitions(*ROW_KEY)

    def build_class_summary() -> DataFrame:
        classified_df = get_keywords().withColumn(
            "lenient_class", lenient_class(classification_thresholds)
        )
        return class_summary(classified_df).sortWithinPartitions("account_id", "level")

    table_builders = {
        "recommendations": make_sorted_builder(lambda df: df),
        "failing_campaign_families": make_sorted_builder(advice.failing_families),
        "clean_campaign_families": make_sorted_builder(advice.clean_families),
        "superstar_targets": make_sorted_builder(advice.superstars),
        "good_campaigns": lambda: worklists.good_campaigns(get_scorecard()),
        "weak_campaigns": lambda: worklists.weak_campaigns(get_scorecard()),
        "strong_keywords": lambda: worklists.strong_keywords(get_keyword_detail()),
        "weak_keywords": lambda: worklists.weak_keywords(get_keyword_detail()),
        "daily_trend": lambda: daily_trend(history_df).orderBy(*SNAPSHOT_KEY),
        "class_summary": build_class_summary,
    }
    return output.export(
        table_builders,
        lambda: advice.build_recommendation_legend(
            get_recommendations(), recommendation_thresholds
        ),
        accounts_df,
    )


def compute_report_counts(
    snapshots_df: DataFrame,
    history_df: DataFrame,
    recommendation_thresholds: RecommendationThresholds = DEFAULT_RECOMMENDATION_THRESHOLDS,
    classification_thresholds: ClassificationThresholds = DEFAULT_CLASSIFICATION_THRESHOLDS,
) -> DataFrame:
    """Return each account's report counts as (`metric`, `n`) rows, omitting zeros.

    The counts come from per-campaign aggregates, so the report tables are not materialized.
    """
    campaign_stats_df = (
        advice.recommend(snapshots_df, recommendation_thresholds)
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(recommendation = 'SUPERSTAR') AS n_stars"),
            expr("bool_or(recommendation = 'REBUILD_CAMPAIGN') AS failing"),
            bool_and(is_one_of("recommendation", NO_ACTION_LABELS)).alias("clean"),
        )
    )
    campaign_metrics = {
        "recommendations_rows": "sum(n_rows)",
        "superstar_targets_rows": "sum(n_stars)",
    }
    for status in ("failing", "clean"):
        filter_clause = f"FILTER (WHERE {status} AND campaign_id IS NOT NULL)"
        campaign_metrics[f"{status}_campaigns"] = f"count(*) {filter_clause}"
        campaign_metrics[f"{status}_campaign_families_rows"] = (
            f"sum(n_rows) {filter_clause}"
        )

    class_cols = {
        "strict": strict_class(classification_thresholds),
        "lenient_class": lenient_class(classification_thresholds),
    }
    keywords_df = checkpoint(
        worklists.named_keywords(history_df, ["campaign"])
        .withColumns(class_cols)
        .select(*CAMPAIGN_KEY, "campaign_name", *class_cols)
    )
    scorecard_df = (
        keywords_df.groupBy(*CAMPAIGN_KEY, "campaign_name")
        .agg(*keyword_count_aggs("strict"))
        .withColumn("label", classify_campaign())
    )
    scorecard_metrics = {
        "good_campaigns_rows": "count_if(label = 'good')",
        "weak_campaigns_rows": "count_if(label = 'weak')",
        "strong_keywords_rows": "sum(n_strong)",
        "weak_keywords_rows": "sum(n_weak)",
    }

    def aggregate_metrics(df: DataFrame, metrics: Mapping[str, str]) -> DataFrame:
        wide_df = df.groupBy("account_id").agg(
            *(expr(f"{v} AS {k}") for k, v in metrics.items())
        )
        return wide_df.unpivot("account_id", list(metrics), "metric", "n")

    metric_dfs = [
        aggregate_metrics(campaign_stats_df, campaign_metrics),
        aggregate_metrics(scorecard_df, scorecard_metrics),
        aggregate_metrics(daily_trend(history_df), {"daily_trend_rows": "count(*)"}),
        aggregate_metrics(
            class_summary(keywords_df), {"class_summary_rows": "count(*)"}
        ),
    ]
    return reduce(DataFrame.unionByName, metric_dfs).filter("n > 0")


@dataclass(frozen=True)
class ReportInputs:
    """A run's ingestion manifest and the file to analyse for each account."""

    manifest: DataFrame
    files: DataFrame


def load_inputs(
    deliveries_df: DataFrame, history: History, run_date: datetime.date
) -> ReportInputs:
    """Ingest queued files and select the export to analyse for each account that has one.

    The latest file loaded by this run is selected, even if the history table has a later date. An
    account with no loaded file falls back to its undated workbook, which is stored under
    `run_date`. Fallback workbooks of other accounts are not opened.
    """
    fallbacks_df = deliveries_df.filter(
        f"folder = '{INPUT_FOLDER}' AND file_name = '{FALLBACK_NAME}'"
    )
    with read_workbooks(queued(deliveries_df), only=DATED) as (files_df, rows_df):
        loaded_accounts_df = (
            files_df.filter("error IS NULL AND n_rows > 0")
            .select("account_id")
            .distinct()
        )
        required_fallbacks_df = first_per_key(
            lookup(fallbacks_df, loaded_accounts_df, ["account_id"], "left_anti"),
            ["account_id"],
            [desc("arrived_at"), desc("file_id")],
        )
        with read_workbooks(
            required_fallbacks_df.withColumn("report_date", lit(run_date))
        ) as (fallback_files_df, fallback_rows_df):
            file_status_df = with_status(files_df.unionByName(fallback_files_df))
            tasks = [
                lambda: store(
                    file_status_df, rows_df.unionByName(fallback_rows_df), history
                ),
                lambda: checkpoint(
                    newest_loaded(file_status_df.select(*MANIFEST_TYPES))
                ),
            ]
            return ReportInputs(*run_concurrently(history.spark, tasks))


def summarize_inputs(
    deliveries_df: DataFrame,
    files_df: DataFrame,
    recommendations_df: DataFrame,
    history: History,
) -> DataFrame:
    """Summarize the analysed input and its results for each account with a delivery."""
    flagged_counts_df = recommendations_df.groupBy("account_id").agg(
        count_if(~is_one_of("recommendation", NO_ACTION_LABELS)).alias("n_flagged")
    )
    mode_sql = f"CASE folder WHEN '{QUEUE_FOLDER}' THEN 'queue' WHEN '{INPUT_FOLDER}' THEN 'fallback' END"
    return (
        deliveries_df.select("account_id")
        .distinct()
        .join(files_df, "account_id", "left")
        .join(flagged_counts_df, "account_id", "left")
        .join(history.sizes(), "account_id", "left")
        .transform(zero_missing, "history_days", "history_rows")
        .selectExpr(
            "account_id",
            f"coalesce({mode_sql}, 'stopped') AS mode",
            "file_id",
            "report_date",
            "n_rows",
            "n_flagged",
            "history_days",
            "history_rows",
        )
    )


def run_report_job(
    deliveries_df: DataFrame,
    history: History,
    output: ReportFolder,
    run_date: datetime.date,
    recommendation_thresholds: RecommendationThresholds = DEFAULT_RECOMMENDATION_THRESHOLDS,
    classification_thresholds: ClassificationThresholds = DEFAULT_CLASSIFICATION_THRESHOLDS,
    incremental: bool = False,
) -> DataFrame:
    """Run the report job end to end and return the contents of the current reports.

    Accounts with input get a new report; the others keep their previous one. Daily jobs should set
    `incremental`, so that each queued file is consumed by only one completed report and the latest
    keyword rows are persisted between runs. A rerun for the same date does not overwrite reports
    built from queued files with reports built from fallback workbooks.
    """
    nightly_import = NightlyImport(history)
    if incremental:
        processed_runs_df = nightly_import.runs().filter(
            (col("run_date") == run_date) & (col("n_processed") > 0)
        )
        excluded_df = processed_runs_df.select(
            "account_id", lit(INPUT_FOLDER).alias("folder")
        )
        deliveries_df = lookup(
            nightly_import.unconsumed(deliveries_df),
            excluded_df,
            excluded_df.columns,
            "left_anti",
        )
    inputs = load_inputs(deliveries_df, history, run_date)
    if not inputs.files.isEmpty():
        accounts_df = broadcast_if_small(inputs.files.select("account_id"))
        filter_to_accounts = partial(
            lookup, table=accounts_df, keys=["account_id"], how="left_semi"
        )
        export_report(
            partial(history.snapshots, inputs.files),
            filter_to_accounts(history.read()),
            output,
            recommendation_thresholds,
            classification_thresholds,
            (
                (lambda: filter_to_accounts(latest_keywords_and_names(history)))
                if incremental
                else None
            ),
            inputs.files.select(*SNAPSHOT_KEY, lit(run_date).alias("published_on")),
        )
    if incremental:
        nightly_import.record(
            inputs.manifest.filter(f"folder = '{QUEUE_FOLDER}'"), run_date
        )
    return output.contents()


def replay_daily_runs(
    deliveries_df: DataFrame,
    history: History,
    output: ReportFolder,
    run_dates: Sequence[datetime.date],
) -> DataFrame:
    """Run the incremental report job for each date, using the files that arrived before it.

    Returns the report contents after each run, tagged with its `run_date`.
    """

    def run_for_date(run_date: datetime.date) -> DataFrame:
        arrived_df = deliveries_df.filter(to_date("arrived_at") < run_date)
        contents_df = run_report_job(
            arrived_df, history, output, run_date, incremental=True
        )
        return contents_df.select(lit(run_date).alias("run_date"), "*")

    return reduce(DataFrame.unionByName, map(run_for_date, run_dates))


def run_report_from_folders(
    spark: SparkSession,
    drop_root: str,
    history_root: str,
    output_root: str,
    run_date: datetime.date,
    incremental: bool = False,
) -> DataFrame:
    """Call `run_report_job` on the drop folders under `drop_root` with the default thresholds."""
    return run_report_job(
        list_deliveries(spark, drop_root),
        History(spark, history_root),
        ReportFolder(spark, output_root),
        run_date,
        incremental=incremental,
    )
