"""Queries for the latest state and name of each entity."""

from pyspark.sql import DataFrame, SparkSession

from bidloom.jobs.latest_state import LatestState, compare_states
from bidloom.operators import latest
from bidloom.operators.metrics import nullify_non_finite
from bidloom.operators.sheets import history_rows, get_latest_valid_sheets
from bidloom.runtime import checkpoint, new_work_dir
from bidloom.schema import EXPORT_COLUMNS, ROW_KEY
from bidloom.sources.tables import ad_history, read_export_sheets


def latest_entity_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each campaign, ad group, keyword and target."""
    return latest.get_latest_entity_state(ad_history(spark, data_dir))


def keyword_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input rows for keyword reports: biddable entities with a keyword ID."""
    keywords_df = latest.keyword_rows(ad_history(spark, data_dir))
    return nullify_non_finite(keywords_df).selectExpr(*ROW_KEY, *EXPORT_COLUMNS)


def latest_keyword_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each keyword."""
    keywords_df = latest.get_latest_keyword_state(ad_history(spark, data_dir))
    return keywords_df.selectExpr(*ROW_KEY, *EXPORT_COLUMNS)


def latest_campaign_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null, non-empty name for each campaign."""
    return latest.get_latest_name(ad_history(spark, data_dir), "campaign")


def latest_ad_group_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null, non-empty name for each ad group."""
    return latest.get_latest_name(ad_history(spark, data_dir), "ad_group")


def latest_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest name and distinct name count for each campaign and ad group."""
    return latest.summarize_latest_names(ad_history(spark, data_dir))


def stale_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities that remain in the latest state but are missing from the latest report."""
    return latest.find_stale_entities(ad_history(spark, data_dir))


def latest_state_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming sheets into the latest-state table and return each entity's outcome."""
    history_df = ad_history(spark, data_dir)
    state = LatestState(spark, output or new_work_dir(spark, "latest-state"))
    state.rebuild(history_df)
    before_df = state.read()
    files_df, rows_df = read_export_sheets(spark, data_dir)
    state.merge(
        checkpoint(history_rows(get_latest_valid_sheets(files_df, rows_df), rows_df)),
        history_df,
    )
    return compare_states(before_df, state.read())
