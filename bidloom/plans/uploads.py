"""Queries on the change sheets that users uploaded to the platform."""

from pyspark.sql import DataFrame, SparkSession

from bidloom.jobs.uploads import PendingState, validate_uploads
from bidloom.operators.uploads import UPLOAD_KEY, resolve_parent_links
from bidloom.runtime import new_work_dir
from bidloom.sources.tables import ad_history, upload_rows


def upload_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid and rejected upload rows separately and return each row's validation result."""
    validated_df = validate_uploads(
        upload_rows(spark, data_dir), output or new_work_dir(spark, "uploads")
    )
    return validated_df.select(*UPLOAD_KEY, "account_id", "verdict")


def upload_parent_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each created entity's parent, flagging any missing or listed after the child."""
    return resolve_parent_links(
        upload_rows(spark, data_dir), ad_history(spark, data_dir)
    )


def upload_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each entity's settings after merging pending update and archive operations."""
    state = PendingState(spark, output or new_work_dir(spark, "pending-state"))
    state.start_from(ad_history(spark, data_dir))
    state.merge(upload_rows(spark, data_dir))
    return state.read()
