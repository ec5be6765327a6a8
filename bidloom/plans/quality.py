"""Data quality checks on the stored history."""

from pyspark.sql import DataFrame, SparkSession

from bidloom.jobs.screening import quarantine_history
from bidloom.operators import quality, trend
from bidloom.runtime import new_work_dir
from bidloom.schema import ROW_KEY
from bidloom.sources.tables import ad_history


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data freshness per account, including counts of missing and late-arriving days."""
    return trend.compute_data_freshness(ad_history(spark, data_dir))


def history_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid and quarantined rows separately and return one row per validation failure."""
    output = output or new_work_dir(spark, "validated")
    return (
        quarantine_history(ad_history(spark, data_dir), output)
        .filter("outcome = 'quarantine'")
        .selectExpr(*ROW_KEY, "explode(problems) AS problem", "entity", "campaign_id")
    )


def hierarchy_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose parent campaign or ad group is missing from the same report."""
    return quality.hierarchy_orphans(ad_history(spark, data_dir))


def campaign_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each campaign's reported totals with the sums of its keywords and targets."""
    return quality.reconcile_campaigns(ad_history(spark, data_dir))


def exported_ratio_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exported ratios with recomputed values to detect reports using the wrong unit."""
    return quality.audit_exported_ratios(ad_history(spark, data_dir))


def entity_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate entity keys within a report; the latest state keeps only one row per key."""
    return quality.find_entity_key_collisions(ad_history(spark, data_dir))


def damaged_id_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match IDs stored in scientific notation to full-precision IDs in the same account."""
    return quality.damaged_id_recovery(ad_history(spark, data_dir))
