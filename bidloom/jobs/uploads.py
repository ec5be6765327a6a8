"""Write upload sheets, split their rows into valid and rejected, and preview their effect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bidloom.operators.joins import lookup
from bidloom.operators.uploads import (
    EDITABLE_FIELDS,
    UPLOAD_KEY,
    apply_changes,
    judge,
    get_reported_settings,
    get_requested_changes,
    with_change_effect,
)
from bidloom.runtime import checkpoint, run_concurrently, compute_partition_count
from bidloom.schema import ENTITY_KEY, HEADERS, UPLOAD_COLUMNS, build_ddl
from bidloom.sources.files import write_table
from bidloom.sources.journal import Journal
from bidloom.sources.reports import CSV_OPTIONS

# A spreadsheet is limited to 2^20 rows, including the header.
MAX_SHEET_ROWS = 2**20 - 1

_REPORTED_SCHEMA = build_ddl(*ENTITY_KEY, "report_date", *EDITABLE_FIELDS)
_EDITED_SCHEMA = f"{build_ddl(*ENTITY_KEY, *EDITABLE_FIELDS)}, n_applied bigint"
_CHANGES_SCHEMA = f"""upload_id bigint, source_row bigint, submitted_at timestamp_ntz,
    {build_ddl(*ENTITY_KEY, *EDITABLE_FIELDS)}"""
_REJECTED_SCHEMA = (
    "upload_id bigint, source_row bigint, account_id bigint, reason string"
)


def validate_uploads(uploads_df: DataFrame, output_path: str) -> DataFrame:
    """Write the judged rows in sheet order, under `outcome=valid` or `outcome=quarantine`."""
    validated_df = judge(uploads_df.repartitionByRange(*UPLOAD_KEY)).withColumn(
        "outcome", expr("if(verdict = 'valid', 'valid', 'quarantine')")
    )
    return write_table(
        validated_df.sortWithinPartitions("outcome", *UPLOAD_KEY),
        output_path,
        ["outcome"],
    )


def write_bid_sheets(changes_df: DataFrame, output_path: str) -> DataFrame:
    """Write the output of `bids.compute_bid_changes` as CSV upload sheets partitioned by account.

    Unchanged fields are left blank. The job fails on any row that the platform would reject.
    """
    changes_df = checkpoint(changes_df)
    column_exprs = {
        "keyword_id": "if(entity = 'Keyword', target_id, NULL)",
        "product_targeting_id": "if(entity = 'Keyword', NULL, target_id)",
    } | {name: name for name in changes_df.columns}
    # Range partitioning gives most accounts one file and splits very large accounts across several.
    upload_df = changes_df.repartitionByRange(
        compute_partition_count(changes_df), "account_id", "target_id"
    ).selectExpr(
        "account_id",
        *(
            f"{column_exprs.get(name, 'string(NULL)')} AS {name}"
            for name in UPLOAD_COLUMNS
        ),
    )
    raise_error_sql = (
        "raise_error(concat('Invalid upload row: ', verdict, ' in ', faulty_field))"
    )
    sheets_df = judge(upload_df).selectExpr(
        f"if(verdict = 'valid', account_id, {raise_error_sql}) AS account_id",
        *(f"{name} AS `{HEADERS[name]}`" for name in UPLOAD_COLUMNS),
    )
    writer = sheets_df.write.options(**CSV_OPTIONS, maxRecordsPerFile=MAX_SHEET_ROWS)
    writer.partitionBy("account_id").csv(output_path)
    return changes_df


class PendingState:
    """Each account's projected settings after its submitted changes take effect.

    The state is the `reported` baseline overlaid with the `edited` entities. Accepted `changes`
    are also persisted, and every merge replays all of them on the baseline. Merges are therefore
    idempotent, and sheets may arrive in any order.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.journal = Journal(spark, root)

    def _newest(self, dataset: str, schema: str) -> DataFrame:
        versions = self.journal.holding(dataset, self.journal.entries_since("report"))
        return self.journal.read(dataset, schema, versions[-1:]).drop("entry")

    def start_from(self, history_df: DataFrame) -> None:
        """Reset the state to the latest reported settings, with no pending changes."""
        with self.journal.new_entry("report") as dataset_path:
            get_reported_settings(history_df).write.parquet(dataset_path("reported"))

    def merge(self, uploads_df: DataFrame) -> None:
        """Validate upload sheets and apply their update and archive operations."""
        reported_df = self._newest("reported", _REPORTED_SCHEMA)
        validated_df = checkpoint(judge(uploads_df))
        accepted_df = self._newest("changes", _CHANGES_SCHEMA).unionByName(
            get_requested_changes(validated_df)
        )
        rejected_df = validated_df.filter(
            "verdict NOT IN ('valid', 'ignored')"
        ).selectExpr(*UPLOAD_KEY, "account_id", "verdict AS reason")
        with self.journal.new_entry("merge") as dataset_path:
            changes_df = write_table(
                with_change_effect(accepted_df.distinct(), reported_df),
                dataset_path("changes"),
            )
            unapplied_df = changes_df.filter("effect != 'applied'").selectExpr(
                *UPLOAD_KEY, "account_id", "effect AS reason"
            )
            write_tasks = [
                lambda: apply_changes(reported_df, changes_df).write.parquet(
                    dataset_path("edited")
                ),
                lambda: rejected_df.unionByName(unapplied_df).write.parquet(
                    dataset_path("set_aside")
                ),
            ]
            run_concurrently(self.spark, write_tasks)

    def read(self) -> DataFrame:
        """Return each entity's settings and the number of changes applied to it."""
        edited_df = self._newest("edited", _EDITED_SCHEMA)
        reported_df = self._newest("reported", _REPORTED_SCHEMA)
        unchanged_df = lookup(
            reported_df,
            edited_df.select(*ENTITY_KEY),
            ENTITY_KEY,
            "anti",
            nulls_match=True,
        )
        return edited_df.unionByName(
            unchanged_df.selectExpr(*ENTITY_KEY, *EDITABLE_FIELDS, "0L AS n_applied")
        )

    def set_aside(self) -> DataFrame:
        """Return the rows rejected by the last merge and the accepted changes with no effect."""
        return self._newest("set_aside", _REJECTED_SCHEMA)
