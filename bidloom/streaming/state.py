"""Incrementally update latest entity states and class counts from a stream of history rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, max_by, pmod, struct, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from bidloom.functions.rules import (
    DEFAULT_CLASSIFICATION_THRESHOLDS,
    ClassificationThresholds,
    lenient_class,
)
from bidloom.operators.classes import (
    CLASS_COUNT_COLUMNS,
    classify_campaigns,
    unpivot_class_counts,
    count_classes_by_account,
)
from bidloom.operators.joins import broadcast_if_small, lookup
from bidloom.operators.latest import keyword_rows
from bidloom.operators.metrics import nullify_non_finite
from bidloom.runtime import checkpoint
from bidloom.schema import CAMPAIGN_KEY, ENTITY_KEY, KEYWORD_KEY, METRICS, build_ddl
from bidloom.sources.journal import KeyedTable
from bidloom.streaming.base import StreamJob


class LatestStateStream(StreamJob):
    """Maintains each entity's latest values, first report date and row count.

    Spark's state store holds one record per entity, and each batch upserts only the entities
    that it updated.
    """

    FIGURES = ("report_date", "source_row", "state", "bid", *METRICS)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = (
            f"{build_ddl(*ENTITY_KEY, *self.FIGURES)}, first_date date, n_rows bigint"
        )
        self.table = KeyedTable(spark, f"{root}/entities", ENTITY_KEY, schema)

    def writer(self, history: DataFrame) -> DataStreamWriter:
        return (
            nullify_non_finite(history)
            .groupBy(*ENTITY_KEY)
            .agg(
                F.max(struct(*self.FIGURES)).alias("newest"),
                expr("min(report_date) AS first_date"),
                expr("count(*) AS n_rows"),
            )
            .select(*ENTITY_KEY, "newest.*", "first_date", "n_rows")
            .writeStream.outputMode("update")
            .foreachBatch(lambda updates, _: self.table.upsert(updates))
        )

    def read(self) -> DataFrame:
        """Return one row per entity seen so far."""
        return self.table.read()


class ClassSummaryStream(StreamJob):
    """Maintains the number of keywords and campaigns in each class.

    The state store holds each keyword's latest class. Each batch recomputes the affected campaigns
    from their keywords, and the affected accounts from their campaigns, so replays are idempotent.
    Keywords are hash-partitioned into buckets by campaign, and campaigns by account; a batch reads
    only the affected buckets. `n_buckets` must not change between runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        thresholds: ClassificationThresholds = DEFAULT_CLASSIFICATION_THRESHOLDS,
        n_buckets: int = 32,
    ):
        super().__init__(spark, root)
        self.limits = thresholds
        self.buckets = n_buckets

        def create_bucketed_table(
            name: str, keys: Sequence[str], columns_ddl: str
        ) -> KeyedTable:
            schema = f"{build_ddl(*keys)}, {columns_ddl}, bucket bigint"
            return KeyedTable(
                spark, f"{root}/{name}", ["bucket", *keys], schema, folders="bucket"
            )

        campaign_ddl = (
            "n_keywords bigint, n_weak bigint, n_strong bigint, campaign_class string"
        )
        summary_ddl = ", ".join(
            f"{name} bigint" for name in ("account_id", *CLASS_COUNT_COLUMNS)
        )
        self.keywords = create_bucketed_table(
            "keywords", KEYWORD_KEY, "lenient_class string"
        )
        self.campaigns = create_bucketed_table("campaigns", CAMPAIGN_KEY, campaign_ddl)
        self.tallies = KeyedTable(spark, f"{root}/summary", ["account_id"], summary_ddl)

    def writer(self, history: DataFrame) -> DataStreamWriter:
        ordering_key = struct("report_date", "source_row")
        return (
            keyword_rows(nullify_non_finite(history))
            .groupBy(*KEYWORD_KEY)
            .agg(
                max_by(lenient_class(self.limits), ordering_key).alias("lenient_class")
            )
            .writeStream.outputMode("update")
            .foreachBatch(self._recount)
        )

    def _merge(
        self, table: KeyedTable, updates: DataFrame, group_keys: Sequence[str]
    ) -> DataFrame:
        """Upsert `updates` and return all stored rows in the affected groups."""
        updates = checkpoint(
            updates.withColumn("bucket", pmod(xxhash64(*group_keys), self.buckets))
        )
        table.upsert(updates)
        affected_buckets = updates.select(collect_set("bucket")).first()[0]
        affected_groups = broadcast_if_small(updates.select(*group_keys).distinct())
        bucket_rows = table.read(col("bucket").isin(affected_buckets))
        return lookup(
            bucket_rows, affected_groups, group_keys, "left_semi", nulls_match=True
        )

    def _recount(self, updates: DataFrame, _batch_id: int) -> None:
        keywords = self._merge(self.keywords, updates, CAMPAIGN_KEY)
        campaigns = self._merge(
            self.campaigns, classify_campaigns(keywords), ["account_id"]
        )
        self.tallies.upsert(count_classes_by_account(campaigns))

    def read(self) -> DataFrame:
        """Return the counts per account and class, omitting empty classes."""
        return unpivot_class_counts(self.tallies.read())
