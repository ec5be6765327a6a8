"""Top-N selection, row numbering and running totals that scale to large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from bidloom.operators.joins import fits_broadcast
from bidloom.runtime import checkpoint

Columns = Sequence[Column | str]


def top_n_per_key(
    rows: DataFrame,
    keys: Columns,
    order: Columns,
    limit: int,
    position: str = "position",
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based row number in the `position` column.

    Spark also applies the limit map-side, so a hot key shuffles at most `limit` rows per map
    task (for limits up to `spark.sql.optimizer.windowGroupLimitThreshold`).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(position, row_number).filter(f"{position} <= {limit:d}")


def first_per_key(rows: DataFrame, keys: Columns, order: Columns) -> DataFrame:
    """Deduplicate by key, keeping the first row. Null keys are grouped like any other value."""
    return top_n_per_key(rows, keys, order, 1, position="_first").drop("_first")


def with_running_totals(
    rows: DataFrame,
    group_keys: Sequence[str],
    order: Columns,
    value_exprs: Mapping[str, str],
) -> DataFrame:
    """Add a per-group running sum for each output column and SQL expression in `value_exprs`.

    A window over the group would sort all of it in one task. Instead, rows are range-partitioned
    and each partition's running sum is offset by the group's totals from preceding partitions.
    The checkpoint fixes the sampled range boundaries so both sides of the join use the same ones.
    `group_keys` must be non-null. Avoid large ties in `order`, as ties cannot span partitions.
    """
    partition_key = [*group_keys, "_slice"]
    partitioned_df = checkpoint(
        rows.repartitionByRange(*group_keys, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )
    sums = {name: F.expr(f"sum({expr})") for name, expr in value_exprs.items()}
    frame_start = Window.unboundedPreceding
    offset_window = (
        Window.partitionBy(*group_keys).orderBy("_slice").rowsBetween(frame_start, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*partition_key)
        .agg(*(sum_expr.alias(name) for name, sum_expr in sums.items()))
        .select(
            *partition_key,
            *(F.sum(n).over(offset_window).alias(f"_before_{n}") for n in sums),
        )
    )
    running_window = (
        Window.partitionBy(*partition_key)
        .orderBy(*order)
        .rowsBetween(frame_start, Window.currentRow)
    )
    return partitioned_df.join(offsets_df, partition_key).select(
        *rows.columns,
        *(
            (zeroifnull(f"_before_{n}") + sum_expr.over(running_window)).alias(n)
            for n, sum_expr in sums.items()
        ),
    )


def with_position(rows: DataFrame, order: Columns) -> DataFrame:
    """Add a 1-based row number per account as `position` and return the rows in that order.

    Rows are sorted once into range partitions and numbered within each. Per-partition offsets
    convert these numbers to positions and are broadcast unless there are too many accounts.
    """
    partition_key = ["account_id", "_slice"]
    index_columns = {
        "_slice": spark_partition_id(),
        "_number": monotonically_increasing_id(),
    }
    sorted_df = checkpoint(
        rows.orderBy("account_id", *order).withColumns(index_columns)
    )
    cumulative_count = F.sum(count("*")).over(
        Window.partitionBy("account_id").orderBy("_slice")
    )
    offsets_df, can_broadcast = fits_broadcast(
        sorted_df.groupBy(partition_key).agg(
            (cumulative_count - F.max("_number")).alias("_shift")
        )
    )
    numbered_df = sorted_df.join(
        broadcast(offsets_df) if can_broadcast else offsets_df, partition_key
    ).select(*rows.columns, F.expr("_number + _shift AS position"))
    sort_fn = numbered_df.sortWithinPartitions if can_broadcast else numbered_df.orderBy
    return sort_fn("account_id", "position")
