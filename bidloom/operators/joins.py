"""Join helpers that handle skewed keys and size-checked broadcasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from bidloom.runtime import checkpoint, observe_metric

MAX_BROADCAST_BYTES = 64 * 1024**2

_FIXED_WIDTH_TYPES = {"boolean", "int", "bigint", "double", "date", "timestamp_ntz"}


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup table with few rows per join key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle, and a table just grouped by `keys` would skip that shuffle. Null-safe equality
    hashes differently from the grouping, which forces the shuffle. It also stops downstream
    operators from depending on the join's partitioning, which would likewise prevent the split.
    """
    if not nulls_match:
        table = table.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    aliases = {key: f"_{key}_looked_up" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def fits_broadcast(
    table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> tuple[DataFrame, bool]:
    """Checkpoint a flat table and return it, along with whether its estimated size fits `max_bytes`.

    If broadcast joins are disabled for the session, return the unchanged table and False.
    """
    if table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return table, False
    size_exprs = [
        (
            "8"
            if dtype in _FIXED_WIDTH_TYPES
            else f"16 + coalesce(octet_length({name}), 0)"
        )
        for name, dtype in table.dtypes
    ]
    table, get_size_bytes = observe_metric(
        table, expr(f"sum(8L + {' + '.join(size_exprs)})")
    )
    return checkpoint(table), get_size_bytes() <= max_bytes


def broadcast_if_small(
    table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a flat table only if its estimated size is within `max_bytes`.

    AQE learns a table's size only after it has started shuffling the other side of the join.
    When that side is the full history, measuring first is much cheaper. Larger tables fall back
    to a sort-merge join.
    """
    table, can_broadcast = fits_broadcast(table, max_bytes)
    return broadcast(table) if can_broadcast else table.hint("merge")
