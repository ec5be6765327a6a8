"""Latest-state and daily views of entity history.

Exports contain cumulative metrics, so an entity's state is one row, never a sum across days.
An entity missing from newer exports retains its latest row. Deduplication keeps the last row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    count,
    desc,
    expr,
    lag,
    lead,
    pmod,
    xxhash64,
)

from bidloom.functions.dates import is_in_dates
from bidloom.functions.text import is_one_of
from bidloom.operators.joins import fits_broadcast, lookup
from bidloom.operators.metrics import nullify_non_finite
from bidloom.operators.ordering import first_per_key, top_n_per_key
from bidloom.schema import (
    BIDDABLE_ENTITIES,
    CAMPAIGN_KEY,
    ENTITY_KEY,
    EXPORT_COLUMNS,
    KEYWORD_KEY,
    ROW_KEY,
    SNAPSHOT_KEY,
)

NAMED_LEVELS = ("campaign", "ad_group")

_BUCKETS = 2**16
_FILTER_WORDS = 2**19
_FEW_ROWS = 2_000
_FEW_ACCOUNTS = 20


def filter_biddable_rows(history: DataFrame) -> DataFrame:
    """Filter to keywords and product targets, which have bids and additive traffic metrics."""
    return history.filter(is_one_of("entity", BIDDABLE_ENTITIES))


def keyword_rows(history: DataFrame) -> DataFrame:
    """Filter to biddable rows with a non-null keyword ID."""
    return filter_biddable_rows(history).filter("keyword_id IS NOT NULL")


def filter_campaign_rows(history: DataFrame) -> DataFrame:
    """Filter to campaign-level rows with a non-null campaign ID."""
    return history.filter("entity = 'Campaign' AND campaign_id IS NOT NULL")


def _prefilter_latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep all rows from each key's latest report date, plus a few older false positives.

    The dates are aggregated by key alone, then applied as a Bloom filter. The filter has a bounded
    number of 64-bit words, so it can be broadcast regardless of key cardinality.
    """
    key_date_hash = xxhash64(*keys, "report_date")
    word_index = f"shiftright(_hash, 18) & {_FILTER_WORDS - 1}"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
    )
    bloom_filter = (
        rows.groupBy(*keys)
        .agg(expr("max(report_date) AS _date"))
        .select(xxhash64(*keys, "_date").alias("_hash"))
        .groupBy(expr(word_index).alias("_word"))
        .agg(expr(f"bit_or({bitmask}) AS _bits"))
    )
    might_contain = expr(f"_word = ({word_index}) AND (({bitmask}) & ~_bits) = 0")
    return (
        rows.withColumn("_hash", key_date_hash)
        .join(broadcast(bloom_filter), might_contain, "semi")
        .drop("_hash")
    )


def _get_latest_single_scan(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key, for rows narrow enough that a task can sort its full input."""
    # Prepending a hash preserves the groups but lets the sort avoid string comparisons.
    partition_keys = [xxhash64(*keys), *keys]
    return first_per_key(
        rows, partition_keys, [desc("report_date"), desc("source_row")]
    )


def newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, with all columns.

    Scans `rows` twice so that older dates are filtered out before full rows are sorted.
    """
    return _get_latest_single_scan(_prefilter_latest(rows, keys), keys)


def deduplicate_daily(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key and report date, keeping the last source row.

    This also bounds the rows per key by the number of dates, making `date_ordered_window` safe
    no matter how many duplicates the input has.
    """
    return first_per_key(rows, [*keys, "report_date"], [desc("source_row")])


def build_daily_series(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate like `deduplicate_daily`, sharing a shuffle and sort with `date_ordered_window`.

    This is safe only for keys with few duplicates. To handle skew, a scan of the keys first counts
    rows in a fixed number of hash buckets, and rows in skewed buckets are deduplicated up front.
    """
    bucket = pmod(xxhash64(*keys), _BUCKETS)
    bucket_counts = rows.groupBy(bucket.alias("bucket")).count()
    counts_with_total = bucket_counts.rollup("bucket").agg(expr("sum(count) AS size"))
    bucket_sizes = dict(counts_with_total.filter(f"size > {_FEW_ROWS}").collect())
    mean_size = bucket_sizes.pop(None, 0) / _BUCKETS
    if skewed_buckets := [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > 4 * mean_size
    ]:
        is_skewed = bucket.isin(skewed_buckets)
        rows = rows.filter(~is_skewed).unionByName(
            deduplicate_daily(rows.filter(is_skewed), keys)
        )
    dedup_window = Window.partitionBy(*keys).orderBy("report_date", "source_row")
    return (
        rows.withColumn("_next_date", lead("report_date").over(dedup_window))
        .filter("_next_date IS DISTINCT FROM report_date")
        .drop("_next_date")
    )


def date_ordered_window(keys: Sequence[str]) -> WindowSpec:
    """Return a date-ordered window partitioned by `keys`. Assumes one row per key and date."""
    return Window.partitionBy(*keys).orderBy("report_date")


def aggregate_over_days(
    agg_sql: str, keys: Sequence[str], start_offset: int | None, end_offset: int
) -> Column:
    """Aggregate a key's rows dated `start_offset` to `end_offset` days after the current row.

    If `start_offset` is None, the frame starts at the key's first row. Uses SQL because
    `WindowSpec` does not support range frames over dates.
    """
    frame_start = (
        "UNBOUNDED PRECEDING" if start_offset is None else f"{start_offset} FOLLOWING"
    )
    return expr(f"""{agg_sql} OVER (PARTITION BY {", ".join(keys)} ORDER BY report_date
        RANGE BETWEEN {frame_start} AND {end_offset} FOLLOWING)""")


def keyword_days(history: DataFrame) -> DataFrame:
    """Return one row per keyword and report date."""
    return nullify_non_finite(build_daily_series(keyword_rows(history), KEYWORD_KEY))


def campaign_days(history: DataFrame) -> DataFrame:
    """Return one row per campaign and report date."""
    return nullify_non_finite(
        deduplicate_daily(filter_campaign_rows(history), CAMPAIGN_KEY)
    )


def get_latest_entity_state(
    history: DataFrame, keys: Sequence[str] = ENTITY_KEY
) -> DataFrame:
    """Return the latest row for each entity.

    The default key excludes ad ID and placement, so an ad group's product ads collapse to one
    row, as do a campaign's bidding adjustments. Add those columns to `keys` to distinguish them.
    """
    return nullify_non_finite(newest(history.select(*ROW_KEY, *EXPORT_COLUMNS), keys))


def get_latest_keyword_state(history: DataFrame) -> DataFrame:
    """Return the latest row for each keyword."""
    return nullify_non_finite(
        _get_latest_single_scan(keyword_rows(history), KEYWORD_KEY)
    )


def filter_named_rows(history: DataFrame, level: str) -> DataFrame:
    """Filter to rows with an ID and a non-empty name for `level` (`campaign` or `ad_group`)."""
    return history.filter(f"{level}_id IS NOT NULL AND {level}_name != ''")


def get_latest_name(history: DataFrame, level: str) -> DataFrame:
    """Return the latest non-empty name of each `campaign` or `ad_group`, from any entity type."""
    keys = ["account_id", f"{level}_id"]
    return _get_latest_single_scan(filter_named_rows(history, level), keys).select(
        *keys, f"{level}_name"
    )


def summarize_latest_names(history: DataFrame) -> DataFrame:
    """Return the latest name and the distinct name count for each campaign and ad group."""
    campaigns, ad_groups = (
        filter_named_rows(history, level).selectExpr(
            *ROW_KEY,
            f"'{level}' AS level",
            f"{level}_id AS entity_id",
            f"{level}_name AS name",
        )
        for level in NAMED_LEVELS
    )
    keys = ["account_id", "level", "entity_id"]
    return (
        newest(campaigns.unionByName(ad_groups), [*keys, "name"])
        .groupBy(*keys)
        .agg(
            expr("max_by(name, (report_date, source_row)) AS name"),
            expr("max(report_date) AS report_date"),
            expr("count(*) AS n_names"),
        )
    )


def get_latest_snapshots(
    history: DataFrame, days: DataFrame | None = None
) -> DataFrame:
    """Return each account's latest snapshot. `days` optionally supplies the known snapshot keys.

    Dates are pushed down as literals to enable partition pruning. An inactive account keeps an old
    date in that filter, so dates that are the latest for few accounts are also filtered by account.
    """
    snapshots = history if days is None else days
    latest_dates, can_broadcast = fits_broadcast(
        snapshots.groupBy("account_id").agg(expr("max(report_date) AS report_date"))
    )
    account_sample = top_n_per_key(
        latest_dates, ["report_date"], ["account_id"], _FEW_ACCOUNTS + 1
    )
    accounts_by_date = dict(
        account_sample.groupBy("report_date").agg(collect_list("account_id")).collect()
    )
    dense_dates = [
        date for date, ids in accounts_by_date.items() if len(ids) > _FEW_ACCOUNTS
    ]
    sparse_date_accounts = [
        str(account_id)
        for ids in accounts_by_date.values()
        if len(ids) <= _FEW_ACCOUNTS
        for account_id in ids
    ]
    account_filter = expr(
        f"account_id IN ({', '.join(sparse_date_accounts)})"
        if sparse_date_accounts
        else "false"
    )
    scan_filter = is_in_dates("report_date", accounts_by_date) & (
        is_in_dates("report_date", dense_dates) | account_filter
    )
    latest_dates = latest_dates.hint("broadcast" if can_broadcast else "merge")
    return lookup(history.filter(scan_filter), latest_dates, SNAPSHOT_KEY, "left_semi")


def build_report_calendar(history: DataFrame) -> DataFrame:
    """List snapshots with the account's previous and next report dates and later report count."""
    account_window = date_ordered_window(["account_id"])
    following_window = account_window.rowsBetween(1, Window.unboundedFollowing)
    return (
        history.select(*SNAPSHOT_KEY)
        .distinct()
        .withColumns(
            {
                "previous_report": lag("report_date").over(account_window),
                "next_report": lead("report_date").over(account_window),
                "n_later_reports": count("report_date").over(following_window),
            }
        )
    )


def find_stale_entities(history: DataFrame) -> DataFrame:
    """Find entities that remain in the latest state but are missing from the latest report."""
    last_seen = (
        nullify_non_finite(history)
        .groupBy(*ENTITY_KEY)
        .agg(
            expr("min(report_date) AS first_seen"),
            expr("max(struct(report_date, source_row, state, spend)) AS newest"),
        )
        .select(*ENTITY_KEY, "first_seen", "newest.*")
    )
    past_reports = build_report_calendar(history).filter("n_later_reports > 0")
    return lookup(last_seen, past_reports, SNAPSHOT_KEY, "inner").selectExpr(
        *ENTITY_KEY,
        "first_seen",
        "report_date AS last_seen",
        "n_later_reports AS n_reports_missed",
        "state",
        "spend",
    )
