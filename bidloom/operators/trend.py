"""Time-series aggregates and data freshness metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    datediff,
    expr,
    first,
    lag,
    try_subtract,
    when,
    year,
    zeroifnull,
)

from bidloom.functions.dates import week_start
from bidloom.functions.numbers import ratio, total
from bidloom.operators.joins import lookup
from bidloom.operators.latest import (
    campaign_days,
    keyword_rows,
    aggregate_over_days,
    date_ordered_window,
)
from bidloom.operators.metrics import from_cents, nullify_non_finite, to_cents, totals
from bidloom.schema import (
    CAMPAIGN_KEY,
    KEYWORD_KEY,
    METRICS,
    MONEY_METRICS,
    SNAPSHOT_KEY,
)

TREND_METRICS = ("spend", "sales", "clicks", "orders")


def build_campaign_aggregates(*names: str) -> list[Column]:
    """Build `total_<name>` sums over Campaign rows only, as other rows would double-count traffic."""
    return [
        total(f"if(entity = 'Campaign', {n}, 0)").alias(f"total_{n}") for n in names
    ]


def as_of(keys: Sequence[str], names: Sequence[str], offset_days: int) -> Column:
    """Return a struct of `names` from the key's latest row as of this row's date + `offset_days`."""
    return aggregate_over_days(
        f"last(struct({', '.join(names)}))", keys, None, offset_days
    )


def day_over_day_delta(keys: Sequence[str], name: str) -> Column:
    """Return the daily change in a running total, or null if the previous day has no row."""
    window = date_ordered_window(keys)
    is_consecutive = datediff("report_date", lag("report_date").over(window)) == 1
    return when(is_consecutive, try_subtract(name, lag(name).over(window)))


def daily_trend(history_df: DataFrame) -> DataFrame:
    """Sum spend, sales, clicks and orders per snapshot, and add the account's latest date."""
    return (
        nullify_non_finite(history_df.filter("entity = 'Campaign'"))
        .groupBy(*SNAPSHOT_KEY)
        .agg(*totals(*TREND_METRICS, prefix="total_"))
        .withColumn(
            "latest_date", F.max("report_date").over(Window.partitionBy("account_id"))
        )
    )


def get_latest_report_date(trend_df: DataFrame) -> DataFrame:
    """Return the latest report date for each account."""
    return trend_df.groupBy("account_id").agg(expr("max(report_date) AS latest_date"))


def compute_data_freshness(history_df: DataFrame) -> DataFrame:
    """Summarize each account's date range, missing days, lag and late loads."""
    global_max_date = history_df.select(F.max("report_date")).scalar()
    previous_date = lag("report_date").over(date_ordered_window(["account_id"]))
    return (
        history_df.groupBy(*SNAPSHOT_KEY)
        .agg(expr("max(loaded_at) AS loaded_at"))
        .withColumn("gap", zeroifnull(datediff("report_date", previous_date) - 1))
        .groupBy("account_id")
        .agg(
            expr("min(report_date) AS first_date"),
            expr("max(report_date) AS last_date"),
            expr("count(*) AS n_days"),
            expr("sum(gap) AS n_missing_days"),
            expr("bigint(max(gap)) AS longest_gap"),
            expr("count_if(datediff(date(loaded_at), report_date) > 1) AS n_late_days"),
        )
        .select(
            "account_id",
            "first_date",
            "last_date",
            "n_days",
            "n_missing_days",
            "longest_gap",
            datediff(global_max_date, "last_date").cast("bigint").alias("days_behind"),
            "n_late_days",
        )
    )


def campaign_rolling_week(history_df: DataFrame) -> DataFrame:
    """Compute each campaign's spend, sales and ACoS for the trailing week and the week before."""
    weekly_deltas = {
        f"week_{n}": expr(f"{n} - week_ago.{n}") for n in MONEY_METRICS
    } | {f"prior_{n}": expr(f"week_ago.{n} - fortnight_ago.{n}") for n in MONEY_METRICS}
    acos_columns = {
        f"{w}_acos": ratio(f"{w}_spend", f"{w}_sales") for w in ("week", "prior")
    }
    return (
        to_cents(campaign_days(history_df), *MONEY_METRICS)
        .withColumns(
            {
                "week_ago": as_of(CAMPAIGN_KEY, MONEY_METRICS, -7),
                "fortnight_ago": as_of(CAMPAIGN_KEY, MONEY_METRICS, -14),
            }
        )
        .withColumns(weekly_deltas)
        .withColumns(acos_columns)
        .transform(from_cents, *weekly_deltas)
        .select(*CAMPAIGN_KEY, "report_date", *weekly_deltas, *acos_columns)
    )


def keyword_cohorts(history_df: DataFrame) -> DataFrame:
    """Group keywords into cohorts by first-seen week and measure days to first order.

    The median keeps one counter per distinct day count, so its state is bounded by the date range.
    """
    return (
        keyword_rows(history_df)
        .groupBy(*KEYWORD_KEY)
        .agg(
            expr("min(report_date) AS first_seen"),
            expr("min(report_date) FILTER (WHERE orders > 0) AS first_order"),
        )
        .withColumn("wait", datediff("first_order", "first_seen"))
        .groupBy("account_id", week_start("first_seen").alias("cohort_week"))
        .agg(
            expr("count(*) AS n_keywords"),
            expr("count(wait) AS n_ordered"),
            expr("count_if(wait <= 7) AS n_within_7_days"),
            expr("count_if(wait <= 14) AS n_within_14_days"),
            expr("median(wait) AS median_wait"),
        )
    )


def monthly_performance(history_df: DataFrame) -> DataFrame:
    """Derive each campaign's metrics per calendar month from its running totals.

    Each value is diffed against the previous non-null value, and a decrease is subtracted as a
    correction. The exception is a yearly reset: if a year's first impressions value (falling back
    to clicks) is below the previous one, the first value of every metric that year counts in full.
    A campaign's initial totals also count in full if it appears after its account's first report.
    If it is in that first report, they accrued over an unknown period and are excluded. A metric
    is null for a month with no known delta.
    """

    def get_previous_non_null(name: str) -> Column:
        observation_sql = f"nvl2({name}, (year, {name} AS total), NULL)"
        return aggregate_over_days(
            f"last({observation_sql}, true)", CAMPAIGN_KEY, None, -1
        )

    def build_reset_sql(name: str) -> str:
        decreased_at_year_start = (
            f"if(year > {name}_before.year, {name} < {name}_before.total, NULL)"
        )
        return f"max({decreased_at_year_start}) OVER (PARTITION BY {', '.join(CAMPAIGN_KEY)}, year)"

    def sum_deltas(name: str) -> Column:
        is_new_campaign = "report_date = first_seen AND first_seen > first_report"
        has_zero_baseline = (
            f"{is_new_campaign} OR restarted AND year > {name}_before.year"
        )
        return expr(
            f"try_sum(try_subtract({name}, if({has_zero_baseline}, 0, {name}_before.total)))"
        )

    first_reports_df = history_df.groupBy("account_id").agg(
        expr("min(report_date) AS first_report")
    )
    return (
        lookup(
            to_cents(campaign_days(history_df), *MONEY_METRICS),
            first_reports_df,
            ["account_id"],
        )
        .withColumn("year", year("report_date"))
        .withColumn(
            "first_seen", first("report_date").over(date_ordered_window(CAMPAIGN_KEY))
        )
        .withColumns(
            {f"{name}_before": get_previous_non_null(name) for name in METRICS}
        )
        .withColumn(
            "restarted",
            expr(
                f"coalesce({build_reset_sql('impressions')}, {build_reset_sql('clicks')})"
            ),
        )
        .groupBy(*CAMPAIGN_KEY, expr("trunc(report_date, 'month') AS month"))
        .agg(
            expr("count(*) AS n_reports"),
            *(sum_deltas(name).alias(name) for name in METRICS),
        )
        .withColumn("acos", ratio("spend", "sales"))
        .transform(from_cents, *MONEY_METRICS)
    )
