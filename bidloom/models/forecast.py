"""Forecast cumulative campaign spend one week ahead by exponential smoothing of daily spend."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, datediff, expr, lag, try_divide

from bidloom.models.holdout import DAYS_PER_WEEK, get_holdout_cutoff
from bidloom.operators.latest import campaign_days, date_ordered_window
from bidloom.schema import CAMPAIGN_KEY


def forecast_spend(history: DataFrame, half_life_days: float = 4) -> DataFrame:
    """Return holdout-week forecasts and actuals for each campaign with spend on the cutoff date.

    Spend is extrapolated at the smoothed daily rate, unless the campaign was paused or archived at
    the cutoff. Days on which cumulative spend decreased are excluded from that rate.
    """
    window = date_ordered_window(CAMPAIGN_KEY)
    weight = f"power(2, ahead / {half_life_days})"
    train_filter = "FILTER (WHERE ahead <= 0 AND pace >= 0)"
    return (
        campaign_days(history)
        .filter("spend IS NOT NULL")
        .withColumns(
            {
                "ahead": datediff("report_date", get_holdout_cutoff(history)),
                "pace": (col("spend") - lag("spend").over(window))
                / datediff("report_date", lag("report_date").over(window)),
            }
        )
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            expr("max((report_date, spend, state)) FILTER (WHERE ahead = 0) AS cutoff"),
            expr(
                f"try_divide(sum(pace * {weight}) {train_filter}, sum({weight}) {train_filter}) AS pace"
            ),
            array(
                *(
                    expr(f"max(spend) FILTER (WHERE ahead = {day + 1})")
                    for day in range(DAYS_PER_WEEK)
                )
            ).alias("actual"),
        )
        .filter("cutoff IS NOT NULL")
        .selectExpr("*", "posexplode(actual) AS (day, actual_spend)")
        .selectExpr(
            *CAMPAIGN_KEY,
            "cutoff.report_date + day + 1 AS forecast_date",
            "cutoff.spend AS cutoff_spend",
            "actual_spend",
            """cutoff.spend + (day + 1)
                * if(lower(cutoff.state) IN ('paused', 'archived'), 0, coalesce(pace, 0))
                AS forecast_spend""",
        )
    )


def compute_forecast_error(forecast: DataFrame) -> DataFrame:
    """Sum absolute errors by date and overall, against a baseline of no further spend."""
    return (
        forecast.filter("actual_spend IS NOT NULL")
        .rollup("forecast_date")
        .agg(
            expr("count(*) AS n_forecasts"),
            expr("sum(abs(forecast_spend - actual_spend)) AS error"),
            expr("sum(abs(cutoff_spend - actual_spend)) AS baseline_error"),
        )
        .withColumn("relative_error", try_divide("error", "baseline_error"))
    )
