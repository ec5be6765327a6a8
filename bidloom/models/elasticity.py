"""Estimate the elasticity of impressions with respect to bids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bidloom.operators.latest import keyword_days
from bidloom.operators.trend import day_over_day_delta
from bidloom.schema import CAMPAIGN_KEY, KEYWORD_KEY


def bid_elasticity(history: DataFrame) -> DataFrame:
    """Regress log daily impressions on log bid for each campaign, with keyword fixed effects.

    The slope is sum(Sxy) / sum(Sxx) over the campaign's keywords, so two aggregations fit the
    regressions for all campaigns.
    """
    return (
        keyword_days(history)
        .withColumn("gain", day_over_day_delta(KEYWORD_KEY, "impressions"))
        .filter("bid > 0 AND gain > 0")
        .groupBy(*KEYWORD_KEY)
        .agg(
            expr("count(*) AS n"),
            expr("min(bid) < max(bid) AS bid_varies"),
            expr("regr_sxy(ln(gain), ln(bid)) AS covariation"),
            expr("regr_sxx(ln(gain), ln(bid)) AS variation"),
        )
        .filter("bid_varies")
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            expr("count(*) AS n_keywords"),
            expr("sum(n) AS n_observations"),
            expr(
                "round(try_divide(sum(covariation), sum(variation)), 8) AS elasticity"
            ),
        )
    )
