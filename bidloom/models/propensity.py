"""Logistic regression for the probability that a keyword generates a new order within a week."""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, datediff, expr, lag, lit, try_subtract

from bidloom.models.holdout import DAYS_PER_WEEK, get_holdout_cutoff
from bidloom.operators.latest import (
    keyword_days,
    aggregate_over_days,
    date_ordered_window,
)
from bidloom.operators.trend import as_of
from bidloom.runtime import checkpoint
from bidloom.schema import COUNT_METRICS, KEYWORD_KEY

FEATURES = (
    *(
        f"{period}_{metric}"
        for period in ("recent", "usual", "total")
        for metric in COUNT_METRICS
    ),
    "is_new",
    "is_stopped",
)


def build_weekly_examples(history: DataFrame) -> DataFrame:
    """Build keyword examples at the cutoff (`held_out`) and at weekly intervals before it.

    Features use only past data: for each count metric, the log of its weekly increase (over the
    last week and over all days to date) and of its cumulative total. The `ordered` label looks one
    week ahead.
    """
    window = date_ordered_window(KEYWORD_KEY)
    period_starts = {"recent": 1 - DAYS_PER_WEEK, "usual": None}
    elapsed_days = datediff("report_date", lag("report_date").over(window))
    daily_rates = {
        f"{m}_pace": try_subtract(m, lag(m).over(window)) / elapsed_days
        for m in COUNT_METRICS
    }
    # Ignore negative rates: a drop in a cumulative total indicates a correction or counter reset.
    avg_rates = {
        f"{period}_{m}": aggregate_over_days(
            f"avg(if({m}_pace >= 0, {m}_pace, NULL))", KEYWORD_KEY, start, 0
        )
        for period, start in period_starts.items()
        for m in COUNT_METRICS
    }
    return (
        keyword_days(history)
        .withColumns(
            {
                **daily_rates,
                "later": as_of(
                    KEYWORD_KEY, ("report_date", *COUNT_METRICS), DAYS_PER_WEEK
                ),
            }
        )
        .withColumns({**avg_rates, "cutoff": get_holdout_cutoff(history)})
        .filter("report_date <= cutoff AND weekday(report_date) = weekday(cutoff)")
        .selectExpr(
            *KEYWORD_KEY,
            *(
                f"log1p(coalesce({name} * {DAYS_PER_WEEK}, 0)) AS {name}"
                for name in avg_rates
            ),
            *(f"log1p(greatest({name}, 0)) AS total_{name}" for name in COUNT_METRICS),
            "double(usual_impressions IS NULL) AS is_new",
            "double((lower(state) IN ('paused', 'archived')) IS TRUE) AS is_stopped",
            "report_date = cutoff AS held_out",
            "(later.impressions < impressions) IS TRUE AS restarted",
            f"""if(later.report_date = report_date + {DAYS_PER_WEEK},
                coalesce(later.orders, 0) > coalesce(orders, 0), NULL) AS ordered""",
        )
    )


def train(examples: DataFrame, model_path: str) -> None:
    """Fit the model on the weeks before the cutoff and save it as one row of weights."""
    train_examples = examples.filter(
        "NOT held_out AND NOT restarted AND ordered IS NOT NULL"
    )
    n_positive, n_negative = train_examples.selectExpr(
        "count_if(ordered)", "count_if(NOT ordered)"
    ).first()
    weights = [math.log((n_positive + 1) / (n_negative + 1))] + [0.0] * len(FEATURES)
    if n_positive and n_negative:
        # Newton's method fully converges in a few iterations, so row order does not affect the fit.
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=0.01, tol=1e-8
        )
        features = array_to_vector(array(*FEATURES)).alias("features")
        model = regression.fit(
            train_examples.select(features, expr("double(ordered) AS label"))
        )
        weights = [model.intercept, *model.coefficients.tolist()]
    weight_cols = (
        lit(round(w, 6)).alias(name)
        for name, w in zip(("intercept", *FEATURES), weights)
    )
    examples.sparkSession.range(1, numPartitions=1).select(*weight_cols).write.parquet(
        model_path
    )


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Add the order `probability` predicted by a saved model."""
    model = examples.sparkSession.read.parquet(model_path).first()
    log_odds = " + ".join(
        [f"{model.intercept!r}D", *(f"{model[name]!r}D * {name}" for name in FEATURES)]
    )
    return examples.withColumn("probability", expr(f"1 / (1 + exp(-({log_odds})))"))


def quality(predictions: DataFrame) -> DataFrame:
    """Compute the ROC AUC, approximated with 1,001 probability bins, and the Brier score."""
    concordant_pairs = """aggregate(
        sort_array(collect_list((bin, yes, no))),
        (0D AS pairs, 0D AS below),
        (sums, b) -> (sums.pairs + b.yes * (sums.below + b.no / 2) AS pairs,
                      sums.below + b.no AS below)).pairs"""
    return (
        predictions.filter("ordered IS NOT NULL")
        .groupBy(expr("rint(probability * 1000) AS bin"))
        .agg(
            expr("count_if(ordered) AS yes"),
            expr("count_if(NOT ordered) AS no"),
            expr("sum(power(probability - double(ordered), 2)) AS loss"),
        )
        .selectExpr(
            "sum(yes) AS n_ordered",
            "sum(no) AS n_not_ordered",
            f"try_divide({concordant_pairs}, double(sum(yes)) * sum(no)) AS roc_auc",
            "sum(loss) / sum(yes + no) AS brier_score",
        )
    )


def predict_orders(history: DataFrame, output_path: str) -> DataFrame:
    """Score keywords at the cutoff, writing the `model` and its `quality` under `output_path`."""
    examples = checkpoint(build_weekly_examples(history))
    train(examples, f"{output_path}/model")
    predictions = score(examples.filter("held_out"), f"{output_path}/model")
    quality(predictions).write.parquet(f"{output_path}/quality")
    return predictions.select(*KEYWORD_KEY, "probability", "ordered")
