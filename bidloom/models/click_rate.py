"""Predict a keyword's click-through rate (CTR) from its words and match type.

Each token's effect is the smoothed mean of its keywords' centered log CTRs, and effects are summed
per keyword. A global scaling factor, fitted on leave-one-out scores, corrects for co-occurring
words. The model is a table joined at scoring time, so vocabulary size is not limited.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    col,
    explode,
    expr,
    lit,
    rint,
)

from bidloom.functions.rules import DEFAULT_RECOMMENDATION_THRESHOLDS
from bidloom.functions.text import words
from bidloom.operators.joins import lookup
from bidloom.operators.latest import get_latest_keyword_state
from bidloom.runtime import checkpoint
from bidloom.schema import KEYWORD_KEY

# Avoids log(0) when the CTR is zero.
_RATE_OFFSET = 0.001
# Smoothing strength: a token's effect is halved when it appears in this many keywords.
_PRIOR_KEYWORDS = 4
# Weights are quantized to this power of two so that sums are exact and order-independent.
_WEIGHT_STEP = 2**-20
# The intercept and match type tokens contain spaces, so they cannot collide with word tokens.
_INTERCEPT = "all keywords"


def build_ctr_dataset(
    history: DataFrame,
    min_impressions: int = DEFAULT_RECOMMENDATION_THRESHOLDS.low_impressions,
) -> DataFrame:
    """Return keywords with `tokens`, `actual_ctr` (null if unreliable) and their split (`role`)."""
    match_type_token = expr("concat('match type ', coalesce(lower(match_type), ''))")
    has_valid_ctr = (
        f"impressions >= {min_impressions} AND clicks BETWEEN 0 AND impressions"
    )
    split_sql = """
        CASE WHEN actual_ctr IS NULL THEN 'unrated'
             WHEN right(keyword_id, 1) IN ('0', '5') THEN 'test' ELSE 'train' END AS role"""
    return (
        get_latest_keyword_state(history)
        .filter("keyword_text IS NOT NULL")
        .withColumns(
            {
                "tokens": array_append(
                    array_distinct(words("keyword_text")), match_type_token
                ),
                "actual_ctr": expr(f"if({has_valid_ctr}, clicks / impressions, NULL)"),
            }
        )
        .selectExpr(*KEYWORD_KEY, split_sql, "actual_ctr", "tokens")
    )


def train(keywords: DataFrame, model_path: str) -> None:
    """Fit the model on the `train` split and save it as (`token`, `weight`) rows."""
    examples = keywords.filter("role = 'train'").selectExpr(
        "*", f"ln(actual_ctr + {_RATE_OFFSET}) AS log_rate"
    )
    intercept = examples.selectExpr(
        f"coalesce(avg(log_rate), ln({_RATE_OFFSET}))"
    ).first()[0]
    keyword_tokens = examples.selectExpr(
        *KEYWORD_KEY, f"log_rate - {intercept!r}D AS excess", "explode(tokens) AS token"
    )
    token_stats = checkpoint(
        keyword_tokens.groupBy("token").agg(
            expr("sum(excess) AS total"), expr(f"count(*) + {_PRIOR_KEYWORDS} AS n")
        )
    )
    # Adding 1 to the numerator and denominator regularizes the factor toward 1 on small datasets.
    scale_factor = (
        lookup(keyword_tokens, token_stats, ["token"])
        .groupBy(*KEYWORD_KEY, "excess")
        .agg(expr("sum((total - excess) / (n - 1)) / sqrt(count(*)) AS score"))
        .selectExpr("greatest((sum(excess * score) + 1) / (sum(score * score) + 1), 0)")
        .first()[0]
    )
    intercept_row = keywords.sparkSession.range(1, numPartitions=1).select(
        lit(_INTERCEPT).alias("token"), lit(intercept).alias("weight")
    )
    model = token_stats.selectExpr(
        "token", f"{scale_factor!r}D * total / n AS weight"
    ).union(intercept_row)
    quantized_weight = rint(col("weight") / _WEIGHT_STEP) * _WEIGHT_STEP
    model.withColumn("weight", quantized_weight).write.parquet(model_path)


def score(keywords: DataFrame, model_path: str) -> DataFrame:
    """Replace `tokens` with `predicted_ctr` from a saved model. Unseen tokens have zero weight."""
    model = keywords.sparkSession.read.schema("token string, weight double").parquet(
        model_path
    )
    intercept = model.filter(col("token") == _INTERCEPT).first().weight
    log_rate = f"{intercept!r}D + coalesce(sum(weight), 0) / sqrt(count(*))"
    return (
        lookup(keywords.withColumn("token", explode("tokens")), model, ["token"])
        .groupBy(*keywords.drop("tokens").columns)
        .agg(
            expr(
                f"least(greatest(exp({log_rate}) - {_RATE_OFFSET}, 0), 1) AS predicted_ctr"
            )
        )
    )


def compute_prediction_error(predictions: DataFrame) -> DataFrame:
    """Compute mean absolute error on the `test` split, with the mean training CTR as a baseline."""
    mean_rate = predictions.filter("role = 'train'").select(avg("actual_ctr")).scalar()
    return (
        predictions.filter("role = 'test'")
        .withColumn("mean_rate", mean_rate)
        .selectExpr(
            "count(*) AS n_keywords",
            "avg(abs(predicted_ctr - actual_ctr)) AS error",
            "avg(abs(mean_rate - actual_ctr)) AS baseline_error",
        )
    )


def predict_click_rates(history: DataFrame, output_path: str) -> DataFrame:
    """Predict each keyword's CTR, writing the `model` and its `error` under `output_path`."""
    keywords = checkpoint(build_ctr_dataset(history))
    train(keywords, f"{output_path}/model")
    predictions = checkpoint(score(keywords, f"{output_path}/model"))
    compute_prediction_error(predictions).write.parquet(f"{output_path}/error")
    return predictions
