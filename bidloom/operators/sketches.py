"""Compact summaries across all accounts: distinct counts, quantiles, frequent words, samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    explode,
    expr,
    lit,
    percentile_approx,
    xxhash64,
)

from bidloom.functions.dates import week_start
from bidloom.functions.rules import (
    DEFAULT_RECOMMENDATION_THRESHOLDS,
    RATIOS,
    RecommendationThresholds,
)
from bidloom.functions.text import words
from bidloom.operators.advice import recommend
from bidloom.operators.latest import filter_biddable_rows
from bidloom.operators.metrics import nullify_non_finite, with_ratios
from bidloom.operators.ordering import top_n_per_key
from bidloom.runtime import checkpoint
from bidloom.schema import ROW_KEY

PERCENTILES = (10, 50, 90, 99)


def estimate_distinct_keywords(
    history_df: DataFrame, lg_config_k: int = 15
) -> DataFrame:
    """Estimate distinct keywords and texts with impressions, per week and overall (null week).

    The overall row merges the weekly HyperLogLog sketches instead of rescanning the input.
    The default sketch size has a standard error of 0.6 percent.
    """
    hashes = {
        "n_keywords": "xxhash64(account_id, keyword_id)",
        "n_texts": "nvl2(keyword_text, xxhash64(lower(keyword_text)), NULL)",
    }
    return (
        history_df.filter(
            "entity = 'Keyword' AND keyword_id IS NOT NULL AND impressions > 0"
        )
        .groupBy(week_start("report_date").alias("week_start"))
        .agg(
            expr("count(*) AS n_rows"),
            *(
                expr(f"hll_sketch_agg({h}, {lg_config_k}) AS {n}")
                for n, h in hashes.items()
            ),
        )
        .rollup("week_start")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            *(expr(f"hll_sketch_estimate(hll_union_agg({n})) AS {n}") for n in hashes),
        )
    )


def estimate_ratio_quantiles(history_df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate quantiles of each ratio per date, with a relative rank error of 1 / `accuracy`."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    return (
        with_ratios(nullify_non_finite(filter_biddable_rows(history_df)))
        .unpivot("report_date", list(RATIOS), "metric", "value")
        .filter("value IS NOT NULL")
        .groupBy("report_date", "metric")
        .agg(
            expr("count(*) AS n"),
            percentile_approx("value", probabilities, accuracy).alias("q"),
        )
        .selectExpr(
            "report_date",
            "metric",
            "n",
            *(f"q[{i}] AS p{p}" for i, p in enumerate(PERCENTILES)),
        )
    )


def find_frequent_non_converting_words(
    history_df: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find words with at least `min_share` of occurrences in keywords with spend but no orders.

    The counts are exact. Keyword texts repeat across days, so aggregating by text before
    tokenizing reduces the data as much as a sketch would.
    """
    word_counts_df = checkpoint(
        nullify_non_finite(history_df)
        .filter("entity = 'Keyword' AND spend > 0 AND coalesce(orders, 0) = 0")
        .groupBy("keyword_text")
        .count()
        .withColumn("word", explode(array_distinct(words("keyword_text"))))
        .groupBy("word")
        .agg(expr("sum(count) AS n_rows"))
    )
    n_total = word_counts_df.select(F.sum("n_rows")).scalar()
    return word_counts_df.withColumn("n_total", n_total).filter(
        f"n_rows >= {min_share} * n_total"
    )


def sample_for_review(
    snapshots_df: DataFrame,
    sample_size: int = 5,
    seed: int = 42,
    thresholds: RecommendationThresholds = DEFAULT_RECOMMENDATION_THRESHOLDS,
) -> DataFrame:
    """Sample `sample_size` rows per account and recommendation (except SKIP) for manual review.

    Expects one snapshot per account. Rows are ordered by a seeded hash of their key, so the
    sample is deterministic regardless of input order, partitioning or task retries.
    """
    stratum_key = ["account_id", "recommendation"]
    display_columns = [
        "report_date",
        "source_row",
        "entity",
        "campaign_id",
        "keyword_text",
    ]
    recommendations_df = checkpoint(
        recommend(snapshots_df, thresholds)
        .filter("recommendation != 'SKIP'")
        .select(*stratum_key, *display_columns)
    )
    stratum_sizes_df = recommendations_df.groupBy(*stratum_key).agg(
        expr("count(*) AS n_stratum")
    )
    sample_order = [xxhash64(lit(seed), *ROW_KEY), "source_row"]
    return (
        top_n_per_key(
            recommendations_df, stratum_key, sample_order, sample_size, position="pick"
        )
        .join(stratum_sizes_df, stratum_key)
        .select(*stratum_key, "pick", "n_stratum", *display_columns)
    )
