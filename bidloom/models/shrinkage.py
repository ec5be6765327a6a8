"""Empirical Bayes shrinkage of conversion rates toward a beta prior fitted on all keywords."""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, lit, var_pop

from bidloom.functions.rules import DEFAULT_RECOMMENDATION_THRESHOLDS
from bidloom.operators.latest import get_latest_keyword_state
from bidloom.runtime import checkpoint
from bidloom.schema import KEYWORD_KEY

# Counts up to this value get their own histogram bin. Larger counts share log-spaced bins, so all
# 64-bit counts fit into fewer than 9,000 bins.
_BINS_PER_LOG_UNIT = 200


def _log_rising_factorial(x: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Compute ln Gamma(x + n) - ln Gamma(x), avoiding catastrophic cancellation for large `x`.

    Stirling's series is accurate above about 8, so the first eight factors are computed exactly.
    """
    shifted = x + 8
    series = (shifted + n - 0.5) * np.log1p(n / shifted) + n * (np.log(shifted) - 1)
    series += (1 / (shifted + n) - 1 / shifted) / 12
    return series - sum(np.log1p(n / (x + i)) for i in range(8))


def _golden_section_search(
    objective: Callable[[float], float], low: float, high: float, width: float
) -> float:
    """Return the argmax of a unimodal function between `low` and `high`, to within `width`."""
    inv_phi = (math.sqrt(5) - 1) / 2
    best = low + inv_phi * (high - low)
    best_value = objective(best)
    while abs(high - low) > width:
        probe = high + inv_phi * (low - high)
        probe_value = objective(probe)
        if probe_value > best_value:
            high, best, best_value = best, probe, probe_value
        else:
            low, high = high, probe
    return best


def fit_beta_prior(keywords: DataFrame) -> tuple[float, float]:
    """Estimate (alpha, beta) by maximum likelihood from the keywords' `orders` and `clicks`.

    The beta-binomial log-likelihood is a sum of three terms, each depending on a single count. One
    pass therefore reduces any number of keywords to three bounded histograms for the optimizer.
    """
    bins = (
        keywords.selectExpr(
            "posexplode(array(orders, clicks - orders, clicks)) AS (term, value)"
        )
        .groupBy("term", expr(f"floor(log1p(value) * {_BINS_PER_LOG_UNIT}) AS bin"))
        .agg(avg("value"), var_pop("value"), count("value"))
        .collect()
    )
    if not bins:
        return 1.0, 1.0
    term, _, mean, variance, weight = np.array(sorted(bins)).T
    term = term.astype(int)
    n_keywords = weight.sum() / 3

    def to_alpha_beta(log_odds: float, log_strength: float) -> tuple[float, float]:
        strength = math.exp(log_strength)
        return strength / (1 + math.exp(-log_odds)), strength / (1 + math.exp(log_odds))

    def log_likelihood(alpha: float, beta: float) -> float:
        params = np.array([alpha, beta, alpha + beta])[term]
        # The variance term is a second-order correction for the spread of counts within a bin.
        log_rising = _log_rising_factorial(params, mean) + variance / (
            2 * (params + mean)
        )
        return np.where(term == 2, -log_rising, log_rising) @ weight / n_keywords

    def fit_at_strength(log_strength: float) -> tuple[float, float]:
        log_odds = _golden_section_search(
            lambda x: log_likelihood(*to_alpha_beta(x, log_strength)),
            -25,
            25,
            width=1e-7,
        )
        return to_alpha_beta(log_odds, log_strength)

    def profile_log_likelihood(log_strength: float) -> float:
        # Penalize prior strength, which would diverge if all keywords had the same conversion rate.
        return log_likelihood(*fit_at_strength(log_strength)) - 1e-5 * log_strength

    # Grid search first: the likelihood is unimodal in the mean but may be multimodal in strength.
    initial_guess = max(range(-10, 34, 2), key=profile_log_likelihood)
    return fit_at_strength(
        _golden_section_search(
            profile_log_likelihood, initial_guess - 2, initial_guess + 2, width=1e-2
        )
    )


def shrink_conversion_rates(
    history: DataFrame, low_cr: float = DEFAULT_RECOMMENDATION_THRESHOLDS.low_cr
) -> DataFrame:
    """Compute raw and smoothed conversion rates for clicked keywords and flag low smoothed rates."""
    keywords = checkpoint(
        get_latest_keyword_state(history)
        .selectExpr(*KEYWORD_KEY, "clicks", "coalesce(orders, 0) AS orders")
        .filter("clicks > 0 AND orders BETWEEN 0 AND clicks")
    )
    alpha, beta = fit_beta_prior(keywords)
    return (
        keywords.withColumns(
            {"raw_cr": expr("orders / clicks"), "alpha": lit(alpha), "beta": lit(beta)}
        )
        .withColumn("smoothed_cr", expr("(orders + alpha) / (clicks + alpha + beta)"))
        .withColumn("low_cr", col("smoothed_cr") < low_cr)
    )
