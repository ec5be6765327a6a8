"""Score document quality from text features and site priors using hierarchical empirical Bayes.

Each host's rate of good documents has a beta prior centered on the corpus rate, and each path's
rate has one centered on its host's rate. The prior strengths are estimated from the corpus.
A document's prior is its path's posterior rate, which is then updated with classifier evidence.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    try_parse_url,
    xxhash64,
)

from bidloom.llm import text_statistics
from bidloom.llm.arrays import flat
from bidloom.llm.frames import Columns, map_slices, make_text_udf, anti_join
from bidloom.llm.sampling import sample_per_class
from bidloom.operators.joins import broadcast_if_small, lookup
from bidloom.runtime import checkpoint

_SITE_COLUMNS = ["host", "path"]
_KNOT_QUANTILES = (0, 0.25, 0.5, 0.75, 0.9)
# Bounds on prior strength, as a pseudo-count of documents.
_MIN_STRENGTH, _MAX_STRENGTH = 1.0, 1e6


def _build_spline_basis(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Build a linear spline basis: an intercept plus 0-to-1 ramps between each feature's knots."""
    low = knots[:-1, None]
    width = np.diff(knots, axis=0)[:, None]
    ramps = np.clip(features - low, 0, width) / np.maximum(width, 1e-9)
    return np.hstack([np.ones((len(features), 1)), *ramps])


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = features.T * (probs * (1 - probs)) @ features + ridge * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, features.T @ (targets - probs) - ridge * weights
        )
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return weights


@dataclass(frozen=True)
class TextClassifier:
    """An additive logistic model over `text_statistics` features, with the positive label rate."""

    knots: np.ndarray
    weights: np.ndarray
    base_rate: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        texts_per_class: int = 1000,
        ridge: float = 1.0,
    ) -> "TextClassifier":
        """Train on at most `texts_per_class` documents per `quality` class (0 or 1) in `labels`.

        Other labels are ignored. If either class has no examples, every text gets zero evidence.
        """
        valid_labels = labels.selectExpr("doc_id", "int(quality) AS label").filter(
            "label IN (0, 1)"
        )
        base_rate = valid_labels.selectExpr(
            "(count_if(label = 1) + 1) / (count(*) + 2)"
        ).first()[0]

        def extract_features(batch: pa.RecordBatch) -> Columns:
            return {
                "good": batch["label"],
                "row": list(text_statistics.compute_text_features(batch["text"])),
            }

        sample_df = sample_per_class(docs, valid_labels, texts_per_class)
        examples = map_slices(
            sample_df, extract_features, "good int, row array<double>"
        ).toArrow()
        targets = examples["good"].to_numpy()
        n_features = len(text_statistics.FEATURE_NAMES)
        if len(set(targets)) < 2:
            return cls(np.zeros((1, n_features)), np.zeros(1), base_rate)

        features = flat(examples["row"])[0].reshape(-1, n_features)
        knots = np.quantile(features, [*_KNOT_QUANTILES, 1], axis=0)
        weights = _fit_logistic_regression(
            _build_spline_basis(features, knots), targets, ridge
        )
        # Subtract the sample's prior log-odds so the model outputs a log-likelihood ratio.
        weights[0] -= np.log(targets.mean() / (1 - targets.mean()))
        return cls(knots, weights, base_rate)

    def _evidence(self, texts: pa.Array) -> Columns:
        return {
            "evidence": _build_spline_basis(
                text_statistics.compute_text_features(texts), self.knots
            )
            @ self.weights
        }

    def evidence(self, text_col: str) -> Column:
        """Return each text's log-likelihood ratio of good versus bad quality."""
        return make_text_udf(self._evidence, "evidence double")(text_col)["evidence"]


def parse_site(url_col: str) -> tuple[Column, Column]:
    """Extract each URL's host (without `www.`) and top-level directory, or nulls if malformed."""
    host, path = (try_parse_url(url_col, lit(part)) for part in ("HOST", "PATH"))
    return regexp_replace(lower(host), r"^www\.", ""), regexp_extract(
        path, "^/([^/]*)/", 1
    )


def _bayes_update(prior: Column, evidence: Column) -> Column:
    """Return the posterior probability given a prior and a log-likelihood ratio."""
    return prior / (prior + (1 - prior) * exp(-evidence))


def _estimate_prior_strength(
    group_stats: DataFrame, parent_keys: Sequence[str]
) -> float:
    """Estimate the strength, in documents, of a parent's rate as the prior for its groups.

    Uses the ANOVA estimator: given an intraclass correlation r, the beta prior has strength
    1 / r - 1. `group_stats` holds each group's document count `n` and expected `good` count.
    """
    parent_stats = group_stats.groupBy(*parent_keys).agg(
        expr(
            "sum(good * good / n) - sum(good) * sum(good) / sum(n) AS squares_between"
        ),
        expr("sum(good - good * good / n) AS squares_within"),
        expr("count(*) - 1 AS freedom_between"),
        expr("sum(n - 1) AS freedom_within"),
        expr("sum(n) - sum(double(n) * n) / sum(n) AS weight"),
    )
    totals = parent_stats.select(
        *(F.sum(name) for name in parent_stats.columns[len(parent_keys) :])
    ).first()
    ss_between, ss_within, dof_between, dof_within, weight = totals
    if not weight or not dof_between or not dof_within:
        return _MAX_STRENGTH
    var_within = ss_within / dof_within
    var_between = (ss_between - dof_between * var_within) / weight
    if var_between * _MAX_STRENGTH <= var_within:
        return _MAX_STRENGTH
    return max(var_within / var_between, _MIN_STRENGTH)


def pool_evidence(df: DataFrame, base_rate: float) -> DataFrame:
    """Add `host_prior`, `path_prior` and posterior `quality`, given `host`, `path` and `evidence`.

    Each document contributes its probability of being good under `base_rate` to its host and path.
    Priors are leave-one-out, so a path's only document gets the host rate and a host's only
    document gets the corpus rate. A null host or path forms its own group.
    """
    doc_prob = _bayes_update(lit(base_rate), col("evidence"))
    path_stats = checkpoint(
        df.groupBy(_SITE_COLUMNS).agg(
            count("*").alias("n"), F.sum(doc_prob).alias("good")
        )
    )
    host_stats = path_stats.groupBy("host").agg(
        F.sum("n").alias("n"), F.sum("good").alias("good")
    )
    corpus_rate = host_stats.selectExpr(
        "coalesce((sum(good) + 1) / (sum(n) + 2), 0.5D)"
    ).first()[0]

    def shrink_rate(level: str, prior_mean: Column, strength: float) -> Column:
        leave_one_out_good = greatest(col(f"{level}_good") - doc_prob, lit(0.0))
        rate = (strength * prior_mean + leave_one_out_good) / (
            strength + col(f"{level}_n") - 1
        )
        return least(rate, lit(1.0))

    site_stats = lookup(
        path_stats.selectExpr(*_SITE_COLUMNS, "n AS path_n", "good AS path_good"),
        host_stats.selectExpr("host", "n AS host_n", "good AS host_good"),
        ["host"],
        nulls_match=True,
    )
    return (
        lookup(df, broadcast_if_small(site_stats), _SITE_COLUMNS, nulls_match=True)
        .withColumn(
            "host_prior",
            shrink_rate(
                "host", lit(corpus_rate), _estimate_prior_strength(host_stats, [])
            ),
        )
        .withColumn(
            "path_prior",
            shrink_rate(
                "path",
                col("host_prior"),
                _estimate_prior_strength(path_stats, ["host"]),
            ),
        )
        .withColumn("quality", _bayes_update(col("path_prior"), col("evidence")))
        .drop("host_n", "host_good", "path_n", "path_good")
    )


def _row_key(host: Column, path: Column) -> Column:
    """Build a join key for rows with a duplicate or null `doc_id`. Equal keys score the same."""
    return xxhash64("text", host.isNull(), host, path).alias("row_key")


def _score_rows(
    docs: DataFrame, classifier: TextClassifier, host: Column, path: Column
) -> DataFrame:
    evidence_df = docs.select(
        "doc_id",
        _row_key(host, path),
        host.cast("string").alias("host"),
        path.cast("string").alias("path"),
        classifier.evidence("text").alias("evidence"),
    )
    return pool_evidence(checkpoint(evidence_df), classifier.base_rate)


def score_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's `doc_id`, site, `evidence`, priors, `quality` score and `keep` flag.

    `host` and `path` are expressions over `docs`, such as those from `parse_site`. Duplicate rows
    and rows with a null ID are counted and scored like any other. No text is shuffled.
    """
    scored_df = _score_rows(docs, classifier, host, path).drop("row_key")
    return scored_df.withColumn("keep", col("quality") >= threshold)


def filter_by_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that `score_quality` would keep, with all their original columns."""
    rejected_df = _score_rows(docs, classifier, host, path).filter(
        col("quality") < threshold
    )
    keyed_df = docs.select("doc_id", _row_key(host, path), struct("*").alias("row"))
    return anti_join(keyed_df, rejected_df, ["doc_id", "row_key"]).select("row.*")
