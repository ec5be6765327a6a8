"""Segment keywords by performance using k-means on log-scaled metrics.

MLlib initializes k-means by sampling within partitions, so its clusters depend on the file layout.
This module initializes centroids from a coarse grid aggregated over all keywords instead. That is
deterministic, and close enough to convergence that only one or two more passes are needed.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, struct

from bidloom.operators.latest import get_latest_keyword_state
from bidloom.runtime import checkpoint
from bidloom.schema import KEYWORD_KEY, METRICS

# With five features the grid has at most 9^5 cells, regardless of the number of keywords.
_GRID_STEPS = 8
_RESTARTS = 5
_MAX_ITERATIONS = 50
_CONVERGENCE_FRACTION = 0.99


def _squared_distances_sql(centroids: np.ndarray) -> str:
    """Build SQL for an array of a keyword's squared distances to each centroid."""
    distance_exprs = (
        " + ".join(
            f"({name} - {x!r}D) * ({name} - {x!r}D)"
            for name, x in zip(METRICS, centroid)
        )
        for centroid in centroids.tolist()
    )
    return f"array({', '.join(distance_exprs)})"


def _with_nearest_centroid(
    points: DataFrame, centroids: np.ndarray, output_col: str
) -> DataFrame:
    nearest_index = expr("int(array_position(gaps, array_min(gaps))) - 1")
    with_distances = points.withColumn("gaps", expr(_squared_distances_sql(centroids)))
    return with_distances.withColumn(output_col, nearest_index).drop("gaps")


def _feature_mean_aggs() -> list[Column]:
    """Return feature mean aggregates, rounded so that summation order does not affect them."""
    return [expr(f"round(avg({name}), 10) AS {name}") for name in METRICS]


def _cluster_cells(
    cells: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[float, list]:
    """Run weighted k-means++ on the grid cells and return the cost and centroids."""
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: list) -> np.ndarray:
        return ((cells[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    centroids, sampling_weights = [], weights
    while len(centroids) < k and sampling_weights.sum() > 0:
        centroids.append(
            cells[
                rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
            ].tolist()
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    for _ in range(_MAX_ITERATIONS):
        assignments = squared_distances(centroids).argmin(axis=1)
        masks = (assignments == segment for segment in np.unique(assignments))
        old_centroids, centroids = centroids, [
            np.average(cells[m], 0, weights[m]).tolist() for m in masks
        ]
        if centroids == old_centroids:
            break
    return weights @ squared_distances(centroids).min(axis=1), sorted(centroids)


def _init_centroids(points: DataFrame, k: int) -> np.ndarray:
    """Return up to `k` initial centroids."""
    max_values = points.select(*(F.max(name) for name in METRICS)).first()
    bin_cols = (
        floor(col(m) * (_GRID_STEPS / max_val))
        for m, max_val in zip(METRICS, max_values)
        if max_val
    )
    grid = points.groupBy(*bin_cols).agg(
        *_feature_mean_aggs(), expr("count(*) AS size")
    )
    cells = np.array(sorted(grid.select(*METRICS, "size").collect()))
    trials = (
        _cluster_cells(cells[:, :-1], cells[:, -1], k, seed)
        for seed in range(_RESTARTS)
    )
    return np.array(min(trials)[1])


def _add_farthest_centroids(
    points: DataFrame, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Add the farthest point as a centroid until there are `k` or every point is a centroid."""
    while len(centroids) < k:
        min_distance = expr(f"array_min({_squared_distances_sql(centroids)})")
        distance, *features = points.select(
            F.max(struct(min_distance, *METRICS))
        ).first()[0]
        if distance < 1e-18:
            break
        centroids = np.vstack([centroids, features])
    return centroids


def _run_lloyd_iteration(
    points: DataFrame, old_centroids: np.ndarray, new_centroids: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return segment means under the new centroids and the fraction of unchanged assignments."""
    segments = sorted(
        _with_nearest_centroid(
            _with_nearest_centroid(points, old_centroids, "before"),
            new_centroids,
            "segment",
        )
        .groupBy("segment")
        .agg(
            expr("count(*) AS size"),
            expr("count_if(segment = before) AS kept"),
            *_feature_mean_aggs(),
        )
        .collect()
    )
    means = np.array([[segment[name] for name in METRICS] for segment in segments])
    return means, sum(s.kept for s in segments) / sum(s.size for s in segments)


def fit_segments(points: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Fit k-means and return the centroids used for assignment and the resulting segment means.

    Lloyd's algorithm runs until nearly all points are also nearest to their own segment's mean.
    """
    centroids = means = _init_centroids(points, k)
    for iteration in range(_MAX_ITERATIONS):
        has_empty_segment = len(means) < len(centroids)
        if iteration == 0 or has_empty_segment:
            centroids = _add_farthest_centroids(points, means, k)
            means, _ = _run_lloyd_iteration(points, centroids, centroids)
            continue
        next_means, unchanged_fraction = _run_lloyd_iteration(points, centroids, means)
        if unchanged_fraction >= _CONVERGENCE_FRACTION:
            return centroids, means
        centroids, means = means, next_means
    raise RuntimeError(f"The segments did not settle in {_MAX_ITERATIONS} passes.")


def segment_keywords(history: DataFrame, centroids_path: str, k: int = 6) -> DataFrame:
    """Return each clicked keyword's segment and distance to its mean; save the segment means."""
    points = checkpoint(
        get_latest_keyword_state(history)
        .filter("impressions > 0 AND clicks > 0")
        .selectExpr(
            *KEYWORD_KEY, *(f"log1p(greatest({name}, 0)) AS {name}" for name in METRICS)
        )
    )
    origin = np.zeros((1, len(METRICS)))
    centroids, means = (origin, origin) if points.isEmpty() else fit_segments(points, k)
    assignments = _with_nearest_centroid(points, centroids, "segment")
    summary = assignments.groupBy("segment").agg(
        expr("count(*) AS n_keywords"), *_feature_mean_aggs()
    )
    summary.withColumnsRenamed({m: f"log_{m}" for m in METRICS}).write.parquet(
        centroids_path
    )
    distance = f"sqrt({_squared_distances_sql(means)}[segment]) AS distance"
    return assignments.selectExpr(*KEYWORD_KEY, "segment", distance)
