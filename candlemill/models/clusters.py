"""Cluster instruments by volatility, trading volume and share of positive returns.

K-means converges to a local optimum, and outliers make poor initializations common. Many restarts are therefore run
cheaply on a fixed-size grid that summarizes all instruments. Only the best result is refined on the full dataset.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.operators.snapshot import with_returns
from candlemill.scratch import freeze

FEATURES = ("typical_move", "log_volume", "up_share")

# The grid has 21 cells along each feature, narrow near the mean and wider in the tails.
_CELLS_PER_SIDE = 10
_CELL_WIDTH = 0.4

_NUM_RESTARTS = 32
_MAX_PASSES = 100
_CONVERGENCE_THRESHOLD = 0.005
_SEED = 0

_SCALED_FEATURES = tuple(f"z_{feature}" for feature in FEATURES)


def compute_instrument_features(prices: DataFrame, min_bars: int = 60) -> DataFrame:
    """Compute `FEATURES` for instruments with at least ``min_bars`` bars that have a return and positive volume."""
    return (
        with_returns(prices)
        .filter("simple_return IS NOT NULL AND volume > 0")
        .groupBy("stock_code")
        .agg(
            F.expr("count(*) AS bars"),
            F.expr("median(abs(simple_return)) AS typical_move"),
            F.expr("avg(ln(volume)) AS log_volume"),
            F.expr("count_if(simple_return > 0) / count(*) AS up_share"),
        )
        .filter(f"bars >= {min_bars}")
        .drop("bars")
    )


def cluster_instruments(features: DataFrame, count: int = 4) -> DataFrame:
    """Assign each instrument a zero-based ``cluster`` using k-means on its standardized `FEATURES`."""
    points = _standardize(freeze(features))
    cells, weights = _aggregate_grid_cells(points)
    if not len(cells):
        return points.selectExpr(*features.columns, "0 AS cluster")
    rng = np.random.default_rng(_SEED)
    runs = [_cluster_cells(cells, weights, count, rng) for _ in range(_NUM_RESTARTS)]
    _, centroids = min(runs, key=lambda run: run[0])
    nearest_sql = _nearest_centroid_sql(_refine_centroids(points, centroids))
    return points.selectExpr(*features.columns, f"{nearest_sql}.cluster AS cluster")


def _standardize(features: DataFrame) -> DataFrame:
    """Add the `_SCALED_FEATURES` z-scores. Features that are constant up to rounding error are set to 0."""
    stats = features.selectExpr(
        *[f"array(avg({name}), stddev_pop({name}))" for name in FEATURES]
    )
    z_score_exprs = [
        (
            f"({name} - {mean!r}D) / {stddev!r}D"
            if stddev and stddev > 1e-12 * abs(mean)
            else "0D"
        )
        for name, (mean, stddev) in zip(FEATURES, stats.first())
    ]
    return features.withColumns(dict(zip(_SCALED_FEATURES, map(F.expr, z_score_exprs))))


def _centroid_aggregates() -> list[Column]:
    return [
        F.expr(
            f"array({', '.join(f'avg({column})' for column in _SCALED_FEATURES)}) AS mean"
        ),
        F.expr("count(*) AS size"),
    ]


def _aggregate_grid_cells(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroid and point count of each non-empty grid cell."""
    bins_sql = ", ".join(
        f"int(greatest(least(rint(asinh({column}) / {_CELL_WIDTH}), {_CELLS_PER_SIDE}), -{_CELLS_PER_SIDE}))"
        for column in _SCALED_FEATURES
    )
    cells = sorted(
        points.groupBy(F.expr(f"array({bins_sql})"))
        .agg(*_centroid_aggregates())
        .collect()
    )
    return np.array([cell.mean for cell in cells]), np.array(
        [cell.size for cell in cells], float
    )


def _cluster_cells(
    cells: np.ndarray, weights: np.ndarray, count: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ once on the grid and return the cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    centroids, sampling_weights = np.empty((0, cells.shape[1])), weights
    for _ in range(count):
        sampling_weights = sampling_weights if sampling_weights.any() else weights
        centroids = np.vstack(
            [centroids, rng.choice(cells, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    labels = None
    for _ in range(_MAX_PASSES):
        labels, prev_labels = squared_distances(centroids).argmin(axis=1), labels
        if np.array_equal(labels, prev_labels):
            break
        for cluster in np.unique(labels):
            centroids[cluster] = np.average(
                cells, axis=0, weights=weights * (labels == cluster)
            )
    return weights @ squared_distances(centroids).min(axis=1), centroids


def _nearest_centroid_sql(centroids: np.ndarray) -> str:
    """Build SQL for a struct of the squared ``distance`` to the nearest centroid and its ``cluster``."""
    distance_exprs = [
        " + ".join(
            f"pow({column} - {value!r}D, 2)"
            for column, value in zip(_SCALED_FEATURES, centroid)
        )
        for centroid in centroids.tolist()
    ]
    candidates = [
        f"struct({expr} AS distance, {i} AS cluster)"
        for i, expr in enumerate(distance_exprs)
    ]
    return f"array_min(array({', '.join(candidates)}))"


def _refine_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm on all points until the fraction reassigned is at most `_CONVERGENCE_THRESHOLD`.

    An empty cluster is reinitialized at the point farthest from its assigned centroid.
    """
    prev_centroids = None
    for _ in range(_MAX_PASSES):
        prev_cluster_sql = (
            "-1"
            if prev_centroids is None
            else f"{_nearest_centroid_sql(prev_centroids)}.cluster"
        )
        clusters = (
            points.selectExpr(
                *_SCALED_FEATURES,
                f"{_nearest_centroid_sql(centroids)} AS nearest",
                f"{prev_cluster_sql} AS before",
            )
            .groupBy("nearest.cluster")
            .agg(
                *_centroid_aggregates(),
                F.expr("count_if(nearest.cluster != before) AS joined"),
                F.expr(
                    f"max(array(nearest.distance, {', '.join(_SCALED_FEATURES)})) AS farthest"
                ),
            )
            .collect()
        )
        if sum(row.joined for row in clusters) <= _CONVERGENCE_THRESHOLD * sum(
            row.size for row in clusters
        ):
            return prev_centroids
        prev_centroids = centroids
        centroids = centroids.copy()
        for row in clusters:
            centroids[row.cluster] = row.mean
        empty_clusters = set(range(len(centroids))) - {row.cluster for row in clusters}
        distance, *farthest_point = max(row.farthest for row in clusters)
        if empty_clusters and distance > 1e-24:
            prev_centroids, centroids[min(empty_clusters)] = None, farthest_point
    raise ArithmeticError(f"the clusters did not settle in {_MAX_PASSES} passes")
