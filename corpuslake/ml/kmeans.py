"""Spark ML k-means with multiple random initializations."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, array_position, expr

from corpuslake.ml.classifiers import repartition_for_training
from corpuslake.operators.frequency import count_by
from corpuslake.operators.sampling import DEFAULT_SEED
from corpuslake.runtime import cached, materialize, run_concurrently


def fit_centers(
    points: DataFrame, k: int, starts: int, max_iterations: int = 1000
) -> np.ndarray:
    """Run k-means ``starts`` times and return the ``k`` centers, one per row, with the lowest total squared distance.

    Each run is initialized with random distinct values of the array column ``point``. Duplicate points are
    aggregated into one weighted row. Raises if the best run does not converge within ``max_iterations``.
    """
    point_counts = materialize(count_by(points, "point"))
    if not (first_row := point_counts.first()):
        return np.zeros((0, 0))
    repartitioned = repartition_for_training(
        point_counts, "point", k * len(first_row.point)
    )
    train_df = repartitioned.select(array_to_vector("point").alias("features"), "n")
    make_estimator = partial(
        KMeans, k=k, initMode="random", weightCol="n", maxIter=max_iterations
    )
    with cached(train_df):
        runs = {
            run: partial(make_estimator(seed=DEFAULT_SEED + run).fit, train_df)
            for run in range(starts)
        }
        best = min(
            run_concurrently(points.sparkSession, runs).values(),
            key=lambda model: model.summary.trainingCost,
        )
    if best.summary.numIter >= max_iterations:
        raise RuntimeError(f"k-means has not settled in {max_iterations} iterations")
    return np.array(best.clusterCenters())


def nearest_center(centers: np.ndarray) -> Column:
    """Return the 1-based index of the center nearest to ``point``."""
    distance_exprs = (
        " + ".join(f"pow(point[{axis}] - ({x!r}D), 2)" for axis, x in enumerate(center))
        for center in centers.tolist()
    )
    squared_distances = expr(f"array({', '.join(distance_exprs) or '0D'})")
    return array_position(squared_distances, array_min(squared_distances)).cast("int")
