"""Weighted k-means that runs until the centres converge and no cluster is empty.

Spark's KMeans guarantees neither, so it is only used for initialisation. Points are sparse vectors:
``axes`` is a non-empty array of ascending indices and ``values`` holds the corresponding values.
Each iteration assigns all points in parallel and collects only per-cluster sums to the driver.
"""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    concat,
    desc,
    from_json,
    inline,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limit on k * dimensions: centres are sent to every task and their sums collected to the driver.
MAX_CENTRE_NUMBERS = 2_000_000
_INITIAL_PASSES = 8


class Clustering(NamedTuple):
    """K-means result. Points map to the nearest of ``centres``; ``means`` are the cluster means."""

    centres: np.ndarray
    means: np.ndarray
    cost: float


class _Vectors(NamedTuple):
    """A batch of sparse vectors stored as flattened arrays."""

    lengths: np.ndarray
    axes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, axes: pa.Array, values: pa.Array) -> "_Vectors":
        arrays = (axes.value_lengths(), axes.flatten(), values.flatten())
        return cls(*(array.to_numpy() for array in arrays))

    def squared_distances(self, centres: np.ndarray) -> np.ndarray:
        """Compute the squared Euclidean distance from each vector to each centre."""
        offsets = np.cumsum(self.lengths) - self.lengths
        coords = centres.T[self.axes]
        active_distances = np.add.reduceat(
            (coords - self.values[:, None]) ** 2, offsets
        )
        if len(self.axes) == len(offsets) * centres.shape[1]:
            return active_distances
        inactive_distances = (centres**2).sum(axis=1) - np.add.reduceat(
            coords**2, offsets
        )
        is_covered = np.add.reduceat(coords != 0, offsets, dtype=int) == (
            centres != 0
        ).sum(axis=1)
        return active_distances + np.where(
            is_covered, 0, inactive_distances.clip(min=0)
        )


def fit_kmeans(
    points: DataFrame,
    k: int,
    dimensions: int,
    *,
    tolerance: float = 0.005,
    seed: int = 0,
) -> Clustering:
    """Fit ``k`` clusters, at most one per point, to distinct points with a positive ``weight``.

    Stops when another update and assignment step would reduce the weighted sum of squared
    distances by at most the relative ``tolerance``. Centres are sorted by their coordinates.
    ``points`` is scanned once per iteration, so it should be materialized.
    """
    if k * dimensions > MAX_CENTRE_NUMBERS:
        raise ValueError(
            f"{k} centres of {dimensions} dimensions are too large for one machine"
        )
    k = points.limit(k).count()
    if k == 0:
        return Clustering(*np.empty((2, 0, dimensions)), 0.0)
    centres = _first_centres(points, k, dimensions, seed)
    previous = None
    while True:
        centres = centres[np.lexsort(centres.T[::-1])]
        weights, vector_sums, cost = _cluster_sums(points, centres)
        if previous is not None and previous.cost - cost <= tolerance * cost:
            return previous
        if np.count_nonzero(weights) == k:
            previous = Clustering(centres, vector_sums / weights[:, None], cost)
            centres = previous.means
        else:
            previous = None
            num_empty = k - int(np.count_nonzero(weights))
            centres = np.vstack(
                [
                    centres[weights > 0],
                    *_highest_cost_points(points, centres, num_empty),
                ]
            )


def nearest_centre(
    centres: np.ndarray, reference_centres: np.ndarray | None = None
) -> Column:
    """Return each point's nearest ``cluster`` (lowest index on ties) and ``squared_distance``.

    The distance is measured to the cluster's centre, or its row in ``reference_centres`` if given.
    """

    @arrow_udf("cluster long, squared_distance double")
    def assign(axes: pa.Array, values: pa.Array) -> pa.Array:
        vectors = _Vectors.of(axes, values)
        distances = vectors.squared_distances(centres)
        clusters = distances.argmin(axis=1)
        if reference_centres is not None:
            distances = vectors.squared_distances(reference_centres)
        assigned_dist = distances[np.arange(len(clusters)), clusters]
        return pa.StructArray.from_arrays(
            [clusters, assigned_dist], ["cluster", "squared_distance"]
        )

    return assign("axes", "values")


def _cluster_sums(
    points: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Compute each cluster's weight and weighted vector sum, plus the total cost, in one scan."""
    k, dimensions = centres.shape
    # Append weight and cost as two extra dimensions so the same aggregation sums them.
    axes = concat("axes", F.array(lit(dimensions), lit(dimensions + 1)))
    values = concat("values", F.array(lit(1.0), "nearest.squared_distance"))
    entries = arrays_zip(axes.alias("axis"), values.alias("value"))
    axis_sums = (
        points.withColumn("nearest", nearest_centre(centres))
        .select("nearest.cluster", "weight", inline(entries))
        .groupBy("cluster", "axis")
        .agg(F.sum(col("weight") * col("value")))
    )
    sums = np.zeros((k, dimensions + 2))
    for cluster, axis, total in axis_sums.collect():
        sums[cluster, axis] = total
    return sums[:, dimensions], sums[:, :dimensions], sums[:, -1].sum()


def _highest_cost_points(
    points: DataFrame, centres: np.ndarray, count: int
) -> list[np.ndarray]:
    """Return the points that contribute most to the cost, used to reseed empty clusters."""
    costs = points.withColumn(
        "cost", col("weight") * nearest_centre(centres)["squared_distance"]
    )
    top_rows = (
        costs.filter(col("cost") > 0)
        .orderBy(desc("cost"), "axes", "values")
        .take(count)
    )
    return [
        np.bincount(point["axes"], point["values"], centres.shape[1])
        for point in top_rows
    ]


def _first_centres(points: DataFrame, k: int, dimensions: int, seed: int) -> np.ndarray:
    """Initialise up to ``k`` centres by running Spark's weighted k-means|| on all points."""
    # Parsing JSON is the only built-in way to construct a sparse vector from array columns.
    sparse_vector = struct(
        lit(0).alias("type"),
        lit(dimensions).alias("size"),
        col("axes").alias("indices"),
        "values",
    )
    vector_json = to_json(struct(sparse_vector.alias("features")))
    features = from_json(vector_json, StructType().add("features", VectorUDT()))[
        "features"
    ]
    kmeans = KMeans(k=max(k, 2), weightCol="weight", seed=seed, maxIter=_INITIAL_PASSES)
    model = kmeans.fit(points.select(features.alias("features"), "weight"))
    return np.array(model.clusterCenters()[:k])
