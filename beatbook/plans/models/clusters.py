"""K-means clustering of blocks by incident type distribution and of incidents by location."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
)

from beatbook.operators.counting import count_by_key, sum_columns
from beatbook.operators.filters import filter_located, drop_nulls
from beatbook.operators.kmeans import fit_kmeans, nearest_centre
from beatbook.operators.ranking import order_by_key, rank_rows
from beatbook.sources.tables import read_incidents
from beatbook.workspace import materialize_lookup, materialize, resolve_output_folder


def cluster_blocks_by_type_share(
    incidents: DataFrame, centroids_path: str, k: int = 5
) -> DataFrame:
    """Assign each block a ``cluster`` by its type shares, with its ``distance`` to the centroid.

    Blocks are weighted by incident count, so a centroid is the pooled type distribution of its
    blocks. The centroids are saved as ``cluster``, ``primary_type`` and ``share``.
    """
    valid_incidents = drop_nulls(incidents, "block", "primary_type")
    counts = materialize(count_by_key(valid_incidents, "block", "primary_type"))
    ranked_types = rank_rows(
        counts.select("primary_type").distinct(), order_by_key("primary_type")
    )
    type_indices = materialize_lookup(
        ranked_types.select("primary_type", (col("rank") - 1).cast("int").alias("axis"))
    )
    block_vectors = materialize(
        counts.join(type_indices, "primary_type")
        .groupBy("block")
        .agg(
            *sum_columns("total"),
            sort_array(collect_list(struct("axis", "total"))).alias("mix"),
        )
        .select(
            "block",
            "total",
            col("mix.axis").alias("axes"),
            transform("mix.total", lambda count: count / col("total")).alias("values"),
        )
    )
    weighted_vectors = materialize(
        block_vectors.groupBy("axes", "values").agg(F.sum("total").alias("weight"))
    )
    model = fit_kmeans(weighted_vectors, k, type_indices.count())
    _get_centroid_shares(model.means, type_indices).write.parquet(centroids_path)
    return block_vectors.withColumn(
        "own", nearest_centre(model.centres, model.means)
    ).select(
        "block", "total", "own.cluster", sqrt("own.squared_distance").alias("distance")
    )


def cluster_locations(incidents: DataFrame, k: int = 20) -> DataFrame:
    """Return ``k`` location centroids, numbered from west to east, with their incident counts."""
    coordinates = [
        col(name).cast("double").alias(name) for name in ("x_coord", "y_coord")
    ]
    weighted_points = materialize(
        count_by_key(filter_located(incidents), *coordinates).select(
            lit([0, 1]).alias("axes"),
            array("x_coord", "y_coord").alias("values"),
            col("total").alias("weight"),
        )
    )
    centroids = fit_kmeans(weighted_points, k, dimensions=2).centres
    cluster = col("cluster")
    weight = col("weight")
    center_x, center_y = (
        get(lit(axis.tolist()).cast("array<double>"), cluster.cast("int"))
        for axis in centroids.T
    )
    return (
        weighted_points.withColumn("own", nearest_centre(centroids))
        .groupBy("own.cluster")
        .agg(
            F.sum(weight).alias("total"),
            F.sum(weight * col("own.squared_distance")).alias("cost"),
        )
        .select(
            (cluster + 1).alias("center_no"),
            center_x.alias("center_x"),
            center_y.alias("center_y"),
            "total",
            (col("cost") / col("total")).alias("mean_squared_distance"),
        )
    )


def block_mix_clusters(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Group blocks into five clusters by type distribution and save ``block_mix_centres``.

    Blocks in the same cluster call for similar interventions, regardless of size. Returns
    ``block``, ``total``, ``cluster`` and ``distance``.
    """
    centroids_path = f"{resolve_output_folder(spark, output_root)}/block_mix_centres"
    return cluster_blocks_by_type_share(read_incidents(spark, data_dir), centroids_path)


def incident_location_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster incident locations around twenty centroids, for example to place patrol posts.

    Returns ``center_no``, ``center_x``, ``center_y``, and the ``total`` and
    ``mean_squared_distance`` of the rows assigned to each centroid.
    """
    return cluster_locations(read_incidents(spark, data_dir))


def _get_centroid_shares(means: np.ndarray, type_indices: DataFrame) -> DataFrame:
    cluster_ids, feature_indices = np.nonzero(means)
    entries = pa.table(
        {
            "cluster": cluster_ids,
            "axis": feature_indices,
            "share": means[cluster_ids, feature_indices],
        }
    )
    shares = type_indices.sparkSession.createDataFrame(entries)
    return shares.join(type_indices, "axis").select("cluster", "primary_type", "share")
