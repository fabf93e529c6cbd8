"""Detect hotspots: arbitrarily shaped areas of high incident density."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id, struct

from beatbook.operators.components import connected_components, relabel
from beatbook.operators.counting import count_by_key, grand_total
from beatbook.plans.places.grid import (
    CELL_COLUMNS,
    assign_grid_cells,
    expand_by_offsets,
)
from beatbook.sources.tables import read_incidents
from beatbook.workspace import materialize_lookup, materialize

# Four of the eight neighbor offsets are enough to find each pair of adjacent cells exactly once.
_FORWARD_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def join_hot_cells(incidents: DataFrame) -> DataFrame:
    """Cluster cells with at least 1.5 times the mean count, returning each cell with its area.

    An area is a connected component of hot cells that share an edge or a corner. It is identified
    by its first cell in coordinate order.
    """
    cells = materialize(count_by_key(assign_grid_cells(incidents), *CELL_COLUMNS))
    cell_count = grand_total(cells, lit(1)).cast("decimal(19)")
    is_hot = 2 * col("total") * cell_count >= 3 * grand_total(cells, "total")
    hot_cells = materialize(
        cells.filter(is_hot).withColumn("area", monotonically_increasing_id())
    )
    edges = expand_by_offsets(
        hot_cells.select(*CELL_COLUMNS, col("area").alias("a")), _FORWARD_OFFSETS
    ).join(hot_cells.select(*CELL_COLUMNS, col("area").alias("b")), CELL_COLUMNS)
    labeled_cells = relabel(hot_cells, "area", connected_components(edges))
    first_cell = F.min(struct(*CELL_COLUMNS))
    area_stats = labeled_cells.groupBy("area").agg(
        first_cell["cell_x"].alias("area_x"),
        first_cell["cell_y"].alias("area_y"),
        count("*").alias("area_cells"),
        F.sum("total").alias("area_total"),
    )
    return labeled_cells.join(materialize_lookup(area_stats), "area").drop("area")


def hotspot_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotspots of any shape by clustering adjacent grid cells with high incident counts.

    Returns each hot cell of 200 by 200 metres with its ``total``, plus its area's first cell,
    ``area_cells`` and ``area_total``.
    """
    return join_hot_cells(read_incidents(spark, data_dir))
