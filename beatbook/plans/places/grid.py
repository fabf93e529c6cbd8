"""Helpers for a spatial grid of square cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, sequence, struct

from beatbook.functions.arithmetic import floor_div
from beatbook.operators.filters import filter_located

CELL_METRES = 200
CELL_COLUMNS = ["cell_x", "cell_y"]


def assign_grid_cells(incidents: DataFrame) -> DataFrame:
    """Keep the incidents that have a location and add their grid cell coordinates."""
    return filter_located(incidents).withColumns(
        {
            "cell_x": floor_div(col("x_coord"), CELL_METRES),
            "cell_y": floor_div(col("y_coord"), CELL_METRES),
        }
    )


def expand_by_offsets(
    cells: DataFrame, offsets: Sequence[tuple[int, int]]
) -> DataFrame:
    """Replicate each row once per ``(dx, dy)`` offset, shifting its cell by that offset."""
    x, y = map(col, CELL_COLUMNS)
    shifted_cells = (
        struct((x + dx).alias("cell_x"), (y + dy).alias("cell_y")) for dx, dy in offsets
    )
    return cells.select(
        *cells.drop(*CELL_COLUMNS).columns, inline(array(*shifted_cells))
    )


def expand_to_neighbors(cells: DataFrame, radius: Column) -> DataFrame:
    """Replicate each row to every cell within ``radius`` cells on both axes, including its own."""
    for name in CELL_COLUMNS:
        neighbor_range = sequence(col(name) - radius, col(name) + radius)
        cells = cells.withColumn(name, explode(neighbor_range))
    return cells
