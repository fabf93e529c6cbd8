"""Running sums and maxima over groups that are too large for one task.

A plain window shuffles an entire group to one task. This module uses a parallel prefix scan: it
splits the ordered rows into slices, scans each independently, then combines the result with the
aggregates of preceding slices. The only step that spans a whole group processes one row per slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, monotonically_increasing_id, zeroifnull

from beatbook.functions.arithmetic import floor_div
from beatbook.workspace import materialize

SLICE_COLUMN = "_slice"
SLICE_ROWS = 2**16


def slice_by_range(
    df: DataFrame, order_by: Sequence[Column | str], size: int = SLICE_ROWS
) -> DataFrame:
    """Sort rows and split them into slices of at most ``size`` rows, regardless of skew."""
    return slice_by_number(df.orderBy(*order_by), monotonically_increasing_id(), size)


def slice_by_number(
    df: DataFrame, row_index: Column, size: int = SLICE_ROWS
) -> DataFrame:
    """Split rows into slices of at most ``size`` by an integer index that is unique per group.

    The result is materialized because the scan reads it twice and needs stable slice assignments.
    """
    numbered = df.withColumn(SLICE_COLUMN, row_index)
    return materialize(
        numbered.withColumn(SLICE_COLUMN, floor_div(col(SLICE_COLUMN), size))
    )


def with_preceding_aggregates(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the named running sums and maxima within each group, excluding the current row.

    For a group's first row, sums are 0 and maxima are null. The input must come from
    :func:`slice_by_range` or :func:`slice_by_number`, using the same sort order. The grouping keys
    must not be null.
    """
    sums, maxima = sums or {}, maxima or {}
    measures = {name: (F.sum, expr) for name, expr in sums.items()}
    measures |= {name: (F.max, expr) for name, expr in maxima.items()}
    carry_cols = {name: f"_carried_{name}" for name in measures}
    slice_key = [SLICE_COLUMN, *keys]
    frame = (Window.unboundedPreceding, -1)
    slice_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN).rowsBetween(*frame)
    row_window = Window.partitionBy(*slice_key).orderBy(*order_by).rowsBetween(*frame)

    slice_aggs = sliced.groupBy(*slice_key).agg(
        *(agg_fn(expr).alias(name) for name, (agg_fn, expr) in measures.items())
    )
    carries = slice_aggs.withColumns(
        {
            carry_cols[name]: agg_fn(name).over(slice_window)
            for name, (agg_fn, _) in measures.items()
        }
    ).drop(*measures)
    local_aggs = sliced.withColumns(
        {
            name: agg_fn(expr).over(row_window)
            for name, (agg_fn, expr) in measures.items()
        }
    )
    combined = {name: zeroifnull(name) + zeroifnull(carry_cols[name]) for name in sums}
    combined |= {name: greatest(name, carry_cols[name]) for name in maxima}
    return (
        local_aggs.join(carries, slice_key)
        .withColumns(combined)
        .drop(SLICE_COLUMN, *carry_cols.values())
    )
