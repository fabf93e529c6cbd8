"""Sort orders, top-k selection and ranking. Strings sort by code point and nulls sort last."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from beatbook.operators.running import slice_by_range, with_preceding_aggregates


def order_by_measure(measure: str, key: str) -> list[Column]:
    """Return a descending sort order on ``measure``, with ``key`` as the tiebreaker."""
    return [desc(measure), asc_nulls_last(key)]


def order_by_key(key: Column | str) -> list[Column]:
    """Return an ascending sort order on ``key``."""
    return [asc_nulls_last(key)]


def top_k(
    df: DataFrame, order_by: Sequence[Column], k: int, *, skip: int = 0
) -> DataFrame:
    """Return the top ``k`` rows after an offset of ``skip``, with ``rank`` starting at 1.

    Each task emits only its local top rows, and only the final ``k`` are numbered.
    """
    page = (
        df.orderBy(*order_by)
        .offset(skip)
        .limit(k)
        .coalesce(1)
        .sortWithinPartitions(*order_by)
    )
    return page.withColumn("rank", monotonically_increasing_id() + 1)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    *,
    rank: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank.

    Spark also applies the limit before the shuffle (``WindowGroupLimit`` in the plan), so each
    task shuffles at most ``k`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn(rank, row_number).filter(col(rank) <= k)
    return top_rows.withColumn(rank, col(rank).cast("long"))


def with_shared_rank(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Add a competition ``rank``: 1 plus the number of rows in the group with a higher count.

    The window runs over distinct counts rather than input rows. Counts that sum to N have at
    most sqrt(2N) + 1 distinct values. The grouping keys must not be null.
    """
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(desc(count_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        df.groupBy(*keys, count_col)
        .agg(count("*").alias("holders"))
        .select(
            *keys,
            count_col,
            (zeroifnull(F.sum("holders").over(preceding)) + 1).alias("rank")
        )
    )
    return df.join(ranks, [*keys, count_col])


def rank_rows(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a global 1-based ``rank``, computed in parallel. The sort order must have no ties."""
    ranked = with_preceding_aggregates(
        slice_by_range(df, order_by), [], order_by, sums={"rank": lit(1)}
    )
    return ranked.withColumn("rank", col("rank") + 1)
