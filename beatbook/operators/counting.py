"""Count and share aggregations. Partial aggregation before the shuffle avoids hot-key skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, struct, when

from beatbook.functions.arithmetic import rounded_ratio
from beatbook.workspace import materialize


def count_by_key(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count rows per key as ``total``. On a stream this is a running count."""
    return df.groupBy(*keys).agg(count("*").alias("total"))


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def sum_where(condition: Column, column: str) -> Column:
    """Sum ``column`` over the rows matching ``condition``, returning 0 if none of them match."""
    return F.sum(when(condition, col(column)).otherwise(0))


def grand_total(groups: DataFrame, measure: Column | str) -> Column:
    """Return the sum of ``measure`` across all groups as a scalar subquery."""
    return groups.agg(F.sum(measure)).scalar()


def share_of_total(df: DataFrame, key: str, condition: Column) -> DataFrame:
    """Return each key's matching row count (``total``) and its share of all input rows (``pct``).

    Keys with no rows matching ``condition`` are dropped. The input is scanned once.
    """
    counts = materialize(
        df.groupBy(key).agg(
            count_if(condition).alias("total"), count("*").alias("rows")
        )
    )
    pct = rounded_ratio(col("total"), grand_total(counts, "rows"))
    return counts.filter(col("total") > 0).select(key, "total", pct.alias("pct"))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate value counts to the non-null mode, breaking ties by the smallest value."""
    sort_key = struct((-col(count_col)).alias("rarity"), col(value_col).alias("value"))
    return F.min(when(isnotnull(value_col), sort_key))["value"]
