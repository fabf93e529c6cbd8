"""Common row filters. All of them are pushed down to the Parquet scan."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from beatbook.functions.values import is_true_or_null


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.filter(reduce(and_, map(isnotnull, columns)))


def filter_qualifying(incidents: DataFrame) -> DataFrame:
    """Keep incidents that count towards a block's danger ranking: ``arrest`` is true or null."""
    return incidents.filter(is_true_or_null("arrest"))


def has_location() -> Column:
    """Check whether an incident has coordinates; (0, 0) is a sentinel for an unknown location."""
    x, y = col("x_coord"), col("y_coord")
    return x.isNotNull() & y.isNotNull() & ((x != 0) | (y != 0))


def filter_located(incidents: DataFrame) -> DataFrame:
    """Keep incidents with a known location."""
    return incidents.filter(has_location())
