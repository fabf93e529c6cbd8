"""Find the effective end date of the data, for jobs that report trailing or to-date periods."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, median, unix_date

from beatbook.operators.counting import sum_columns

_DAYS_PER_WEEK = 7
# Weeks below this fraction of the median weekly count are assumed to contain only misdated rows.
_MIN_VOLUME_RATIO = 0.1


def find_last_active_day(daily_counts: DataFrame) -> date | None:
    """Return the latest ``day`` whose trailing 7-day ``total`` meets the volume threshold.

    An incomplete final day still qualifies, but a few future-dated outliers do not. Returns None
    for empty input. The unpartitioned window is bounded to one row per calendar day.
    """
    trailing_week = Window.orderBy(unix_date("day")).rangeBetween(1 - _DAYS_PER_WEEK, 0)
    totals = (
        daily_counts.filter(isnotnull("day"))
        .groupBy("day")
        .agg(*sum_columns("total"))
        .withColumn("week", F.sum("total").over(trailing_week))
        .withColumn("usual", median("week").over(Window.partitionBy()))
    )
    return (
        totals.filter(col("week") >= _MIN_VOLUME_RATIO * col("usual"))
        .agg(F.max("day"))
        .first()[0]
    )
