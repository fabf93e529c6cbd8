"""Nowcast recent daily incident counts, which are understated because of reporting lag.

Estimates use only reports filed on or before ``as_of``. The chain-ladder method derives the
fraction of a day's incidents filed within each lag from historical data. The Cape Cod method then
estimates the unreported remainder from the district's recent daily rate.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    explode,
    greatest,
    least,
    lit,
    product,
    sequence,
    try_divide,
    zeroifnull,
)

from beatbook.operators.counting import count_by_key, sum_where, sum_columns
from beatbook.operators.periods import find_last_active_day
from beatbook.operators.versions import get_first_versions
from beatbook.sources.tables import read_incidents
from beatbook.workspace import materialize


def nowcast_districts(
    incidents: DataFrame, as_of: date | None = None, days: int = 14
) -> DataFrame:
    """Return the ``filed`` incident count and nowcast ``estimate`` per district and recent day.

    ``completeness`` is the fraction expected to have been filed; ``actual`` also includes filings
    after ``as_of``. Each incident is counted once, using the date and district of its first
    version. ``as_of`` defaults to the last active day by occurrence date.
    """
    age = col("age")
    lag = col("lag")
    day = col("occurred_at").cast("date")
    as_of = as_of or find_last_active_day(count_by_key(incidents, day.alias("day")))
    filing_lags = get_first_versions(incidents).select(
        "district",
        datediff(lit(as_of), day).alias("age"),
        greatest(datediff(col("updated_at").cast("date"), day), lit(0)).alias("lag"),
    )
    counts = materialize(
        count_by_key(filing_lags.filter(age >= 0), "district", age, lag)
    )
    observed = counts.filter(lag <= age)

    ages = explode(sequence(lit(0), lit(days - 1))).alias("age")
    day_spine = counts.select("district").distinct().select("*", ages)
    recent_counts = (
        counts.filter(age < days)
        .unionByName(day_spine, allowMissingColumns=True)
        .groupBy("district", age)
        .agg(
            sum_where(lag <= age, "total").alias("filed"),
            zeroifnull(F.sum("total")).alias("actual"),
        )
        .join(_estimate_completeness(observed, days), "age", "left")
        .fillna({"completeness": 1.0})
    )
    window = Window.partitionBy("district")
    daily_rate = try_divide(
        F.sum("filed").over(window), F.sum("completeness").over(window)
    )
    unreported = (1 - col("completeness")) * zeroifnull(daily_rate)
    return recent_counts.select(
        "district",
        date_sub(lit(as_of), age).alias("day"),
        "filed",
        "completeness",
        (col("filed") + unreported).alias("estimate"),
        "actual",
    )


def late_filing_nowcast(
    spark: SparkSession, data_dir: str, *, as_of: str | None = None
) -> DataFrame:
    """Nowcast each district's daily counts for the last two weeks from reports filed by ``as_of``.

    Returns ``district``, ``day``, ``filed``, ``completeness``, ``estimate`` and ``actual``.
    """
    cutoff_date = date.fromisoformat(as_of) if as_of else None
    return nowcast_districts(read_incidents(spark, data_dir), cutoff_date)


def _estimate_completeness(observed: DataFrame, days: int) -> DataFrame:
    """Estimate the fraction of a day's incidents filed by each ``age`` below ``days``.

    Lags are right-truncated: lag L is only observable for incidents at least L days old. Among
    those, compute count(lag < L) / count(lag <= L). Completeness is the product of these ratios
    over all L > age. The unpartitioned window has one row per lag, so the date range bounds it.
    """
    total, lag = col("total"), col("lag")
    risk_set_entries = observed.select(
        lag, total.alias("filed"), total.alias("comparable")
    )
    risk_set_exits = observed.select(
        (col("age") + 1).alias("lag"), (-total).alias("comparable")
    )
    risk_set_size = F.sum("comparable").over(Window.orderBy(lag))
    return (
        risk_set_entries.unionByName(risk_set_exits, allowMissingColumns=True)
        .groupBy(lag)
        .agg(*sum_columns("filed", "comparable"))
        .withColumn("sooner", 1 - try_divide("filed", risk_set_size))
        .filter(lag > 0)
        .withColumn("age", explode(sequence(lit(0), least(lag, lit(days)) - 1)))
        .groupBy("age")
        .agg(product("sooner").alias("completeness"))
    )
