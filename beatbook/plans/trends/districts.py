"""Hour-of-week profiles and daily incident trends per district.

Rows are pre-aggregated, so the data per district is bounded by the number of time buckets.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    hour,
    lead,
    lit,
    map_from_entries,
    row_number,
    sequence,
    stddev_pop,
    struct,
    try_divide,
    try_element_at,
    weekday,
    when,
    zeroifnull,
)

from beatbook.functions.arithmetic import floor_div, percentage
from beatbook.functions.times import day_of
from beatbook.operators.counting import count_by_key
from beatbook.operators.filters import drop_nulls
from beatbook.sources.tables import read_incidents

HOURS_PER_WEEK = 7 * 24
BASELINE_DAYS = 28


def profile_hour_of_week(incidents: DataFrame) -> DataFrame:
    """Compute counts and shares per district for all 168 hours of the week, starting on Monday."""
    hour_of_week = (weekday("occurred_at") * 24 + hour("occurred_at")).alias("slot")
    slot = col("slot")
    slot_counts = try_element_at("by_slot", col("slot"))
    total = zeroifnull(slot_counts["total"])
    return (
        drop_nulls(incidents, "occurred_at")
        .groupBy("district", hour_of_week)
        .agg(count("*").alias("total"), count_if("domestic").alias("domestic"))
        .withColumn("entry", struct(slot, struct("total", "domestic")))
        .groupBy("district")
        .agg(
            map_from_entries(collect_list("entry")).alias("by_slot"),
            F.sum("total").alias("district_total"),
        )
        .withColumn("slot", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1))))
        .select(
            "district",
            (floor_div(slot, 24) + 1).alias("weekday"),
            (slot % 24).cast("long").alias("hour"),
            total.alias("total"),
            zeroifnull(slot_counts["domestic"]).alias("domestic_total"),
            percentage(total, col("district_total")).alias("share_pct"),
        )
    )


def compute_daily_trend(incidents: DataFrame) -> DataFrame:
    """Build a gap-filled daily series per district, scored against the preceding 28 days.

    ``score`` is a z-score; it is null while the baseline is incomplete or has zero variance.
    """
    valid_incidents = drop_nulls(incidents, "occurred_at", "district")
    district_window = Window.partitionBy("district").orderBy("day")
    days_to_next = coalesce(datediff(lead("day").over(district_window), "day"), lit(1))
    daily_counts = (
        count_by_key(valid_incidents, "district", day_of("occurred_at").alias("day"))
        .withColumn("span", days_to_next)
        .withColumn("step", explode(sequence(lit(0), col("span") - 1)))
        .select(
            "district",
            date_add("day", col("step")).alias("day"),
            when(col("step") == 0, col("total")).otherwise(0).alias("total"),
        )
    )
    baseline_window = district_window.rowsBetween(-BASELINE_DAYS, -1)
    baseline = when(
        row_number().over(district_window) > BASELINE_DAYS,
        avg("total").over(baseline_window),
    )
    return daily_counts.select(
        "*",
        F.sum("total").over(district_window.rowsBetween(-6, 0)).alias("week_total"),
        baseline.alias("baseline"),
        try_divide(
            col("total") - baseline, stddev_pop("total").over(baseline_window)
        ).alias("score"),
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each district's incidents by weekday and hour, for shift planning.

    Returns ``district``, ``weekday`` (1 = Monday), ``hour``, ``total``, ``domestic_total`` and
    the hour's ``share_pct`` of the district total.
    """
    return profile_hour_of_week(read_incidents(spark, data_dir))


def district_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily series per district with a rolling 7-day total and an anomaly score.

    Returns ``district``, ``day``, ``total``, the ``week_total`` ending on that day, ``baseline``
    and ``score``. Days without incidents are zero-filled so that averages are not inflated.
    """
    return compute_daily_trend(read_incidents(spark, data_dir))
