"""Counts and shares by year, type, district and location category, without deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    grouping_id,
    map_from_entries,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from beatbook.functions.arithmetic import percentage, rounded_ratio, true_ratio
from beatbook.functions.times import year_of
from beatbook.functions.values import is_true_or_null
from beatbook.operators.counting import count_by_key, sum_columns
from beatbook.operators.filters import drop_nulls
from beatbook.operators.ranking import with_shared_rank
from beatbook.sources.tables import read_incidents
from beatbook.workspace import materialize


def build_cube(incidents: DataFrame) -> DataFrame:
    """Build a cube with all subtotals over year, type and district.

    ``rolled_up`` is the grouping id bitmask: 4 for year, 2 for type and 1 for district. The input
    is pre-aggregated at the finest grain so the cube does not expand every raw row eight times.
    """
    year = year_of("occurred_at").alias("year")
    base_counts = incidents.groupBy(year, "primary_type", "district").agg(
        count("*").alias("total"),
        count_if(is_true_or_null("arrest")).alias("qualifying"),
        count_if("domestic").alias("domestic"),
        count("domestic").alias("flagged"),
    )
    cube = base_counts.cube("year", "primary_type", "district").agg(
        grouping_id().cast("long").alias("rolled_up"),
        *sum_columns("total", "qualifying"),
        rounded_ratio(F.sum("domestic"), F.sum("flagged")).alias("domestic_pct"),
    )
    return cube.select(
        "rolled_up",
        "year",
        "primary_type",
        "district",
        "total",
        "qualifying",
        "domestic_pct",
    )


def compute_type_trends(incidents: DataFrame) -> DataFrame:
    """Compute the count, share, rank and year-over-year change for every type and year."""
    dated_incidents = drop_nulls(incidents, "occurred_at")
    counts = materialize(
        count_by_key(
            dated_incidents, year_of("occurred_at").alias("year"), "primary_type"
        )
    )
    # These maps hold one entry per calendar year, regardless of data volume.
    counts_by_year = map_from_entries(collect_list(struct("year", "total")))
    year_totals = (
        counts.groupBy("year").agg(*sum_columns("total")).agg(counts_by_year).scalar()
    )
    year = col("year")
    total = zeroifnull(try_element_at("by_year", year))
    previous_total = try_element_at("by_year", year - 1)
    trends = (
        counts.groupBy("primary_type")
        .agg(counts_by_year.alias("by_year"))
        .select("*", explode(year_totals).alias("year", "year_total"))
        .select(
            year,
            "primary_type",
            total.alias("total"),
            percentage(total, col("year_total")).alias("share_pct"),
            percentage(total - previous_total, previous_total).alias("change_pct"),
        )
    )
    return with_shared_rank(trends, ["year"], "total").select(
        "year", "primary_type", "total", "share_pct", "rank", "change_pct"
    )


def compare_location_categories(incidents: DataFrame) -> DataFrame:
    """Compute the domestic share and domestic vs. other arrest rates by type and location."""
    domestic = col("domestic")
    arrest = col("arrest")
    return incidents.groupBy("primary_type", "location_description").agg(
        count("*").alias("total"),
        true_ratio(domestic).alias("domestic_pct"),
        true_ratio(when(domestic, arrest)).alias("domestic_arrest_pct"),
        true_ratio(when(~domestic, arrest)).alias("other_arrest_pct"),
    )


def incident_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and domestic share by year, type and district, with all subtotals.

    Lets dashboards drill down without scanning the history. ``rolled_up`` distinguishes subtotal
    nulls from nulls in the data.
    """
    return build_cube(read_incidents(spark, data_dir))


def type_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year trends in each type's count, share and rank.

    Returns every combination of ``year`` and ``primary_type``, even where ``total`` is 0, with
    ``share_pct``, ``rank`` and ``change_pct``. Tied totals share a rank.
    """
    return compute_type_trends(read_incidents(spark, data_dir))


def domestic_arrests_by_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show where domestic incidents occur and whether they have a higher arrest rate.

    Returns one row per ``primary_type`` and ``location_description``. Each percentage is computed
    over non-null flags, and is null if there are none.
    """
    return compare_location_categories(read_incidents(spark, data_dir))
