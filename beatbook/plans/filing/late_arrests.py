"""Analyse arrests filed after the initial report, which appear late in the block ranking."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    lit,
    min_by,
    product,
    when,
)

from beatbook.functions.times import day_of
from beatbook.operators.counting import count_by_key
from beatbook.operators.periods import find_last_active_day
from beatbook.sources.tables import read_incidents


def summarize_late_arrests(
    incidents: DataFrame,
    horizons: Sequence[int] = (7, 30, 90, 365),
    as_of: date | None = None,
) -> DataFrame:
    """Estimate arrest rates by type and ``within_days`` for incidents first filed with no arrest.

    ``open_cases`` counts those incidents by their initial type; ``arrests`` counts observed arrests.
    ``arrest_pct`` is the Kaplan-Meier estimate: recently filed incidents are right-censored and
    contribute only for the days they were observed. Durations are in calendar days.
    Observation ends on ``as_of`` (inclusive), by default the last day with regular filing volume.
    """
    filed_on = col("filed_on")
    arrested_on = col("arrested_on")
    as_of = as_of or find_last_active_day(
        count_by_key(incidents, day_of("updated_at").alias("day"))
    )
    cutoff_date = lit(as_of).cast("date")
    cases = (
        incidents.filter(day_of("updated_at") <= cutoff_date)
        .groupBy("id")
        .agg(
            min_by("primary_type", "updated_at").alias("primary_type"),
            min_by("arrest", "updated_at").alias("first_arrest"),
            F.min(day_of("updated_at")).alias("filed_on"),
            F.min(when(col("arrest"), day_of("updated_at"))).alias("arrested_on"),
        )
        .filter(~col("first_arrest"))
        .withColumn("days", datediff(coalesce(arrested_on, cutoff_date), filed_on))
    )
    at_risk_window = Window.partitionBy("primary_type").orderBy(desc("days"))
    event_table = (
        cases.groupBy("primary_type", "days")
        .agg(count("*").alias("ended"), count(arrested_on).alias("arrests"))
        .withColumn("watched", F.sum("ended").over(at_risk_window))
    )
    horizon_arrests = when(col("days") <= col("within_days"), col("arrests")).otherwise(
        0
    )
    return (
        event_table.withColumn(
            "within_days", explode(lit(list(horizons)).cast("array<long>"))
        )
        .groupBy("primary_type", "within_days")
        .agg(
            F.sum("ended").alias("open_cases"),
            F.sum(horizon_arrests).alias("arrests"),
            (100 - 100 * product(1 - horizon_arrests / col("watched"))).alias(
                "arrest_pct"
            ),
        )
    )


def late_arrest_rates(
    spark: SparkSession, data_dir: str, *, as_of: str | None = None
) -> DataFrame:
    """Estimate how often and how soon a revision adds an arrest, by incident type.

    Returns one row per ``primary_type`` and horizon (7, 30, 90 and 365 days).
    """
    cutoff_date = date.fromisoformat(as_of) if as_of else None
    return summarize_late_arrests(read_incidents(spark, data_dir), as_of=cutoff_date)
