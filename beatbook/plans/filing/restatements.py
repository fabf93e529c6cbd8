"""Track how late filings and revisions restate previously published annual counts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lag,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from beatbook.functions.times import year_of
from beatbook.operators.filters import drop_nulls
from beatbook.sources.tables import read_incidents

_CAUSES = ("first_filed", "moved_in", "moved_out")


def restate_year_counts(incidents: DataFrame) -> DataFrame:
    """Return each year's incident count as of the end of every ``filing_year`` that changed it.

    ``first_filed`` counts incidents new in the filing year. ``moved_in`` and ``moved_out`` count
    those whose occurrence year was changed or cleared by a revision. Only the latest version per
    filing year is used, so each incident has at most one row per calendar year.
    """
    year = col("year")
    previous_year = col("earlier")
    version_window = Window.partitionBy("id").orderBy("filing_year")
    changes = (
        incidents.groupBy("id", year_of("updated_at").alias("filing_year"))
        .agg(max_by(year_of("occurred_at"), "updated_at").alias("year"))
        .withColumn("earlier", lag(year).over(version_window))
        .withColumn("is_new", row_number().over(version_window) == 1)
        .filter(~year.eqNullSafe(previous_year))
    )

    def build_adjustment(affected_year: Column, cause: Column) -> Column:
        return struct(affected_year.alias("year"), cause.alias("cause"))

    addition = build_adjustment(
        year, when(col("is_new"), "first_filed").otherwise("moved_in")
    )
    removal = build_adjustment(previous_year, lit("moved_out"))
    adjustments = changes.select("filing_year", inline(array(addition, removal)))
    net_change = col("first_filed") + col("moved_in") - col("moved_out")
    cumulative_window = Window.partitionBy("year").orderBy("filing_year")
    return (
        drop_nulls(adjustments, "year")
        .groupBy("year", "filing_year")
        .agg(*(count_if(col("cause") == cause).alias(cause) for cause in _CAUSES))
        .withColumn("total", F.sum(net_change).over(cumulative_window))
    )


def year_count_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-end restatements of each year's incident count, broken down by cause.

    Returns one row per ``year`` and ``filing_year``. A year's latest ``total`` is its current
    incident count.
    """
    return restate_year_counts(read_incidents(spark, data_dir))
