"""Incident type reclassifications across revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    equal_null,
    isnotnull,
    struct,
)

from beatbook.functions.times import SECONDS_PER_DAY, exact_seconds_between
from beatbook.operators.running import slice_by_range, with_preceding_aggregates
from beatbook.sources.tables import read_incidents
from beatbook.workspace import materialize_lookup


def get_revised_versions(incidents: DataFrame) -> DataFrame:
    """Return the ``id``, update time and type of each distinct version of revised incidents."""
    # Few incidents are ever revised, and finding them shuffles only two narrow columns.
    revised_ids = (
        incidents.groupBy("id")
        .agg((F.min("updated_at") < F.max("updated_at")).alias("revised"))
        .filter("revised")
        .select("id")
    )
    # Deduplicate on a struct to force a separate shuffle. With top-level columns, distinct() would
    # reuse the join's partitioning, which would stop Spark from splitting a skewed id.
    return (
        incidents.join(materialize_lookup(revised_ids), "id", "left_semi")
        .select(struct("id", "updated_at", "primary_type").alias("version"))
        .distinct()
        .select("version.*")
    )


def count_reclassifications(incidents: DataFrame) -> DataFrame:
    """Count changes and incidents per type transition, with the mean days between versions."""
    versions = with_preceding_aggregates(
        slice_by_range(get_revised_versions(incidents), ["id", "updated_at"]),
        ["id"],
        ["updated_at"],
        maxima={"before": struct("updated_at", "primary_type")},
    )
    elapsed_seconds = exact_seconds_between(
        col("before.updated_at"), col("updated_at")
    ).cast("double")
    return (
        versions.filter(
            isnotnull("before") & ~equal_null("before.primary_type", "primary_type")
        )
        .groupBy(
            col("before.primary_type").alias("from_type"),
            col("primary_type").alias("to_type"),
        )
        .agg(
            count("*").alias("changes"),
            count_distinct("id").alias("incident_count"),
            (avg(elapsed_seconds) / SECONDS_PER_DAY).alias("mean_days"),
        )
    )


def type_reclassifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize type changes across revisions, which explain why published counts change.

    Returns ``from_type``, ``to_type``, ``changes``, ``incident_count`` and ``mean_days``. A change
    in a type's spelling also counts as a reclassification.
    """
    return count_reclassifications(read_incidents(spark, data_dir))
