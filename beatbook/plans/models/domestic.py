"""Impute missing domestic flags.

The estimate is a credibility-weighted mean (Bühlmann and Straub, 1970). Incidents of each type are
segmented by location description and arrest flag. A segment (the ``cell`` column) with many known
flags relies on its own rate, while a sparse one is shrunk toward its type's rate. This needs no
iteration, reproduces each type's domestic incident count exactly, and never fits the known flags
worse than the type's raw rate does.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    try_divide,
)

from beatbook.functions.arithmetic import true_ratio
from beatbook.operators.versions import get_current_versions
from beatbook.sources.tables import read_incidents
from beatbook.workspace import materialize_lookup, materialize, store

# Number of known flags at which a segment's own rate and its type's prior get equal weight.
_SMOOTHING_WEIGHT = 10


def estimate_domestic(incidents: DataFrame) -> DataFrame:
    """Return each current incident's stored flag, ``probability`` and imputed ``filled`` flag."""
    # Struct equality is null-safe, so null keys form segments like any other value.
    type_key = struct("primary_type").alias("kind")
    segment_key = struct(type_key, "location_description", "arrest").alias("cell")
    current = store(
        get_current_versions(incidents).select("id", "domestic", segment_key)
    )
    imputed_flag = coalesce("domestic", col("probability") >= 0.5)
    return current.join(
        materialize_lookup(_estimate_cell_probabilities(current)), "cell"
    ).select("id", "domestic", "probability", imputed_flag.alias("filled"))


def impute_domestic(
    incidents: DataFrame, report: Callable[[str], None] = print
) -> DataFrame:
    """Impute the missing flags and report their effect on the domestic percentage."""
    estimates = estimate_domestic(incidents)
    expected_value = coalesce(col("domestic").cast("double"), "probability")
    stored_pct, imputed_pct, weighted_pct = estimates.agg(
        true_ratio(col("domestic")),
        true_ratio(col("filled")),
        F.round(100 * avg(expected_value), 2),
    ).first()
    report(
        f"Domestic percentage: {stored_pct} of the stored flags, {imputed_pct} with the missing ones "
        f"filled in, {weighted_pct} with their probabilities"
    )
    return estimates


def domestic_flag_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing domestic flags so that the domestic share covers all incidents.

    Returns ``id``, ``domestic``, ``probability`` and ``filled`` for every current incident, and
    prints the share with and without imputation.
    """
    return impute_domestic(read_incidents(spark, data_dir))


def _estimate_cell_probabilities(incidents: DataFrame) -> DataFrame:
    """Estimate the domestic ``probability`` per segment, including those with no known flags."""
    smoothed_count = count("domestic") + _SMOOTHING_WEIGHT
    segment_stats = materialize(
        incidents.groupBy("cell")
        .agg(
            (count("domestic") / smoothed_count).alias("trust"),
            (count_if("domestic") / smoothed_count).alias("trusted_share"),
        )
        .withColumn("kind", col("cell.kind"))
    )
    pooled_rate = try_divide(F.sum("trusted_share"), F.sum("trust"))
    type_rates = segment_stats.groupBy("kind").agg(pooled_rate.alias("kind_share"))
    prior = coalesce("kind_share", segment_stats.agg(pooled_rate).scalar(), lit(0.0))
    probability = least(col("trusted_share") + (1 - col("trust")) * prior, lit(1.0))
    return segment_stats.join(type_rates, "kind").select(
        "cell", probability.alias("probability")
    )
