"""Approximate aggregations using mergeable sketches of bounded size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from beatbook.functions.times import whole_seconds_between, year_of
from beatbook.operators.counting import sum_columns
from beatbook.operators.filters import filter_qualifying, drop_nulls
from beatbook.operators.versions import get_first_versions
from beatbook.sources.tables import read_incidents
from beatbook.workspace import resolve_output_folder

# Pre-merge per-task sketches into this many groups so that no single task merges them all.
_MERGE_GROUPS = 256
# 2 ** 14 registers give a standard error of 0.8 percent.
_DISTINCT_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def find_heavy_hitter_blocks(incidents: DataFrame, share: float = 0.002) -> DataFrame:
    """Find blocks with approximately ``share`` or more of the qualifying incidents, in one scan.

    Every block that reaches ``share`` is returned, and none below half of it. The frequent-items
    sketch is sized to keep the estimation error below a quarter of ``share``.
    """
    max_items = lit(int(16 / share))
    blocks = filter_qualifying(drop_nulls(incidents, "block")).select(
        "block", (spark_partition_id() % _MERGE_GROUPS).alias("group")
    )
    sketches = blocks.groupBy("group").agg(
        call_function("approx_top_k_accumulate", col("block"), max_items).alias(
            "sketch"
        ),
        count("*").alias("rows"),
    )
    # Group by a constant: on empty input a global aggregate fails trying to combine zero sketches.
    merged = sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items).alias("sketch"),
        *sum_columns("rows"),
    )
    top_items = call_function(
        "approx_top_k_estimate", col("sketch"), lit(int(2 / share))
    )
    return (
        merged.select("rows", inline(top_items))
        .filter(col("count") >= 0.75 * share * col("rows"))
        .select(col("item").alias("block"), col("count").alias("estimate"))
    )


def sketch_distinct(incidents: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of distinct incidents and blocks per year and type."""
    # Hash the block first: the sketch ignores empty strings, which are valid block values.
    block_hash = when(isnotnull("block"), xxhash64("block"))
    return (
        drop_nulls(incidents, "occurred_at")
        .groupBy(year_of("occurred_at").alias("year"), "primary_type")
        .agg(
            hll_sketch_agg("id", _DISTINCT_PRECISION).alias("incidents"),
            hll_sketch_agg(block_hash, _DISTINCT_PRECISION).alias("blocks"),
        )
    )


def roll_up_distinct(sketches: DataFrame) -> DataFrame:
    """Roll up :func:`sketch_distinct` output into estimates by year and type, year and overall."""
    grouping_id = F.grouping_id()
    level = (
        when(grouping_id == 0, "year_type")
        .when(grouping_id == 1, "year")
        .otherwise("all")
    )
    estimates = sketches.rollup("year", "primary_type").agg(
        level.alias("level"),
        hll_sketch_estimate(hll_union_agg("incidents")).alias("incident_estimate"),
        hll_sketch_estimate(hll_union_agg("blocks")).alias("block_estimate"),
    )
    return estimates.select(
        "level", "year", "primary_type", "incident_estimate", "block_estimate"
    )


def estimate_filing_delays(incidents: DataFrame) -> DataFrame:
    """Estimate per-type quantiles of the delay from occurrence to first filing, in seconds."""
    occurred_at = col("occurred_at")
    updated_at = col("updated_at")
    quantiles = percentile_approx(
        whole_seconds_between(occurred_at, updated_at),
        list(_QUANTILES.values()),
        _QUANTILE_ACCURACY,
    )
    return (
        get_first_versions(incidents)
        .filter(occurred_at <= updated_at)
        .groupBy("primary_type")
        .agg(
            count("*").alias("total"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def approx_heavy_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter blocks without computing an exact count for every block.

    Returns ``block`` and ``estimate`` for every block with at least 0.2 percent of the qualifying
    rows. Blocks with at least 0.1 percent may also be included.
    """
    return find_heavy_hitter_blocks(read_incidents(spark, data_dir))


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write sketches to ``distinct_summaries`` and estimate distinct incident and block counts.

    Distinct counts are not additive, but their sketches can be merged. Returns ``level``,
    ``year``, ``primary_type``, ``incident_estimate`` and ``block_estimate``.
    """
    table_path = f"{resolve_output_folder(spark, output_root)}/distinct_summaries"
    sketches = sketch_distinct(read_incidents(spark, data_dir))
    sketches.write.parquet(table_path)
    return roll_up_distinct(spark.read.schema(sketches.schema).parquet(table_path))


def approx_filing_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate filing delay quantiles, which indicate when a period's counts are nearly complete.

    Returns ``primary_type``, ``total`` and the delays ``p50``, ``p90`` and ``p99`` in seconds.
    Incidents filed before they occurred are excluded.
    """
    return estimate_filing_delays(read_incidents(spark, data_dir))
