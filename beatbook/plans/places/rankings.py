"""Block and street rankings. Rows are not deduplicated, and no single task sorts all blocks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    regexp_extract,
    struct,
    when,
    zeroifnull,
)

from beatbook.functions.arithmetic import percentage, rounded_ratio
from beatbook.functions.times import year_of
from beatbook.functions.values import empty_to_null, is_true_or_null, is_true_or_null
from beatbook.operators.counting import (
    count_by_key,
    grand_total,
    sum_where,
    sum_columns,
)
from beatbook.operators.filters import filter_qualifying, drop_nulls
from beatbook.operators.ranking import (
    order_by_measure,
    top_k_per_group,
    with_shared_rank,
)
from beatbook.operators.running import slice_by_range, with_preceding_aggregates
from beatbook.sources.tables import read_incidents
from beatbook.workspace import materialize_lookup, materialize


def list_top_blocks(incidents: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most dangerous blocks per year and type, with their share of its rows."""
    group_keys = ["year", "primary_type"]
    total = col("total")
    counts = materialize(
        drop_nulls(incidents, "occurred_at")
        .groupBy(year_of("occurred_at").alias("year"), "primary_type", "block")
        .agg(
            count_if(is_true_or_null("arrest")).alias("total"), count("*").alias("rows")
        )
    )
    top_blocks = top_k_per_group(
        counts.filter(total > 0), group_keys, order_by_measure("total", "block"), k
    )
    # A struct join key is null-safe, so groups with a null type still match.
    group_sizes = counts.groupBy(struct(*group_keys).alias("group")).agg(
        F.sum("rows").alias("size")
    )
    return (
        top_blocks.withColumn("group", struct(*group_keys))
        .join(group_sizes, "group")
        .select(
            *group_keys,
            "rank",
            "block",
            total,
            rounded_ratio(total, col("size")).alias("pct")
        )
    )


def measure_concentration(incidents: DataFrame) -> DataFrame:
    """Rank all blocks and compute the cumulative share of incidents and blocks at each rank."""
    sort_order = order_by_measure("total", "block")
    total = col("total")
    block_counts = slice_by_range(
        count_by_key(drop_nulls(incidents, "block"), "block"), sort_order
    )
    prefix_sums = with_preceding_aggregates(
        block_counts, [], sort_order, sums={"blocks": lit(1), "incidents": total}
    )
    rank = col("blocks") + 1
    running_total = col("incidents") + total
    return prefix_sums.select(
        "block",
        total,
        rank.alias("rank"),
        running_total.alias("running_total"),
        percentage(running_total, grand_total(block_counts, total)).alias(
            "incident_pct"
        ),
        percentage(rank, grand_total(block_counts, lit(1))).alias("block_pct"),
    )


def compute_rank_changes(incidents: DataFrame) -> DataFrame:
    """Compare each block's yearly count and rank with those of the previous calendar year."""
    valid_incidents = filter_qualifying(drop_nulls(incidents, "block", "occurred_at"))
    counts = materialize(
        count_by_key(valid_incidents, year_of("occurred_at").alias("year"), "block")
    )
    previous_year_window = (
        Window.partitionBy("block").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        with_shared_rank(counts, ["year"], "total")
        .select(
            "year",
            "block",
            "total",
            "rank",
            zeroifnull(F.max("total").over(previous_year_window)).alias(
                "previous_total"
            ),
            F.max("rank").over(previous_year_window).alias("previous_rank"),
        )
        .withColumn("climb", col("previous_rank") - col("rank"))
    )


def measure_hit_rates(
    incidents: DataFrame, list_sizes: Sequence[int] = (10, 100, 1000)
) -> DataFrame:
    """Measure how well each year's top blocks predict the following year's incidents.

    ``hits`` counts the qualifying incidents on the previous year's top ``list_size`` blocks.
    ``best_pct`` is the share on the current year's own top blocks, an upper bound for any list.
    """
    valid_incidents = filter_qualifying(drop_nulls(incidents, "block", "occurred_at"))
    counts = materialize(
        count_by_key(valid_incidents, year_of("occurred_at").alias("year"), "block")
    )
    sort_order = order_by_measure("total", "block")
    top_blocks = materialize_lookup(
        top_k_per_group(counts, ["year"], sort_order, max(list_sizes)).drop("total")
    )
    previous_top_blocks = top_blocks.select(
        (col("year") + 1).alias("year"), "block", col("rank").alias("previous_rank")
    )
    list_size = col("list_size")
    total = F.sum("total")
    hits = sum_where(col("previous_rank") <= list_size, "total")
    return (
        counts.join(top_blocks, ["year", "block"], "left")
        .join(previous_top_blocks, ["year", "block"], "left")
        .groupBy("year", "rank", "previous_rank")
        .agg(*sum_columns("total"))
        .join(previous_top_blocks, "year", "left_semi")
        .withColumn("list_size", explode(lit(list(list_sizes)).cast("array<long>")))
        .groupBy("year", "list_size")
        .agg(
            total.alias("total"),
            hits.alias("hits"),
            percentage(hits, total).alias("hit_pct"),
            percentage(sum_where(col("rank") <= list_size, "total"), total).alias(
                "best_pct"
            ),
        )
    )


def extract_street(block: Column) -> Column:
    """Extract the street from an address like ``012XX W MAIN ST``; null without a block number."""
    return empty_to_null(regexp_extract(block, r"(?s)^[0-9]+XX (.+)", 1))


def rank_streets(incidents: DataFrame) -> DataFrame:
    """Rank streets by qualifying incidents. Blocks with no parsable street group under null."""
    total = col("total")
    street_counts = materialize(
        incidents.groupBy("block")
        .agg(
            count_if(is_true_or_null("arrest")).alias("total"), count("*").alias("rows")
        )
        .groupBy(extract_street(col("block")).alias("street"))
        .agg(
            *sum_columns("total", "rows"),
            count(when(total > 0, col("block"))).alias("blocks")
        )
    )
    pct = rounded_ratio(total, grand_total(street_counts, "rows"))
    return with_shared_rank(street_counts.filter(total > 0), [], "total").select(
        "street", total, "blocks", pct.alias("pct"), "rank"
    )


def top_blocks_per_year_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most dangerous blocks for each year and incident type.

    The overall ranking hides blocks that stand out for one type of crime. Returns ``year``,
    ``primary_type``, ``rank``, ``block``, ``total`` and ``pct``.
    """
    return list_top_blocks(read_incidents(spark, data_dir))


def block_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every block and measure how concentrated incidents are in the top blocks.

    The arrest flag is ignored. Returns ``block``, ``total``, ``rank``, ``running_total``,
    ``incident_pct`` and ``block_pct``; the last two are the points of a Lorenz curve.
    """
    return measure_concentration(read_incidents(spark, data_dir))


def block_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-over-year changes in the ranking of the most dangerous blocks.

    Returns one row per ``year`` and ``block``. Equal totals share a rank, and ``climb`` is the
    number of positions gained, or null if the block was not ranked in the previous year.
    """
    return compute_rank_changes(read_incidents(spark, data_dir))


def ranking_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the share of each year's incidents that occur on the previous year's top blocks.

    This shows whether the ranking is useful for planning patrols. Returns ``year``, ``list_size``,
    ``total``, ``hits``, ``hit_pct`` and ``best_pct``.
    """
    return measure_hit_rates(read_incidents(spark, data_dir))


def street_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the block ranking to street level.

    A long street can rank first without any high-ranking block. Returns ``street``, its ``total``
    of qualifying rows, their ``blocks``, their ``pct`` of all rows and a ``rank`` shared by ties.
    """
    return rank_streets(read_incidents(spark, data_dir))
