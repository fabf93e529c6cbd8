"""Per-block incident profiles and frequent itemsets of co-occurring incident types."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    count,
    count_if,
    explode,
    grouping,
    isnotnull,
    product,
    size,
    when,
    year,
)

from beatbook.functions.arithmetic import rounded_ratio
from beatbook.functions.times import year_of
from beatbook.functions.values import is_true_or_null
from beatbook.operators.counting import count_by_key, most_frequent
from beatbook.operators.filters import drop_nulls
from beatbook.sources.tables import read_incidents
from beatbook.workspace import materialize_lookup, materialize


def profile_blocks(incidents: DataFrame) -> DataFrame:
    """Summarize each block's incident counts, date range, incident types and domestic share."""
    # Grouping sets count each block by year and by type in one scan; each set covers all its rows.
    partial_aggregates = (
        incidents.withColumn("year", year_of("occurred_at"))
        .groupingSets(
            [["block", "year"], ["block", "primary_type"]],
            "block",
            "year",
            "primary_type",
        )
        .agg(
            (grouping("primary_type") == 1).alias("by_year"),
            count("*").alias("rows"),
            count_if(is_true_or_null("arrest")).alias("qualifying"),
            count_if("domestic").alias("domestic"),
            count("domestic").alias("flagged"),
            F.min("occurred_at").alias("first_at"),
            F.max("occurred_at").alias("last_at"),
        )
    )

    def sum_over_years(column: str):
        return F.sum(when(col("by_year"), col(column)))

    return partial_aggregates.groupBy("block").agg(
        sum_over_years("rows").alias("total"),
        sum_over_years("qualifying").alias("qualifying"),
        rounded_ratio(sum_over_years("domestic"), sum_over_years("flagged")).alias(
            "domestic_pct"
        ),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        most_frequent("year", "rows").alias("peak_year"),
        most_frequent("primary_type", "rows").alias("top_type"),
        count("primary_type").alias("type_count"),
    )


def mine_frequent_type_sets(
    incidents: DataFrame, min_support: Fraction = Fraction(2, 100)
) -> DataFrame:
    """Find itemsets of two or more types that occur in at least ``min_support`` of all baskets.

    A basket is the set of types on one block in one year. ``lift`` is the ratio of an itemset's
    support to the support expected if its types were independent. Infrequent types cannot be in a
    frequent itemset and are pruned before the baskets are built, which bounds the basket size.
    """
    valid_incidents = drop_nulls(incidents, "block", "occurred_at", "primary_type")
    basket_items = materialize(
        valid_incidents.select(
            "block", year("occurred_at").alias("year"), "primary_type"
        ).distinct()
    )
    basket_count = basket_items.select("block", "year").distinct().count()
    min_count = max(math.ceil(min_support * basket_count), 1)
    frequent_types = materialize_lookup(
        count_by_key(basket_items, "primary_type").filter(col("total") >= min_count)
    )
    baskets = materialize(
        basket_items.join(frequent_types, "primary_type", "left")
        .groupBy("block", "year")
        .agg(collect_list(when(isnotnull("total"), col("primary_type"))).alias("items"))
    )
    # FPGrowth converts minSupport back to a count; subtract 0.5 to absorb floating-point error.
    fp_growth = FPGrowth(minSupport=(min_count - 0.5) / max(basket_count, 1))
    frequent_itemsets = fp_growth.fit(baskets).freqItemsets.filter(size("items") >= 2)
    type_support = col("total") / basket_count
    return (
        frequent_itemsets.select(array_sort("items").alias("items"), "freq")
        .withColumn("primary_type", explode("items"))
        .join(frequent_types, "primary_type")
        .groupBy("items", "freq")
        .agg(product(type_support).alias("expected_share"))
        .select(
            array_join("items", "|").alias("type_set"),
            size("items").cast("long").alias("set_size"),
            col("freq").alias("baskets"),
            (col("freq") / basket_count / col("expected_share")).alias("lift"),
        )
    )


def block_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all four report questions for each block.

    Returns one row per ``block``. Ties for ``peak_year`` and ``top_type`` resolve to the first
    value in sort order.
    """
    return profile_blocks(read_incidents(spark, data_dir))


def frequent_type_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sets of incident types that often occur on the same block in the same year.

    Returns each ``type_set`` as a ``|``-delimited string, with ``set_size``, ``baskets`` and
    ``lift``.
    """
    return mine_frequent_type_sets(read_incidents(spark, data_dir))
