"""Counts for all four report sections, computed in a single pass over the records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from beatbook.functions.times import year_of
from beatbook.functions.values import is_true_or_null
from beatbook.operators.counting import count_by_key
from beatbook.operators.ranking import order_by_key, order_by_measure

# Each section is written to a folder of the same name.
SECTIONS = ("domestic", "type", "block", "year")
RANKED_SECTIONS = ("year", "type", "block")
# The total record count, used as the denominator for block shares.
TOTAL_SECTION = "all"


def count_by_section(
    records: DataFrame,
    sections: Sequence[str] = (*SECTIONS, TOTAL_SECTION),
    *,
    year: Column | None = None
) -> DataFrame:
    """Count records by ``section`` and ``key``, returning the count as ``total``.

    Null domestic flags and years are excluded, but a null type or block forms its own group.
    Block counts include only records where arrest is true or null. The year is derived from
    ``occurred_at`` unless a ``year`` expression is provided.
    """
    key_exprs = {
        "domestic": col("domestic"),
        "type": col("primary_type"),
        "block": col("block"),
        "year": year_of("occurred_at") if year is None else year,
        TOTAL_SECTION: lit(TOTAL_SECTION),
    }
    unpivoted = records.select(
        "arrest", *(key_exprs[name].cast("string").alias(name) for name in sections)
    ).unpivot("arrest", list(sections), "section", "key")
    section = col("section")
    should_count = (
        when(section == "block", is_true_or_null("arrest"))
        .when(section == "type", True)
        .otherwise(isnotnull("key"))
    )
    return count_by_key(unpivoted.filter(should_count), "section", "key")


def filter_section(counts: DataFrame, section: str) -> DataFrame:
    """Return the rows for the given section."""
    return counts.filter(col("section") == section)


def section_order(section: str) -> list[Column]:
    """Return a section's sort order: ascending for years, otherwise by descending count."""
    if section == "year":
        return order_by_key(col("key").try_cast("long"))
    return order_by_measure("total", "key")
