"""Pagination and file round trips for the report's rankings."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from beatbook.operators.counting import count_by_key
from beatbook.operators.ranking import order_by_measure, top_k
from beatbook.plans.report.sections import (
    RANKED_SECTIONS,
    filter_section,
    count_by_section,
    section_order,
)
from beatbook.sources.results import read_tuple_text, write_tuple_text
from beatbook.sources.tables import read_incidents
from beatbook.workspace import materialize, resolve_output_folder


def paginate_rankings(incidents: DataFrame, skip: int, take: int) -> DataFrame:
    """Return one page of the year, type and block rankings, each renumbered from 1."""
    counts = materialize(count_by_section(incidents, RANKED_SECTIONS))
    pages = [
        top_k(filter_section(counts, section), section_order(section), take, skip=skip)
        for section in RANKED_SECTIONS
    ]
    return reduce(DataFrame.unionByName, pages).select(
        "section", "rank", "key", "total"
    )


def ranking_slice(
    spark: SparkSession, data_dir: str, *, skip: int = 1, take: int = 10
) -> DataFrame:
    """Paginate the rankings of the incident history, returning entries 2 to 11 by default.

    Gives access to entries beyond the ten in the report. Returns ``section``, ``rank`` within
    the page, ``key`` and ``total``.
    """
    return paginate_rankings(read_incidents(spark, data_dir), skip, take)


def tuple_text_round_trip(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the incident history's block counts as tuple text and read them back.

    Downstream tools read these files, so quotes and commas in names must be preserved. Returns
    each output ``line`` with the ``block`` and ``total`` parsed from it.
    """
    output_dir = f"{resolve_output_folder(spark, output_root)}/block_counts"
    counts = materialize(count_by_key(read_incidents(spark, data_dir), "block"))
    write_tuple_text(
        counts, output_dir, "block", "total", order_by_measure("total", "block")
    )
    return read_tuple_text(spark, output_dir, "block", "total")
