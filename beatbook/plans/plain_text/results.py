"""All four report outputs in plain-text mode, for continuity with legacy results."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from beatbook.functions.plain_text import (
    has_boolean_token,
    is_substring_of,
    lacks_false,
    year_from_text,
)
from beatbook.operators.ranking import order_by_key
from beatbook.plans.plain_text.pieces import EXCLUDED_DATE_TEXT, select_split_fields
from beatbook.plans.report.sections import SECTIONS, count_by_section, section_order
from beatbook.plans.report.summary import require_no_existing_results, write_results
from beatbook.schema import HEADER_PREFIX
from beatbook.sources.results import read_tuple_text
from beatbook.sources.tables import read_export
from beatbook.workspace import materialize, resolve_output_folder


def write_plain_results(
    lines: DataFrame, output_root: str, header_prefix: str = HEADER_PREFIX
) -> None:
    """Scan the lines once and write the domestic, type, block and year output folders."""
    require_no_existing_results(lines.sparkSession, output_root)
    domestic_text = col("domestic_text")
    date_text = col("date_text")
    records = select_split_fields(lines, header_prefix=header_prefix).select(
        when(has_boolean_token(domestic_text), domestic_text).alias("domestic"),
        col("type_text").alias("primary_type"),
        col("block_text").alias("block"),
        lacks_false(col("arrest_text")).alias("arrest"),
        date_text,
    )
    year = when(
        ~is_substring_of(date_text, EXCLUDED_DATE_TEXT), year_from_text(date_text)
    )
    write_results(
        materialize(count_by_section(records, year=year)), output_root, _text_sort_order
    )


def raw_stored_results(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the export's four results in plain-text mode and read them back.

    Returns each output line as ``section``, ``key`` and ``value``.
    """
    output_dir = resolve_output_folder(spark, output_root)
    write_plain_results(read_export(spark, data_dir), output_dir)

    def read_section(section: str) -> DataFrame:
        entries = read_tuple_text(
            spark, f"{output_dir}/{section}", "key", "value", "double"
        )
        return entries.select(lit(section).alias("section"), "key", "value")

    return reduce(DataFrame.unionByName, map(read_section, SECTIONS))


def _text_sort_order(section: str) -> list[Column]:
    """Return a section's sort order. Unvalidated years may be non-numeric, so they sort as text."""
    return order_by_key("key") if section == "year" else section_order(section)
