"""Standalone jobs that aggregate one report section from the raw export into one text file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from beatbook.functions.arithmetic import true_ratio
from beatbook.functions.times import year_of
from beatbook.functions.values import is_true_or_null
from beatbook.operators.counting import count_by_key, share_of_total
from beatbook.operators.filters import drop_nulls
from beatbook.operators.ranking import order_by_key, order_by_measure
from beatbook.operators.records import parse_records
from beatbook.sources.folders import FolderManager
from beatbook.sources.results import write_tuple_text
from beatbook.sources.tables import read_export
from beatbook.workspace import materialize, resolve_output_folder


def count_flags(records: DataFrame) -> DataFrame:
    """Count records by non-null domestic flag."""
    return count_by_key(drop_nulls(records, "domestic"), "domestic")


def measure_domestic_share(records: DataFrame) -> DataFrame:
    """Return one row with the domestic share of non-null flags, as a fraction and a percentage."""
    is_domestic = col("domestic")
    return records.agg(
        true_ratio(is_domestic, scale=1, places=3).alias("domestic_fraction"),
        true_ratio(is_domestic).alias("domestic_pct"),
    )


def count_types(records: DataFrame) -> DataFrame:
    """Count records by type, treating null as its own group."""
    return count_by_key(records, "primary_type")


def compute_block_shares(records: DataFrame) -> DataFrame:
    """Count records per block where arrest is true or null, with their percentage of all records."""
    return share_of_total(records, "block", is_true_or_null("arrest"))


def count_years(records: DataFrame, exclude_years: Sequence[int] = ()) -> DataFrame:
    """Count dated records by year, omitting ``exclude_years`` (e.g. one a streaming job covers)."""
    counts = count_by_key(
        drop_nulls(records, "occurred_at"), year_of("occurred_at").alias("year")
    )
    return counts.filter(~col("year").isin(list(exclude_years)))


def domestic_counts(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Count the export's incidents by domestic flag and write the ``domestic`` folder.

    Returns ``domestic`` and ``total``. Records without a valid flag are excluded.
    """
    output_dir = _result_folder(spark, output_root, "domestic")
    counts = materialize(
        count_flags(parse_records(read_export(spark, data_dir), ["domestic"]))
    )
    write_tuple_text(
        counts, output_dir, "domestic", "total", order_by_measure("total", "domestic")
    )
    return counts


def domestic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of the export's incidents that are domestic.

    Returns one row, ``domestic_fraction`` and ``domestic_pct``; both are null if no flag is valid.
    """
    return measure_domestic_share(
        parse_records(read_export(spark, data_dir), ["domestic"])
    )


def type_counts(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Count the export's incidents by type and write the ``type`` folder, most frequent first.

    Returns ``primary_type`` and ``total``. Every record is counted exactly once.
    """
    output_dir = _result_folder(spark, output_root, "type")
    counts = materialize(
        count_types(parse_records(read_export(spark, data_dir), ["primary_type"]))
    )
    write_tuple_text(
        counts,
        output_dir,
        "primary_type",
        "total",
        order_by_measure("total", "primary_type"),
    )
    return counts


def block_arrest_share(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Rank the export's most dangerous blocks and write the ``block`` folder.

    Returns ``block``, its ``total`` of records where arrest is true or null, and their ``pct`` of
    all records. Output lines show the percentage but are sorted by the exact total.
    """
    output_dir = _result_folder(spark, output_root, "block")
    shares = compute_block_shares(
        parse_records(read_export(spark, data_dir), ["block", "arrest"])
    )
    write_tuple_text(
        shares, output_dir, "block", "pct", order_by_measure("total", "block")
    )
    return shares


def year_counts(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    exclude_years: Sequence[int] = (),
) -> DataFrame:
    """Count the export's incidents by year and write the ``year`` folder, earliest first.

    Returns ``year`` and ``total``. A record is counted only if its entire date is valid.
    """
    output_dir = _result_folder(spark, output_root, "year")
    records = parse_records(read_export(spark, data_dir), ["occurred_at"])
    counts = materialize(count_years(records, exclude_years))
    write_tuple_text(counts, output_dir, "year", "total", order_by_key("year"))
    return counts


def _result_folder(spark: SparkSession, output_root: str | None, section: str) -> str:
    output_dir = f"{resolve_output_folder(spark, output_root)}/{section}"
    FolderManager(spark).require_absent(output_dir)
    return output_dir
