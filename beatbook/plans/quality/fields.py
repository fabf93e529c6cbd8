"""Field-level checks: missing values, invalid offense codes and inconsistent block spellings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    regexp_replace,
    trim,
    upper,
    when,
)

from beatbook.functions.csv_text import is_blank
from beatbook.functions.times import year_of
from beatbook.functions.values import empty_to_null, is_true_or_null
from beatbook.operators.counting import (
    count_by_key,
    most_frequent,
    sum_where,
    sum_columns,
)
from beatbook.sources.tables import read_incidents, read_offense_codes

PROFILED_FIELDS = (
    "block",
    "primary_type",
    "location_description",
    "district",
    "arrest",
    "domestic",
)


def profile_fields(incidents: DataFrame) -> DataFrame:
    """Compute row, null, blank and distinct counts per year and field."""
    field_values = incidents.select(
        year_of("occurred_at").alias("year"),
        *(col(name).cast("string").alias(name) for name in PROFILED_FIELDS),
    ).unpivot("year", list(PROFILED_FIELDS), "field", "value")
    return (
        count_by_key(field_values, "year", "field", "value")
        .groupBy("year", "field")
        .agg(
            F.sum("total").alias("total"),
            sum_where(isnull("value"), "total").alias("null_count"),
            sum_where(is_blank(col("value")), "total").alias("blank_count"),
            count("value").alias("distinct_count"),
        )
    )


def find_code_mismatches(incidents: DataFrame, offense_codes: DataFrame) -> DataFrame:
    """Return the (code, type) pairs that do not match the offense code lookup, with the reason."""
    code_type_counts = incidents.groupBy("iucr", "primary_type").agg(
        count("*").alias("total"), F.min("id").alias("first_id")
    )
    code_lookup = offense_codes.select("iucr", col("primary_type").alias("listed_type"))
    mismatch_reason = (
        when(isnull("iucr"), "missing_code")
        .when(isnull("listed_type"), "unknown_code")
        .when(~equal_null("primary_type", "listed_type"), "type_differs")
    )
    return (
        code_type_counts.join(code_lookup, "iucr", "left")
        .withColumn("problem", mismatch_reason)
        .filter(isnotnull("problem"))
        .select("iucr", "primary_type", "problem", "listed_type", "total", "first_id")
    )


def normalize_block(block: Column) -> Column:
    """Uppercase a block name, then collapse and trim whitespace. Empty results become null."""
    return empty_to_null(trim(regexp_replace(upper(block), r"[ \t\u00a0]+", " ")))


def count_normalized_blocks(incidents: DataFrame) -> DataFrame:
    """Count rows per normalized block, pre-aggregating so each spelling is normalized only once."""
    spelling_counts = incidents.groupBy("block").agg(
        count("*").alias("total"),
        count_if(is_true_or_null("arrest")).alias("qualifying"),
    )
    return spelling_counts.groupBy(
        normalize_block(col("block")).alias("normal_block")
    ).agg(
        *sum_columns("total", "qualifying"),
        count("block").alias("spellings"),
        most_frequent("block", "total").alias("usual_spelling"),
    )


def field_completeness_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of the fields used in reports, by year.

    An apparent trend may only reflect a change in what was recorded. Returns six rows per ``year``,
    one per ``field``; rows without a date are grouped under a null year.
    """
    return profile_fields(read_incidents(spark, data_dir))


def offense_code_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate codes and types against the lookup, since wrong types distort the type ranking.

    Returns each invalid (``iucr``, ``primary_type``) pair with its ``problem``, the expected
    ``listed_type``, its row count (``total``) and a sample ``first_id`` to investigate.
    """
    offense_codes = read_offense_codes(spark, data_dir)
    return find_code_mismatches(read_incidents(spark, data_dir), offense_codes)


def block_spelling_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge case and whitespace variants of block names so each block is counted under one key.

    Returns each ``normal_block`` with its ``total`` and ``qualifying`` row counts, its number of
    distinct ``spellings`` and the most frequent one as ``usual_spelling``.
    """
    return count_normalized_blocks(read_incidents(spark, data_dir))
