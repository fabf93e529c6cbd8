"""Report aggregations in plain-text mode: split on every comma, with no validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from beatbook.functions.plain_text import (
    has_boolean_token,
    is_substring_of,
    lacks_false,
    get_field_at,
    split_on_commas,
    year_from_text,
)
from beatbook.operators.counting import count_by_key, share_of_total
from beatbook.operators.records import drop_prefixed_lines, select_once
from beatbook.schema import FIELD_POSITION, HEADER_PREFIX
from beatbook.sources.tables import read_export

SPLIT_FIELDS = {
    "id_text": "id",
    "date_text": "occurred_at",
    "block_text": "block",
    "type_text": "primary_type",
    "arrest_text": "arrest",
    "domestic_text": "domestic",
}
# The plain-text year count excludes rows whose date field is a substring of this value.
EXCLUDED_DATE_TEXT = "2018"


def select_split_fields(
    lines: DataFrame,
    field_names: Sequence[str] = tuple(SPLIT_FIELDS),
    *,
    keep: Sequence[str] = (),
    header_prefix: str = HEADER_PREFIX,
) -> DataFrame:
    """Return the field count (``pieces``) and the requested raw fields for each non-header line."""
    data_lines = drop_prefixed_lines(lines, header_prefix)
    split_lines = data_lines.withColumn("split", split_on_commas(col("line")))
    fields = {
        name: get_field_at(col("split"), FIELD_POSITION[SPLIT_FIELDS[name]])
        for name in field_names
    }
    return select_once(
        split_lines, keep, {"pieces": size("split").cast("long")} | fields
    )


def count_boolean_tokens(lines: DataFrame) -> DataFrame:
    """Count lines by raw domestic value, keeping only values containing ``true`` or ``false``."""
    token = col("domestic_text")
    tokens = select_split_fields(lines, ["domestic_text"]).filter(
        has_boolean_token(token)
    )
    return count_by_key(tokens, token.alias("token"))


def compute_raw_block_shares(lines: DataFrame) -> DataFrame:
    """Count lines per raw block whose arrest field lacks ``false``, with their share of all lines."""
    raw_fields = select_split_fields(lines, ["block_text", "arrest_text"])
    return share_of_total(raw_fields, "block_text", lacks_false(col("arrest_text")))


def count_year_substrings(lines: DataFrame) -> DataFrame:
    """Count lines by the substring at the year position of the date field."""
    date_text = col("date_text")
    raw_dates = select_split_fields(lines, ["date_text"]).filter(
        ~is_substring_of(date_text, EXCLUDED_DATE_TEXT)
    )
    return count_by_key(raw_dates, year_from_text(date_text).alias("year_text"))


def raw_field_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the six ``SPLIT_FIELDS`` from the export by splitting each line on commas.

    Returns ``line_id``, the field count (``pieces``) and the six raw fields, null where missing.
    """
    return select_split_fields(read_export(spark, data_dir), keep=["line_id"])


def raw_boolean_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export's domestic flags in plain-text mode.

    Returns each distinct ``token`` containing ``true`` or ``false``, with its ``total``.
    """
    return count_boolean_tokens(read_export(spark, data_dir))


def raw_not_false_block_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the export's block shares in plain-text mode.

    Returns ``block_text``, ``total`` and ``pct``. A quoted comma shifts the fields after it, so
    this mode reads the wrong field and counts more lines than the standard report.
    """
    return compute_raw_block_shares(read_export(spark, data_dir))


def raw_year_slice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export's lines by unvalidated year substring, which also exposes malformed dates.

    Returns ``year_text``, which may be empty or non-numeric, and ``total``.
    """
    return count_year_substrings(read_export(spark, data_dir))
