"""Parse raw CSV lines into typed incident records."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct
from pyspark.sql.types import BooleanType, LongType, StringType, TimestampNTZType

from beatbook.functions.csv_text import get_field_text, is_blank, split_fields
from beatbook.functions.times import CLOCK_FORMAT, parse_time
from beatbook.functions.values import cast_flag, cast_number, empty_to_null
from beatbook.schema import FIELD_POSITION, HEADER_PREFIX, RECORD_FIELDS, RECORD_SCHEMA

_PARSERS_BY_TYPE = {
    StringType(): empty_to_null,
    LongType(): cast_number,
    BooleanType(): cast_flag,
}


class CsvFormat(NamedTuple):
    """Source-specific CSV settings: the header line prefix and the timestamp format."""

    header_prefix: str = HEADER_PREFIX
    time_format: str = CLOCK_FORMAT


DEFAULT_CSV_FORMAT = CsvFormat()


def drop_prefixed_lines(lines: DataFrame, prefix: str = HEADER_PREFIX) -> DataFrame:
    """Drop lines starting with ``prefix`` anywhere in the input. An empty prefix drops nothing."""
    return lines.filter(~col("line").startswith(prefix)) if prefix else lines


def filter_record_lines(
    lines: DataFrame, csv: CsvFormat = DEFAULT_CSV_FORMAT
) -> DataFrame:
    """Keep record lines, dropping headers and blank lines."""
    return drop_prefixed_lines(lines, csv.header_prefix).filter(~is_blank(col("line")))


def cast_field(name: str, text: Column, csv: CsvFormat = DEFAULT_CSV_FORMAT) -> Column:
    """Cast a field's raw text to the type declared in the record schema."""
    dtype = RECORD_SCHEMA[name].dataType
    return (
        parse_time(text, csv.time_format)
        if dtype == TimestampNTZType()
        else _PARSERS_BY_TYPE[dtype](text)
    )


def parse_records(
    lines: DataFrame,
    fields: Sequence[str] = RECORD_FIELDS,
    *,
    keep: Sequence[str] = (),
    csv: CsvFormat = DEFAULT_CSV_FORMAT,
) -> DataFrame:
    """Parse each record line into typed ``fields``, passing through the ``keep`` columns.

    Empty, missing and invalid fields become null. Extra fields are ignored; no record is dropped.
    """
    num_fields = max(FIELD_POSITION[name] for name in fields) + 1
    tokens = split_fields(col("line"), num_fields).alias("fields")
    split_lines = filter_record_lines(lines, csv).select(*keep, tokens)
    raw_fields = {
        name: get_field_text(col("fields"), FIELD_POSITION[name]) for name in fields
    }
    typed_fields = {name: cast_field(name, col(name), csv) for name in fields}
    return select_once(select_once(split_lines, keep, raw_fields), keep, typed_fields)


def select_once(
    df: DataFrame, keep: Sequence[str], expressions: dict[str, Column]
) -> DataFrame:
    """Select expensive expressions so that each is evaluated once per row.

    Spark pushes a filter through a projection by inlining its expressions, which would re-parse
    a line for every predicate. A generator blocks this pushdown. A generator that consumes all
    columns also starts a new method in the generated code, which keeps the full-record parser
    below the JVM's method size limit for JIT compilation.
    """
    projected = df.select(
        *keep, *(expr.alias(name) for name, expr in expressions.items())
    )
    return projected.select(inline(array(struct(*keep, *expressions))))
