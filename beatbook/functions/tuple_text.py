"""Stored result lines like ``('001XX A ST', 25.0)``; a null key is written ``None``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    regexp_extract,
    rtrim,
    substring_index,
)

from beatbook.functions.quoted_text import list_items, quote_text


def format_tuple(key: Column, measure: Column) -> Column:
    """Format a key of any type and a numeric measure as a tuple line."""
    key_literal = coalesce(quote_text(key.cast("string")), lit("None"))
    return concat(lit("("), key_literal, lit(", "), measure.cast("string"), lit(")"))


def parse_tuple_key(line: Column) -> Column:
    """Extract the key from a tuple line as a string."""
    key_literal = regexp_extract(line, r"(?s)^\((.*), ", 1)
    return get(list_items(concat(lit("["), key_literal, lit("]"))), 0)


def parse_tuple_measure(line: Column, data_type: str) -> Column:
    """Extract the measure from a tuple line and cast it to ``data_type``."""
    return rtrim(substring_index(line, ", ", -1), lit(")")).try_cast(data_type)


def format_report_line(rank: Column, tuple_line: Column) -> Column:
    """Format a report entry as its rank and tuple line, separated by four spaces."""
    return concat_ws("    ", rank.cast("string"), tuple_line)
