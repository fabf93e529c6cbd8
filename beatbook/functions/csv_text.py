"""Quote-aware parsing of a single CSV line.

A field starting with ``"`` extends to its closing quote, or to the end of the line if unterminated.
Within it, ``""`` is an escaped quote; text between the closing quote and the next comma is ignored.
Backslashes are literal and nothing is trimmed. Spark's ``from_csv`` is no faster and misparses some
truncated lines, such as those ending in an opening quote.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    ltrim,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring_index,
    when,
)

# The possessive quantifier on escaped quotes prevents a regex stack overflow on long fields.
_FIELD_AFTER_COMMA = r',("[^"]*(?:""[^"]*)*+|[^,]*)'


def split_fields(line: Column, num_fields: int) -> Column:
    """Return an array starting with the first ``num_fields`` fields, for :func:`get_field_text`.

    Quoted fields keep their opening quote as a marker. Most lines have no quotes in the requested
    fields, so a plain split serves as the fast path.
    """
    prefix = substring_index(line, ",", num_fields)
    regex_fields = regexp_extract_all(
        concat(lit(","), line), lit(_FIELD_AFTER_COMMA), 1
    )
    return when(prefix.contains('"'), regex_fields).otherwise(split(prefix, ","))


def get_field_text(fields: Column, index: int) -> Column:
    """Return an unquoted field from :func:`split_fields`, or null if it is empty or missing."""
    field = get(fields, index)
    unquoted = replace(substr(field, lit(2)), lit('""'), lit('"'))
    return (
        when(field.isin("", '"'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def is_blank(text: Column) -> Column:
    """Return whether the string is empty or contains only spaces."""
    return ltrim(text) == ""
