"""Legacy plain-text parsing rules used for older results: no quote handling or validation."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, split, substring, substring_index


def split_on_commas(line: Column) -> Column:
    """Split the line on every comma, including those inside quotes."""
    return split(line, ",")


def get_field_at(fields: Column, index: int) -> Column:
    """Return a field from :func:`split_on_commas` by zero-based index; null if out of bounds."""
    return get(fields, index)


def has_boolean_token(field: Column) -> Column:
    """Return whether the field contains lowercase ``true`` or ``false``."""
    return field.contains("true") | field.contains("false")


def lacks_false(field: Column) -> Column:
    """Return whether the field is null or does not contain lowercase ``false``."""
    return coalesce(~field.contains("false"), lit(True))


def is_substring_of(field: Column, text: str) -> Column:
    """Return whether the field is a substring of ``text``. An empty field always matches."""
    return lit(text).contains(field)


def year_from_text(date: Column) -> Column:
    """Extract characters 7-10 of the text before the first space: the year in a valid date."""
    return substring(substring_index(date, " ", 1), 7, 4)
