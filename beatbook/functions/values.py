"""Strict casts from strings to typed values. Empty or invalid input becomes null."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, lit, nullif, when

# Spark's casts are too lenient on their own: they trim whitespace and accept "yes" and "1" as true.
_INTEGER_REGEX = r"^[+-]?[0-9]+\z"
_BOOLEAN_REGEX = r"^(?i:true|false)\z"


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def cast_number(text: Column) -> Column:
    """Cast ASCII digits with an optional sign to a long."""
    return when(text.rlike(_INTEGER_REGEX), text.try_cast("long"))


def cast_flag(text: Column) -> Column:
    """Cast ``true`` or ``false`` (case-insensitive) to a boolean."""
    return when(text.rlike(_BOOLEAN_REGEX), text.try_cast("boolean"))


def is_true_or_null(flag_col: str) -> Column:
    """Return whether a boolean column is true or null.

    All dangerous-block rankings use this rule: an incident counts unless its arrest flag is
    explicitly false.
    """
    return col(flag_col) | isnull(flag_col)
