"""Exact integer arithmetic and ratio helpers for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, count_if, lit, nullifzero, try_divide


def floor_div(dividend: Column, divisor: int) -> Column:
    """Return ``floor(dividend / divisor)`` for a positive divisor, exact for any 64-bit integer."""
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "long"
    )


def rounded_ratio(
    count: Column, total: Column, *, scale: int = 100, places: int = 2
) -> Column:
    """Return ``scale * count / total`` rounded half-up, or null if ``total`` is 0.

    Rounding uses integer arithmetic because a double cannot represent a tie such as 1.005 exactly.
    """
    factor = 10**places
    numerator = count.cast("long") * (2 * scale * factor) + total
    return call_function("div", numerator, nullifzero(total * 2)) / factor


def percentage(value: Column, total: Column) -> Column:
    """Return ``100 * value / total`` unrounded, or null if ``total`` is 0."""
    return try_divide(value * 100.0, total)


def true_ratio(flag: Column, *, scale: int = 100, places: int = 2) -> Column:
    """Aggregate non-null flags into the rounded share that is true; null if there are none."""
    return rounded_ratio(count_if(flag), F.count(flag), scale=scale, places=places)
