"""Helpers for timestamps without a time zone (``timestamp_ntz``).

Incident timestamps have no time zone. Spark's ``to_timestamp``, ``date_format`` and ``date_trunc``
are avoided because they use the session time zone and shift timestamps that fall in a DST gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    from_csv,
    lit,
    struct,
    substring,
    to_csv,
    trunc,
    try_make_timestamp_ntz,
    unix_date,
    unix_micros,
    upper,
    when,
)

SECONDS_PER_DAY = 86_400
MICROSECONDS_PER_SECOND = 1_000_000

# CSV fields and list payloads use CLOCK_FORMAT; JSON payloads use ISO_FORMAT.
CLOCK_FORMAT = "MM/dd/yyyy hh:mm:ss a"
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
_CLOCK_REGEX = (
    r"^\d\d/\d\d/(?!0000)\d{4} (?:0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]\z"
)
_ISO_REGEX = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"


def parse_clock_time(text: Column) -> Column:
    """Strictly parse a timestamp like ``01/05/2018 01:30:00 PM``; null if invalid."""

    def get_int(start: int, length: int = 2) -> Column:
        return substring(text, start, length).try_cast("int")

    pm_offset = when(substring(text, 21, 1).isin("P", "p"), 12).otherwise(0)
    ts = try_make_timestamp_ntz(
        get_int(7, 4),
        get_int(1),
        get_int(4),
        get_int(12) % 12 + pm_offset,
        get_int(15),
        get_int(18),
    )
    return when(text.rlike(_CLOCK_REGEX), ts)


def parse_iso_time(text: Column) -> Column:
    """Strictly parse a timestamp like ``2018-01-05T13:30:00``; null if invalid."""
    return when(text.rlike(_ISO_REGEX), text.try_cast("timestamp_ntz"))


def parse_time(text: Column, pattern: str) -> Column:
    """Strictly parse a timestamp using a Spark datetime pattern; null if invalid."""
    if pattern == CLOCK_FORMAT:
        return parse_clock_time(text)
    ts = from_csv(text, "time timestamp_ntz", _single_field_csv_options(pattern))[
        "time"
    ]
    round_trips = upper(format_time(ts, pattern)) == upper(text)
    # Referencing the timestamp in both conditions lets Spark parse it once instead of per use.
    return when(ts.isNull(), None).when(round_trips, ts)


def format_time(ts: Column, pattern: str) -> Column:
    """Format a timestamp using a Spark datetime pattern. Inverse of :func:`parse_time`."""
    return when(ts.isNotNull(), to_csv(struct(ts), _single_field_csv_options(pattern)))


def format_clock_time(ts: Column) -> Column:
    """Format a timestamp using ``CLOCK_FORMAT``. Inverse of :func:`parse_clock_time`."""
    return format_time(ts, CLOCK_FORMAT)


def year_of(ts: Column | str) -> Column:
    """Return the calendar year as a long, for consistency with other integer output columns."""
    return F.year(ts).cast("long")


def day_of(ts_col: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return col(ts_col).cast("date")


def month_of(ts_col: str) -> Column:
    """Truncate a timestamp column to the first day of the month."""
    return trunc(day_of(ts_col), "month")


def start_of_year(year: int) -> Column:
    """Return the start of a year as a timestamp literal, allowing Parquet predicate pushdown."""
    return lit(f"{year:04d}-01-01").cast("timestamp_ntz")


def seconds_interval(seconds: int) -> Column:
    """Return an interval of the given number of seconds."""
    return expr(f"INTERVAL {seconds:d} SECONDS")


def days_interval(days: int) -> Column:
    """Return an interval of the given number of 24-hour days."""
    return seconds_interval(days * SECONDS_PER_DAY)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds elapsed from ``start`` to ``end``."""
    return (end - start).cast("long")


def exact_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(20, 6)")


def to_epoch_seconds(ts_col: str) -> Column:
    """Convert a timestamp column to epoch seconds, rounding down."""
    day = day_of(ts_col)
    seconds_of_day = whole_seconds_between(day.cast("timestamp_ntz"), col(ts_col))
    return unix_date(day).cast("long") * SECONDS_PER_DAY + seconds_of_day


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds from :func:`to_epoch_seconds` back to a timestamp."""
    return start_of_year(1970) + seconds_interval(1) * seconds


def to_epoch_micros(ts_col: str) -> Column:
    """Convert a timestamp column to epoch microseconds."""
    return (
        exact_seconds_between(start_of_year(1970), col(ts_col))
        * MICROSECONDS_PER_SECOND
    ).cast("long")


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds from :func:`to_epoch_micros` back to a timestamp."""
    return start_of_year(1970) + expr("INTERVAL 1 MICROSECOND") * micros


def to_utc_ntz(instant: Column) -> Column:
    """Convert an instant to a UTC ``timestamp_ntz``. Unlike local time, it never runs backwards."""
    return from_epoch_micros(unix_micros(instant))


def _single_field_csv_options(pattern: str) -> dict[str, str]:
    return {"timestampNTZFormat": pattern, "sep": "\x1f"}
