"""Helpers for message keys and values in the legacy and current publisher formats."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    struct,
    to_json,
    when,
    xxhash64,
)

from beatbook.functions.times import ISO_FORMAT
from beatbook.functions.values import empty_to_null
from beatbook.schema import HEADER_PREFIX, RECORD_FIELDS, TEXT_FIELDS

# Characters the legacy publisher leaves around keys and single-field payloads.
_WRAPPER_CHARS = " '\"[]"
_SENTINEL_FIELD = "_seal"
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def unwrap(col_name: str) -> Column:
    """Trim wrapper characters from a key or single-field payload; null if the result is empty."""
    return empty_to_null(btrim(col_name, lit(_WRAPPER_CHARS)))


def is_header_message() -> Column:
    """Return whether a message is a CSV header that was published by mistake."""
    is_header = col("msg_key").contains(HEADER_PREFIX) & (
        unwrap("msg_key") == HEADER_PREFIX
    )
    return is_header.eqNullSafe(True)


def parse_json_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the given fields of a JSON object for :func:`get_json_field_text`; null if malformed.

    Spark's JSON parser ignores anything after the first value and returns partial results for
    truncated input. To detect both cases, the payload is wrapped in an array, followed by a
    sentinel object containing its hash. A payload cannot contain its own hash, so the sentinel is
    the second element only if exactly one complete value precedes it.
    """
    field_ddl = (
        f"{name}: {'variant' if name in TEXT_FIELDS else 'string'}"
        for name in field_names
    )
    checksum = xxhash64(text)
    json_array = concat(
        lit("["),
        text,
        lit(f',{{"{_SENTINEL_FIELD}":'),
        checksum.cast("string"),
        lit("}]"),
    )
    items = from_json(
        when(text.rlike(r"^\s*\{"), json_array),
        f"array<struct<{', '.join(field_ddl)}, {_SENTINEL_FIELD}: string>>",
        _JSON_OPTIONS,
    )
    return when(
        get(items, 1)[_SENTINEL_FIELD] == checksum.cast("string"), get(items, 0)
    )


def get_json_field_text(fields: Column, name: str) -> Column:
    """Return a parsed field as a string. Text fields that are not JSON strings become null."""
    field = fields[name]
    if name in TEXT_FIELDS:
        return when(schema_of_variant(field) == "STRING", field.cast("string"))
    return field


def encode_records() -> Column:
    """Serialize the record columns as a compact JSON object, omitting null fields."""
    options = {"timestampNTZFormat": ISO_FORMAT, "ignoreNullFields": "true"}
    return to_json(struct(*RECORD_FIELDS), options)
