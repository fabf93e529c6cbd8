"""Convert between incident records and topic messages, in both batch and streaming queries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, when
from pyspark.sql.types import TimestampNTZType

from beatbook.functions.payloads import (
    encode_records,
    is_header_message,
    get_json_field_text,
    parse_json_fields,
    unwrap,
)
from beatbook.functions.quoted_text import list_items
from beatbook.functions.times import format_clock_time, parse_iso_time
from beatbook.operators.records import select_once, cast_field
from beatbook.schema import (
    DATE_TOPIC,
    FIELD_POSITION,
    FLAG_TOPIC,
    RECORD_FIELDS,
    RECORD_SCHEMA,
    RECORD_TOPIC,
    TOPICS,
    TYPE_TOPIC,
)

UNREADABLE = "unreadable"


def fan_out_topics(records: DataFrame, *, keep: Sequence[str] = ()) -> DataFrame:
    """Fan out each record into four messages, one per topic, keyed by incident id."""
    payloads = records.select(
        *keep,
        col("id").cast("string").alias("msg_key"),
        encode_records().alias(RECORD_TOPIC),
        col("domestic").cast("string").alias(FLAG_TOPIC),
        col("primary_type").alias(TYPE_TOPIC),
        format_clock_time(col("occurred_at")).alias(DATE_TOPIC),
    )
    return payloads.unpivot([*keep, "msg_key"], list(TOPICS), "topic", "msg_value")


def filter_topics(messages: DataFrame, *topics: str) -> DataFrame:
    """Keep messages from the given topics."""
    return messages.filter(col("topic").isin(*topics))


def drop_header_messages(messages: DataFrame) -> DataFrame:
    """Drop CSV headers that were published by mistake. Messages without a key are kept."""
    return messages.filter(~is_header_message())


def unwrap_messages(messages: DataFrame) -> DataFrame:
    """Drop CSV headers and add the unwrapped ``key`` and ``value`` to single-field messages."""
    return drop_header_messages(messages).withColumns(
        {"key": unwrap("msg_key"), "value": unwrap("msg_value")}
    )


def decode_payloads(
    messages: DataFrame,
    fields: Sequence[str] = RECORD_FIELDS,
    *,
    keep: Sequence[str] = ()
) -> DataFrame:
    """Decode each full-record message into the ``keep`` columns, ``form`` and typed ``fields``.

    ``form`` is ``list``, ``json`` or ``unreadable``. All fields are null for unreadable payloads.
    """
    payload = col("msg_value")
    items = col("items")
    members = col("members")
    parsed = messages.select(
        *keep,
        list_items(payload).alias("items"),
        parse_json_fields(payload, fields).alias("members"),
    )
    form = (
        when(items.isNotNull(), "list")
        .when(members.isNotNull(), "json")
        .otherwise(UNREADABLE)
    )
    raw_fields = {
        name: coalesce(
            get(items, FIELD_POSITION[name]), get_json_field_text(members, name)
        )
        for name in fields
    }
    untyped = select_once(parsed, keep, {"form": form} | raw_fields)
    return select_once(
        untyped, [*keep, "form"], {name: _cast_payload_field(name) for name in fields}
    )


def extract_payload_records(
    messages: DataFrame,
    fields: Sequence[str] = RECORD_FIELDS,
    *,
    keep: Sequence[str] = ()
) -> DataFrame:
    """Extract records from full-record messages, dropping CSV headers and unreadable payloads."""
    decoded = decode_payloads(drop_header_messages(messages), fields, keep=keep)
    return decoded.filter(col("form") != UNREADABLE).drop("form")


def _cast_payload_field(name: str) -> Column:
    """Cast a field to its schema type. Only timestamps differ between JSON and list payloads."""
    typed = cast_field(name, col(name))
    if RECORD_SCHEMA[name].dataType == TimestampNTZType():
        return when(col("form") == "json", parse_iso_time(col(name))).otherwise(typed)
    return typed
