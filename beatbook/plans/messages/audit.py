"""Audit the topics for missing, duplicate, out-of-order and inconsistent messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    struct,
    when,
    zeroifnull,
)

from beatbook.functions.arithmetic import percentage
from beatbook.functions.payloads import unwrap
from beatbook.functions.values import cast_flag
from beatbook.operators.counting import count_by_key
from beatbook.operators.filters import drop_nulls
from beatbook.operators.messages import (
    UNREADABLE,
    decode_payloads,
    filter_topics,
    unwrap_messages,
)
from beatbook.operators.running import slice_by_number, with_preceding_aggregates
from beatbook.schema import (
    DATE_TOPIC,
    FLAG_TOPIC,
    RECORD_TOPIC,
    SEND_ORDER,
    TOPICS,
    TYPE_TOPIC,
)
from beatbook.sources.tables import read_messages

_MESSAGE_COUNTS = {
    "block_messages": RECORD_TOPIC,
    "flag_messages": FLAG_TOPIC,
    "type_messages": TYPE_TOPIC,
    "year_messages": DATE_TOPIC,
}


def audit_delivery(messages: DataFrame) -> DataFrame:
    """Count redeliveries, missing offsets, gaps and out-of-order timestamps per topic partition.

    Each partition is scanned in offset slices, so a skewed partition is spread across many tasks.
    """
    partition_keys = ["topic", "topic_partition"]
    offset = col("msg_offset")
    sent_at = col("sent_at")
    with_previous = with_preceding_aggregates(
        slice_by_number(
            count_by_key(messages, *partition_keys, offset, sent_at), offset
        ),
        partition_keys,
        [offset],
        maxima={"offset_before": offset, "latest_before": sent_at},
    )
    gap_size = offset - col("offset_before") - 1
    return with_previous.groupBy(*partition_keys).agg(
        count("*").alias("messages"),
        F.sum(col("total") - 1).alias("redelivered"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        zeroifnull(F.sum(gap_size)).alias("missing"),
        count_if(gap_size > 0).alias("gaps"),
        count_if(sent_at < col("latest_before")).alias("out_of_order"),
    )


def reconcile_topics(messages: DataFrame) -> DataFrame:
    """Count each incident's messages per topic and check that the latest ones are consistent."""
    topic = col("topic")

    def get_latest_message(topic_name: str, *fields: str) -> Column:
        return F.max(when(topic == topic_name, struct(*SEND_ORDER, *fields)))

    incidents = (
        _extract_type_and_flag(messages)
        .groupBy("incident_key")
        .agg(
            *(
                count_if(topic == topic_name).alias(alias)
                for alias, topic_name in _MESSAGE_COUNTS.items()
            ),
            get_latest_message(
                RECORD_TOPIC, "readable", "primary_type", "domestic"
            ).alias("record"),
            get_latest_message(TYPE_TOPIC, "primary_type").alias("type"),
            get_latest_message(FLAG_TOPIC, "domestic").alias("flag"),
        )
    )

    def matches_record(message_column: str, field: str) -> Column:
        is_equal = col(message_column)[field].eqNullSafe(col("record")[field])
        return when(col("record.readable") & isnotnull(message_column), is_equal)

    return incidents.select(
        "incident_key",
        *_MESSAGE_COUNTS,
        (least(*_MESSAGE_COUNTS) == greatest(*_MESSAGE_COUNTS)).alias("balanced"),
        matches_record("type", "primary_type").alias("type_agrees"),
        matches_record("flag", "domestic").alias("flag_agrees"),
    )


def explain_type_counts(messages: DataFrame) -> DataFrame:
    """Break down each type's live count into distinct incidents and duplicate messages.

    ``counted`` is the value in the live snapshot. It is the sum of ``redelivered`` (duplicates of
    a partition and offset), ``sent_again`` (further messages with the same incident and type),
    ``unkeyed`` (messages with no key to deduplicate on) and ``incident_count``.
    """
    unwrapped = unwrap_messages(filter_topics(messages, TYPE_TOPIC))
    primary_type = col("value").alias("primary_type")
    type_counts = (
        count_by_key(unwrapped, primary_type, "key", "topic_partition", "msg_offset")
        .groupBy("primary_type")
        .agg(
            F.sum("total").alias("counted"),
            F.sum(col("total") - 1).alias("redelivered"),
            (count("key") - count_distinct("key")).alias("sent_again"),
            count_if(isnull("key")).alias("unkeyed"),
            count_distinct("key").alias("incident_count"),
        )
    )
    duplicates = col("redelivered") + col("sent_again")
    return type_counts.withColumn(
        "inflation_pct", percentage(duplicates, col("counted") - duplicates)
    )


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered, missing and out-of-order messages in each partition of the message log.

    Redeliveries inflate the live counts and missing offsets reduce them. Returns one row per
    ``topic`` and ``topic_partition``.
    """
    return audit_delivery(read_messages(spark, data_dir))


def cross_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents with missing messages, or single-field messages that contradict the record.

    Returns each ``incident_key`` with its message count per topic, whether the counts are equal
    (``balanced``), and ``type_agrees`` and ``flag_agrees``, which are null when there is nothing
    to compare.
    """
    return reconcile_topics(read_messages(spark, data_dir))


def live_count_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate messages inflate the live count of each type.

    Returns one row per ``primary_type``; ``inflation_pct`` is the duplicate count as a percentage
    of the remaining messages.
    """
    return explain_type_counts(read_messages(spark, data_dir))


def _extract_type_and_flag(messages: DataFrame) -> DataFrame:
    """Extract the type and domestic flag from each keyed message to avoid shuffling payloads."""
    topic, value = col("topic"), col("value")
    keyed = drop_nulls(unwrap_messages(filter_topics(messages, *TOPICS)), "key")
    decoded = decode_payloads(
        keyed.withColumn("msg_value", when(topic == RECORD_TOPIC, col("msg_value"))),
        ["primary_type", "domestic"],
        keep=["key", "value", "topic", *SEND_ORDER],
    )
    primary_type = when(topic == TYPE_TOPIC, value).otherwise(unwrap("primary_type"))
    domestic = when(topic == FLAG_TOPIC, cast_flag(value)).otherwise(col("domestic"))
    return decoded.select(
        col("key").alias("incident_key"),
        "topic",
        *SEND_ORDER,
        (col("form") != UNREADABLE).alias("readable"),
        primary_type.alias("primary_type"),
        domestic.alias("domestic"),
    ).distinct()
