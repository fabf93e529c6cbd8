"""Normalize messages from both publishers to a common format and deduplicate redeliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, translate, when

from beatbook.functions.times import parse_clock_time
from beatbook.functions.values import cast_flag, cast_number
from beatbook.operators.messages import (
    decode_payloads,
    drop_header_messages,
    filter_topics,
    unwrap_messages,
)
from beatbook.schema import DATE_TOPIC, FLAG_TOPIC, RECORD_TOPIC, TYPE_TOPIC
from beatbook.sources.tables import read_messages
from beatbook.workspace import resolve_output_folder


def decode_record_topic(messages: DataFrame) -> DataFrame:
    """Decode each distinct full-record message into partition, offset, format and typed fields."""
    position_columns = ["topic_partition", "msg_offset"]
    payloads = drop_header_messages(filter_topics(messages, RECORD_TOPIC))
    return decode_payloads(
        payloads.select(*position_columns, "msg_value").distinct(),
        keep=position_columns,
    )


def clean_field_topics(messages: DataFrame) -> DataFrame:
    """Normalize single-field messages to a numeric ``id`` and ``clean_value``, null if invalid."""
    topic, value = col("topic"), col("value")
    clean_value = (
        when(topic == TYPE_TOPIC, value)
        .when(topic == FLAG_TOPIC, cast_flag(value).cast("string"))
        .when(parse_clock_time(value).isNotNull(), translate(value, "apm", "APM"))
    )
    unwrapped = unwrap_messages(
        filter_topics(messages, FLAG_TOPIC, TYPE_TOPIC, DATE_TOPIC)
    )
    return unwrapped.select(
        "topic",
        "topic_partition",
        "msg_offset",
        "sent_at",
        cast_number(col("key")).alias("id"),
        clean_value.alias("clean_value"),
    ).distinct()


def decode_row_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the log's full-record messages into typed incident records.

    Returns one row per partition and offset. Unparseable payloads are kept as rows with null fields
    so that they can be traced.
    """
    return decode_record_topic(read_messages(spark, data_dir))


def unwrap_field_messages(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Unwrap the messages of the three single-field topics and write them to ``clean_topics``.

    Consumers do not need to know which publisher wrote a message. Returns one row per topic,
    partition and offset, with ``sent_at``, ``id`` and ``clean_value``.
    """
    output_path = f"{resolve_output_folder(spark, output_root)}/clean_topics"
    cleaned = clean_field_topics(read_messages(spark, data_dir))
    cleaned.write.partitionBy("topic").parquet(output_path)
    return (
        spark.read.schema(cleaned.schema).parquet(output_path).select(*cleaned.columns)
    )
