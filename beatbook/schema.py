"""Schemas shared by all jobs: incident records, raw lines, messages and offense codes."""

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Field order matches the order in CSV lines and list payloads.
RECORD_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("case_number", StringType()),
        StructField("occurred_at", TimestampNTZType()),
        StructField("block", StringType()),
        StructField("iucr", StringType()),
        StructField("primary_type", StringType()),
        StructField("description", StringType()),
        StructField("location_description", StringType()),
        StructField("arrest", BooleanType()),
        StructField("domestic", BooleanType()),
        StructField("district", StringType()),
        StructField("x_coord", LongType()),
        StructField("y_coord", LongType()),
        StructField("updated_at", TimestampNTZType()),
    ]
)
RECORD_FIELDS = tuple(RECORD_SCHEMA.names)
TEXT_FIELDS = tuple(
    field.name for field in RECORD_SCHEMA if field.dataType == StringType()
)
RECORD_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in RECORD_SCHEMA
)
FIELD_POSITION = {name: position for position, name in enumerate(RECORD_FIELDS)}
# The four report sections use these fields, so a valid line needs only the first ten.
REPORT_FIELDS = ("occurred_at", "block", "primary_type", "arrest", "domestic")
MIN_FIELD_COUNT = 10

LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line", StringType()),
    ]
)

MESSAGE_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("topic_partition", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("sent_at", TimestampNTZType()),
        StructField("msg_key", StringType()),
        StructField("msg_value", StringType()),
    ]
)
# Sort key that orders the messages within a topic from earliest to latest.
SEND_ORDER = ("sent_at", "topic_partition", "msg_offset")

OFFENSE_CODE_SCHEMA = StructType(
    [
        StructField("iucr", StringType()),
        StructField("primary_type", StringType()),
        StructField("description", StringType()),
        StructField("serious", BooleanType()),
    ]
)

# First CSV column name: the prefix of a header line and the message key of a header sent in error.
HEADER_PREFIX = "BR"

# The four topics: full records, domestic flags, incident types and occurrence timestamps.
RECORD_TOPIC = "block2k18P"
FLAG_TOPIC = "crime2k18"
TYPE_TOPIC = "type2k18"
DATE_TOPIC = "year2k18"
TOPICS = (RECORD_TOPIC, FLAG_TOPIC, TYPE_TOPIC, DATE_TOPIC)
