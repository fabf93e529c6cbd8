"""Readers and writers for topics backed by Kafka or Parquet.

A location like ``kafka://host1:9092,host2:9092`` lists brokers, and may end in client settings such
as ``?security.protocol=SSL``. Any other location is a Parquet log: a file, a folder of files, or a
folder partitioned by ``topic=<name>``. Both backends expose the same message schema.
"""

from collections.abc import Mapping, Sequence
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    spark_partition_id,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.types import StructType

from beatbook.functions.times import to_utc_ntz
from beatbook.operators.messages import filter_topics
from beatbook.schema import FLAG_TOPIC, LINE_SCHEMA, MESSAGE_SCHEMA
from beatbook.sources.folders import FolderManager
from beatbook.sources.results import write_csv_snapshot

KAFKA_SCHEME = "kafka://"
KAFKA_FORMAT = "kafka"
# By default, a file stream ignores files over a week older than its newest, such as backfills.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# Per-core input limits that cap the micro-batch size when processing a backlog.
_BATCH_BYTES_PER_CORE = 128 * 2**20
_BATCH_MESSAGES_PER_CORE = 2_000_000

# Spark always puts partition columns last. Declaring ``topic`` last lets a stream start on a
# folder before its topic partitions exist.
_FOLDER_SCHEMA = StructType([*MESSAGE_SCHEMA.fields[1:], MESSAGE_SCHEMA["topic"]])

# The lower 33 bits of ``monotonically_increasing_id`` hold the row number within a partition.
_ROWS_PER_TASK = 2**33


def is_kafka_location(location: str) -> bool:
    """Return whether a location refers to Kafka brokers."""
    return location.startswith(KAFKA_SCHEME)


def read_topic_stream(
    spark: SparkSession,
    location: str,
    topics: Sequence[str],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream the topics from their earliest offsets, passing ``options`` to Spark's reader."""
    options = dict(options or {})
    cores = spark.sparkContext.defaultParallelism
    if is_kafka_location(location):
        defaults = broker_options(location) | {
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(cores * _BATCH_MESSAGES_PER_CORE),
        }
        reader = spark.readStream.format(KAFKA_FORMAT).options(**defaults | options)
        return from_kafka(reader.load())
    if "maxFilesPerTrigger" not in options:
        options.setdefault("maxBytesPerTrigger", str(cores * _BATCH_BYTES_PER_CORE))
    if FolderManager(spark).is_file(location):
        # A file stream requires a folder or a glob, so wrap a single file name in a glob.
        parent, slash, name = location.rpartition("/")
        location = f"{parent}{slash}{{{name}}}"
    reader = spark.readStream.schema(_FOLDER_SCHEMA).options(
        **MAX_FILE_AGE_OPTIONS | options
    )
    return filter_topics(reader.parquet(location), *topics).select(
        *MESSAGE_SCHEMA.names
    )


def write_to_topics(messages: DataFrame, location: str) -> None:
    """Publish each message to its topic. For a Parquet log, apply :func:`with_positions` first."""
    if is_kafka_location(location):
        writer = (
            to_kafka(messages)
            .write.format(KAFKA_FORMAT)
            .options(**broker_options(location))
        )
        writer.mode("append").save()
    else:
        messages.write.mode("append").partitionBy("topic").parquet(location)


def read_topic_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the messages published to a folder, each with its source ``line_id``."""
    schema = StructType([LINE_SCHEMA["line_id"], *_FOLDER_SCHEMA.fields])
    return spark.read.schema(schema).parquet(folder)


def with_positions(records: DataFrame, folder: str) -> DataFrame:
    """Add the partition, offset and timestamp that a broker would assign to each record's messages.

    Each Spark partition maps to a topic partition and continues its offsets, avoiding a shuffle.
    """
    spark = records.sparkSession
    with_offsets = records.withColumns(
        {
            "topic_partition": spark_partition_id(),
            "msg_offset": monotonically_increasing_id() % _ROWS_PER_TASK,
            "sent_at": to_utc_ntz(current_timestamp()),
        }
    )
    if not FolderManager(spark).names(folder):
        return with_offsets
    return (
        with_offsets.join(_get_next_offsets(spark, folder), "topic_partition", "left")
        .withColumn("msg_offset", col("msg_offset") + zeroifnull("next_offset"))
        .drop("next_offset")
    )


def broker_options(location: str) -> dict[str, str]:
    """Parse a Kafka location into connection options for the Kafka connector."""
    servers, _, query = location.removeprefix(KAFKA_SCHEME).partition("?")
    settings = [("bootstrap.servers", servers), *parse_qsl(query)]
    return {f"kafka.{name}": value for name, value in settings}


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to the message schema, with timestamps in UTC."""
    return df.select(
        "topic",
        col("partition").alias("topic_partition"),
        col("offset").alias("msg_offset"),
        to_utc_ntz(col("timestamp")).alias("sent_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka connector rows, with UTF-8 encoded keys and values."""
    return messages.select(
        "topic",
        col("msg_key").cast("binary").alias("key"),
        col("msg_value").cast("binary").alias("value"),
    )


def _get_next_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the next offset for each partition of a log. All four topics share the same offsets.

    Offsets are checkpointed alongside the log with the latest file modification time they cover,
    so older files are skipped. The files that are read include any written by a killed run.
    """
    checkpoint_dir = f"{folder}/_offsets"
    schema = "topic_partition int, next_offset long, until long"

    def read_checkpoint() -> DataFrame:
        files = [
            f"{checkpoint_dir}/{name}"
            for name in FolderManager(spark).names(checkpoint_dir)
        ]
        return spark.read.csv(files, schema, header=True)

    last_mtime = read_checkpoint().agg(zeroifnull(F.max("until"))).first()[0]
    mtime = unix_micros("_metadata.file_modification_time")
    new_messages = filter_topics(read_topic_folder(spark, folder), FLAG_TOPIC).filter(
        mtime >= last_mtime
    )
    offsets = read_checkpoint().union(
        new_messages.select("topic_partition", col("msg_offset") + 1, mtime)
    )
    max_exprs = (F.max(name).alias(name) for name in ("next_offset", "until"))
    write_csv_snapshot(
        offsets.groupBy("topic_partition").agg(*max_exprs), checkpoint_dir
    )
    return read_checkpoint().drop("until")
