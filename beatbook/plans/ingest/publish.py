"""Publish every record of a CSV feed as one message on each of the four topics."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.operators.messages import fan_out_topics
from beatbook.operators.records import DEFAULT_CSV_FORMAT, CsvFormat, parse_records
from beatbook.schema import RECORD_FIELDS
from beatbook.sources.lines import read_csv_records, scan_numbered_lines
from beatbook.sources.tables import table_path
from beatbook.sources.topics import (
    is_kafka_location,
    read_topic_folder,
    write_to_topics,
    with_positions,
)
from beatbook.workspace import resolve_output_folder


def publish_records(records: DataFrame, destination: str) -> None:
    """Publish four messages per record. A folder destination also preserves any extra columns."""
    if not is_kafka_location(destination):
        records = with_positions(records, destination)
    write_to_topics(
        fan_out_topics(records, keep=records.drop(*RECORD_FIELDS).columns), destination
    )


def publish_csv(
    spark: SparkSession,
    input_path: str,
    destination: str,
    csv: CsvFormat = DEFAULT_CSV_FORMAT,
) -> None:
    """Publish the CSV records under ``input_path`` to Kafka or a folder, skipping header rows."""
    if is_kafka_location(destination):
        records = read_csv_records(spark, input_path, csv=csv)
    else:
        records = parse_records(
            scan_numbered_lines(spark, input_path), keep=["line_id"], csv=csv
        )
    publish_records(records, destination)


def publish_feed_topics(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish the feed to the ``topics`` folder and return the messages stored there.

    Each record produces four rows of ``line_id``, ``topic``, ``msg_key`` and ``msg_value``.
    """
    topics_path = f"{resolve_output_folder(spark, output_root)}/topics"
    publish_csv(spark, table_path(data_dir, "feed_lines"), topics_path)
    return read_topic_folder(spark, topics_path).select(
        "line_id", "topic", "msg_key", "msg_value"
    )
