"""Ingest the full-record topic into an archive and a table of current incidents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.streaming import DataStreamWriter

from beatbook.functions.arithmetic import floor_div
from beatbook.functions.payloads import is_header_message
from beatbook.functions.times import day_of, month_of
from beatbook.operators.filters import drop_nulls
from beatbook.operators.messages import (
    UNREADABLE,
    decode_payloads,
    extract_payload_records,
)
from beatbook.operators.versions import get_current_versions, get_latest_rows
from beatbook.schema import RECORD_DDL, RECORD_FIELDS, RECORD_TOPIC, SEND_ORDER
from beatbook.sources.tables import message_log_path, read_incidents
from beatbook.streaming.job import MicroBatchJob, LiveJob, cached, coalesce_for_write
from beatbook.streaming.state import deduplicate_by_key
from beatbook.workspace import resolve_output_folder

_POSITION_DDL = "sent_at timestamp_ntz, topic_partition int, msg_offset long"
_RAW_COLUMNS = ("msg_key", "msg_value")
# Maximum number of topic partitions, and of offsets per partition, that an archive file covers.
_FILE_PARTITIONS = 16
_FILE_OFFSETS = 2**16


class PayloadArchive(LiveJob):
    """Appends each message exactly once: parsed to the archive, or raw to the dead-letter output.

    Both are partitions of one file sink, ``destination=archive`` and ``destination=dead_letter``,
    subpartitioned by send month. Spark commits a batch to both atomically, even across failures.
    Redelivered messages are deduplicated on topic partition and offset, the only columns held in
    state. Files cover partition and offset ranges, so the file count scales with the batch size.
    """

    topics = (RECORD_TOPIC,)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        deduped_df = deduplicate_by_key(messages, ["topic_partition", "msg_offset"])
        outcome = (
            when(is_header_message(), "header")
            .when(col("form") == UNREADABLE, UNREADABLE)
            .when(isnull("id"), "no_id")
            .otherwise("archived")
        )
        classified_df = decode_payloads(
            deduped_df, keep=[*SEND_ORDER, *_RAW_COLUMNS]
        ).withColumn("outcome", outcome)
        is_archived = col("outcome") == "archived"
        routed_df = classified_df.select(
            *SEND_ORDER,
            "outcome",
            *(when(is_archived, col(name)).alias(name) for name in RECORD_FIELDS),
            *(when(~is_archived, col(name)).alias(name) for name in _RAW_COLUMNS),
            when(is_archived, "archive").otherwise("dead_letter").alias("destination"),
            month_of("sent_at").alias("sent_month"),
        )
        partition_cols = ["destination", "sent_month"]
        repartitioned_df = routed_df.repartition(
            *partition_cols,
            floor_div(col("topic_partition"), _FILE_PARTITIONS),
            floor_div(col("msg_offset"), _FILE_OFFSETS),
        )
        sink = repartitioned_df.writeStream.format("parquet").partitionBy(
            *partition_cols
        )
        return sink.option("path", f"{self.folder}/messages")

    def archive(self) -> DataFrame:
        """Return the archived messages with all typed fields."""
        archive_df = self._stored().filter(col("destination") == "archive")
        return archive_df.select(*SEND_ORDER, *RECORD_FIELDS)

    def dead_letters(self) -> DataFrame:
        """Return the raw dead-letter messages, with the rejection reason in ``outcome``."""
        dead_letter_df = self._stored().filter(col("destination") == "dead_letter")
        return dead_letter_df.select(*SEND_ORDER, *_RAW_COLUMNS, "outcome")

    def result(self) -> DataFrame:
        return self._stored().select(
            "topic_partition",
            "msg_offset",
            "outcome",
            day_of("sent_at").alias("sent_date"),
            "id",
            "occurred_at",
            "block",
            "primary_type",
        )

    def _stored(self) -> DataFrame:
        schema = (
            f"{_POSITION_DDL}, outcome string, {RECORD_DDL}, "
            "msg_key string, msg_value string, destination string, sent_month date"
        )
        return self.spark.read.schema(schema).parquet(f"{self.folder}/messages")


class LiveIncidents(MicroBatchJob):
    """Seeds the current incidents from a history table, then upserts updates from the topic.

    The latest ``updated_at`` wins; ties go to the stored row, then to the last message sent. The
    table resolves this itself (merge-on-read), so a batch only writes its own rows and never scans
    the history. The history is range-partitioned by id, and reads compare ``updated_at`` only in
    the ranges that have updates.
    """

    topics = (RECORD_TOPIC,)
    stored_tables = (read_incidents,)

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame):
        super().__init__(spark, folder)
        self._history = history
        self._incidents = self.table(
            "incidents",
            f"{RECORD_DDL}, stored boolean, {_POSITION_DDL}",
            ["id"],
            newest_by=["updated_at", "stored", *SEND_ORDER],
        )

    def prepare(self) -> None:
        super().prepare()
        if self._incidents.version() is None:
            metadata_cols = {"stored": lit(True)} | {
                name: lit(None) for name in SEND_ORDER
            }
            self._incidents.replace(
                get_current_versions(self._history)
                .withColumns(metadata_cols)
                .orderBy("id"),
                0,
            )

    def changes(self, messages: DataFrame) -> DataFrame:
        return drop_nulls(
            extract_payload_records(messages, keep=SEND_ORDER), "id", "updated_at"
        )

    def apply(self, changes: DataFrame, version: int) -> None:
        latest_df = get_latest_rows(changes, ["id"], ["updated_at", *SEND_ORDER])
        with cached(latest_df):
            updates_df = coalesce_for_write(latest_df).withColumn("stored", lit(False))
            self._incidents.upsert(updates_df, version)

    def result(self) -> DataFrame:
        origin = when(col("stored"), "stored").otherwise("stream")
        return self._incidents.read().select(*RECORD_FIELDS, origin.alias("origin"))


def stream_archive_payloads(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write each full-record message exactly once, to a typed archive or the dead-letter output.

    The archive keeps messages beyond the broker's retention period. Returns every stored partition
    and offset with its ``outcome``, its ``sent_date`` and, if it was archived, the main fields.
    """
    job = PayloadArchive(
        spark, f"{resolve_output_folder(spark, output_root)}/payload_archive"
    )
    return job.catch_up(message_log_path(data_dir))


def stream_upsert_incidents(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Upsert records from the full-record topic into the table of current incidents.

    Returns each incident's latest version, with ``origin`` indicating whether it was already
    ``stored`` or came from the ``stream``.
    """
    folder = f"{resolve_output_folder(spark, output_root)}/live_incidents"
    return LiveIncidents.with_tables(spark, folder, data_dir).catch_up(
        message_log_path(data_dir)
    )
