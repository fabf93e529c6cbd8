"""The four live dashboards: running counts over one topic each, published as small CSV snapshots."""

from abc import abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from beatbook.functions.arithmetic import rounded_ratio, true_ratio
from beatbook.functions.times import parse_clock_time, year_of
from beatbook.functions.values import cast_flag
from beatbook.operators.counting import count_by_key
from beatbook.operators.filters import filter_qualifying, drop_nulls
from beatbook.operators.messages import extract_payload_records, unwrap_messages
from beatbook.operators.ranking import order_by_key, order_by_measure, top_k
from beatbook.operators.records import select_once
from beatbook.schema import DATE_TOPIC, FLAG_TOPIC, RECORD_TOPIC, TYPE_TOPIC
from beatbook.sources.results import (
    label_columns,
    read_csv_snapshot,
    write_csv_snapshot,
)
from beatbook.sources.tables import message_log_path
from beatbook.streaming.job import MicroBatchJob
from beatbook.streaming.state import get_top_k_candidates
from beatbook.workspace import resolve_output_folder

DASHBOARD_SIZE = 15
TOTAL_HEADING = "TOTAL NUM"


class Dashboard(MicroBatchJob):
    """Maintains a running count per label of a topic and writes the first 15 to a snapshot.

    The snapshot is written to ``<output_root>/<snapshot>`` and the checkpoint under
    ``<output_root>/state``. No snapshot is written until at least one message has been counted.
    """

    snapshot: str
    heading: str
    label: str
    label_type = "string"

    def __init__(self, spark: SparkSession, output_root: str, topic: str | None = None):
        super().__init__(spark, f"{output_root}/state/{self.snapshot}")
        if topic:
            self.topics = (topic,)
        self.snapshot_folder = f"{output_root}/{self.snapshot}"
        schema = f"rank long, {self.label} {self.label_type}, total long"
        self._leaders = self.table("leaders", schema, ["rank"])

    @abstractmethod
    def labels(self, messages: DataFrame) -> DataFrame:
        """Return one row per message to count, with the column named by ``label``."""

    def order(self) -> list[Column]:
        """Return the sort order of the snapshot rows."""
        return order_by_measure("total", self.label)

    def changes(self, messages: DataFrame) -> DataFrame:
        return count_by_key(self.labels(messages), self.label)

    def apply(self, changes: DataFrame, version: int) -> None:
        candidates_df = get_top_k_candidates(
            self._leaders.read(before=version), changes, [self.label]
        )
        self.publish(
            self._leaders.replace(
                top_k(candidates_df, self.order(), DASHBOARD_SIZE), version
            )
        )

    def publish(self, top_k_df: DataFrame) -> None:
        """Write the top-k rows, if any, to the CSV snapshot after a micro-batch."""
        if not top_k_df.isEmpty():
            sorted_df = (
                top_k_df.coalesce(1)
                .sortWithinPartitions("rank")
                .select(self.label, "total")
            )
            snapshot_df = label_columns(sorted_df, self.heading, TOTAL_HEADING)
            write_csv_snapshot(snapshot_df, self.snapshot_folder)

    def result(self) -> DataFrame:
        return self._leaders.read()

    def snapshot_lines(self) -> DataFrame:
        """Read the snapshot file as ``snapshot``, ``rank``, ``label`` and ``total``."""
        snapshot_df = read_csv_snapshot(self.spark, self.snapshot_folder)
        return snapshot_df.select(lit(self.snapshot).alias("snapshot"), "*")


class DomesticBoard(Dashboard):
    """Running counts of domestic and non-domestic incidents; reports the percentage on refresh."""

    topics = (FLAG_TOPIC,)
    refresh_seconds = 4
    max_partitions = 1
    snapshot = "domesticRT"
    heading = "TYPE"
    label = "domestic"
    label_type = "boolean"

    def __init__(
        self,
        spark: SparkSession,
        output_root: str,
        topic: str | None = None,
        report: Callable[[str], None] = print,
    ):
        super().__init__(spark, output_root, topic)
        self._report = report

    def labels(self, messages: DataFrame) -> DataFrame:
        return _get_valid_flags(messages)

    def publish(self, top_k_df: DataFrame) -> None:
        super().publish(top_k_df)
        domestic_total = F.sum(when(col("domestic"), col("total")))
        pct = zeroifnull(rounded_ratio(domestic_total, F.sum("total")))
        self._report(_format_percentage(top_k_df.agg(pct)))

    def result(self) -> DataFrame:
        return super().result().drop("rank")


class TypeBoard(Dashboard):
    """Running counts of the most frequent incident types."""

    topics = (TYPE_TOPIC,)
    refresh_seconds = 4
    max_partitions = 4
    snapshot = "typeRT"
    heading = "TYPE"
    label = "primary_type"

    def labels(self, messages: DataFrame) -> DataFrame:
        return unwrap_messages(messages).select(col("value").alias("primary_type"))


class YearBoard(Dashboard):
    """Running counts of the earliest years seen so far."""

    topics = (DATE_TOPIC,)
    max_partitions = 1
    snapshot = "yearRT"
    heading = "YEAR"
    label = "year"
    label_type = "long"

    def labels(self, messages: DataFrame) -> DataFrame:
        year = year_of(parse_clock_time(col("value")))
        return drop_nulls(
            select_once(unwrap_messages(messages), [], {"year": year}), "year"
        )

    def order(self) -> list[Column]:
        return order_by_key("year")

    def result(self) -> DataFrame:
        return super().result().drop("rank")


class BlockBoard(Dashboard):
    """Running counts of the blocks with the most qualifying incidents."""

    topics = (RECORD_TOPIC,)
    snapshot = "blockRT"
    heading = "BLOCK NAME"
    label = "block"

    def labels(self, messages: DataFrame) -> DataFrame:
        return filter_qualifying(extract_payload_records(messages, ["block", "arrest"]))


class DomesticPercentage(MicroBatchJob):
    """Tracks only the running domestic percentage, which is 0 until a valid flag arrives."""

    topics = (FLAG_TOPIC,)
    refresh_seconds = 4
    max_partitions = 1

    def __init__(
        self, spark: SparkSession, folder: str, report: Callable[[str], None] = print
    ):
        super().__init__(spark, folder)
        self._report = report
        self._latest = self.table("percentage", "domestic_pct double", [])

    def changes(self, messages: DataFrame) -> DataFrame:
        return _get_valid_flags(messages).agg(
            true_ratio(col("domestic")).alias("domestic_pct")
        )

    def apply(self, changes: DataFrame, version: int) -> None:
        self._latest.replace(changes, version)
        self._report(_format_percentage(self.result()))

    def result(self) -> DataFrame:
        return self._latest.read().agg(
            zeroifnull(F.max("domestic_pct")).alias("domestic_pct")
        )


def stream_domestic_counts(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Maintain running domestic and non-domestic incident counts in the ``domesticRT`` snapshot.

    Returns the latest ``domestic`` and ``total``. Invalid flag values are ignored.
    """
    dashboard = DomesticBoard(spark, resolve_output_folder(spark, output_root))
    return dashboard.catch_up(message_log_path(data_dir))


def stream_domestic_pct(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Maintain and report the running percentage of domestic incidents.

    Returns one row with the latest ``domestic_pct``.
    """
    job = DomesticPercentage(
        spark, f"{resolve_output_folder(spark, output_root)}/domestic_pct"
    )
    return job.catch_up(message_log_path(data_dir))


def stream_top_types(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Maintain the 15 most frequent incident types in the ``typeRT`` snapshot.

    Returns the latest ``rank``, ``primary_type`` and ``total``. Messages in either publisher's
    format are counted together.
    """
    return TypeBoard(spark, resolve_output_folder(spark, output_root)).catch_up(
        message_log_path(data_dir)
    )


def stream_year_counts(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Maintain running counts of the 15 earliest years in the ``yearRT`` snapshot.

    Returns the latest ``year`` and ``total``. Invalid timestamps are ignored.
    """
    dashboard = YearBoard(spark, resolve_output_folder(spark, output_root))
    return dashboard.catch_up(message_log_path(data_dir))


def stream_top_blocks(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Maintain the 15 blocks with the most qualifying incidents in the ``blockRT`` snapshot.

    Returns the latest ``rank``, ``block`` and ``total``, counting records whose arrest flag is true
    or unknown.
    """
    return BlockBoard(spark, resolve_output_folder(spark, output_root)).catch_up(
        message_log_path(data_dir)
    )


def _get_valid_flags(messages: DataFrame) -> DataFrame:
    flags_df = select_once(
        unwrap_messages(messages), [], {"domestic": cast_flag(col("value"))}
    )
    return drop_nulls(flags_df, "domestic")


def _format_percentage(pct_df: DataFrame) -> str:
    return f"Domestic incidents so far: {pct_df.first()[0]}%"
