"""Two streaming applications with two snapshots each, and the feed-to-snapshot pipeline."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from beatbook.plans.ingest.publish import publish_csv
from beatbook.schema import DATE_TOPIC, FLAG_TOPIC, RECORD_TOPIC, TYPE_TOPIC
from beatbook.sources.tables import message_log_path, table_path
from beatbook.streaming.boards import (
    BlockBoard,
    Dashboard,
    DomesticBoard,
    TypeBoard,
    YearBoard,
)
from beatbook.streaming.job import run_concurrently
from beatbook.workspace import resolve_output_folder


def run_domestic_and_types(
    spark: SparkSession,
    source: str,
    flag_topic: str,
    type_topic: str,
    output_root: str,
    *,
    follow: bool = True,
) -> DataFrame:
    """Refresh ``domesticRT`` and ``typeRT`` every 4 seconds; return their rows on termination."""
    dashboards = [
        DomesticBoard(spark, output_root, flag_topic),
        TypeBoard(spark, output_root, type_topic),
    ]
    return _run_dashboards(dashboards, source, follow)


def run_years_and_blocks(
    spark: SparkSession,
    source: str,
    date_topic: str,
    record_topic: str,
    output_root: str,
    *,
    follow: bool = True,
) -> DataFrame:
    """Refresh ``yearRT`` and ``blockRT`` every 7 seconds; return their rows on termination."""
    dashboards = [
        YearBoard(spark, output_root, date_topic),
        BlockBoard(spark, output_root, record_topic),
    ]
    return _run_dashboards(dashboards, source, follow)


def stream_domestic_and_types_app(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Run the domestic and type dashboards concurrently over the message log.

    Returns the rows of both snapshot files as ``snapshot``, ``label`` and ``total``.
    """
    root = resolve_output_folder(spark, output_root)
    return run_domestic_and_types(
        spark, message_log_path(data_dir), FLAG_TOPIC, TYPE_TOPIC, root, follow=False
    ).drop("rank")


def stream_years_and_blocks_app(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Run the year and block dashboards concurrently over the message log.

    Returns the rows of both snapshot files as ``snapshot``, ``rank``, ``label`` and ``total``.
    """
    root = resolve_output_folder(spark, output_root)
    return run_years_and_blocks(
        spark, message_log_path(data_dir), DATE_TOPIC, RECORD_TOPIC, root, follow=False
    )


def feed_to_live_snapshots(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish the feed to four topics and stream them into all four snapshots.

    Runs the streaming pipeline end to end. Returns the rows of the four snapshot files as
    ``snapshot``, ``label`` and ``total``.
    """
    root = resolve_output_folder(spark, output_root)
    topics_dir = f"{root}/topics"
    publish_csv(spark, table_path(data_dir, "feed_lines"), topics_dir)
    dashboards = [
        cls(spark, root) for cls in (DomesticBoard, TypeBoard, YearBoard, BlockBoard)
    ]
    return _run_dashboards(dashboards, topics_dir, follow=False).drop("rank")


def _run_dashboards(
    dashboards: Sequence[Dashboard], source: str, follow: bool
) -> DataFrame:
    run_concurrently(dashboards, source, follow=follow)
    return reduce(
        DataFrame.unionByName, (dashboard.snapshot_lines() for dashboard in dashboards)
    )
