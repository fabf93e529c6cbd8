"""Record the history and refresh latency of the live snapshots, which each refresh overwrites."""

import time
from collections.abc import Callable, Iterable
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from beatbook.sources.keyed_table import KeyedTable
from beatbook.streaming.boards import (
    BlockBoard,
    Dashboard,
    DomesticBoard,
    TypeBoard,
    YearBoard,
)

_HISTORY_SCHEMA = "delivery long, snapshot string, rank long, label string, total long"


def record_snapshots(
    spark: SparkSession,
    source: str,
    delivery_ids: Iterable[int],
    output_root: str,
    report: Callable[[str], None] = print,
) -> DataFrame:
    """Run all four dashboards on their triggers and store their snapshots after each delivery.

    ``delivery_ids`` yields an increasing number whenever a delivery has fully arrived in
    ``source``. The iterator is advanced once that delivery has been processed, and the streams keep
    running in between. Each refresh is reported with its start time, duration and trigger interval.

    Returns the ``snapshot_history`` table: ``delivery``, ``snapshot``, ``rank``, ``label`` and
    ``total`` for every row of the snapshot files.
    """
    key_cols = ["delivery", "snapshot", "rank"]
    history_table = KeyedTable(
        spark, f"{output_root}/snapshot_history", _HISTORY_SCHEMA, key_cols
    )
    dashboards = [
        DomesticBoard(spark, output_root, report=report),
        *(
            dashboard_cls(spark, output_root)
            for dashboard_cls in (TypeBoard, YearBoard, BlockBoard)
        ),
    ]
    with ExitStack() as stack:
        monitors: list[_DashboardMonitor] = []
        for delivery_id in delivery_ids:
            for dashboard in dashboards[len(monitors) :]:
                monitors.append(_DashboardMonitor(dashboard, dashboard.start(source)))
                stack.callback(monitors[-1].query.stop)
            for monitor in monitors:
                monitor.wait_until_counted(report)
            snapshots_df = reduce(
                DataFrame.unionByName,
                (dashboard.snapshot_lines() for dashboard in dashboards),
            )
            history_table.upsert(
                snapshots_df.withColumn("delivery", lit(delivery_id)), delivery_id
            )
    return history_table.read()


class _DashboardMonitor:
    def __init__(self, dashboard: Dashboard, query: StreamingQuery):
        self.board, self.query = dashboard, query
        self._reported_batch = -1

    def wait_until_counted(self, report: Callable[[str], None]) -> None:
        # Wait out any in-flight poll: if it began before the delivery, it may report no new data.
        while (status := self.query.status)["isTriggerActive"] and not status[
            "isDataAvailable"
        ]:
            time.sleep(0.05)
        self.query.processAllAvailable()
        for progress in self.query.recentProgress:
            if (
                "addBatch" in progress.durationMs
                and progress.batchId > self._reported_batch
            ):
                self._reported_batch = progress.batchId
                report(self._pace(progress.timestamp, progress.batchDuration / 1_000))

    def _pace(self, start_time: str, duration_seconds: float) -> str:
        interval = self.board.refresh_seconds
        status = "in time" if duration_seconds <= interval else "late"
        return f"{self.board.snapshot} at {start_time}: {duration_seconds:.1f} s of {interval} s, {status}"
