"""Streaming top-k rankings of dangerous blocks: per sliding week, and with bounded state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, date_sub, explode, lit, zeroifnull

from beatbook.functions.times import day_of
from beatbook.operators.counting import count_by_key, grand_total, sum_columns
from beatbook.operators.filters import filter_qualifying, drop_nulls
from beatbook.operators.messages import extract_payload_records
from beatbook.operators.ranking import order_by_measure, top_k, top_k_per_group
from beatbook.schema import RECORD_TOPIC
from beatbook.sources.tables import message_log_path
from beatbook.streaming.boards import DASHBOARD_SIZE
from beatbook.streaming.job import MicroBatchJob, cached
from beatbook.streaming.state import get_top_k_candidates
from beatbook.workspace import resolve_output_folder


class WeeklyTopBlocks(MicroBatchJob):
    """Ranks the 15 most dangerous blocks per 7-day event-time window, sliding each midnight."""

    topics = (RECORD_TOPIC,)
    window_days = 7

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "window_start date, rank long, block string, total long"
        self._leaders = self.table("leaders", schema, ["window_start", "rank"])

    def changes(self, messages: DataFrame) -> DataFrame:
        records = filter_qualifying(
            extract_payload_records(messages, ["occurred_at", "block", "arrest"])
        )
        day = day_of("occurred_at")
        window_starts = array(
            *(date_sub(day, offset) for offset in range(self.window_days))
        )
        windowed = drop_nulls(records, "occurred_at").withColumn(
            "window_start", explode(window_starts)
        )
        return count_by_key(windowed, "window_start", "block")

    def apply(self, changes: DataFrame, version: int) -> None:
        with cached(changes):
            # The table holds at most 15 rows per calendar day, regardless of input size.
            affected_windows = changes.select("window_start").distinct()
            previous_top = self._leaders.read(before=version).join(
                affected_windows, "window_start"
            )
            candidates = get_top_k_candidates(
                previous_top, changes, ["window_start", "block"]
            )
            order_by = order_by_measure("total", "block")
            rankings = top_k_per_group(
                candidates, ["window_start"], order_by, DASHBOARD_SIZE
            )
            self._leaders.upsert(rankings.repartition(1), version)

    def result(self) -> DataFrame:
        return self._leaders.read()


class ApproxTopBlocks(MicroBatchJob):
    """Estimates the 15 most dangerous blocks from a summary of at most ``capacity`` rows.

    Uses a Misra-Gries heavy-hitters summary, merged per batch as in Agarwal et al., "Mergeable
    Summaries" (2012): add the batch's counts, keep the largest counters and, if the summary is
    full, decrement all by the smallest. After N incidents, a counter undercounts by at most
    N / capacity. ``estimate`` is not decremented while its block stays in the summary, so it is a
    tighter lower bound, and exact for a block that was never evicted.
    """

    topics = (RECORD_TOPIC,)
    capacity = 4_000

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "block string, counter long, estimate long, rank long"
        self._summary = self.table("summary", schema, ["block"])

    def changes(self, messages: DataFrame) -> DataFrame:
        records = filter_qualifying(
            extract_payload_records(messages, ["block", "arrest"])
        )
        return drop_nulls(records, "block").select(
            "block", lit(1).alias("counter"), lit(1).alias("estimate")
        )

    def apply(self, changes: DataFrame, version: int) -> None:
        previous = self._summary.read(before=version)
        min_count = grand_total(
            previous.filter(col("rank") == self.capacity), "counter"
        )
        decremented = previous.withColumn(
            "counter", col("counter") - zeroifnull(min_count)
        ).drop("rank")
        merged = (
            decremented.unionByName(changes)
            .groupBy("block")
            .agg(*sum_columns("counter", "estimate"))
        )
        self._summary.replace(
            top_k(merged, order_by_measure("counter", "block"), self.capacity), version
        )

    def summary(self) -> DataFrame:
        """Return the Misra-Gries summary, which is the job's entire state."""
        return self._summary.read()

    def result(self) -> DataFrame:
        estimates = self.summary().select("block", "estimate")
        return top_k(estimates, order_by_measure("estimate", "block"), DASHBOARD_SIZE)


def stream_weekly_top_blocks(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Track the 15 most dangerous blocks in each sliding 7-day event-time window.

    All-time counts change slowly, whereas windowed counts show recent activity. Returns
    ``window_start``, ``rank``, ``block`` and ``total``.
    """
    job = WeeklyTopBlocks(
        spark, f"{resolve_output_folder(spark, output_root)}/weekly_top_blocks"
    )
    return job.catch_up(message_log_path(data_dir))


def stream_approx_top_blocks(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Estimate the 15 most dangerous blocks, with state bounded regardless of block cardinality.

    Returns ``block``, ``estimate`` and ``rank``. Estimates never exceed the true count.
    """
    job = ApproxTopBlocks(
        spark, f"{resolve_output_folder(spark, output_root)}/approx_top_blocks"
    )
    return job.catch_up(message_log_path(data_dir))
