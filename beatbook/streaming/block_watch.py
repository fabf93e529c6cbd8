"""Per-block monitoring: incident bursts, and monthly counts that exceed the historical peak.

Both jobs keep per-block state in Spark's state store. Their tables hold only output, so a
micro-batch reads nothing but its own messages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, unix_date

from beatbook.functions.times import (
    day_of,
    to_epoch_micros,
    month_of,
    start_of_year,
    from_epoch_micros,
)
from beatbook.operators.counting import count_by_key
from beatbook.operators.filters import drop_nulls
from beatbook.operators.messages import extract_payload_records
from beatbook.schema import RECORD_TOPIC
from beatbook.sources.folders import FolderManager
from beatbook.sources.tables import message_log_path, read_incidents
from beatbook.streaming.job import MicroBatchJob, cached, coalesce_for_write
from beatbook.streaming.state import preaggregate, deduplicate_by_key, apply_with_state
from beatbook.streaming.transitions import link_bursts, pass_records
from beatbook.workspace import resolve_output_folder

_EVENT_COLUMNS = ["id", "block", "occurred_at"]


class BlockBursts(MicroBatchJob):
    """Detects bursts: sessions of two or more events on one block, with gaps of at most 24 hours.

    A block's events on the same calendar day always share a burst, so they are pre-aggregated
    before the state update. A late event may merge two bursts.
    """

    topics = (RECORD_TOPIC,)
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "block string, first_at timestamp_ntz, last_at timestamp_ntz, total long"
        )
        self._bursts = self.table("bursts", schema, ["block", "first_at"])

    def changes(self, messages: DataFrame) -> DataFrame:
        time_cols = ("first_at", "last_at")
        burst_schema = "first_at long, last_at long, total long"
        events = deduplicate_by_key(
            drop_nulls(
                extract_payload_records(messages, _EVENT_COLUMNS), *_EVENT_COLUMNS
            ),
            _EVENT_COLUMNS,
        )
        events = events.select(
            "block",
            day_of("occurred_at").alias("day"),
            *(to_epoch_micros("occurred_at").alias(name) for name in time_cols),
            lit(1).cast("long").alias("total"),
        )
        daily = preaggregate(
            events, {"first_at": "min", "last_at": "max", "total": "sum"}
        )
        state_schema = f"runs array<struct<{burst_schema}>>"
        bursts = apply_with_state(
            daily.drop("day"), ["block"], link_bursts, state_schema, burst_schema
        )
        return bursts.withColumns(
            {name: from_epoch_micros(col(name)) for name in time_cols}
        )

    def apply(self, changes: DataFrame, version: int) -> None:
        with cached(changes):
            self._bursts.upsert(coalesce_for_write(changes), version)

    def result(self) -> DataFrame:
        return self._bursts.read().filter(col("total") > 0)


class BlockRecordAlerts(MicroBatchJob):
    """Alerts once when a block's incident count for a live month exceeds its historical peak.

    The historical monthly peaks are written once. The stream reads them as a second source, which
    seeds the state in the first micro-batch.
    """

    topics = (RECORD_TOPIC,)
    output_mode = "append"
    stored_tables = (read_incidents,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        cutoff_year: int = 2018,
    ):
        super().__init__(spark, folder)
        self._history = history
        self._is_live = col("occurred_at") >= start_of_year(cutoff_year)
        self._records = f"{self.folder}/records"
        schema = "block string, month_start date, total long, record_total long"
        self._months = self.table("months", schema, ["block", "month_start"])
        self._alerts = self.table(
            "alerts", f"{schema}, batch_no long", ["block", "month_start"]
        )

    def prepare(self) -> None:
        super().prepare()
        fs = FolderManager(self.spark)
        if not fs.exists(self._records):
            historical_ids = _select_monthly_ids(
                self._history.filter(~self._is_live)
            ).distinct()
            monthly_counts = count_by_key(historical_ids, "block", "month")
            staging_dir = fs.reserve(f"{self.folder}/_records-")
            monthly_counts.groupBy("block").agg(
                F.max("total").alias("record_total")
            ).write.parquet(staging_dir)
            fs.move_into_place(staging_dir, self._records)

    def changes(self, messages: DataFrame) -> DataFrame:
        live_ids = _select_monthly_ids(
            extract_payload_records(messages, _EVENT_COLUMNS).filter(self._is_live)
        )
        deduped = (
            deduplicate_by_key(live_ids, live_ids.columns)
            .drop("id")
            .withColumn("total", lit(1).cast("long"))
        )
        peaks_reader = self.spark.readStream.schema("block string, record_total long")
        state_input = preaggregate(deduped, {"total": "sum"}).unionByName(
            peaks_reader.parquet(self._records), allowMissingColumns=True
        )
        monthly_counts = apply_with_state(
            state_input.fillna(0),
            ["block"],
            pass_records,
            "record_total long, months array<struct<month int, total long>>",
            "month int, total long, record_total long, passed_now boolean",
        )
        return monthly_counts.withColumn("month_start", date_from_unix_date("month"))

    def apply(self, changes: DataFrame, version: int) -> None:
        with cached(changes):
            monthly_counts = coalesce_for_write(changes)
            self._months.upsert(monthly_counts, version)
            new_alerts = monthly_counts.filter("passed_now").withColumn(
                "batch_no", lit(version)
            )
            self._alerts.upsert(new_alerts, version)

    def alerts(self) -> DataFrame:
        """Return each alert with the count when it was raised and its 1-based batch number."""
        return self._alerts.read()

    def result(self) -> DataFrame:
        return self._months.read()


def stream_block_bursts(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Detect bursts of incidents on one block, each within 24 hours of the previous incident.

    Returns ``block``, ``first_at``, ``last_at`` and the ``total`` number of distinct events.
    """
    job = BlockBursts(
        spark, f"{resolve_output_folder(spark, output_root)}/block_bursts"
    )
    return job.catch_up(message_log_path(data_dir))


def stream_block_record_alerts(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Raise an alert when a block's count for a live month exceeds its historical monthly peak.

    Returns ``block``, ``month_start``, the running ``total`` and the ``record_total`` that it
    exceeded. Blocks with no history have no peak and never trigger an alert.
    """
    folder = f"{resolve_output_folder(spark, output_root)}/block_record_alerts"
    return BlockRecordAlerts.with_tables(spark, folder, data_dir).catch_up(
        message_log_path(data_dir)
    )


def _select_monthly_ids(incidents: DataFrame) -> DataFrame:
    events = drop_nulls(incidents, *_EVENT_COLUMNS)
    return events.select(
        "block", unix_date(month_of("occurred_at")).alias("month"), "id"
    )
