"""Running aggregates that are materialized in full rather than limited to the top k rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, when

from beatbook.functions.times import day_of, days_interval, month_of, parse_clock_time
from beatbook.operators.counting import count_by_key
from beatbook.operators.filters import filter_qualifying, drop_nulls
from beatbook.operators.messages import extract_payload_records, unwrap_messages
from beatbook.schema import DATE_TOPIC, RECORD_TOPIC
from beatbook.sources.tables import message_log_path, read_offense_codes
from beatbook.streaming.job import RunningAggregateJob
from beatbook.workspace import resolve_output_folder


class BlockCounts(RunningAggregateJob):
    """Running count of qualifying incidents per block."""

    topics = (RECORD_TOPIC,)
    schema = "block string, total long"
    key = ("block",)

    def changes(self, messages: DataFrame) -> DataFrame:
        return count_by_key(
            filter_qualifying(extract_payload_records(messages, ["block", "arrest"])),
            "block",
        )


class ReportingDelay(RunningAggregateJob):
    """Counts incidents by send date and delay band, such as within a day, within a week or later."""

    topics = (DATE_TOPIC,)
    max_partitions = 1
    schema = "sent_date date, band string, total long"
    key = ("sent_date", "band")

    def changes(self, messages: DataFrame) -> DataFrame:
        delays_df = unwrap_messages(messages).select(
            day_of("sent_at").alias("sent_date"),
            (col("sent_at") - parse_clock_time(col("value"))).alias("delay"),
        )
        delay = col("delay")
        band = (
            when(delay.isNull(), "undated")
            .when(delay < days_interval(0), "ahead")
            .when(delay < days_interval(1), "day")
            .when(delay < days_interval(7), "week")
            .otherwise("later")
        )
        return count_by_key(delays_df, "sent_date", band.alias("band"))


class SeriousByDistrict(RunningAggregateJob):
    """Counts total, serious and unlisted-code incidents per district and month."""

    topics = (RECORD_TOPIC,)
    max_partitions = 8
    schema = (
        "district string, month_start date, total long, serious long, unlisted long"
    )
    key = ("district", "month_start")
    stored_tables = (read_offense_codes,)

    def __init__(self, spark: SparkSession, folder: str, offense_codes: DataFrame):
        super().__init__(spark, folder)
        self._codes = offense_codes.select("iucr", "serious")

    def changes(self, messages: DataFrame) -> DataFrame:
        records_df = extract_payload_records(
            messages, ["occurred_at", "iucr", "district"]
        )
        return (
            drop_nulls(records_df, "occurred_at")
            .join(self._codes, "iucr", "left")
            .groupBy("district", month_of("occurred_at").alias("month_start"))
            .agg(
                count("*").alias("total"),
                count_if("serious").alias("serious"),
                count_if(isnull("serious")).alias("unlisted"),
            )
        )


def stream_reporting_delay(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Monitor the delay between incidents' event time and send time, per send date.

    Returns ``sent_date``, ``band`` and ``total``. The band is ``day``, ``week``, ``later``,
    ``ahead`` (sent before the event time) or ``undated``.
    """
    job = ReportingDelay(
        spark, f"{resolve_output_folder(spark, output_root)}/reporting_delay"
    )
    return job.catch_up(message_log_path(data_dir))


def stream_serious_by_district(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Join streamed incidents to the offense codes and count serious crime per district and month.

    Returns ``district``, ``month_start``, ``total``, ``serious`` and ``unlisted``.
    """
    folder = f"{resolve_output_folder(spark, output_root)}/serious_by_district"
    return SeriousByDistrict.with_tables(spark, folder, data_dir).catch_up(
        message_log_path(data_dir)
    )
