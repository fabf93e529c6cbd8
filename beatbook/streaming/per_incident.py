"""Streaming counts of distinct incidents, where one incident may produce many messages.

Per-incident state is kept in Spark's state store. A micro-batch loads only the buckets of its own
incidents and emits the resulting deltas to each type's counts. In the state, an unknown type is
encoded as the empty string, which never occurs as an unwrapped value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, when

from beatbook.functions.arithmetic import floor_div, rounded_ratio
from beatbook.functions.times import to_epoch_micros
from beatbook.functions.values import cast_flag, empty_to_null
from beatbook.operators.counting import sum_columns
from beatbook.operators.filters import drop_nulls
from beatbook.operators.messages import unwrap_messages
from beatbook.schema import FLAG_TOPIC, SEND_ORDER, TYPE_TOPIC
from beatbook.sources.tables import message_log_path
from beatbook.streaming.job import MicroBatchJob
from beatbook.streaming.state import (
    preaggregate,
    preaggregate_max_by_key,
    apply_with_state,
)
from beatbook.streaming.transitions import (
    MATCH_WINDOW_MICROS,
    match_types_and_flags,
    move_to_latest_type,
)
from beatbook.workspace import resolve_output_folder

_PERIOD_MINUTES = 240
_SPAN = "minute long, is_flag boolean, value string, first long, last long"


class IncidentsPerTypeJob(MicroBatchJob):
    """Accumulates deltas of ``measures`` into running totals per ``primary_type``."""

    refresh_seconds = 4
    output_mode = "append"
    measures: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        measures_ddl = ", ".join(f"{name} long" for name in self.measures)
        self._totals = self.table(
            "totals", f"primary_type string, {measures_ddl}", ["primary_type"]
        )

    def apply(self, changes: DataFrame, version: int) -> None:
        primary_type = empty_to_null(col("primary_type")).alias("primary_type")
        combined_df = self._totals.read(before=version).unionByName(
            changes.select(primary_type, *self.measures)
        )
        totals_df = combined_df.groupBy("primary_type").agg(
            *sum_columns(*self.measures)
        )
        self._totals.replace(totals_df.filter(col("total") > 0), version)

    def result(self) -> DataFrame:
        return self._totals.read()


class CurrentTypeCounts(IncidentsPerTypeJob):
    """Counts each incident once, under the type in its latest message."""

    topics = (TYPE_TOPIC,)
    measures = ("total",)

    def changes(self, messages: DataFrame) -> DataFrame:
        events_df = drop_nulls(unwrap_messages(messages), "key").select(
            "key",
            to_epoch_micros("sent_at").alias("sent_at"),
            "topic_partition",
            "msg_offset",
            coalesce("value", lit("")).alias("primary_type"),
        )
        state_ddl = (
            "sent_at long, topic_partition int, msg_offset long, primary_type string"
        )
        latest_df = preaggregate_max_by_key(events_df, ["key"], SEND_ORDER)
        return apply_with_state(
            latest_df,
            ["key"],
            move_to_latest_type,
            state_ddl,
            "primary_type string, total long",
        )


class DomesticByType(IncidentsPerTypeJob):
    """Joins an incident's type and flag messages that were sent within a minute of each other.

    A stream-stream join would pair individual messages, which is quadratic for a hot key. Instead,
    the state holds only the first and last send time of each value per minute. It is keyed by
    incident and four-hour period, and flags at a period boundary are replicated to the adjacent one.
    """

    topics = (TYPE_TOPIC, FLAG_TOPIC)
    measures = ("total", "domestic_total")

    def changes(self, messages: DataFrame) -> DataFrame:
        is_flag = col("topic") == FLAG_TOPIC
        minute = floor_div(col("sent"), MATCH_WINDOW_MICROS)
        flag_value = when(is_flag, cast_flag(col("value")).cast("string"))
        period_bounds = (
            floor_div(minute + offset * is_flag.cast("int"), _PERIOD_MINUTES)
            for offset in (-1, 1)
        )
        events_df = (
            unwrap_messages(messages)
            .withColumn("value", flag_value.otherwise(coalesce("value", lit(""))))
            .dropna(subset=["key", "value"])
            .withColumn("sent", to_epoch_micros("sent_at"))
            .select(
                "key",
                explode(sequence(*period_bounds)).alias("period"),
                minute.alias("minute"),
                is_flag.alias("is_flag"),
                "value",
                col("sent").alias("first"),
                col("sent").alias("last"),
            )
        )
        matches_df = apply_with_state(
            preaggregate(events_df, {"first": "min", "last": "max"}),
            ["key", "period"],
            match_types_and_flags,
            f"spans array<struct<{_SPAN}>>",
            "primary_type string, flag string",
        )
        # Count an incident once per type and measure; domestic_total also requires a true flag.
        applicable_measures = F.slice(
            lit(list(self.measures)), 1, 1 + (col("flag") == "true").cast("int")
        )
        contributions_df = matches_df.select(
            "key", "primary_type", explode(applicable_measures).alias("measure")
        )
        indicator_cols = {
            name: (col("measure") == name).cast("long") for name in self.measures
        }
        return contributions_df.dropDuplicates().withColumns(indicator_cols)

    def result(self) -> DataFrame:
        pct = rounded_ratio(col("domestic_total"), col("total"))
        return super().result().withColumn("domestic_pct", pct)


def stream_current_type_counts(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Maintain running type counts, moving a revised incident to its new type.

    Returns ``primary_type`` and ``total``. The totals sum to the number of distinct message keys.
    """
    job = CurrentTypeCounts(
        spark, f"{resolve_output_folder(spark, output_root)}/current_type_counts"
    )
    return job.catch_up(message_log_path(data_dir))


def stream_domestic_by_type(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Join the type and flag topics to compute a running domestic percentage per incident type.

    Returns ``primary_type``, the ``total`` and ``domestic_total`` of matched incidents, and
    ``domestic_pct``.
    """
    job = DomesticByType(
        spark, f"{resolve_output_folder(spark, output_root)}/domestic_by_type"
    )
    return job.catch_up(message_log_path(data_dir))
