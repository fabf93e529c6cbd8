"""Reconstruct past live snapshots and combine live counts with history that predates the topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from beatbook.functions.arithmetic import floor_div, rounded_ratio
from beatbook.functions.times import to_epoch_seconds, from_epoch_seconds
from beatbook.functions.values import cast_flag
from beatbook.operators.filters import filter_qualifying, drop_nulls
from beatbook.operators.messages import (
    filter_topics,
    extract_payload_records,
    unwrap_messages,
)
from beatbook.operators.running import slice_by_number, with_preceding_aggregates
from beatbook.operators.versions import get_current_versions
from beatbook.schema import FLAG_TOPIC, RECORD_TOPIC
from beatbook.sources.tables import read_incidents, read_messages
from beatbook.workspace import store


def replay_domestic_pct(messages: DataFrame, window_seconds: int = 4) -> DataFrame:
    """Return cumulative flag counts and the domestic percentage per non-empty tumbling window."""
    flag, window_index = col("flag"), col("tick")
    flags = unwrap_messages(filter_topics(messages, FLAG_TOPIC)).select(
        floor_div(to_epoch_seconds("sent_at"), window_seconds).alias("tick"),
        cast_flag(col("value")).alias("flag"),
    )
    window_counts = (
        drop_nulls(flags, "flag")
        .groupBy(window_index)
        .agg(count_if(flag).alias("trues"), count_if(~flag).alias("falses"))
    )
    running_counts = with_preceding_aggregates(
        slice_by_number(window_counts, window_index),
        [],
        [window_index],
        sums={"trues_before": col("trues"), "falses_before": col("falses")},
    )
    true_total = col("trues_before") + col("trues")
    false_total = col("falses_before") + col("falses")
    return running_counts.select(
        from_epoch_seconds((window_index + 1) * window_seconds).alias("tick_end"),
        true_total.alias("true_total"),
        false_total.alias("false_total"),
        rounded_ratio(true_total, true_total + false_total).alias("domestic_pct"),
    )


def combine_block_counts(incidents: DataFrame, messages: DataFrame) -> DataFrame:
    """Count each block's qualifying incidents in the history and those found only in the topic."""
    topic_records = extract_payload_records(
        filter_topics(messages, RECORD_TOPIC), ["id", "block", "arrest"]
    )
    live = (
        drop_nulls(filter_qualifying(topic_records), "id")
        .select("id", "block")
        .distinct()
    )
    # Deduplicate both sides before the join so that heavily revised incidents do not cause skew.
    current = store(get_current_versions(incidents).select("id", "block", "arrest"))
    live_only = store(live).join(current, "id", "left_anti")
    return (
        filter_qualifying(current)
        .select("block", lit(True).alias("stored"))
        .unionByName(live_only.select("block", lit(False).alias("stored")))
        .groupBy("block")
        .agg(
            count_if("stored").alias("history_total"),
            count_if(~col("stored")).alias("live_total"),
            count("*").alias("total"),
        )
    )


def domestic_pct_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history of the running domestic percentage in 4-second tumbling windows.

    Each snapshot overwrites the previous one, so past values are replayed from the log. Returns
    ``tick_end`` with the cumulative ``true_total``, ``false_total`` and ``domestic_pct``.
    """
    return replay_domestic_pct(read_messages(spark, data_dir))


def history_plus_live_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per block across history and topic without double-counting stored ones.

    The topic also carries updates to stored incidents, so summing the two counts would overcount.
    Returns ``block``, ``history_total``, ``live_total`` and ``total``.
    """
    return combine_block_counts(
        read_incidents(spark, data_dir), read_messages(spark, data_dir)
    )
