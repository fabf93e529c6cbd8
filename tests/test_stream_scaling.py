"""Tests that micro-batch cost scales with batch size and that trigger intervals are applied.

All messages are synthetic.
"""

from datetime import datetime, timedelta

import pyarrow as pa
import pytest

from beatbook.catalog import LIVE_JOBS
from beatbook.schema import FLAG_TOPIC, RECORD_TOPIC, TYPE_TOPIC
from beatbook.sources.keyed_table import KeyedTable
from beatbook.streaming.boards import BlockBoard, DomesticBoard, TypeBoard, YearBoard
from beatbook.streaming.buckets import serialize_states, deserialize_states
from beatbook.streaming.history import record_snapshots
from beatbook.streaming.state import preaggregate, preaggregate_max_by_key
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    write_message_file,
    make_incident,
    make_message,
    write_tables,
)


def make_incident_messages(incident_ids: range) -> list[dict]:
    """Build type, flag and record messages for each incident, with two incidents per block."""

    def make_payloads(incident_id: int) -> dict[str, str]:
        fields = [
            str(incident_id),
            "",
            "06/01/2018 12:00:00 PM",
            f"B{incident_id // 2}",
            *[""] * 6,
        ]
        district = str(incident_id % 50)
        return {
            TYPE_TOPIC: "A",
            FLAG_TOPIC: "true",
            RECORD_TOPIC: repr([*fields, district]),
        }

    return [
        make_message(topic, n, str(n), payload)
        for n in incident_ids
        for topic, payload in make_payloads(n).items()
    ]


@pytest.mark.parametrize(
    "name",
    ["current_type_counts", "domestic_by_type", "block_bursts", "block_record_alerts"],
)
def test_small_batch_cost_does_not_grow_with_state_size(
    spark, tmp_path, monkeypatch, name
):
    history = [
        make_incident(n, block=f"B{n}", occurred_at=datetime(2010, 1, 1))
        for n in range(300)
    ]
    tables_dir = write_tables(tmp_path / "tables", incidents=history)
    job = LIVE_JOBS[name].with_tables(spark, str(tmp_path / "job"), tables_dir)
    row_counts, original_read = [], KeyedTable.read

    def read_and_count(table, **kwargs):
        row_counts.append(original_read(table, **kwargs).count())
        return original_read(table, **kwargs)

    monkeypatch.setattr(KeyedTable, "read", read_and_count)
    monkeypatch.delattr(KeyedTable, "lookup")
    for incident_ids in (range(4), range(4, 404), range(404, 408)):
        input_dir = write_message_file(
            tmp_path / "inbox", make_incident_messages(incident_ids)
        )
    query = job.start(input_dir, follow=False, options={"maxFilesPerTrigger": "1"})
    query.awaitTermination()
    first_batch_updates, large_batch_updates, last_batch_updates = (
        sum(operator.numRowsUpdated for operator in progress.stateOperators)
        for progress in query.recentProgress
    )
    assert (
        0 < last_batch_updates <= first_batch_updates
        and large_batch_updates >= 100 * last_batch_updates
    )
    assert query.lastProgress.numInputRows <= 12 and max(row_counts, default=0) <= 1


@pytest.fixture
def in_three_buckets(spark, tmp_path, monkeypatch, awkward_dir):
    """Return a helper that runs a job on new messages and asserts it updates 1-3 state buckets."""
    monkeypatch.setattr("beatbook.streaming.state._STATE_BUCKETS", 3, raising=False)

    def run_job(name: str, messages: list[dict]):
        job = LIVE_JOBS[name].with_tables(spark, str(tmp_path / "job"), awkward_dir)
        query = job.start(
            write_message_file(tmp_path / "inbox", messages), follow=False
        )
        query.awaitTermination()
        state_operators = {
            operator.operatorName: operator
            for operator in query.lastProgress.stateOperators
        }
        assert 0 < state_operators["applyInPandasWithState"].numRowsUpdated <= 3
        return job.result()

    return run_job


def test_incidents_in_same_bucket_join_only_their_own_flags(in_three_buckets):
    def make_flag_message(incident_id: int) -> dict:
        sent_at = datetime(2018, 6, 1) - timedelta(
            seconds=60 if incident_id < 120 else 61
        )
        return make_message(
            FLAG_TOPIC,
            incident_id,
            str(incident_id),
            str(incident_id % 4 == 0),
            sent_at=sent_at,
        )

    type_messages = [
        make_message(TYPE_TOPIC, n, str(n), "AB"[n % 2]) for n in range(200)
    ]
    assert_rows_equal(in_three_buckets("domestic_by_type", type_messages), [])
    shares = in_three_buckets(
        "domestic_by_type", [make_flag_message(n) for n in range(160)]
    )
    assert_rows_equal(shares, [("A", 60, 30, 50.0), ("B", 60, 0, 0.0)])


def test_revision_does_not_affect_other_incidents_in_bucket(in_three_buckets):
    def apply_updates(incident_ids: range, primary_type: str | None, day: int):
        sent_at = datetime(2018, 6, day)
        messages = [
            make_message(
                TYPE_TOPIC, 1_000 * day + n, str(n), primary_type, sent_at=sent_at
            )
            for n in incident_ids
        ]
        return in_three_buckets("current_type_counts", messages * 2)

    assert_rows_equal(apply_updates(range(200), "A", day=1), [("A", 200)])
    assert_rows_equal(apply_updates(range(50), None, day=3), [("A", 150), (None, 50)])
    assert_rows_equal(
        apply_updates(range(20, 210), "B", day=2), [("B", 160), (None, 50)]
    )


@pytest.mark.parametrize("name", ["block_bursts", "block_record_alerts"])
def test_blocks_in_same_bucket_have_independent_state(
    in_three_buckets, awkward_dir, name
):
    messages = generate_edge_case_tables()["topic_messages"]
    in_three_buckets(name, messages[::2])
    assert_matches_sql(
        in_three_buckets(name, messages[1::2]), f"stream_{name}", awkward_dir
    )


def test_backlog_makes_at_most_one_python_call_per_three_incidents(spark, tmp_path):
    messages = [make_message(TYPE_TOPIC, n, str(n), "AB"[n % 2]) for n in range(50_000)]
    job = LIVE_JOBS["current_type_counts"](spark, str(tmp_path / "job"))
    query = job.start(write_message_file(tmp_path / "inbox", messages), follow=False)
    query.awaitTermination()
    assert_rows_equal(job.result(), [("A", 25_000), ("B", 25_000)])
    assert 3 * query.lastProgress.stateOperators[0].numRowsUpdated <= len(messages)


def test_only_requested_bucket_states_are_deserialized():
    run_type = pa.struct({"first": pa.int64(), "type": pa.string()})
    entry_type = pa.struct(
        {"key": pa.string(), "period": pa.int64(), "runs": pa.list_(run_type)}
    )
    initial_states = {
        (str(n), p): ([(2**62 + n, "É")] * p,) for n in range(500) for p in range(3)
    }
    states, remaining = deserialize_states(
        serialize_states(initial_states, pa.array([], entry_type)),
        [("7", 2), ("new", 2)],
    )
    assert (
        states == {("7", 2): initial_states["7", 2]}
        and len(remaining) == len(initial_states) - 1
    )

    states = {("7", 2): ([],), ("new", 2): ([(1, "")],)}
    all_states, remaining = deserialize_states(
        serialize_states(states, remaining), initial_states | states
    )
    assert all_states == initial_states | states and len(remaining) == 0


def test_preaggregation_reduces_hot_key_rows(spark):
    df = spark.range(30_000, numPartitions=1).selectExpr("'hot' AS key", "id")
    batch_starts = range(0, 30_000, 10_000)
    assert_rows_equal(
        preaggregate_max_by_key(df, ["key"], ["id"]),
        [("hot", n + 9_999) for n in batch_starts],
    )
    assert_rows_equal(
        preaggregate(df, {"id": "min"}), [("hot", n) for n in batch_starts]
    )


@pytest.mark.parametrize(
    ("name", "stores"),
    [("top_types", 4), ("serious_by_district", 8), ("archive_payloads", 24)],
)
def test_state_stores_scale_with_key_cardinality_and_files_with_row_count(
    spark, tmp_path, settings, name, stores
):
    settings({"spark.sql.shuffle.partitions": "24"})
    job = LIVE_JOBS[name].with_tables(
        spark, str(tmp_path / "job"), write_tables(tmp_path / "data")
    )
    query = job.start(
        write_message_file(tmp_path / "inbox", make_incident_messages(range(500))),
        follow=False,
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == stores
    assert len(list((tmp_path / "job").rglob("part-*.parquet"))) == 1


@pytest.mark.parametrize(
    ("board", "interval"),
    [(DomesticBoard, 4), (TypeBoard, 4), (YearBoard, 7), (BlockBoard, 7)],
)
def test_each_dashboard_uses_its_own_trigger_interval(spark, tmp_path, board, interval):
    (tmp_path / "inbox").mkdir()
    query = board(spark, str(tmp_path)).start(str(tmp_path / "inbox"))
    try:
        assert query._jsq.streamingQuery().trigger().intervalMs() == 1_000 * interval
    finally:
        query.stop()


def test_snapshots_are_recorded_after_each_batch_without_restarting_queries(
    spark, tmp_path
):
    run_ids, report_lines = [], []

    def write_batches():
        first_batch = [make_message(TYPE_TOPIC, 9, "9", None)]
        for batch_index, messages in enumerate(
            [first_batch, make_incident_messages(range(2))]
        ):
            write_message_file(tmp_path / "inbox", messages)
            yield batch_index
            run_ids.append({query.runId for query in spark.streams.active})

    input_dir = str(tmp_path / "inbox")
    history = record_snapshots(
        spark, input_dir, write_batches(), str(tmp_path), report_lines.append
    )
    expected = [
        (0, "typeRT", 1, None, 1),
        (1, "typeRT", 1, "A", 2),
        (1, "typeRT", 2, None, 1),
        (1, "domesticRT", 1, "true", 2),
        (1, "blockRT", 1, "B0", 2),
    ]
    assert_rows_equal(history, expected)
    assert (
        len(run_ids[0]) == 4 and run_ids[0] == run_ids[1] and spark.streams.active == []
    )
    for interval in (4, 7):
        assert sum(f" s of {interval} s" in line for line in report_lines) == 4
