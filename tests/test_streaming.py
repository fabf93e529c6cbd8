"""Tests that streaming results are unaffected by batch boundaries, restarts and replays.

All messages are synthetic.
"""

import os
import random
import time
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from beatbook.catalog import LIVE_JOBS
from beatbook.cli import main
from beatbook.schema import FLAG_TOPIC, RECORD_SCHEMA, RECORD_TOPIC, TOPICS, TYPE_TOPIC
from beatbook.sources.keyed_table import KeyedTable
from beatbook.sources.topics import read_topic_folder
from beatbook.streaming.block_lists import ApproxTopBlocks
from beatbook.streaming.block_watch import BlockBursts, BlockRecordAlerts
from beatbook.streaming.boards import DomesticBoard, TypeBoard
from beatbook.streaming.job import MicroBatchJob, run_concurrently
from beatbook.streaming.landing import PayloadArchive
from beatbook.streaming.totals import BlockCounts
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    write_message_file,
    make_df,
    make_incident,
    make_message,
    read_single_file,
    collect_sorted,
)

ONE_FILE_PER_TRIGGER = {"maxFilesPerTrigger": "1"}


def make_record_message(
    incident_id: int, block: str, occurred_at: str = "06/01/2018 12:00:00 PM"
) -> dict:
    return make_message(
        RECORD_TOPIC,
        incident_id,
        str(incident_id),
        repr([str(incident_id), "", occurred_at, block]),
    )


def values(topic: str, *payloads: str) -> list[dict]:
    return [
        make_message(topic, offset, "1", payload)
        for offset, payload in enumerate(payloads)
    ]


def backdate(path: Path) -> None:
    month_ago = time.time() - 30 * 86_400
    os.utime(path, (month_ago, month_ago))


def crash_before_commit(job: MicroBatchJob, source: str) -> None:
    """Simulate a failure after the job writes a batch but before Spark commits it."""
    original_apply = job.apply

    def apply_then_fail(changes, version):
        original_apply(changes, version)
        raise OSError("power cut")

    job.apply = apply_then_fail
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.catch_up(source)


@pytest.mark.parametrize(
    "name", [name for name in LIVE_JOBS if name != "approx_top_blocks"]
)
def test_results_are_unaffected_by_restarts_crashes_and_batch_boundaries(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    # Lower the limit so that three batches also trigger compaction of the job's tables.
    monkeypatch.setattr(KeyedTable, "max_parts", 2)
    job_class = LIVE_JOBS[name]

    def create_job():
        return job_class.with_tables(spark, str(tmp_path / "job"), awkward_dir)

    messages = generate_edge_case_tables()["topic_messages"]
    input_dir = write_message_file(tmp_path / "inbox", messages[:2_500])
    create_job().catch_up(input_dir)
    write_message_file(tmp_path / "inbox", messages[2_500:5_400])
    if issubclass(job_class, MicroBatchJob):
        crash_before_commit(create_job(), input_dir)
    write_message_file(tmp_path / "inbox", messages[5_400:])
    sql_name = "running_block_counts" if name == "block_counts" else f"stream_{name}"
    assert_matches_sql(
        create_job().catch_up(input_dir, ONE_FILE_PER_TRIGGER), sql_name, awkward_dir
    )


def test_restart_reads_only_new_messages(spark, tmp_path):
    def run_and_count_input_rows() -> int:
        query = BlockCounts(spark, str(tmp_path)).start(input_dir, follow=False)
        query.awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress)

    input_dir = write_message_file(
        tmp_path / "inbox", [make_record_message(1, "A"), make_record_message(2, "B")]
    )
    assert [run_and_count_input_rows(), run_and_count_input_rows()] == [2, 0]
    write_message_file(tmp_path / "inbox", [make_record_message(3, "A")])
    assert run_and_count_input_rows() == 1
    assert collect_sorted(BlockCounts(spark, str(tmp_path)).result()) == [
        ("A", 2),
        ("B", 1),
    ]


def test_30_day_old_file_is_processed_after_restart(spark, tmp_path):
    job = BlockCounts(spark, str(tmp_path))
    job.catch_up(
        write_message_file(tmp_path / "inbox", [make_record_message(1, "FRESH")])
    )
    input_dir = write_message_file(tmp_path / "inbox", [make_record_message(2, "LATE")])
    backdate(max(Path(input_dir).iterdir()))
    assert collect_sorted(job.catch_up(input_dir)) == [("FRESH", 1), ("LATE", 1)]


def test_percentage_is_reported_immediately_but_snapshot_requires_counts(
    spark, tmp_path
):
    report_lines = []
    dashboard = DomesticBoard(spark, str(tmp_path), report=report_lines.append)
    dashboard.catch_up(
        write_message_file(tmp_path / "inbox", values(FLAG_TOPIC, "unknown"))
    )
    assert not (tmp_path / "domesticRT").exists()
    dashboard.catch_up(
        write_message_file(tmp_path / "inbox", values(FLAG_TOPIC, " 'TRUE'"))
    )
    dashboard.catch_up(
        write_message_file(tmp_path / "inbox", values(FLAG_TOPIC, "false", " 'false'"))
    )
    assert [line.split()[-1] for line in report_lines] == ["0.0%", "100.0%", "33.33%"]
    assert read_single_file(tmp_path / "domesticRT") == [
        "TYPE,TOTAL NUM",
        "false,2",
        "true,1",
    ]


def test_type_entering_top_n_includes_counts_from_earlier_batches(spark, tmp_path):
    top_types = [f"TYPE {number:02d}" for number in range(15)]
    dashboard = TypeBoard(spark, str(tmp_path))
    dashboard.catch_up(
        write_message_file(
            tmp_path / "inbox", values(TYPE_TOPIC, *top_types * 3, "LATE", "LATE")
        )
    )
    dashboard.catch_up(
        write_message_file(tmp_path / "inbox", values(TYPE_TOPIC, "LATE", "LATE"))
    )
    expected = ["TYPE,TOTAL NUM", "LATE,4", *(f"{name},3" for name in top_types[:14])]
    assert read_single_file(tmp_path / "typeRT") == expected


def test_published_csv_populates_all_four_snapshots(spark, sample_csv, tmp_path):
    topics_dir = str(tmp_path / "topics")
    output_dir = tmp_path / "out"
    main(["publish", sample_csv, topics_dir])
    main(
        [
            "domestic-and-types",
            topics_dir,
            "crime2k18",
            "type2k18",
            str(output_dir),
            "--once",
        ]
    )
    main(
        [
            "years-and-blocks",
            topics_dir,
            "year2k18",
            "block2k18P",
            str(output_dir),
            "--once",
        ]
    )
    expected = {
        "domesticRT": ["TYPE,TOTAL NUM", "false,4", "true,3"],
        "typeRT": ["TYPE,TOTAL NUM", "THEFT,4", "BATTERY,2", "ARSON,1", "ASSAULT,1"],
        "yearRT": ["YEAR,TOTAL NUM", "2016,2", "2017,1", "2018,3"],
        "blockRT": [
            "BLOCK NAME,TOTAL NUM",
            "001XX A ST,2",
            "002XX B ST,1",
            "004XX D ST,1",
        ],
    }
    assert {name: read_single_file(output_dir / name) for name in expected} == expected
    assert {path.parent.name for path in output_dir.glob("state/*/checkpoint")} == set(
        expected
    )


def test_new_files_are_published_once_regardless_of_age(spark, sample_csv, tmp_path):
    topics_dir = str(tmp_path / "topics")
    command = [
        "publish-new",
        sample_csv,
        topics_dir,
        str(tmp_path / "checkpoint"),
        "--once",
    ]
    main(command)
    (Path(sample_csv) / "later.csv").write_text("9,HX9,,,,ARSON\n")
    backdate(Path(sample_csv) / "later.csv")
    main(command)
    main(command)
    messages = read_topic_folder(spark, topics_dir).select(
        "topic", "msg_offset", "msg_key"
    )
    assert_rows_equal(
        messages,
        [(topic, offset, str(offset + 1)) for topic in TOPICS for offset in range(9)],
    )
    assert (2, "ARSON", 2) in collect_sorted(
        TypeBoard(spark, str(tmp_path)).catch_up(topics_dir)
    )


def test_running_query_discovers_new_topics(spark, sample_csv, tmp_path):
    (tmp_path / "topics").mkdir()
    dashboard = TypeBoard(spark, str(tmp_path))
    query = dashboard.start(str(tmp_path / "topics"))
    try:
        main(["publish", sample_csv, str(tmp_path / "topics")])
        deadline = time.monotonic() + 60
        while not any(progress.numInputRows for progress in query.recentProgress):
            assert not query.awaitTermination(1) and time.monotonic() < deadline
        assert query.isActive and read_single_file(tmp_path / "typeRT")[1] == "THEFT,4"
    finally:
        query.stop()


def test_query_failure_stops_concurrent_queries(spark, tmp_path):
    def fail_on_report(_line: str) -> None:
        raise OSError("console gone")

    dashboards = [
        TypeBoard(spark, str(tmp_path)),
        DomesticBoard(spark, str(tmp_path), report=fail_on_report),
    ]
    with pytest.raises(StreamingQueryException, match="console gone"):
        run_concurrently(
            dashboards,
            write_message_file(tmp_path / "inbox", values(FLAG_TOPIC, "true")),
        )
    assert spark.streams.active == []
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_dead_letters_preserve_raw_value_and_reason(spark, tmp_path):
    invalid_cases = [
        ("['BR'", "['BR', 'Case']", "header"),
        ("2", "['2', 'cut", "unreadable"),
        ("x", "['x']", "no_id"),
    ]
    invalid_messages = [
        make_message(RECORD_TOPIC, n, key, value)
        for n, (key, value, _) in enumerate(invalid_cases, 10)
    ]
    job = PayloadArchive(spark, str(tmp_path))
    job.catch_up(
        write_message_file(
            tmp_path / "inbox",
            [
                make_record_message(1, "A"),
                make_record_message(1, "A"),
                *invalid_messages,
            ],
        )
    )
    assert_rows_equal(job.archive().select("id", "block"), [(1, "A")])
    assert_rows_equal(
        job.dead_letters().select("msg_key", "msg_value", "outcome"), invalid_cases
    )


def test_redeliveries_are_archived_once_and_mostly_deduplicated_before_shuffle(
    spark, tmp_path
):
    messages = [make_record_message(1, "A")] * 30_000 + [make_record_message(2, "B")]
    job = PayloadArchive(spark, str(tmp_path))
    query = job.start(write_message_file(tmp_path / "inbox", messages), follow=False)
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 10
    assert_rows_equal(job.archive().select("id", "block"), [(1, "A"), (2, "B")])


def test_low_cardinality_job_uses_one_state_store_without_changing_session_conf(
    spark, tmp_path
):
    original_conf = spark.conf.getAll
    input_dir = write_message_file(
        tmp_path / "inbox", values(FLAG_TOPIC, "true", "false")
    )
    query = DomesticBoard(spark, str(tmp_path)).start(input_dir, follow=False)
    assert spark.conf.getAll == original_conf
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 1


def test_late_event_merges_two_bursts(spark, tmp_path):
    def write_events(*days: int) -> str:
        events = [
            make_record_message(day, "A", f"06/{day:02d}/2018 12:00:00 PM")
            for day in days
        ]
        return write_message_file(tmp_path / "inbox", events)

    def noon(day: int) -> datetime:
        return datetime(2018, 6, day, 12)

    job = BlockBursts(spark, str(tmp_path))
    separate_bursts = [("A", noon(1), noon(2), 2), ("A", noon(4), noon(5), 2)]
    assert_rows_equal(job.catch_up(write_events(1, 2, 4, 5, 9)), separate_bursts)
    assert_rows_equal(job.catch_up(write_events(3, 4)), [("A", noon(1), noon(5), 5)])


def test_alert_is_written_once_in_batch_that_exceeds_monthly_peak(spark, tmp_path):
    history = [
        make_incident(incident_id, block="A", occurred_at=datetime(2015, 3, 1))
        for incident_id in (91, 92)
    ]

    def create_job() -> BlockRecordAlerts:
        return BlockRecordAlerts(
            spark, str(tmp_path), make_df(spark, history, RECORD_SCHEMA)
        )

    def write_events(*incident_ids: int) -> str:
        return write_message_file(
            tmp_path / "inbox",
            [make_record_message(n, block) for n in incident_ids for block in "AB"],
        )

    assert create_job().catch_up(write_events(1, 2, 2)).isEmpty()
    crash_before_commit(create_job(), write_events(2, 3))
    result = create_job().catch_up(write_events(4))
    assert_rows_equal(result.drop("month_start"), [("A", 4, 2)])
    assert_rows_equal(
        create_job().alerts().select("block", "total", "batch_no"), [("A", 3, 2)]
    )


def test_approx_top_blocks_error_bound_holds_for_block_with_low_per_batch_counts(
    spark, tmp_path
):
    def create_job() -> ApproxTopBlocks:
        job = ApproxTopBlocks(spark, str(tmp_path))
        job.capacity = 40
        return job

    rng, exact_counts = random.Random(5), Counter()
    for batch in range(8):
        noise_blocks = [f"CROWD {batch} {number}" for number in range(45)] * 3
        blocks = [*noise_blocks, "TRICKLE", "TRICKLE", *["HOT"] * rng.randint(0, 60)]
        exact_counts.update(blocks)
        input_dir = write_message_file(
            tmp_path / "inbox", [make_record_message(1, block) for block in blocks]
        )
        if batch == 0:
            crash_before_commit(create_job(), input_dir)
    top_blocks = create_job().catch_up(input_dir, ONE_FILE_PER_TRIGGER)
    estimates = {block: estimate for block, estimate, _ in collect_sorted(top_blocks)}
    error_bound = exact_counts.total() / 40
    assert len(estimates) == 15 and create_job().summary().count() == 40
    assert all(
        0 <= exact_counts[block] - estimate <= error_bound
        for block, estimate in estimates.items()
    )
    max_excluded_count = max(
        count for block, count in exact_counts.items() if block not in estimates
    )
    assert (
        max_excluded_count
        <= min(exact_counts[block] for block in estimates) + error_bound
    )
