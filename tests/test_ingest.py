"""Tests for loading, validating, merging and publishing CSV files. All records are synthetic."""

import gzip
import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, raise_error, split_part

from beatbook.cli import main
from beatbook.operators.records import CsvFormat, parse_records, filter_record_lines
from beatbook.plans.ingest.current import (
    MergedIncidents,
    repartition_and_deduplicate,
    deduplicate_history,
)
from beatbook.plans.ingest.load import read_loaded_records
from beatbook.plans.ingest.preview import preview_feed
from beatbook.plans.ingest.quarantine import quarantine_lines
from beatbook.plans.ingest.validity import get_incidents_as_of, with_validity
from beatbook.plans.messages.audit import audit_delivery
from beatbook.plans.report.refresh import IncrementalCountStore
from beatbook.schema import (
    LINE_SCHEMA,
    MESSAGE_SCHEMA,
    RECORD_SCHEMA,
    SEND_ORDER,
    TOPICS,
)
from beatbook.sources.lines import scan_numbered_lines, scan_text_lines
from beatbook.sources.tables import read_export
from beatbook.sources.topics import (
    broker_options,
    from_kafka,
    read_topic_folder,
    to_kafka,
)
from beatbook.workspace import store
from tests.support import (
    assert_rows_equal,
    make_df,
    make_incident,
    make_line_rows,
    read_single_file,
    collect_sorted,
)


def make_feed_line(incident_id: int | str, block: str, updated_year: int | str) -> str:
    return f"{incident_id},,,{block},,,,,,,,,,01/01/{updated_year} 12:00:00 AM"


def test_line_ids_follow_file_name_order_across_splits(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    sizes = {"a": 9, "b": 500, "c": 30}
    files = {name: [f"{name} {n}" for n in range(size)] for name, size in sizes.items()}
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    ordered_lines = [(name, line) for name, lines in files.items() for line in lines]
    expected = [(line_id, *pair) for line_id, pair in enumerate(ordered_lines, 1)]
    lines_df = scan_numbered_lines(spark, str(tmp_path))
    assert collect_sorted(lines_df.select(*LINE_SCHEMA.names)) == expected
    assert all(
        row.line == f"{row.file_name} {row.line_no - 1}" for row in lines_df.collect()
    )
    settings({"spark.sql.files.maxPartitionBytes": "100"})
    with pytest.raises(SparkRuntimeException, match="cut differently"):
        lines_df.select("line_id").collect()


@pytest.mark.parametrize("scan", [scan_text_lines, scan_numbered_lines])
def test_scan_preserves_file_name_and_strips_bom_and_crlf(spark, tmp_path, scan):
    name = "export 1+2 100%.csv"
    (tmp_path / name).write_bytes("BR,Case\r\n1,HX1\r\n".encode("utf-8-sig"))
    lines_df = scan(spark, str(tmp_path)).select("file_name", "line")
    assert_rows_equal(lines_df, [(name, "BR,Case"), (name, "1,HX1")])


def test_repeated_load_appends_only_new_files(spark, sample_csv, tmp_path):
    table_path = tmp_path / "table"
    main(["load", sample_csv, str(table_path)])
    loaded = collect_sorted(read_loaded_records(spark, str(table_path)))
    years = {path.name.removeprefix("year=") for path in table_path.glob("year=*")}
    assert len(loaded) == 8 and years == {
        "2016",
        "2017",
        "2018",
        "__HIVE_DEFAULT_PARTITION__",
    }
    main(["load", sample_csv, str(table_path)])
    assert collect_sorted(read_loaded_records(spark, str(table_path))) == loaded
    (Path(sample_csv) / "another.csv").write_text("9,HX9\n")
    main(["load", sample_csv, str(table_path)])
    assert_rows_equal(
        read_loaded_records(spark, str(table_path)).select("id"),
        [(n,) for n in range(1, 10)],
    )


def test_ingests_files_with_same_name_from_different_directories(
    spark, tmp_path, capsys
):
    table_path = str(tmp_path / "table")
    counts_path = str(tmp_path / "counts")
    for month, lines in {"jan": "1\n2\n", "feb": "3\n4\n5\n"}.items():
        (tmp_path / month).mkdir()
        (tmp_path / month / "export.csv").write_text(lines)
    for month in ("jan", "feb", "jan"):
        main(["load", str(tmp_path / month), table_path])
        main(["refresh", str(tmp_path / month), counts_path])
    assert_rows_equal(
        read_loaded_records(spark, table_path).select("id"), [(n,) for n in range(1, 6)]
    )
    assert ("all", "all", 2, 3, 5) in collect_sorted(
        IncrementalCountStore(spark, counts_path).read()
    )
    skipped = capsys.readouterr().out.splitlines()
    assert len(skipped) == 2 and all(
        line.endswith("jan/export.csv") for line in skipped
    )


def test_commands_accept_custom_header_prefix_and_time_format(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    header = "ID,Case,Date,Block,IUCR,Primary Type,Description,Setting,Arrest,Domestic"
    record = "1,,2018-03-11 02:30,A,,THEFT,,,true,true,,,,2019-01-01 23:00"
    (tmp_path / "in" / "export.csv").write_text(f"{header}\n{record}\n")
    format_args = ["--header-prefix", "ID,", "--time-format", "yyyy-MM-dd HH:mm"]
    for command in ("report", "refresh", "load", "merge", "publish", "quarantine"):
        main([command, str(tmp_path / "in"), str(tmp_path / command), *format_args])
    assert "bad_" not in capsys.readouterr().out
    assert read_single_file(tmp_path / "report" / "year") == ["('2018', 1)"]
    assert read_single_file(tmp_path / "report" / "type") == ["('THEFT', 1)"]
    assert ("year", "2018", 0, 1, 1) in collect_sorted(
        IncrementalCountStore(spark, f"{tmp_path}/refresh").read()
    )
    merged_df = MergedIncidents(spark, f"{tmp_path}/merge").read()
    for df in (read_loaded_records(spark, f"{tmp_path}/load"), merged_df):
        assert collect_sorted(df.select("occurred_at")) == [
            (datetime(2018, 3, 11, 2, 30),)
        ]
    messages = collect_sorted(
        read_topic_folder(spark, f"{tmp_path}/publish").select("msg_value")
    )
    assert len(messages) == 4 and ("03/11/2018 02:30:00 AM",) in messages


def test_load_raises_after_interrupted_load(spark, sample_csv, tmp_path):
    (tmp_path / "table" / "_temporary").mkdir(parents=True)
    with pytest.raises(RuntimeError, match="was killed"):
        main(["load", sample_csv, str(tmp_path / "table")])
    assert [path.name for path in (tmp_path / "table").iterdir()] == ["_temporary"]


def test_every_record_is_either_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    lines_df = read_export(spark, awkward_dir)
    errors_df = quarantine_lines(lines_df, str(tmp_path / "out"))
    accepted_df, quarantined_df = (
        spark.read.parquet(str(tmp_path / "out" / f"verdict={verdict}")).select(
            *LINE_SCHEMA.names
        )
        for verdict in ("accepted", "quarantine")
    )
    assert collect_sorted(accepted_df.union(quarantined_df)) == collect_sorted(
        filter_record_lines(lines_df)
    )
    assert collect_sorted(quarantined_df.select("line_id")) == collect_sorted(
        errors_df.select("line_id").distinct()
    )


@pytest.fixture
def merged(spark, tmp_path) -> MergedIncidents:
    table = MergedIncidents(spark, str(tmp_path))
    history = [make_incident(incident_id, block="OLD") for incident_id in (1, 2, 3)]
    table.start(make_df(spark, history, RECORD_SCHEMA))
    return table


def test_merge_upserts_idempotently(spark, merged):
    lines = [
        make_feed_line(1, "FIRST", 2021),
        make_feed_line(1, "", 2021),
        make_feed_line(2, "SAME AGE", 2020),
        make_feed_line(3, "STALE", 2019),
        make_feed_line(4, "NEW", 2001),
        make_feed_line("n/a", "NO ID", 2021),
        make_feed_line(5, "NO TIME", "21"),
    ]
    feed_df = make_df(spark, make_line_rows(lines), LINE_SCHEMA)
    merged.merge(feed_df)
    expected = [
        (1, None, "updated"),
        (2, "OLD", "kept"),
        (3, "OLD", "kept"),
        (4, "NEW", "inserted"),
    ]
    assert_rows_equal(merged.read().select("id", "block", "action"), expected)
    merged.merge(feed_df)
    unchanged = [(*row[:2], "kept") for row in expected]
    assert_rows_equal(merged.read().select("id", "block", "action"), unchanged)
    assert_rows_equal(
        merged.set_aside().select("line"), [(line,) for line in lines[5:]]
    )


def test_rejected_lines_are_retained_across_feeds_with_same_file_name(spark, tmp_path):
    table_path = str(tmp_path / "table")
    feeds = [("jan", "first junk"), ("feb", "first junk"), ("feb", "second junk")]
    for month, line in feeds:
        (tmp_path / month).mkdir(exist_ok=True)
        (tmp_path / month / "feed.csv").write_text(line)
        main(["merge", str(tmp_path / month), table_path])
    rejected_df = MergedIncidents(spark, table_path).set_aside()
    assert_rows_equal(
        rejected_df.select(split_part("file_path", lit("/"), lit(-2)), "line"), feeds
    )


def test_preview_assigns_first_matching_status(spark, tmp_path):
    feed = {
        make_feed_line(1, "OTHER", "21"): ("unusable", "block"),
        make_feed_line(2, "OLD", 2020): ("new", None),
        make_feed_line(1, "OLD", 2019): ("stale", ""),
        make_feed_line(1, "", 2021): ("revised", "block"),
        make_feed_line(1, "old", 2020): ("conflict", "block"),
        make_feed_line(1, "OLD", 2020): ("same", ""),
    }
    (tmp_path / "feed.csv").write_text("\n".join(["BR,Case", "", *feed]))
    history = [
        make_incident(1, block="OLD", iucr=""),
        make_incident(1, updated_at=datetime(2019, 1, 1)),
    ]
    preview_df = preview_feed(
        spark, str(tmp_path), make_df(spark, history * 2, RECORD_SCHEMA)
    )
    expected = [(line_no, *outcome) for line_no, outcome in enumerate(feed.values(), 3)]
    assert_rows_equal(
        preview_df.select("line_no", "status", "changed_fields"), expected
    )


def test_exactly_one_version_is_valid_from_first_update_onward(spark):
    versions = [(2012, ""), (2010, None), (2014, "")]
    rows = [
        make_incident(1, block=block, updated_at=datetime(year, 1, 1))
        for year, block in versions
    ]
    history_df = with_validity(make_df(spark, rows * 2, RECORD_SCHEMA))
    assert_rows_equal(
        history_df.select("version_no", "changed_fields"),
        [(1, None), (2, "block"), (3, "")],
    )
    for year, blocks in {
        2009: [],
        2011: [(None,)],
        2012: [("",)],
        2030: [("",)],
    }.items():
        assert (
            collect_sorted(
                get_incidents_as_of(history_df, datetime(year, 1, 1)).select("block")
            )
            == blocks
        )


def test_validity_without_skew_uses_one_shuffle_and_materializes_no_rows(
    spark, monkeypatch
):
    materialized_dfs = []

    def store_spy(df):
        materialized_dfs.append(store(df))
        return materialized_dfs[-1]

    monkeypatch.setattr("beatbook.plans.ingest.validity.store", store_spy)
    rows = [
        make_incident(n // 3, updated_at=datetime(2010 + n % 3, 1, 1))
        for n in range(60)
    ]
    history_df = with_validity(make_df(spark, rows * 2, RECORD_SCHEMA))
    assert (
        sorted(row.version_no for row in history_df.collect())
        == [1] * 20 + [2] * 20 + [3] * 20
    )
    assert sum(df.count() for df in materialized_dfs) == 0
    final_plan = (
        history_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("busy_above", [0, 5, 100])
def test_validity_is_independent_of_skew_threshold(spark, busy_above):
    first, second, third = (datetime(2020, 1, 1, 0, minute) for minute in (0, 1, 30))
    expected = [
        (1, None, first, 1, second, None),
        (1, "", second, 2, third, "block"),
        (1, "", third, 3, None, ""),
        (2, "A", first, 1, third, None),
        (2, "a", third, 2, None, "block"),
        (3, "A", None, 1, None, None),
        (3, "B", first, 1, None, None),
        (None, "A", first, 1, None, None),
        (None, "B", second, 1, None, None),
    ]
    rows = [
        make_incident(n, block=block, updated_at=time)
        for n, block, time, *_ in expected
    ]
    history_df = with_validity(
        make_df(spark, rows[::-1] * 2, RECORD_SCHEMA), busy_above
    )
    columns = ("id", "block", "updated_at", "version_no", "valid_to", "changed_fields")
    assert_rows_equal(history_df.select(*columns), expected)


def test_failed_merge_leaves_table_unchanged(spark, merged):
    before = collect_sorted(merged.read())
    feed_df = make_df(
        spark, make_line_rows([make_feed_line(1, "NEW", 2021)]), LINE_SCHEMA
    )
    with pytest.raises(SparkRuntimeException):
        merged.merge(
            feed_df.withColumn("line", raise_error("lost file").cast("string"))
        )
    assert collect_sorted(merged.read()) == before


def test_repeated_publish_continues_offsets_for_every_topic(
    spark, sample_csv, tmp_path
):
    topics_path = tmp_path / "topics"
    for _ in range(3):
        main(["publish", sample_csv, str(topics_path)])
    assert {path.name for path in topics_path.glob("topic=*")} == {
        f"topic={name}" for name in TOPICS
    }
    audit_df = audit_delivery(read_topic_folder(spark, str(topics_path)))
    assert_rows_equal(
        audit_df.select("topic", "messages", "redelivered", "missing"),
        [(topic, 24, 0, 0) for topic in TOPICS],
    )


def test_publish_does_not_reread_old_log_files(spark, sample_csv, tmp_path):
    command = ["publish", sample_csv, str(tmp_path / "topics")]
    main(command)
    oldest_files = {
        path: path.stat() for path in tmp_path.glob("topics/topic=*/*.parquet")
    }
    main(command)
    main(command)
    for path, file_stat in oldest_files.items():
        path.write_text("made unreadable for the test")
        os.utime(path, (file_stat.st_atime, file_stat.st_mtime))
    main(command)
    newer_files = set(tmp_path.glob("topics/topic=*/*.parquet")) - set(oldest_files)
    log_df = spark.read.parquet(*map(str, newer_files))
    assert log_df.agg(F.max("msg_offset")).first()[0] == 31


def test_gzip_feed_is_published_to_one_partition_in_order(spark, tmp_path):
    feed_path = tmp_path / "feed.csv.gz"
    topics_path = str(tmp_path / "topics")
    feed_path.write_bytes(gzip.compress("\n".join(map(str, range(500))).encode()))
    main(["publish", str(feed_path), topics_path])
    messages_df = read_topic_folder(spark, topics_path).filter(
        col("topic") == TOPICS[0]
    )
    ordered_messages = messages_df.orderBy(*SEND_ORDER).collect()
    assert [row["msg_key"] for row in ordered_messages] == list(map(str, range(500)))
    positions = [(row.topic_partition, row.msg_offset) for row in ordered_messages]
    assert positions == [(0, offset) for offset in range(500)]


def test_messages_round_trip_through_kafka_connector_schema(spark):
    noon = datetime(2018, 6, 1, 12)
    messages = [("t", 1, 7, noon, "5", "CAFÉ"), ("t", 1, 7, noon, None, None)]
    kafka_df = to_kafka(make_df(spark, messages, MESSAGE_SCHEMA))
    assert collect_sorted(kafka_df) == [("t", b"5", "CAFÉ".encode()), ("t", None, None)]
    metadata_columns = {
        "partition": lit(1),
        "offset": lit(7),
        "timestamp": expr("TIMESTAMP '2018-06-01 12:00:00Z'"),
    }
    assert (
        collect_sorted(from_kafka(kafka_df.withColumns(metadata_columns))) == messages
    )


def test_broker_options_parses_servers_and_client_settings_from_url():
    servers = {"kafka.bootstrap.servers": "a:1,b:2"}
    assert broker_options("kafka://a:1,b:2") == servers
    ssl_options = broker_options("kafka://a:1,b:2?security.protocol=SSL")
    assert ssl_options == servers | {"kafka.security.protocol": "SSL"}


@pytest.mark.parametrize("busy_above", [0, 2, 3, 100])
def test_deduplication_is_independent_of_skew_threshold(spark, busy_above):
    def make_version(
        incident_id: int | None, year: int | None, block: str | None
    ) -> dict:
        return make_incident(
            incident_id, updated_at=year and datetime(year, 1, 1), block=block
        )

    rows = [
        make_version(1, 2018, "A"),
        make_version(1, 2020, None),
        make_version(1, 2020, None),
        make_version(1, 2019, "B"),
    ]
    rows += [
        make_version(None, 2019, "C"),
        make_version(None, 2018, "D"),
        make_version(None, 2018, "D"),
    ]
    rows += [
        make_version(2, None, "E"),
        make_version(2, 2018, "F"),
        make_version(3, 2018, "G"),
    ]
    rows += [make_version(4, None, "H")] * 3
    history_df = make_df(spark, rows, RECORD_SCHEMA)
    current_df = repartition_and_deduplicate(history_df, busy_above)
    assert_rows_equal(current_df, collect_sorted(deduplicate_history(history_df)))
    assert_rows_equal(
        current_df.select("id", "block", "versions", "stored_rows"),
        [
            (1, None, 3, 4),
            (None, "C", 2, 3),
            (2, "F", 2, 2),
            (3, "G", 1, 1),
            (None, None, 1, 3),
        ],
    )
    assert_rows_equal(repartition_and_deduplicate(history_df.limit(0), busy_above), [])


def test_parses_only_valid_timestamps_in_exact_format(spark):
    # Synthetic timestamps that are deliberately invalid.
    invalid_timestamps = [
        "",
        " ",
        "soon",
        "02/30/2016 13:05:09",
        "2/29/2016 13:05:09",
        "02/28/2016 24:00:00",
    ]
    lines = [f"1,,{text}" for text in invalid_timestamps] + [
        "1",
        "",
        *["2,,02/29/2016 13:05:09"] * 2,
    ]
    csv_format = CsvFormat("ID,", "MM/dd/yyyy HH:mm:ss")
    records_df = parse_records(
        make_df(spark, make_line_rows(lines), LINE_SCHEMA), csv=csv_format
    )
    expected = [(1, None)] * 7 + [(2, datetime(2016, 2, 29, 13, 5, 9))] * 2
    assert_rows_equal(records_df.select("id", "occurred_at"), expected)
