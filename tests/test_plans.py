"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrame

from beatbook.catalog import JOBS
from beatbook.operators.filters import filter_qualifying, drop_nulls
from beatbook.operators.messages import extract_payload_records
from beatbook.operators.records import CsvFormat, parse_records
from beatbook.operators.versions import get_current_versions
from beatbook.plans.ingest.current import (
    repartition_and_deduplicate,
    deduplicate_history,
)
from beatbook.plans.ingest.load import load_lines, read_loaded_records
from beatbook.plans.places.hotspots import join_hot_cells
from beatbook.plans.quality.linked_reports import link_reports
from beatbook.plans.quality.places import complete_places
from beatbook.plans.quality.revisions import get_revised_versions
from beatbook.plans.report.questions import count_years
from beatbook.schema import LINE_SCHEMA, MESSAGE_SCHEMA, RECORD_SCHEMA
from beatbook.sources.keyed_table import KeyedTable
from beatbook.sources.tables import read_export, read_incidents, read_messages
from beatbook.workspace import materialize
from tests.support import assert_rows_equal, make_df

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    # Unlike the CLI session, a caller-provided session does not force skew join optimization.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def plan(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})

    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_current_versions_prunes_columns_and_limits_before_shuffle(
    spark, awkward_dir, plan
):
    plan_text = plan(
        get_current_versions(read_incidents(spark, awkward_dir)).select("block")
    )
    assert re.search(r"Exchange .*WindowGroupLimit .*Partial", plan_text, re.DOTALL)
    assert (
        "ReadSchema: struct<id:bigint,block:string,updated_at:timestamp_ntz>"
        in plan_text
    )


def test_top_n_limit_is_applied_per_partition(spark, awkward_dir, plan):
    assert (
        plan(JOBS["ranking_slice"](spark, awkward_dir)).count("TakeOrderedAndProject")
        == 3
    )
    grouped_plan = plan(JOBS["top_blocks_per_year_and_type"](spark, awkward_dir))
    assert re.search(r"WindowGroupLimit .*10, Partial", grouped_plan)


def test_skew_join_splits_hot_id_when_lookup_is_too_large_to_broadcast(
    spark, settings, plan
):
    settings(SKEW_SETTINGS)
    incidents = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS id",
        "TIMESTAMP_NTZ '2018-01-01' + id * INTERVAL 1 SECOND AS updated_at",
        "'THEFT' AS primary_type",
    )
    versions = get_revised_versions(materialize(incidents))
    assert len(versions.collect()) == 20_000
    assert "skew=true" in plan(versions)


@pytest.mark.parametrize("job", [complete_places, link_reports, join_hot_cells])
def test_skew_join_splits_hot_block_case_or_area_key(spark, settings, plan, job):
    # Rows with a hot key compress well, so this small dataset is less skewed in bytes than in rows.
    settings(SKEW_SETTINGS | {"spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"})
    # AQE splits a skewed partition by map task, and so few rows would otherwise come from one task.
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    incidents = spark.range(30_000, numPartitions=8).selectExpr(
        "id",
        "string(if(id % 3 = 0, -1, id DIV 3)) AS case_number",
        "if(id IN (1, 4), 'one event', NULL) AS iucr",
        "coalesce(iucr, case_number) AS block",
        "string(NULL) AS district",
        "TIMESTAMP_NTZ '2018-01-01' AS occurred_at",
        "occurred_at AS updated_at",
        "if(id < 15000, id % 50, 2 * id) * 200 + 1 AS x_coord",
        "id % 5000 DIV 50 * 200 AS y_coord",
    )
    result = job(materialize(incidents))
    assert len(result.collect()) == (5_000 if job is join_hot_cells else 30_000)
    assert "skew=true" in plan(result)


def test_deduplicate_history_scans_input_once(spark, awkward_dir, plan):
    assert (
        plan(deduplicate_history(read_incidents(spark, awkward_dir))).count("FileScan")
        == 1
    )


def test_current_incidents_shuffles_full_rows_once(
    spark, awkward_dir, plan, monkeypatch
):
    df_class, plans = type(spark.range(0)), []
    get_writer = df_class.write.fget

    def capture_plan_and_get_writer(df: DataFrame):
        plans.append(plan(df))
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan_and_get_writer))
    JOBS["current_incidents"](spark, awkward_dir)
    assert [plan_text.count("Exchange") for plan_text in plans] == [1]


@pytest.mark.parametrize("busy_id", ["0", "NULL"])
def test_only_skewed_ids_are_repartitioned_by_version(spark, plan, busy_id):
    history = spark.range(100_000, numPartitions=4).selectExpr(
        f"if(id % 500 = 0, {busy_id}, id) AS id",
        "TIMESTAMP_NTZ '2018-01-01' + id * INTERVAL 1 SECOND AS updated_at",
    )
    version_partitioning = re.compile(r"hashpartitioning\(id#\w+, updated_at")
    assert version_partitioning.search(
        plan(repartition_and_deduplicate(history.to(RECORD_SCHEMA), 150))
    )
    assert not version_partitioning.search(
        plan(repartition_and_deduplicate(history.to(RECORD_SCHEMA), 250))
    )


def test_near_repeats_shuffles_no_timestamps_and_derives_boxes_from_points(
    spark, awkward_dir, plan, monkeypatch
):
    monkeypatch.setattr("beatbook.plans.places.repeats.materialize", lambda df: df)
    plan_text = plan(JOBS["near_repeat_share"](spark, awkward_dir), "formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan_text)
    shuffled_columns = set(re.findall(r"(\w+)#", " ".join(shuffle_inputs)))
    assert {"day", "west", "south"} <= shuffled_columns
    assert not shuffled_columns & {"occurred_at", "min", "max", "i", "j"}


def test_small_lookup_pushes_down_id_range_filters(spark, tmp_path, plan):
    table = KeyedTable(spark, str(tmp_path), "id long", ["id"])
    table.replace(spark.range(10_000), 0)
    matched_df = table.lookup(spark.range(10_000).filter("id IN (5, 7, 9000)"), "id")
    pushed_filters = plan(matched_df).split("PushedFilters")[1]
    assert (
        "And(GreaterThanOrEqual(id,5),LessThanOrEqual(id,7))" in pushed_filters
        and matched_df.count() == 3
    )


def test_stale_update_check_pushes_down_id_range_filters(spark, tmp_path, plan):
    schema = "id long, filed long"
    table = KeyedTable(spark, str(tmp_path), schema, ["id"], newest_by=["filed"])
    existing = dict.fromkeys([None, *range(10_000)], 5)
    table.replace(make_df(spark, list(existing.items()), schema), 0)
    table.upsert(make_df(spark, [(None, 4), (5, 4), (7, 6), (20_000, 1)], schema), 1)
    assert "And(GreaterThanOrEqual(id,5),LessThanOrEqual(id,7))" in plan(table.read())
    assert_rows_equal(table.read(), (existing | {7: 6, 20_000: 1}).items())


def test_filters_on_parsed_fields_do_not_repeat_parsing(spark, awkward_dir, plan):
    year_counts = count_years(
        parse_records(read_export(spark, awkward_dir), ["occurred_at"]), [2018]
    )
    assert plan(year_counts).count("regexp_extract_all(") == 1
    records = extract_payload_records(
        read_messages(spark, awkward_dir), ["id", "block", "arrest"]
    )
    plan_text = plan(drop_nulls(filter_qualifying(records), "id", "block"))
    assert plan_text.count("from_json(ArrayType(StringType") == 1


def test_custom_format_timestamps_are_parsed_once(spark, awkward_dir, plan):
    csv_format = CsvFormat("ID,", "MM/dd/yyyy HH:mm:ss")
    generated_code = plan(
        parse_records(read_export(spark, awkward_dir), csv=csv_format), "codegen"
    )
    assert generated_code.count("CsvToStructsEvaluator") == 2


def test_record_parsing_codegen_stays_below_jit_method_size_limit(
    spark, awkward_dir, plan
):
    for records in (
        parse_records(read_export(spark, awkward_dir)),
        parse_records(read_export(spark, awkward_dir), keep=LINE_SCHEMA.names),
        extract_payload_records(read_messages(spark, awkward_dir)),
        extract_payload_records(
            read_messages(spark, awkward_dir), keep=MESSAGE_SCHEMA.names
        ),
    ):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan(records, "codegen"))
        assert max(map(int, method_sizes)) < 8_000


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("decode_row_payloads", "EqualTo(topic,block2k18P)"),
        ("approx_heavy_blocks", "Or(EqualTo(arrest,true),IsNull(arrest))"),
        ("district_daily_trend", "IsNotNull(district)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, awkward_dir, plan, name, pushed):
    assert pushed in plan(JOBS[name](spark, awkward_dir)).split("PushedFilters")[1]


def test_year_filter_prunes_loaded_table_partitions(spark, awkward_dir, tmp_path, plan):
    load_lines(read_export(spark, awkward_dir), str(tmp_path))
    plan_text = plan(read_loaded_records(spark, str(tmp_path)).filter("year = 2018"))
    assert re.search(r"PartitionFilters: \[[^\]]*= 2018", plan_text)
