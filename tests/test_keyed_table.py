"""Tests for KeyedTable: atomic, idempotent updates and safe cleanup of old versions."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from beatbook.sources.keyed_table import KeyedTable
from tests.support import assert_rows_equal, make_df, collect_sorted

SCHEMA = "key string, value long"


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])


def test_upserts_match_dict_semantics_across_compactions(spark, table, tmp_path):
    table.max_parts, table.kept_versions = 3, 2
    rng = random.Random(3)
    expected = {f"{rng.random()}": value for value in range(5_000)}
    keys = [None, "", *list(expected)[:6]]
    table.replace(make_df(spark, list(expected.items()), SCHEMA), 0)
    for version in range(1, 10):
        previous_snapshot = dict(expected)
        update = dict.fromkeys(rng.sample(keys, 3), version)
        if version == 6:
            update |= {f"{rng.random()}": version for _ in range(5_000)}
        expected |= update
        table.upsert(make_df(spark, list(update.items()), SCHEMA).coalesce(1), version)
        assert dict(collect_sorted(table.read())) == expected
    assert dict(collect_sorted(table.read(before=9))) == previous_snapshot
    assert len(list(tmp_path.iterdir())) <= 6


def test_upsert_is_idempotent_and_rejects_older_versions(spark, table):
    for version in (1, 2, 2):
        table.upsert(make_df(spark, [("a", version)], SCHEMA), version)
    assert collect_sorted(table.read()) == [("a", 2)] and collect_sorted(
        table.read(before=2)
    ) == [("a", 1)]
    with pytest.raises(ValueError, match="cannot take version 1"):
        table.upsert(make_df(spark, [("a", 0)], SCHEMA), 1)


def test_partial_write_is_not_visible(spark, table):
    table.replace(make_df(spark, [("a", 1)], SCHEMA), 0)
    value = when(col("id") < 7, col("id")).otherwise(raise_error("lost executor"))
    failing_df = spark.range(8).select(
        col("id").cast("string").alias("key"), value.alias("value")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, 1)
    assert table.version() == 0 and collect_sorted(table.read()) == [("a", 1)]
    table.upsert(make_df(spark, [("b", 2)], SCHEMA), 1)
    assert collect_sorted(table.read()) == [("a", 1), ("b", 2)]


def test_cleanup_preserves_directories_from_earlier_runs(spark, table, tmp_path):
    table.replace(make_df(spark, [("a", 0)], SCHEMA), 0)
    (earlier_run_dir,) = tmp_path.iterdir()
    reopened_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    reopened_table.kept_versions = 1
    for version in range(1, 5):
        reopened_table.replace(make_df(spark, [("a", version)], SCHEMA), version)
    assert earlier_run_dir.exists() and len(list(tmp_path.iterdir())) == 3


def test_stale_row_does_not_overwrite_newer_row(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], newest_by=["value"])
    table.replace(make_df(spark, [("a", 5), ("b", 5)], SCHEMA), 0)
    table.upsert(make_df(spark, [("a", 4), ("b", 6)], SCHEMA), 1)
    assert collect_sorted(table.read()) == [("a", 5), ("b", 6)]


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_lookup_returns_same_rows_with_and_without_broadcast(
    spark, tmp_path, settings, broadcast_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    schema = "key long, value long"
    min_long = -(2**63)
    max_long = 2**63 - 1
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    table.replace(make_df(spark, [(min_long, 1), (5, 1), (max_long, 1)], schema), 0)
    table.upsert(make_df(spark, [(max_long, 2), (7, 2)], schema), 1)
    keys_df = make_df(
        spark, [(min_long,), (min_long,), (None,), (4,), (6,), (max_long,)], "key long"
    )
    assert_rows_equal(table.lookup(keys_df, "key"), [(min_long, 1), (max_long, 2)])
    assert_rows_equal(table.read(), [(min_long, 1), (5, 1), (7, 2), (max_long, 2)])


def test_only_full_compaction_rewrites_oldest_directory(spark, table, tmp_path):
    table.max_parts = 2
    table.replace(make_df(spark, [("a", 0), ("b", 0)], SCHEMA), 0)
    for version in (1, 2, 3):
        table.upsert(make_df(spark, [("a", version)], SCHEMA), version)
    assert len(list(tmp_path.glob("v000000000-*"))) == 1
    table.compact()
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 1
    assert collect_sorted(table.read()) == [("a", 3), ("b", 0)]
