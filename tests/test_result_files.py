"""Tests that tuple text and CSV snapshot writers are lossless and preserve unrelated files."""

import ast
import csv

import pytest
from pyspark.sql.functions import col, lit

from beatbook.functions.tuple_text import format_tuple
from beatbook.operators.ranking import order_by_measure
from beatbook.sources.results import (
    SNAPSHOT_FILE,
    read_csv_snapshot,
    read_tuple_text,
    write_csv_snapshot,
    write_tuple_text,
)
from tests.awkward import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal, make_df, read_single_file

PAIRS = [
    (key, total)
    for total, key in enumerate([*EDGE_CASE_TEXTS, "a\nb", "a\rb", "a\r\nb", "\x01"])
]


def test_tuple_text_writes_ordered_python_literals(spark, tmp_path):
    counts = make_df(spark, PAIRS, "key string, total long").repartition(4)
    write_tuple_text(
        counts, str(tmp_path / "out"), "key", "total", order_by_measure("total", "key")
    )
    assert [
        ast.literal_eval(line) for line in read_single_file(tmp_path / "out")
    ] == PAIRS[::-1]
    assert (tmp_path / "out" / "part-00000").is_file()
    assert_rows_equal(
        read_tuple_text(spark, str(tmp_path / "out"), "key", "total").drop("line"),
        PAIRS,
    )


def test_tuple_text_writes_multiple_partitions_to_one_sorted_file(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    counts = spark.range(5_000, numPartitions=6).selectExpr(
        "string(id) AS key", "id % 9 AS total"
    )
    write_tuple_text(
        counts, str(tmp_path / "out"), "key", "total", order_by_measure("total", "key")
    )
    expected = sorted(
        ((str(n), n % 9) for n in range(5_000)), key=lambda pair: (-pair[1], pair[0])
    )
    assert [path.name for path in (tmp_path / "out").glob("[!.]*")] == ["part-00000"]
    assert [
        ast.literal_eval(line) for line in read_single_file(tmp_path / "out")
    ] == expected


def test_tuple_text_raises_if_folder_exists(spark, tmp_path):
    counts = make_df(spark, PAIRS, "key string, total long")
    with pytest.raises(FileExistsError, match="already exists"):
        write_tuple_text(
            counts, str(tmp_path), "key", "total", order_by_measure("total", "key")
        )


def test_percentage_formatting_matches_python_repr(spark):
    lines = (
        spark.range(10_001).select(format_tuple(lit("k"), col("id") / 100)).collect()
    )
    assert [line for (line,) in lines] == [
        repr(("k", number / 100)) for number in range(10_001)
    ]


def test_csv_snapshot_preserves_labels_and_row_order(spark, tmp_path):
    pairs = [(key, total) for key, total in PAIRS if key != ""]
    write_csv_snapshot(
        make_df(spark, [("old", 1)], "TYPE string, N long"), str(tmp_path)
    )
    write_csv_snapshot(make_df(spark, pairs, "TYPE string, N long"), str(tmp_path))
    assert [path.name for path in tmp_path.glob("[!.]*")] == [SNAPSHOT_FILE]
    with open(tmp_path / SNAPSHOT_FILE, newline="", encoding="utf-8") as csv_file:
        assert list(csv.reader(csv_file)) == [
            ["TYPE", "N"],
            *([k or "", str(n)] for k, n in pairs),
        ]
    expected = [(rank, *pair) for rank, pair in enumerate(pairs, 1)]
    assert_rows_equal(read_csv_snapshot(spark, str(tmp_path)), expected)


def test_csv_snapshot_does_not_overwrite_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_csv_snapshot(
            make_df(spark, [("a", 1)], "TYPE string, N long"), str(tmp_path)
        )
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]
