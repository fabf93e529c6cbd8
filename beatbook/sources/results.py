"""Readers and writers for human-readable output: batch results and live snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from beatbook.functions.tuple_text import (
    format_tuple,
    parse_tuple_key,
    parse_tuple_measure,
)
from beatbook.sources.folders import FolderManager

RESULT_FILE = "part-00000"
SNAPSHOT_FILE = "part-00000.csv"
_SNAPSHOT_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_tuple_text(
    df: DataFrame, folder: str, key: str, measure: str, order_by: Sequence[Column]
) -> None:
    """Write a materialized aggregate as sorted ``('key', measure)`` lines.

    Tasks sort and format their range partitions in parallel. The part files are then concatenated
    into a single ``part-00000``, which is visible only once complete. Fails if the folder exists.
    """
    fs = FolderManager(df.sparkSession)
    fs.require_absent(folder)
    staging_dir = fs.reserve(f"{folder}/_draft-")
    try:
        lines = df.orderBy(*order_by).select(format_tuple(col(key), col(measure)))
        lines.write.options(maxRecordsPerFile=0, compression="none").text(staging_dir)
        parts = sorted(fs.names(staging_dir), key=lambda name: int(name.split("-")[1]))
        fs.concatenate(
            [f"{staging_dir}/{name}" for name in parts], f"{staging_dir}/{RESULT_FILE}"
        )
        fs.move_into_place(f"{staging_dir}/{RESULT_FILE}", f"{folder}/{RESULT_FILE}")
    finally:
        fs.release(staging_dir)


def read_tuple_text(
    spark: SparkSession, folder: str, key: str, measure: str, measure_type: str = "long"
) -> DataFrame:
    """Read a batch result, returning each raw ``line`` with its parsed key and measure."""
    line = col("value")
    return spark.read.text(folder).select(
        line.alias("line"),
        parse_tuple_key(line).alias(key),
        parse_tuple_measure(line, measure_type).alias(measure),
    )


def label_columns(df: DataFrame, *headers: str) -> DataFrame:
    """Cast all columns to strings and rename them to the given snapshot headers."""
    pairs = zip(df.columns, headers, strict=True)
    return df.select(
        *(col(name).cast("string").alias(header) for name, header in pairs)
    )


def write_csv_snapshot(df: DataFrame, folder: str) -> None:
    """Write a small DataFrame to a folder as a single CSV file with a header.

    The file is staged and then renamed over the previous snapshot, so readers never see a partial
    write. If the folder contains other files, raises ``FileExistsError`` rather than deleting them.
    """
    fs = FolderManager(df.sparkSession)
    if set(fs.names(folder)) - {SNAPSHOT_FILE}:
        raise FileExistsError(f"snapshot folder holds other files: {folder}")
    staging_dir = fs.reserve(f"{folder}/_draft-")
    try:
        df.coalesce(1).write.options(**_SNAPSHOT_CSV_OPTIONS, maxRecordsPerFile=0).csv(
            staging_dir
        )
        (part_file,) = fs.names(staging_dir)
        fs.move_into_place(f"{staging_dir}/{part_file}", f"{folder}/{SNAPSHOT_FILE}")
    finally:
        fs.release(staging_dir)


def read_csv_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Read a snapshot as ``rank``, ``label`` and ``total``; empty if it does not exist yet."""
    files = [f"{folder}/{name}" for name in FolderManager(spark).names(folder)]
    df = (
        spark.read.schema("label string, total long")
        .options(**_SNAPSHOT_CSV_OPTIONS)
        .csv(files)
    )
    return df.select(
        (monotonically_increasing_id() + 1).alias("rank"), "label", "total"
    )
