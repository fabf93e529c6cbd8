"""CSV readers. A path refers to text files, or to a table of lines if it ends in ``.parquet``."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    replace,
    url_decode,
    when,
)

from beatbook.operators.counting import count_by_key
from beatbook.operators.records import DEFAULT_CSV_FORMAT, CsvFormat, parse_records
from beatbook.schema import LINE_SCHEMA, RECORD_FIELDS
from beatbook.workspace import materialize_lookup

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with its ``file_name`` and, for text files, its ``file_path``."""
    if _is_line_table(path):
        return spark.read.schema(LINE_SCHEMA).parquet(path).select("file_name", "line")
    file_cols = (
        _url_decode_path(col("_metadata")[name]).alias(name)
        for name in ("file_name", "file_path")
    )
    return spark.read.text(path).select(*file_cols, col("value").alias("line"))


def scan_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`scan_text_lines`, with a ``line_id`` increasing across files in path order."""
    if _is_line_table(path):
        return spark.read.schema(LINE_SCHEMA).parquet(path)
    return read_numbered_lines(spark, path)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text lines with a global ``line_id`` and a per-file ``line_no``.

    The first pass counts the lines in each file split. The second numbers them as it reads, so no
    lines are materialized or sorted. Both passes must use the same splits, which is validated.
    """
    if spark.conf.get(_MIN_PARTITIONS_KEY, None) is None:
        # By default, splits depend on the core count, which changes when an executor is lost.
        spark.conf.set(_MIN_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    split_keys = ["file_path", "file_block_start", "file_block_length"]
    row_id = col("read_no")
    lines = spark.read.text(path).select(
        *(f"_metadata.{name}" for name in (*split_keys, "file_name")),
        col("value").alias("line"),
        monotonically_increasing_id().alias("read_no"),
    )
    split_stats = lines.groupBy(*split_keys).agg(
        F.min(row_id).alias("first"), count("*").alias("lines")
    )

    def get_offset(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*split_keys)
        return F.sum("lines").over(window) - col("lines")

    offsets = split_stats.withColumns(
        {"in_all": get_offset(), "in_file": get_offset("file_path")}
    )
    position = row_id - col("first") + 1
    split_error = raise_error(
        lit(f"the files under {path} were cut differently when read again")
    )
    position = when(position.between(1, col("lines")), position).otherwise(split_error)
    return lines.join(materialize_lookup(offsets), split_keys, "left").select(
        (position + col("in_all")).alias("line_id"),
        _url_decode_path(col("file_name")).alias("file_name"),
        "line",
        _url_decode_path(col("file_path")).alias("file_path"),
        (position + col("in_file")).alias("line_no"),
    )


def read_csv_records(
    spark: SparkSession,
    path: str,
    fields: Sequence[str] = RECORD_FIELDS,
    csv: CsvFormat = DEFAULT_CSV_FORMAT,
) -> DataFrame:
    """Read CSV records with the declared schema, keeping lines with too few or too many fields."""
    return parse_records(scan_text_lines(spark, path), fields, csv=csv)


def with_file_paths(lines: DataFrame) -> DataFrame:
    """Ensure a ``file_path`` column exists, falling back to ``file_name`` for a table of lines."""
    if "file_path" in lines.columns:
        return lines
    return lines.withColumn("file_path", col("file_name"))


def find_new_files(
    lines: DataFrame, ingested: DataFrame, log: Callable[[str], None]
) -> DataFrame:
    """Return ``file_path`` and line ``total`` for files not yet ingested, logging any skipped."""
    flagged = ingested.select("file_path", lit(True).alias("known")).distinct()
    files = materialize_lookup(
        count_by_key(lines, "file_path").join(flagged, "file_path", "left")
    )
    num_skipped, example = (
        files.filter("known").agg(count("*"), F.min("file_path")).first()
    )
    if num_skipped:
        log(
            f"Files skipped because they were taken in before: {num_skipped}, such as {example}"
        )
    return files.filter(isnull("known")).drop("known")


def _url_decode_path(encoded_path: Column) -> Column:
    """Decode a file name or path. Spark URL-encodes these but leaves plus signs unescaped."""
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def _is_line_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
