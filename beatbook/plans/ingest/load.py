"""Load CSV files into a typed Parquet table partitioned by year."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions.times import year_of
from beatbook.operators.records import DEFAULT_CSV_FORMAT, CsvFormat, parse_records
from beatbook.schema import RECORD_DDL, RECORD_FIELDS
from beatbook.sources.folders import FolderManager
from beatbook.sources.lines import find_new_files, with_file_paths
from beatbook.sources.tables import read_export
from beatbook.workspace import resolve_output_folder


def load_lines(
    lines: DataFrame,
    table_path: str,
    csv: CsvFormat = DEFAULT_CSV_FORMAT,
    report: Callable[[str], None] = print,
) -> None:
    """Append records from file paths that are not yet in the table, and report skipped files.

    The load is idempotent, so a growing directory can be loaded incrementally. Records without a
    date go to the null year partition. The rebalance hint scales the number of write tasks to each
    year's data volume, which keeps the output files reasonably sized.
    """
    spark = lines.sparkSession
    folder_manager = FolderManager(spark)
    # Spark would commit a killed load's leftover files along with this load, creating duplicates.
    if folder_manager.exists(f"{table_path}/_temporary"):
        raise RuntimeError(
            f"another load of {table_path} is running or was killed; check the table"
        )
    lines = with_file_paths(lines)
    if folder_manager.names(table_path):
        lines = lines.join(
            find_new_files(lines, read_loaded_records(spark, table_path), report),
            "file_path",
            "semi",
        )
    records = parse_records(lines, keep=["line_id", "file_path"], csv=csv)
    by_year = records.withColumn("year", year_of("occurred_at")).hint(
        "rebalance", "year"
    )
    by_year.write.mode("append").partitionBy("year").parquet(table_path)


def read_loaded_records(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the loaded records, each identified by ``file_path`` and ``line_id``.

    Filtering on ``year`` enables partition pruning.
    """
    schema = f"line_id long, file_path string, {RECORD_DDL}, year long"
    return spark.read.schema(schema).parquet(table_path)


def load_incident_table(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load the export into the typed table ``incidents_by_year``.

    Downstream jobs can then skip CSV parsing and read individual year partitions. Returns the
    stored records, each with its ``line_id``.
    """
    table_path = f"{resolve_output_folder(spark, output_root)}/incidents_by_year"
    load_lines(read_export(spark, data_dir), table_path)
    return read_loaded_records(spark, table_path).select("line_id", *RECORD_FIELDS)
