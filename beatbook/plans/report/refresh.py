"""Incremental refresh of the report's counts from newly delivered files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from beatbook.operators.counting import sum_columns
from beatbook.operators.records import DEFAULT_CSV_FORMAT, CsvFormat, parse_records
from beatbook.plans.report.sections import filter_section, count_by_section
from beatbook.schema import REPORT_FIELDS
from beatbook.sources.keyed_table import KeyedTable
from beatbook.sources.lines import find_new_files, with_file_paths
from beatbook.sources.tables import read_export, read_feed
from beatbook.workspace import resolve_output_folder

# Processed files are tracked as a section of the counts table, so both are committed atomically.
_FILE_SECTION = "file"


class IncrementalCountStore:
    """Persisted section counts for an initial export and all files ingested after it.

    Each batch upserts only the counts that it changes.
    """

    def __init__(
        self, spark: SparkSession, path: str, csv: CsvFormat = DEFAULT_CSV_FORMAT
    ):
        schema = "section string, key string, total long, added long, delivery long"
        self._table = KeyedTable(spark, path, schema, ["section", "key"])
        self._csv = csv

    def start(self, export: DataFrame) -> None:
        """Initialize the counts from the export, unless the table is already initialized."""
        if self._table.version() is None:
            tracking_cols = {"added": lit(0), "delivery": lit(0)}
            self._table.replace(self._counted(export).withColumns(tracking_cols), 0)

    def add(self, batch: DataFrame, log: Callable[[str], None] = print) -> None:
        """Add counts from files whose paths have not been processed. No-op if there are none."""
        stored_counts = self._table.read()
        batch = with_file_paths(batch)
        processed_files = filter_section(stored_counts, _FILE_SECTION).select(
            col("key").alias("file_path")
        )
        new_files = find_new_files(batch, processed_files, log)
        if new_files.isEmpty():
            return
        file_entries = new_files.select(
            lit(_FILE_SECTION).alias("section"), col("file_path").alias("key"), "total"
        )
        version = (self._table.version() or 0) + 1
        updates = (
            self._counted(batch.join(new_files, "file_path", "semi"))
            .unionByName(file_entries)
            .withColumn("added", col("total"))
            .unionByName(
                stored_counts.select("section", "key", "total", lit(0).alias("added"))
            )
            .groupBy("section", "key")
            .agg(*sum_columns("total", "added"))
            .filter(col("added") > 0)
        )
        self._table.upsert(updates.withColumn("delivery", lit(version)), version)

    def read(self) -> DataFrame:
        """Return the previous count, latest batch increment and total per section and key."""
        in_latest_batch = col("delivery") == lit(self._table.version())
        added = when(in_latest_batch, col("added")).otherwise(0)
        total = col("total")
        counts = self._table.read().filter(col("section") != _FILE_SECTION)
        previous = (total - added).alias("previous")
        return counts.select("section", "key", previous, added.alias("added"), total)

    def _counted(self, lines: DataFrame) -> DataFrame:
        return count_by_section(parse_records(lines, REPORT_FIELDS, csv=self._csv))


def refresh_stored_counts(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Initialize counts from the export once, then add any unprocessed feed files.

    Avoids rescanning the history, which is much larger than a batch. Returns ``section`` and
    ``key`` with the ``previous`` count, the ``added`` count and their ``total``.
    """
    count_store = IncrementalCountStore(
        spark, f"{resolve_output_folder(spark, output_root)}/counts"
    )
    count_store.start(read_export(spark, data_dir))
    count_store.add(read_feed(spark, data_dir))
    return count_store.read()
