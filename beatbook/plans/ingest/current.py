"""Build and upsert the current incidents table, which has one row per incident."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from beatbook.operators.records import DEFAULT_CSV_FORMAT, CsvFormat, parse_records
from beatbook.operators.running import SLICE_ROWS
from beatbook.operators.versions import get_current_versions, get_latest_rows
from beatbook.schema import LINE_SCHEMA, RECORD_DDL, RECORD_FIELDS
from beatbook.sources.keyed_table import KeyedTable
from beatbook.sources.lines import with_file_paths
from beatbook.sources.tables import read_feed, read_incidents
from beatbook.workspace import resolve_output_folder, store

# A top-k sketch of this size captures every id that accounts for at least 0.1% of the rows.
_TRACKED_IDS = 10_000


def deduplicate_history(incidents: DataFrame) -> DataFrame:
    """Return the latest row for each incident, with its version count and stored row count."""
    versions = incidents.groupBy("id", "updated_at").agg(
        any_value(struct(*RECORD_FIELDS)).alias("row"), count("*").alias("copies")
    )
    latest = versions.groupBy("id").agg(
        max_by("row", "updated_at").alias("row"),
        count("*").alias("versions"),
        F.sum("copies").alias("stored_rows"),
    )
    return latest.select("row.*", "versions", "stored_rows")


def repartition_and_deduplicate(
    incidents: DataFrame, skew_threshold: int = SLICE_ROWS
) -> DataFrame:
    """Repartition by id so that both aggregations in :func:`deduplicate_history` share a shuffle.

    This would send all rows of a skewed id to one task, so a fixed-size top-k sketch first finds
    ids with more than ``skew_threshold`` rows, which are partitioned by version instead. The
    approximation only affects routing: both paths produce the same exact result.
    """
    top_ids = incidents.selectExpr(
        f"inline(approx_top_k(id, {_TRACKED_IDS}, {_TRACKED_IDS}))"
    )
    skewed_ids = [
        row.item for row in top_ids.filter(col("count") > skew_threshold).collect()
    ]
    if not skewed_ids:
        return deduplicate_history(incidents.repartition("id"))
    is_skewed = isnull("id") | col("id").isin(
        [key for key in skewed_ids if key is not None]
    )
    non_skewed = incidents.filter(~is_skewed).repartition("id")
    return deduplicate_history(non_skewed).unionByName(
        deduplicate_history(incidents.filter(is_skewed))
    )


class MergedIncidents:
    """A table of current incidents that supports upserts from CSV feeds.

    The table is range-partitioned by id. A merge reads ``id`` and ``updated_at`` from the ranges
    its feed touches and writes only inserted or updated rows. Readers see the previous version of
    the table until the merge commits.
    """

    def __init__(
        self, spark: SparkSession, folder: str, csv: CsvFormat = DEFAULT_CSV_FORMAT
    ):
        self._csv = csv
        schema = f"{RECORD_DDL}, action string, merge_no long"
        self._incidents = KeyedTable(spark, f"{folder}/incidents", schema, ["id"])
        # A sender may reuse the same path for every feed, so the line content is part of the key.
        self._set_aside = KeyedTable(
            spark,
            f"{folder}/set_aside",
            "line_id long, file_name string, line string, file_path string",
            ["file_path", "line_id", "line"],
        )

    def start(self, history: DataFrame) -> None:
        """Initialize the table with the latest rows of the history, unless it already exists."""
        if self._incidents.version() is None:
            merge_metadata = {"action": lit("kept"), "merge_no": lit(0)}
            self._incidents.replace(
                get_current_versions(history).withColumns(merge_metadata).orderBy("id"),
                0,
            )

    def merge(self, feed: DataFrame) -> None:
        """Upsert the feed: insert new incidents and update those with a newer version.

        Ties on ``updated_at`` within the feed are resolved by the highest ``line_id``. Records with
        a null ``id`` or ``updated_at`` are rejected; see :meth:`set_aside`.
        """
        self._incidents.compact()
        merge_no = (self._incidents.version() or 0) + 1
        is_valid = isnotnull("id") & isnotnull("updated_at")
        source_columns = [*LINE_SCHEMA.names, "file_path"]
        records = parse_records(
            with_file_paths(feed), keep=source_columns, csv=self._csv
        )
        records = store(records.withColumn("line", when(~is_valid, col("line"))))
        self._set_aside.upsert(
            records.filter(~is_valid), (self._set_aside.version() or 0) + 1
        )

        incoming = records.filter(is_valid)
        existing = self._incidents.lookup(incoming, "id")
        is_new = isnull("stored_at")
        changes = (
            get_latest_rows(incoming, ["id"], ["updated_at", "line_id"])
            .join(
                existing.select("id", col("updated_at").alias("stored_at")),
                "id",
                "left",
            )
            .filter(is_new | (col("updated_at") > col("stored_at")))
            .withColumn("action", when(is_new, "inserted").otherwise("updated"))
            .withColumn("merge_no", lit(merge_no))
        )
        self._incidents.upsert(changes, merge_no)

    def read(self) -> DataFrame:
        """Return all incidents with their action in the last merge: inserted, updated or kept."""
        in_last_merge = col("merge_no") == lit(self._incidents.version())
        action = when(in_last_merge, col("action")).otherwise("kept")
        return self._incidents.read().select(*RECORD_FIELDS, action.alias("action"))

    def set_aside(self) -> DataFrame:
        """Return the rejected lines from all feeds, each with its ``file_path``."""
        return self._set_aside.read()


def current_incidents(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Deduplicate the history to one row per incident and write it to ``current_incidents``.

    The history keeps every version, so its row count overcounts revised incidents. Returns the
    latest record for each incident with its ``versions`` and ``stored_rows`` counts.
    """
    table_path = f"{resolve_output_folder(spark, output_root)}/current_incidents"
    current = repartition_and_deduplicate(read_incidents(spark, data_dir))
    current.write.parquet(table_path)
    return spark.read.schema(current.schema).parquet(table_path)


def upsert_feed_into_incidents(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Upsert the feed into the current incidents, inserting new ones and updating revised ones.

    Returns every incident in the merged table, with the ``action`` that this merge applied to it.
    """
    table = MergedIncidents(
        spark, f"{resolve_output_folder(spark, output_root)}/merged"
    )
    table.start(read_incidents(spark, data_dir))
    table.merge(read_feed(spark, data_dir))
    return table.read()
