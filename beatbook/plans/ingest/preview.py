"""Preview the changes that a feed would make before merging it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, when

from beatbook.functions.values import empty_to_null
from beatbook.operators.records import DEFAULT_CSV_FORMAT, CsvFormat, parse_records
from beatbook.operators.versions import changed_fields, get_current_versions
from beatbook.schema import RECORD_FIELDS, TEXT_FIELDS
from beatbook.sources.lines import read_numbered_lines
from beatbook.workspace import materialize_lookup, store


def preview_feed(
    spark: SparkSession,
    path: str,
    incidents: DataFrame,
    csv: CsvFormat = DEFAULT_CSV_FORMAT,
) -> DataFrame:
    """Compare every record in the CSV files under ``path`` with its incident's current row.

    Returns ``file_path``, ``line_no``, ``id``, ``status`` and ``changed_fields``. The status is
    ``unusable`` if ``id`` or ``updated_at`` is null, and ``new`` if the incident is not stored yet.
    Otherwise it is ``stale`` if ``updated_at`` is older and ``revised`` if it is newer. With equal
    timestamps it is ``same``, or ``conflict`` if any field differs, which a merge would silently
    ignore. Empty strings are treated as null because CSV cannot distinguish the two. Only incidents
    referenced by the files are shuffled.
    """
    source_columns = ["file_path", "line_no"]
    records = store(
        parse_records(read_numbered_lines(spark, path), keep=source_columns, csv=csv)
    )
    matched = get_current_versions(
        incidents.join(
            materialize_lookup(records.select("id").distinct()), "id", "semi"
        )
    )
    matched = matched.withColumns(
        {name: empty_to_null(col(name)) for name in TEXT_FIELDS}
    )
    existing = materialize_lookup(
        matched.select("id", struct(*RECORD_FIELDS).alias("stored"))
    )
    updated_at = col("updated_at")
    stored_updated_at = col("stored.updated_at")
    status = (
        when(isnull("id") | updated_at.isNull(), "unusable")
        .when(stored_updated_at.isNull(), "new")
        .when(updated_at < stored_updated_at, "stale")
        .when(updated_at > stored_updated_at, "revised")
        .when(col("changed_fields") != "", "conflict")
        .otherwise("same")
    )
    return (
        records.join(existing, "id", "left")
        .withColumn("changed_fields", changed_fields(col("stored")))
        .select(*source_columns, "id", status.alias("status"), "changed_fields")
    )
