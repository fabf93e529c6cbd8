"""Build the incident history with validity intervals (SCD Type 2) for point-in-time reporting."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    zeroifnull,
)

from beatbook.functions.arithmetic import floor_div
from beatbook.functions.times import to_epoch_seconds
from beatbook.operators.filters import drop_nulls
from beatbook.operators.running import (
    SLICE_COLUMN,
    SLICE_ROWS,
    with_preceding_aggregates,
)
from beatbook.operators.versions import changed_fields
from beatbook.schema import RECORD_FIELDS
from beatbook.sources.tables import read_incidents
from beatbook.workspace import materialize_lookup, resolve_output_folder, store

_VERSION_KEYS = ["id", "updated_at"]
# Versions of a skewed id are split into time slices of this length and numbered in parallel.
_SLICE_SECONDS = 600


def with_validity(incidents: DataFrame, skew_threshold: int = SLICE_ROWS) -> DataFrame:
    """Deduplicate versions and add ``version_no``, ``valid_to`` and ``changed_fields``.

    An incident's rows are normally shuffled once and compared in order. Incidents with more than
    ``skew_threshold`` rows are split across tasks instead, which takes several shuffles. Incidents
    with a null ``id`` or ``updated_at`` also take that path, because such rows must not be linked
    to other versions.
    """
    needs_slicing = (count("*") > skew_threshold) | bool_or(
        isnull("id") | isnull("updated_at")
    )
    sliced_ids = incidents.groupBy(col("id").alias("sliced_id")).agg(
        needs_slicing.alias("irregular")
    )
    sliced_ids = materialize_lookup(sliced_ids.filter("irregular"))
    unsliced = drop_nulls(incidents, "id").join(
        sliced_ids, col("id") == col("sliced_id"), "left_anti"
    )
    sliced = incidents.join(
        sliced_ids, col("id").eqNullSafe(col("sliced_id")), "left_semi"
    )
    return _validity_in_one_pass(unsliced).unionByName(_validity_in_slices(sliced))


def _validity_in_one_pass(incidents: DataFrame) -> DataFrame:
    """Compute validity intervals over one window, reusing its sort to drop adjacent duplicates."""
    window = Window.partitionBy("id").orderBy("updated_at")
    is_new = ~lag("updated_at").over(window).eqNullSafe(col("updated_at"))
    versions = incidents.withColumn("is_new", is_new).filter("is_new")
    with_previous = versions.select(
        *RECORD_FIELDS,
        row_number().over(window).cast("long").alias("version_no"),
        lead("updated_at").over(window).alias("valid_to"),
        lag(struct(*RECORD_FIELDS)).over(window).alias("old"),
    )
    return with_previous.withColumn("changed_fields", changed_fields(col("old"))).drop(
        "old"
    )


def _validity_in_slices(incidents: DataFrame) -> DataFrame:
    """Compute validity intervals in time slices to spread an incident's versions across tasks.

    Only ``id`` and ``updated_at`` are sorted. Full rows are then joined to their previous versions
    on those two columns, so the join key is unique no matter how often an incident was revised.
    """
    versions = store(incidents.dropDuplicates(_VERSION_KEYS))
    time_slice = floor_div(to_epoch_seconds("updated_at"), _SLICE_SECONDS)
    ordered = with_preceding_aggregates(
        versions.select(*_VERSION_KEYS, time_slice.alias(SLICE_COLUMN)),
        ["id"],
        ["updated_at"],
        sums={"earlier": lit(1)},
        maxima={"previous_at": col("updated_at")},
    )
    intervals = ordered.filter(col("earlier") > 0).withColumnRenamed(
        "updated_at", "valid_to"
    )
    intervals = materialize_lookup(
        intervals.withColumnRenamed("previous_at", "updated_at")
    )
    old_record = struct(*RECORD_FIELDS).alias("old")
    next_updated_at = col("valid_to").alias("updated_at")
    previous_versions = versions.join(intervals, _VERSION_KEYS).select(
        "id", next_updated_at, "earlier", old_record
    )
    return (
        versions.join(intervals.drop("earlier"), _VERSION_KEYS, "left")
        .join(materialize_lookup(previous_versions), _VERSION_KEYS, "left")
        .select(
            *RECORD_FIELDS,
            (zeroifnull("earlier") + 1).alias("version_no"),
            "valid_to",
            changed_fields(col("old")).alias("changed_fields"),
        )
    )


def get_incidents_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the incident versions valid at ``as_of`` from the output of :func:`with_validity`."""
    as_of_ts = lit(as_of.isoformat()).cast("timestamp_ntz")
    still_valid = isnull("valid_to") | (col("valid_to") > as_of_ts)
    return history.filter((col("updated_at") <= as_of_ts) & still_valid).select(
        *RECORD_FIELDS
    )


def incident_version_history(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write every incident version with its validity interval to ``version_history``.

    A version is valid from ``updated_at`` (inclusive) to ``valid_to`` (exclusive), which is null
    for the latest version. Returns the record, ``version_no``, ``valid_to`` and the
    ``changed_fields`` since the previous version.
    """
    table_path = f"{resolve_output_folder(spark, output_root)}/version_history"
    history = with_validity(read_incidents(spark, data_dir))
    history.write.parquet(table_path)
    return spark.read.schema(history.schema).parquet(table_path)
