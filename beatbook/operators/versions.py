"""Deduplicate and compare versioned records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, concat_ws, desc, when

from beatbook.operators.ranking import top_k_per_group
from beatbook.schema import RECORD_FIELDS


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordering by ``version_cols`` descending.

    Each task deduplicates locally before the shuffle, so hot keys do not cause skew.
    """
    order_by = [desc(name) for name in version_cols]
    return top_k_per_group(df, keys, order_by, 1, rank="_place").drop("_place")


def get_current_versions(incidents: DataFrame) -> DataFrame:
    """Return the most recently filed version of each incident."""
    return get_latest_rows(incidents, ["id"], ["updated_at"])


def get_first_versions(incidents: DataFrame) -> DataFrame:
    """Return the earliest filed version of each incident."""
    return top_k_per_group(incidents, ["id"], [asc("updated_at")], 1).drop("rank")


def changed_fields(other: Column) -> Column:
    """Return comma-separated names of the fields that differ from ``other``, or null if it is null.

    The comparison is null-safe and ignores ``updated_at``.
    """
    compared_fields = (name for name in RECORD_FIELDS if name != "updated_at")
    diffs = (when(~col(name).eqNullSafe(other[name]), name) for name in compared_fields)
    return when(other.isNotNull(), concat_ws(",", *diffs))
