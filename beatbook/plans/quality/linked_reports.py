"""Record linkage for reports that describe the same event under different ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from beatbook.operators.components import connected_components, relabel
from beatbook.operators.filters import drop_nulls
from beatbook.operators.versions import get_current_versions
from beatbook.sources.tables import read_incidents
from beatbook.workspace import materialize_lookup, store

_EVENT_KEY = ["block", "occurred_at", "iucr"]


def link_reports(incidents: DataFrame) -> DataFrame:
    """Transitively group current incidents that match on case number or on block, time and code.

    To avoid pairwise comparison, reports that share a key are all mapped to their minimum id.
    Only a report mapped to two different ids adds an edge to the graph.
    """
    reports = store(
        get_current_versions(incidents).select("id", "case_number", *_EVENT_KEY)
    )
    case_matches = _leaders(reports.filter(col("case_number") != ""), ["case_number"])
    event_matches = _leaders(drop_nulls(reports, *_EVENT_KEY), _EVENT_KEY)
    links = store(
        case_matches.unionByName(event_matches)
        .groupBy("id")
        .agg(F.min("leader").alias("a"), F.max("leader").alias("b"))
    )
    members = links.select("id", col("a").alias("group"))
    members = relabel(members, "group", connected_components(links))
    groups = members.groupBy("group").agg(
        F.min("id").alias("group_id"), count("*").alias("group_size")
    )
    return members.join(materialize_lookup(groups), "group").drop("group")


def linked_report_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group reports of the same event so that counts can be corrected for duplicates.

    Returns each ``id`` that is linked to another, with its group's minimum id as ``group_id``
    and the ``group_size``.
    """
    return link_reports(read_incidents(spark, data_dir))


def _leaders(reports: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return each ``id`` with a duplicate key, and the minimum id for that key as ``leader``."""
    duplicate_keys = (
        reports.groupBy(*key_cols)
        .agg(F.min("id").alias("leader"), count("*").alias("reports"))
        .filter(col("reports") > 1)
        .drop("reports")
    )
    return reports.join(materialize_lookup(duplicate_keys), key_cols).select(
        "id", "leader"
    )
