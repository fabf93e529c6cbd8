"""Imputation of missing coordinates and districts from other incidents on the same block."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, isnotnull, isnull, struct, when

from beatbook.operators.counting import most_frequent
from beatbook.operators.filters import has_location
from beatbook.operators.versions import get_current_versions
from beatbook.sources.tables import read_incidents
from beatbook.workspace import materialize_lookup, store


def complete_places(incidents: DataFrame) -> DataFrame:
    """Return current incidents missing coordinates or a district, imputed with the block's mode.

    ``point_filled`` and ``district_filled`` flag imputed values. A value stays null if the block
    has no known value for it. Ties resolve to the smallest value.
    """
    point = when(has_location(), struct("x_coord", "y_coord")).alias("point")
    locations = store(
        get_current_versions(incidents).select("id", "block", "district", point)
    )
    grouping_sets = [["block", "point"], ["block", "district"]]
    block_modes = (
        locations.groupingSets(grouping_sets, "block", "point", "district")
        .agg(count("*").alias("total"))
        .groupBy("block")
        .agg(
            most_frequent("point", "total").alias("usual_point"),
            most_frequent("district", "total").alias("usual_district"),
        )
    )
    resolved_point = coalesce("point", "usual_point")
    return (
        locations.filter(isnull("point") | isnull("district"))
        .join(materialize_lookup(block_modes), "block", "left")
        .select(
            "id",
            "block",
            resolved_point["x_coord"].alias("x_coord"),
            resolved_point["y_coord"].alias("y_coord"),
            coalesce("district", "usual_district").alias("district"),
            (isnull("point") & isnotnull("usual_point")).alias("point_filled"),
            (isnull("district") & isnotnull("usual_district")).alias("district_filled"),
        )
    )


def fill_missing_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing coordinates and districts from other incidents on the same block.

    The map and district jobs exclude incidents without these values. Returns one row per ``id``
    that is missing either.
    """
    return complete_places(read_incidents(spark, data_dir))
