"""Same-block repeat and near-repeat analysis. Neither job materializes incident pairs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_list,
    date_from_unix_date,
    exists,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from beatbook.functions.arithmetic import floor_div, percentage
from beatbook.functions.times import (
    day_of,
    days_interval,
    whole_seconds_between,
    year_of,
)
from beatbook.operators.counting import count_by_key
from beatbook.operators.filters import filter_located, drop_nulls
from beatbook.operators.running import slice_by_range, with_preceding_aggregates
from beatbook.operators.versions import get_current_versions
from beatbook.sources.tables import read_incidents
from beatbook.workspace import materialize

# Tile size for the near-repeat join, as a multiple of the search radius and of the time window.
_TILE_SPAN = 4


def find_domestic_repeats(incidents: DataFrame) -> DataFrame:
    """Return each current domestic incident's predecessor and prior 30-day count on its block.

    Uses a sweep line: each incident emits three events on its block's timeline, one for itself, +1
    just after it, and -1 just after 30 days. The sum of the events before an incident is its count.
    This prefix sum can be computed over range slices, even for skewed blocks or timestamps.
    """
    domestic_incidents = drop_nulls(
        get_current_versions(incidents).filter("domestic"), "block", "occurred_at"
    )
    occurred_at = col("occurred_at")
    step = col("step")

    def make_event(time: Column, delta: int) -> Column:
        return struct(time.alias("time"), lit(delta).alias("step"))

    events = array(
        make_event(occurred_at, 0),
        make_event(occurred_at, 1),
        make_event(occurred_at + days_interval(30), -1),
    )
    timeline = domestic_incidents.select("block", "id", inline(events)).withColumn(
        "after", step != 0
    )
    sort_order = ["time", "after", "id"]
    running_aggregates = with_preceding_aggregates(
        slice_by_range(timeline, ["block", *sort_order]),
        ["block"],
        sort_order,
        sums={"prior_30_days": step},
        maxima={"previous": when(step == 0, struct("time", "id"))},
    )
    return running_aggregates.filter(step == 0).select(
        "id",
        "block",
        col("time").alias("occurred_at"),
        col("previous.id").alias("previous_id"),
        whole_seconds_between(col("previous.time"), col("time")).alias("gap_seconds"),
        "prior_30_days",
    )


def measure_near_repeats(
    incidents: DataFrame, radius: int = 200, max_days: int = 7
) -> DataFrame:
    """Count near repeats per type and year.

    A near repeat has an incident of the same type within ``radius`` metres that occurred 1 to
    ``max_days`` days earlier.
    """
    incidents_with_day = incidents.withColumn("day", unix_date(day_of("occurred_at")))
    valid_incidents = filter_located(
        drop_nulls(get_current_versions(incidents_with_day), "primary_type", "day")
    )
    # Incidents with the same type, day and point have the same result, so group them into one site.
    coordinates = col("x_coord").alias("x"), col("y_coord").alias("y")
    sites = materialize(
        count_by_key(valid_incidents, "primary_type", "day", *coordinates)
    )
    repeats = _find_near_repeat_sites(sites, radius, max_days).withColumnRenamed(
        "total", "near_repeats"
    )
    return (
        sites.unionByName(repeats, allowMissingColumns=True)
        .groupBy("primary_type", year_of(date_from_unix_date("day")).alias("year"))
        .agg(
            F.sum("total").alias("total"),
            zeroifnull(F.sum("near_repeats")).alias("near_repeats"),
        )
        .withColumn("near_repeat_pct", percentage(col("near_repeats"), col("total")))
    )


def repeat_domestic_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each domestic incident, report the recency and frequency of earlier ones on its block.

    Repeats identify addresses that need a follow-up. Returns ``id``, ``block``, ``occurred_at``,
    ``previous_id``, ``gap_seconds`` and ``prior_30_days``.
    """
    return find_domestic_repeats(read_incidents(spark, data_dir))


def near_repeat_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often an incident follows another of its type within 200 metres and a week.

    A high rate suggests monitoring the surrounding area after an incident. Returns
    ``primary_type``, ``year``, ``total``, ``near_repeats`` and ``near_repeat_pct``.
    """
    return measure_near_repeats(read_incidents(spark, data_dir))


def _find_near_repeat_sites(sites: DataFrame, radius: int, max_days: int) -> DataFrame:
    """Return sites with an earlier site of the same type within ``radius`` and ``max_days``.

    A patch groups the points of one type and day in a square of side ``radius``. Coordinates are
    whole metres, so a patch has at most radius squared points, and the number of patches per tile
    is bounded. The semi join short-circuits on a site's first match and skips patches whose
    bounding box is outside the radius.

    Each patch is replicated to every tile in its search range, so it stores its absolute position
    only once to reduce shuffle size. The bounding box dimensions and tile offsets are small numbers
    that compress well, and a single-point patch omits its point list because the box is the point.
    """
    primary_type = col("primary_type")
    x = col("x")
    y = col("y")
    day = col("day")
    patch_keys = floor_div(x, radius).alias("i"), floor_div(y, radius).alias("j")
    tile_metres = _TILE_SPAN * radius
    tile_days = _TILE_SPAN * max_days

    def explode_tile_offsets(
        column: str, min_shift: int, max_shift: int, tile_size: int
    ) -> Column:
        first, last = (
            floor_div(pmod(column, tile_size) + shift, tile_size)
            for shift in (min_shift, max_shift)
        )
        return explode(sequence(first, last))

    patches = (
        sites.groupBy(
            primary_type.alias("patch_type"), day.alias("patch_day"), *patch_keys
        )
        .agg(collect_list(struct(x, y)).alias("points"))
        .withColumn("west", array_min("points.x"))
        .withColumn("south", array_min("points.y"))
        .withColumn("width", array_max("points.x") - col("west"))
        .withColumn("height", array_max("points.y") - col("south"))
        .withColumn("points", when(size("points") > 1, col("points")))
        .withColumn(
            "step_x", explode_tile_offsets("west", -radius, radius, tile_metres)
        )
        .withColumn(
            "step_y", explode_tile_offsets("south", -radius, radius, tile_metres)
        )
        .withColumn(
            "step_period", explode_tile_offsets("patch_day", 1, max_days, tile_days)
        )
    )
    site_tile = [
        floor_div(x, tile_metres),
        floor_div(y, tile_metres),
        floor_div(day, tile_days),
    ]
    target_tile = [
        floor_div(col("west"), tile_metres) + col("step_x"),
        floor_div(col("south"), tile_metres) + col("step_y"),
        floor_div(col("patch_day"), tile_days) + col("step_period"),
    ]

    def is_within_radius(dx: Column, dy: Column) -> Column:
        return dx * dx + dy * dy <= radius * radius

    def distance_to_interval(value: Column, start_col: str, length_col: str) -> Column:
        return greatest(
            col(start_col) - value, value - col(start_col) - col(length_col), lit(0)
        )

    has_nearby_point = exists(
        "points", lambda point: is_within_radius(point["x"] - x, point["y"] - y)
    )
    join_conditions = [
        xxhash64(primary_type, *site_tile) == xxhash64("patch_type", *target_tile),
        primary_type == col("patch_type"),
        (day - col("patch_day")).between(1, max_days),
        is_within_radius(
            distance_to_interval(x, "west", "width"),
            distance_to_interval(y, "south", "height"),
        ),
        isnull("points") | has_nearby_point,
    ]
    return sites.join(patches.hint("merge"), join_conditions, "left_semi")
