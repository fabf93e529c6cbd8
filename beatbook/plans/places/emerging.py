"""Detect emerging hotspots: areas with a recent increase in incidents.

Uses a space-time scan statistic (Kulldorff et al., 2005). A zone is a square of grid cells, and a
period is a trailing window of days. A zone's expected share of incidents in a period equals the
region's share, which controls for both consistently busy places and region-wide increases. Among
thousands of zones, some score high by chance. To correct for multiple testing, Monte Carlo trials
assign incidents to periods at random, and each zone is compared with the trials' maximum scores.
"""

from collections.abc import Mapping, Sequence
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    datediff,
    exp,
    explode,
    greatest,
    inline,
    lit,
    log,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from beatbook.functions.arithmetic import floor_div
from beatbook.functions.times import day_of
from beatbook.operators.counting import count_by_key, sum_where, sum_columns
from beatbook.operators.filters import drop_nulls
from beatbook.operators.periods import find_last_active_day
from beatbook.operators.versions import get_current_versions
from beatbook.plans.places.grid import (
    CELL_COLUMNS,
    CELL_METRES,
    assign_grid_cells,
    expand_to_neighbors,
)
from beatbook.sources.tables import read_incidents
from beatbook.workspace import materialize

# Tile width in cells. Trials run separately per tile, which bounds the group size in each task.
_TILE_CELLS = 16


def scan_emerging_hotspots(
    incidents: DataFrame,
    *,
    as_of: date | None = None,
    period_days: Sequence[int] = (30, 90, 180, 365),
    radii: Sequence[int] = (0, 1, 2),
    alpha: float = 0.05,
    trials: int = 99,
) -> DataFrame:
    """Find the locally highest-scoring zones and periods with more incidents than expected.

    All periods end on ``as_of``, which defaults to the last day of the data.

    A zone extends from its center cell by one of the ``radii``, in cells. ``score`` is the binomial
    log-likelihood ratio. ``p_value`` is an upper bound on the single-zone p-value and is at most
    ``alpha`` in every row. ``adjusted_p_value`` is the probability of such a score anywhere on the
    map, and a row is ``significant`` if it is at most ``alpha``. Zones whose score is matched or
    exceeded in every trial are dropped.
    """
    gridded = assign_grid_cells(
        drop_nulls(get_current_versions(incidents), "occurred_at")
    )
    daily_counts = materialize(
        count_by_key(gridded, *CELL_COLUMNS, day_of("occurred_at").alias("day"))
    )
    last_day = lit(as_of or find_last_active_day(daily_counts)).cast("date")
    cell_counts = materialize(_count_by_period(daily_counts, last_day, period_days))
    sum_exprs = sum_columns(*cell_counts.drop(*CELL_COLUMNS).columns)
    region_totals = cell_counts.agg(*sum_exprs).fillna(0).first()
    period_shares = {
        days: region_totals[f"last_{days}"] / max(region_totals["total"], 1)
        for days in period_days
    }

    cells_with_radius = cell_counts.withColumn("radius", explode(lit(list(radii))))
    zone_cells = expand_to_neighbors(
        cells_with_radius.withColumn("member", xxhash64(*CELL_COLUMNS)), col("radius")
    )
    zones = zone_cells.groupBy(*CELL_COLUMNS, "radius").agg(*sum_exprs)
    candidates = _score_zones(zones, period_shares).where(col("p_value") <= alpha)
    simulated_max_scores = _simulate_max_scores(
        zone_cells, sorted(period_shares.values()), trials
    )
    exceedance_count = size(
        F.filter(
            simulated_max_scores, lambda max_score: max_score >= col("score") - 1e-9
        )
    )
    adjusted_p_value = (exceedance_count + 1) / (trials + 1)
    hotspots = _suppress_overlapping_zones(candidates.where(adjusted_p_value < 1))
    return hotspots.select(
        ((col("cell_x") + 0.5) * CELL_METRES).alias("center_x"),
        ((col("cell_y") + 0.5) * CELL_METRES).alias("center_y"),
        ((2 * col("radius") + 1) * CELL_METRES).cast("long").alias("width_metres"),
        date_sub(last_day, col("days") - 1).alias("period_start"),
        last_day.alias("period_end"),
        "observed",
        "expected",
        (col("observed") / col("expected")).alias("relative_risk"),
        "score",
        "p_value",
        adjusted_p_value.alias("adjusted_p_value"),
        (adjusted_p_value <= alpha).alias("significant"),
    )


def emerging_hotspot_scan(
    spark: SparkSession, data_dir: str, *, as_of: str | None = None
) -> DataFrame:
    """Find areas with more recent incidents than their history and the regional trend predict.

    Returns non-overlapping zones, each with its center, width, period, counts and p-values. Rows
    that are not ``significant`` should be treated only as candidates for monitoring.
    """
    last_day = date.fromisoformat(as_of) if as_of else None
    return scan_emerging_hotspots(read_incidents(spark, data_dir), as_of=last_day)


def _count_by_period(
    daily_counts: DataFrame, last_day: Column, period_days: Sequence[int]
) -> DataFrame:
    """Return each cell's ``total`` through ``last_day`` and a ``last_<days>`` count per period."""
    age_days = datediff(last_day, "day")
    period_counts = [
        sum_where(age_days < days, "total").alias(f"last_{days}")
        for days in period_days
    ]
    return (
        daily_counts.where(age_days >= 0)
        .groupBy(*CELL_COLUMNS)
        .agg(*sum_columns("total"), *period_counts)
    )


def _score_zones(zones: DataFrame, period_shares: Mapping[int, float]) -> DataFrame:
    """Score each zone and period whose observed count exceeds both 1 and the expected count."""
    observed = col("observed")
    expected = col("expected")
    total = col("total")
    periods = [
        struct(
            lit(days).alias("days"),
            col(f"last_{days}").alias("observed"),
            (total * share).alias("expected"),
        )
        for days, share in period_shares.items()
    ]

    def log_likelihood_term(count: Column, mean: Column) -> Column:
        return when(count > 0, count * log(try_divide(count, mean))).otherwise(0.0)

    score = log_likelihood_term(observed, expected) + log_likelihood_term(
        total - observed, total - expected
    )
    return (
        zones.select(*CELL_COLUMNS, "radius", total, inline(array(*periods)))
        .where(observed > greatest(expected, lit(1)))
        .withColumns({"score": score, "p_value": exp(-score)})
    )


def _simulate_max_scores(
    zone_cells: DataFrame, period_shares: list[float], trials: int
) -> Column:
    """Return the maximum :func:`_score_zones` score across the map for each Monte Carlo trial.

    ``zone_cells`` has one row per cell of each zone. ``period_shares`` must be in ascending order.
    """
    zone_keys = [*CELL_COLUMNS, "radius"]

    def run_trials(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values(zone_keys)
        cell_ids, first_indices, inverse_indices = np.unique(
            tile["member"], return_index=True, return_inverse=True
        )
        cell_totals = tile["total"].to_numpy()
        zone_starts = np.flatnonzero(~tile.duplicated(zone_keys))
        # Seed from the cell IDs so that task retries are deterministic.
        rng = np.random.default_rng(cell_ids.view(np.uint64))
        interval_counts = rng.multinomial(
            cell_totals[first_indices],
            np.diff([0, *period_shares, 1]),
            (trials, len(cell_ids)),
        )
        observed = np.add.reduceat(
            interval_counts.cumsum(axis=2)[:, inverse_indices, :-1], zone_starts, axis=1
        )
        zone_totals = np.add.reduceat(cell_totals, zone_starts)[:, None]
        expected = zone_totals * period_shares
        remaining = zone_totals - observed
        with np.errstate(divide="ignore", invalid="ignore"):
            scores = observed * np.log(observed / expected)
            scores += remaining * np.log(
                remaining.clip(min=1) / (zone_totals - expected)
            )
        tile_max_scores = np.where(observed > expected.clip(min=1), scores, 0).max(
            axis=(1, 2)
        )
        return pd.DataFrame({"trial": range(trials), "score": tile_max_scores})

    tile_columns = {
        f"tile_{name}": floor_div(col(name), _TILE_CELLS) for name in CELL_COLUMNS
    }
    tile_groups = (
        zone_cells.select(*zone_keys, "member", "total")
        .withColumns(tile_columns)
        .groupBy(*tile_columns)
    )
    max_scores = (
        tile_groups.applyInPandas(run_trials, "trial long, score double")
        .groupBy("trial")
        .max("score")
    )
    return lit([score for _, score in max_scores.collect()]).cast("array<double>")


def _suppress_overlapping_zones(zones: DataFrame) -> DataFrame:
    """Apply non-maximum suppression: keep zones that score highest in every cell they cover."""
    radius = col("radius")
    candidate = struct("score", (-radius).alias("tightness"), struct("*").alias("zone"))
    return (
        expand_to_neighbors(
            zones.select(*CELL_COLUMNS, radius, candidate.alias("candidate")), radius
        )
        .groupBy(*CELL_COLUMNS)
        .agg(F.max("candidate")["zone"].alias("zone"))
        .groupBy("zone")
        .agg(F.count("*").alias("cells_won"))
        .select("zone.*", "cells_won")
        .where(col("cells_won") == (2 * radius + 1) * (2 * radius + 1))
    )
