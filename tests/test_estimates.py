"""Approximate results stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit, when

from beatbook.plans.estimates import sketches
from beatbook.plans.estimates.sampling import (
    estimate_domestic_share,
    sampled_domestic_share,
)
from beatbook.sources.tables import read_export
from tests.support import query_rows, collect_sorted


def assert_heavy_hitters(estimates: dict, exact: dict) -> None:
    tolerance = 0.001 * sum(exact.values())
    assert {block for block, count in exact.items() if count >= 2 * tolerance} <= set(
        estimates
    )
    assert all(
        exact[block] >= tolerance >= abs(exact[block] - estimates[block])
        for block in estimates
    )


def test_heavy_hitter_counts_are_within_tolerance(spark, data_dir):
    exact = query_rows(
        data_dir,
        """SELECT block, count(*) FROM incidents
           WHERE block NOT NULL AND arrest IS NOT false GROUP BY 1""",
    )
    assert_heavy_hitters(
        dict(collect_sorted(sketches.approx_heavy_blocks(spark, data_dir))), dict(exact)
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    row_id = col("id")
    block = (
        when(row_id < 600, "EARLY")
        .when(row_id % 499 == 1, "THINLY SPREAD")
        .when(row_id % 1_010 == 2, "TOO RARE")
        .when(row_id % 3 == 0, "HOT")
        .otherwise(row_id.cast("string"))
    )
    incidents_df = spark.range(300_000, numPartitions=5).select(
        block.alias("block"), lit(True).alias("arrest")
    )
    estimates = dict(collect_sorted(sketches.find_heavy_hitter_blocks(incidents_df)))
    assert set(estimates) == {"EARLY", "THINLY SPREAD", "HOT"}
    assert_heavy_hitters(
        estimates, dict(collect_sorted(incidents_df.groupBy("block").count()))
    )


def test_distinct_counts_are_within_tolerance_at_all_rollup_levels(spark, data_dir):
    exact = query_rows(
        data_dir,
        """SELECT ['year_type', 'year', '', 'all'][grouping(year, primary_type) + 1],
                  year, primary_type, count(DISTINCT id), count(DISTINCT block)
           FROM (SELECT *, year(occurred_at) AS year FROM incidents WHERE occurred_at NOT NULL)
           GROUP BY ROLLUP (year, primary_type) HAVING count(*) > 0""",
    )
    estimates = {
        row[:3]: row[3:]
        for row in collect_sorted(sketches.approx_distinct_rollup(spark, data_dir))
    }
    assert set(estimates) == {row[:3] for row in exact}
    for row in exact:
        for estimate, count in zip(estimates[row[:3]], row[3:]):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def test_delay_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    exact = query_rows(
        data_dir,
        """SELECT primary_type,
                  list_sort(list((epoch_us(updated_at) - epoch_us(occurred_at)) // 1000000))
           FROM (SELECT DISTINCT ON (id) * FROM incidents ORDER BY updated_at)
           WHERE occurred_at <= updated_at GROUP BY 1""",
    )
    estimates_df = sketches.approx_filing_delay_quantiles(spark, data_dir)
    estimates_by_type = {row[0]: row[1:] for row in collect_sorted(estimates_df)}
    assert set(estimates_by_type) == set(dict(exact))
    for primary_type, delays in exact:
        total, *quantiles = estimates_by_type[primary_type]
        assert total == len(delays) and quantiles == sorted(quantiles)
        for probability, delay in zip((0.5, 0.9, 0.99), quantiles):
            assert delay in delays
            assert bisect_left(delays, delay) / total <= probability + 0.005
            assert bisect_right(delays, delay) / total >= probability - 0.005


def test_sample_size_and_domestic_share_are_within_tolerance(spark, data_dir):
    counts = dict(query_rows(data_dir, "${domestic_counts}"))
    ((sample_size, pct, margin),) = collect_sorted(
        sampled_domestic_share(spark, data_dir)
    )
    population_size = sum(counts.values())
    assert (
        abs(sample_size - 0.1 * population_size) <= 1.5 * math.sqrt(population_size) + 1
    )
    if not population_size:
        assert (sample_size, pct, margin) == (0, None, None)
        return
    assert abs(pct - 100 * counts[True] / population_size) <= 250 / math.sqrt(
        sample_size
    )
    assert margin == pytest.approx(1.96 * math.sqrt(pct * (100 - pct) / sample_size))


def test_sample_depends_on_seed_but_not_partitioning(spark, sample_dir):
    lines_df = read_export(spark, sample_dir)
    baseline = collect_sorted(estimate_domestic_share(lines_df, seed=1))
    assert (
        collect_sorted(estimate_domestic_share(lines_df.repartition(7), seed=1))
        == baseline
    )
    assert collect_sorted(estimate_domestic_share(lines_df, seed=2)) != baseline
