"""Tests for the shared operators against pure Python reference results, including edge cases."""

import random
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from beatbook.functions.arithmetic import floor_div, rounded_ratio
from beatbook.operators import kmeans
from beatbook.operators.components import connected_components
from beatbook.operators.ranking import (
    order_by_measure,
    rank_rows,
    top_k,
    with_shared_rank,
)
from beatbook.operators.running import (
    SLICE_COLUMN,
    slice_by_number,
    slice_by_range,
    with_preceding_aggregates,
)
from tests.support import assert_rows_equal, make_df, collect_sorted


def test_percentages_are_rounded_half_up_from_the_exact_ratio(spark):
    pairs = [(part, whole) for whole in (7, 800, 20_000) for part in range(whole + 1)]
    pairs.append((10**13, 8 * 10**15))
    result_df = make_df(spark, [*pairs, (0, 0)], "part long, whole long").withColumn(
        "pct", rounded_ratio(col("part"), col("whole"))
    )
    precision = Decimal("0.01")
    expected = {
        (part, whole): float(
            (Decimal(100 * part) / whole).quantize(precision, ROUND_HALF_UP)
        )
        for part, whole in pairs
    }
    assert {row[:2]: row[2] for row in collect_sorted(result_df)} == expected | {
        (0, 0): None
    }


def test_floor_division_is_exact_at_int64_bounds(spark):
    numbers = [-(2**63), -201, -200, -1, 0, 199, 200, 2**63 - 1]
    result_df = make_df(spark, [(n,) for n in numbers], "n long").select(
        floor_div(col("n"), 200)
    )
    assert collect_sorted(result_df) == [(n // 200,) for n in numbers]


@pytest.mark.parametrize("by_range", [True, False])
def test_running_sums_and_maxima_span_slice_boundaries(spark, settings, by_range):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    rows = [
        (rng.choice("aaabcdefg"), step, rng.choice([None, rng.randint(-9, 99)]))
        for step in sorted(rng.sample(range(-500, 500), 400))
    ]
    df = make_df(spark, rows, "key string, step long, value long").repartition(5)
    if by_range:
        sliced_df = slice_by_range(df, ["key", "step"], 16)
    else:
        sliced_df = slice_by_number(df, col("step"), 16)
    assert (
        max(
            size
            for _, _, size in sliced_df.groupBy("key", SLICE_COLUMN).count().collect()
        )
        <= 16
    )

    expected = []
    for index, (key, step, value) in enumerate(rows):
        preceding_values = [v for k, _, v in rows[:index] if k == key and v is not None]
        expected.append(
            (
                key,
                step,
                value,
                sum(preceding_values),
                max(preceding_values, default=None),
            )
        )
    value = col("value")
    result_df = with_preceding_aggregates(
        sliced_df, ["key"], ["step"], sums={"s": value}, maxima={"m": value}
    )
    assert_rows_equal(result_df, expected)


def test_ranks_with_and_without_ties(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(f"{number:03d}", number * number % 17) for number in range(300)]
    df = make_df(spark, rows, "key string, total long")
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    unique_ranks = [(*row, rank) for rank, row in enumerate(sorted_rows, 1)]
    tied_ranks = [
        (total, key, 1 + sum(other > total for _, other in rows)) for key, total in rows
    ]
    assert_rows_equal(rank_rows(df, order_by_measure("total", "key")), unique_ranks)
    assert_rows_equal(with_shared_rank(df, [], "total"), tied_ranks)


@pytest.mark.parametrize(
    ("skip", "k"), [(0, 5), (7, 5), (0, 1_000), (40, 1_000), (60, 5)]
)
def test_top_k_ranks_start_at_one_even_with_fewer_than_k_rows(spark, settings, skip, k):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    page_df = top_k(spark.range(50, numPartitions=4), [desc("id")], k, skip=skip)
    expected = [
        (n, rank) for rank, n in enumerate(range(49, -1, -1)[skip : skip + k], 1)
    ]
    assert_rows_equal(page_df.union(page_df), expected * 2)


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    nodes = random.Random(4).sample(range(-(10**18), 10**18), 900)
    path = nodes[:500]
    star = nodes[500:850]
    cycle = nodes[850:898]
    pair = nodes[898:]
    edges = [*zip(path, path[1:]), *((leaf, star[0]) for leaf in star)]
    edges += zip(cycle, cycle[1:] + cycle)
    edges += [tuple(pair), tuple(pair[::-1]), (7, 7)]
    labels_df = connected_components(make_df(spark, edges, "a long, b long"))
    nodes_by_component = {}
    for node, component in collect_sorted(labels_df):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, (path, star, cycle, pair))
    )
    assert all(
        component in members for component, members in nodes_by_component.items()
    )


def test_kmeans_reinitializes_empty_clusters(spark, monkeypatch):
    rows = [
        ([0, 1], [float(x), float(x % 3)], 1 + x % 2) for x in (0, 1, 2, 50, 51, 100)
    ]
    points_df = make_df(
        spark, rows, "axes array<int>, values array<double>, weight long"
    )
    initial_centroids = np.array([[0.0, 0.0], [-1e6, 0.0], [1e6, 0.0]])
    monkeypatch.setattr(kmeans, "_first_centres", lambda *_: initial_centroids)
    centroids = kmeans.fit_kmeans(points_df, 3, 2).centres
    clusters_df = points_df.select(
        col("values")[0], kmeans.nearest_centre(centroids)["cluster"]
    )
    assert [cluster for _, cluster in collect_sorted(clusters_df)] == [0, 0, 0, 1, 1, 2]
