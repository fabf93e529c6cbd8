"""Shard sizes are proportional to their weights, and resharding moves as few rows as possible."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from beatbook.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df
from tests.support import collect_sorted


def test_shard_sizes_match_weights_and_rows_move_only_to_or_from_changed_shards(spark):
    layouts = [[1, 2, 1, 4], [1, 2, 1, 4, 2], [1, 0, 1, 4], [3, 2, 1, 4]]
    shard_cols = (rendezvous_shard(col("id"), weights) for weights in layouts)
    baseline, added, removed, reweighted = np.array(
        spark.range(20_000).select(*shard_cols).collect()
    ).T
    for weights, assignments in zip(layouts, (baseline, added, removed, reweighted)):
        fractions = np.bincount(assignments) / len(assignments)
        assert fractions == pytest.approx(np.array(weights) / sum(weights), abs=0.012)
    assert set(added[added != baseline]) == {4}
    assert set(baseline[removed != baseline]) == {1}
    assert set(reweighted[reweighted != baseline]) == {0}


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard(col("id"), weights)


@pytest.mark.parametrize("key", ["doc_id", "source"])
def test_slots_are_contiguous_and_independent_of_slice_size(spark, tmp_path, key):
    rows = [(n, "text", None, "hot" if n % 3 else str(n)) for n in range(2_000)]
    docs_df = make_documents_df(
        spark, [*rows, *enumerate(EDGE_CASE_TEXTS, 5_000), *rows[:5], (None, "no id")]
    )
    sharded_df = assign_shards(docs_df, [1, 1, 1], key=key, slice_rows=20)
    actual = collect_sorted(sharded_df)
    assert actual == collect_sorted(
        assign_shards(docs_df.repartition(7), [1, 1, 1], key=key)
    )
    assert [row[:-2] for row in actual] == collect_sorted(docs_df.drop("shard", "slot"))
    shard_sizes = Counter(row[-2] for row in actual)
    assert sorted(row[-2:] for row in actual) == [
        (s, n) for s in range(3) for n in range(shard_sizes[s])
    ]
    write_shards(sharded_df, str(tmp_path / "out"))
    assert (
        collect_sorted(
            spark.read.parquet(str(tmp_path / "out")).select(*sharded_df.columns)
        )
        == actual
    )
