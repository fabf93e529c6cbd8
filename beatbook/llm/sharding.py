"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998), in built-in functions.

Every shard bids for every key, and the highest bid wins. A bid depends only on the key and on that
shard's number and weight. So a new shard takes records only into itself, a retired one gives away
only its own, and no record moves between two shards that did not change.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    log,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from beatbook.llm.corpus import hash_uniform
from beatbook.operators.running import SLICE_COLUMN, with_preceding_aggregates


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard of a key, from 0. Each shard gets keys in proportion to its weight.

    A weight of 0 retires a shard. Keys are compared as text, and null is a key like any other. Of
    equal bids the later shard's wins.
    """
    if not any(weights) or min(weights) < 0:
        raise ValueError("shard weights must not be negative, and one must be positive")

    def bid(weight: Column, shard: Column) -> Column:
        amount = weight / -log(hash_uniform(key.cast("string"), shard))
        return struct(amount.alias("amount"), shard.alias("shard"))

    return array_max(transform(lit([float(weight) for weight in weights]), bid))[
        "shard"
    ]


def assign_shards(
    rows: DataFrame,
    weights: Sequence[float],
    *,
    key: str = "doc_id",
    slice_rows: int = 4096
) -> DataFrame:
    """All rows and columns, with ``shard`` and ``slot`` added or replaced.

    Slots number the rows of a shard from 0 without gaps, in the order of a hash of ``doc_id``,
    which shuffles them alike in every run. Rows that share an id get successive slots.

    No task numbers a whole shard, not even where one ``key`` holds most rows: the hash range is cut
    into slices of about ``slice_rows`` rows per shard, and each slice starts at the count of those
    before it.
    """
    slice_bits = max(
        rows.count() // (slice_rows * max(len(weights), 1)), 1
    ).bit_length()
    kept = rows.drop("shard", "slot")
    packed = kept.select(
        struct("*").alias("row"),
        rendezvous_shard(col(key), weights).alias("shard"),
        xxhash64(col("doc_id").cast("string")).alias("position"),
    )
    sliced = packed.withColumn(SLICE_COLUMN, shiftright("position", 64 - slice_bits))
    order = ["position", "row.doc_id"]
    numbered = with_preceding_aggregates(
        sliced, ["shard"], order, sums={"slot": lit(1)}
    )
    return numbered.select("row.*", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` as one Parquet folder per shard.

    A folder holds several files, each in slot order. The path must not exist yet.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
