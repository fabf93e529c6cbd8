"""Prefix-filter blocking: assign documents to cells so that every similar pair shares a cell.

With shingles globally ordered by ascending frequency, two similar sets must share a shingle in
their prefixes (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). Each
prefix shingle maps to a hub, the minimum id of the documents that contain it, and a document is
assigned to one cell per hub. Near duplicates have the same hub for most shingles, so they are
replicated to few cells. Documents that share no rare shingle get no cell, and widely quoted
passages do not create cells.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, posexplode, sort_array, when

from beatbook.llm.arrays import to_list_array, unpack_binary
from beatbook.llm.corpus import materialize, text_hash
from beatbook.llm.count_tree import count_vector
from beatbook.llm.words import TokenizedTexts, split_batches

# Shingle frequencies are counted in a fixed-size hash table. Collisions only make the frequency
# ranking approximate; every similar pair shares a cell under any ordering.
_COUNTER_BITS = 20
_COUNTER_SLICES = 256
# Sets are compared within size classes, each four times as wide as the previous one.
_MIN_SIZE_CLASS = 3


def sketch_documents(docs: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Compute the size, ``fingerprint``, count ``vector`` and prefix of each row's shingle set.

    ``keys`` holds the prefix shingles, tagged with each size class in which the set can match.
    In any similar pair, the smaller set has a shared key among its first ``n_leading`` keys.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(
        _compute_frequency_ranks(docs, width)
    )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = TokenizedTexts(batch["text"]).shingle_sets(width)
            sizes = np.array([len(shingles) for shingles in sets])
            keys = [
                _prefix_keys(shingles, ranks.value, min_percent) for shingles in sets
            ]
            min_overlap = _ceil_div(2 * min_percent * sizes, 100 + min_percent)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_shingles": sizes,
                    "fingerprint": [
                        hashlib.blake2b(s, digest_size=16).digest() for s in sets
                    ],
                    "vector": [
                        count_vector(s, 4 ** _size_class(len(s))).tobytes()
                        for s in sets
                    ],
                    "keys": to_list_array(keys, np.int64),
                    "n_leading": sizes - min_overlap + 1,
                }
            )

    schema = (
        "doc_id long, text_hash long, n_shingles long, fingerprint binary, vector binary,"
        " keys array<long>, n_leading long"
    )
    return materialize(
        docs.withColumn("text_hash", text_hash()).mapInArrow(sketch_batches, schema)
    )


def assign_to_cells(sketches: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one row per node and cell, with the cell's ``hub`` and the node's ``earlier`` hubs."""
    keys = sketches.select(
        "doc_id", "n_leading", posexplode("keys").alias("rank", "key")
    )
    hub = F.min(when(col("rank") < col("n_leading"), col("doc_id")))
    key_stats = keys.groupBy("key").agg(hub.alias("hub"), count("*").alias("holders"))
    hubs = materialize(
        key_stats.filter("holders > 1 AND hub IS NOT NULL").select("key", "hub")
    )
    hub_list = sort_array(collect_set("hub")).alias("hubs")
    node_hubs = materialize(
        keys.join(hubs, "key").groupBy("doc_id").agg(hub_list)
    ).join(nodes, "doc_id")
    assignments = node_hubs.select("*", posexplode("hubs").alias("before", "hub"))
    earlier_hubs = F.slice("hubs", 1, col("before")).alias("earlier")
    return materialize(assignments.select(*nodes.columns, "hub", earlier_hubs))


def _compute_frequency_ranks(docs: DataFrame, width: int) -> np.ndarray:
    """Rank the shingle counters by ascending document frequency."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(2**_COUNTER_BITS, np.uint32)
        for batch in split_batches(batches):
            shingles = np.concatenate(TokenizedTexts(batch["text"]).shingle_sets(width))
            np.add.at(counters, _counter_index(shingles), np.uint32(1))
        slices = [part.tobytes() for part in counters.reshape(_COUNTER_SLICES, -1)]
        yield pa.record_batch({"slice": np.arange(_COUNTER_SLICES), "counters": slices})

    def sum_counters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2**_COUNTER_BITS // _COUNTER_SLICES, np.uint64)
        for batch in batches:
            total += (
                unpack_binary(batch["counters"], np.uint32)
                .reshape(len(batch), -1)
                .sum(axis=0)
            )
        yield pa.record_batch(
            {"slice": batch["slice"][:1], "counters": [total.tobytes()]}
        )

    schema = "slice long, counters binary"
    totals = (
        docs.mapInArrow(count_shingles, schema)
        .groupBy("slice")
        .applyInArrow(sum_counters, schema)
        .toArrow()
    )
    counters = unpack_binary(totals.sort_by("slice")["counters"], np.uint64)
    return np.argsort(np.argsort(counters, kind="stable")).astype(np.uint32)


def _counter_index(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> (64 - _COUNTER_BITS)).astype(np.intp)


def _prefix_keys(
    shingles: np.ndarray, ranks: np.ndarray, min_percent: int
) -> np.ndarray:
    size = len(shingles)
    min_match_size = _ceil_div(min_percent * size, 100)
    rank_bits = ranks[_counter_index(shingles)].astype(np.uint64) << (
        64 - _COUNTER_BITS
    )
    sorted_keys = np.sort(rank_bits | (shingles << _COUNTER_BITS >> _COUNTER_BITS))
    prefix = sorted_keys[: size - min_match_size + 1]
    size_classes = range(_size_class(size), _size_class(min_match_size) - 1, -1)
    return np.concatenate(
        [prefix ^ np.uint64(size_class) for size_class in size_classes]
    )


def _size_class(size: int) -> int:
    return max((size.bit_length() - 1) // 2, _MIN_SIZE_CLASS)


def _ceil_div(dividend, divisor: int):
    return -(-dividend // divisor)
