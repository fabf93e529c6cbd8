"""Corpus-wide n-gram counts, stored in a sharded log-frequency Bloom filter.

N-grams are encoded as 64-bit keys. Each task pre-aggregates counts over a few megabytes of text and
packs them by shard before the shuffle, so even a word that makes up a third of the corpus does not
cause skew.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, zeroifnull

from beatbook.llm.arrays import (
    GOLDEN_GAMMA,
    GOLDEN_GAMMA_INVERSE,
    mix64,
    find_runs,
    segment_indices,
    unpack_binary,
)
from beatbook.llm.corpus import materialize, select_texts
from beatbook.llm.frequency_filter import build_filter
from beatbook.llm.words import TokenizedTexts, split_batches

# Statistics stored in the filter for each n-gram: its count minus one; the sum of that value over
# its one-word extensions; and the number of distinct words that follow it.
REPEATS, FOLLOWING_REPEATS, FOLLOWERS = range(3)
_CHUNKS_PER_FLUSH = 6
_BOUNDARY_TOKEN = np.uint64(2**63)
_COUNT_DTYPES = {"keys": np.uint64, "tags": np.uint32, "counts": np.uint32}
_SUM_DTYPES = {
    "keys": np.uint64,
    "is_word": np.uint8,
    "counts": np.int64,
    "following": np.int64,
}


@dataclass(frozen=True)
class NgramModel:
    """A materialised n-gram model with its training token count, vocabulary size and byte size.

    Each row of ``shards`` holds the filter's ``bits`` for one key range, and the exact ``counts``
    of the ``words`` in that range.
    """

    order: int
    shard_count: int
    shards: DataFrame
    tokens: int
    vocabulary: int
    size: int


class Ngrams:
    """Tokens and n-gram keys for a batch of texts, each padded with a boundary token at both ends.

    ``keys[n - 1][i]`` is the n-gram that ends at token ``i``, if ``positions[i] >= n - 1``. Each
    key combines its context's key with its last word's tag, and is invertible given that tag.
    """

    def __init__(self, texts, order: int):
        words = TokenizedTexts(texts)
        self.owners, self.positions = segment_indices(words.counts + 2)
        tokens = np.full(len(self.owners), _BOUNDARY_TOKEN)
        tokens[np.arange(len(words.hashes)) + 2 * words.owners + 1] = words.hashes
        self.tags = tokens.astype(np.uint32) | np.uint32(1)
        self.keys = [tokens]
        while len(self.keys) < order:
            self.keys.append((np.roll(self.keys[-1], 1) + self.tags) * GOLDEN_GAMMA)

    def predicted(self, context_length: int) -> np.ndarray:
        """Return the indices of tokens predictable from ``context_length`` preceding tokens."""
        return np.flatnonzero(self.positions >= max(context_length, 1))


def shard_of(keys: np.ndarray, shard_count: int) -> np.ndarray:
    """Return each key's shard. Keys are range-partitioned, so key order is also shard order."""
    return ((keys >> 32) * np.uint64(shard_count) >> 32).astype(np.int32)


def to_filter_keys(keys: np.ndarray, statistic: int) -> np.ndarray:
    """Map n-gram keys to the Bloom filter keys for the given statistic."""
    return mix64(keys) + np.uint64(statistic)


def pack_by_shard(columns: dict[str, np.ndarray], shard_count: int) -> pa.RecordBatch:
    """Serialise columns sorted by ``keys`` into one row of binary values per shard."""
    shards = shard_of(columns["keys"], shard_count)
    starts, lengths = find_runs(shards)
    shard_slices = [
        slice(start, start + length) for start, length in zip(starts, lengths)
    ]
    packed = {
        name: pa.array(
            [values[shard_slice].tobytes() for shard_slice in shard_slices], pa.binary()
        )
        for name, values in columns.items()
    }
    return pa.record_batch({"shard": shards[starts], **packed})


def repartition_by_shard(df: DataFrame, shard_count: int) -> DataFrame:
    """Assign shards to partitions round-robin, since hash partitioning would cause skew."""
    num_partitions = min(
        shard_count, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartitionById(num_partitions, "shard")


def fit_ngram_model(
    docs: DataFrame, *, order: int = 2, shard_bytes: int = 2**23
) -> NgramModel:
    """Count the n-grams of every row up to ``order``, with one shard per ``shard_bytes`` of text.

    Tokens are the ASCII-lowercased words followed by an end token. A null or blank text has only
    the end token. Duplicate rows are counted each time. Empty input gives a model with no tokens.
    """
    corpus = select_texts(docs).select("text")
    shard_count = (
        corpus.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // shard_bytes + 1

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_counts = (
            _counted(Ngrams(chunk["text"], order)) for chunk in split_batches(batches)
        )
        while buffered := list(islice(chunk_counts, _CHUNKS_PER_FLUSH)):
            yield pack_by_shard(_downcast_counts(_merged(buffered)), shard_count)

    def add_context_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pack_by_shard(
            _with_contexts(_merge_counts(batches, _COUNT_DTYPES)), shard_count
        )

    def build_shard_row(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pylist(
            [{"shard": key[0], **_build_shard(_merge_counts(batches, _SUM_DTYPES))}]
        )

    def apply_per_shard(df: DataFrame, func: Callable, schema: str) -> DataFrame:
        return (
            repartition_by_shard(df, shard_count)
            .groupBy("shard")
            .applyInArrow(func, schema)
        )

    partial_counts = corpus.mapInArrow(count_ngrams, _schema(_COUNT_DTYPES))
    merged_counts = apply_per_shard(
        partial_counts, add_context_counts, _schema(_SUM_DTYPES)
    )
    schema = f"{_schema(['bits', 'words', 'counts'])}, tokens long, vocabulary long, size long"
    shards = materialize(apply_per_shard(merged_counts, build_shard_row, schema))
    totals = (zeroifnull(F.sum(name)) for name in ("tokens", "vocabulary", "size"))
    return NgramModel(order, shard_count, shards, *shards.agg(*totals).first())


def _schema(binary_columns: Iterable[str]) -> str:
    return "shard int, " + ", ".join(f"{name} binary" for name in binary_columns)


def _merged(partials: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """Aggregate and sort by key, summing counts and taking the maximum of tags and flags."""
    keys = np.concatenate([partial["keys"] for partial in partials])
    sort_order = np.argsort(keys)
    starts, _ = find_runs(keys[sort_order])
    merged = {"keys": keys[sort_order[starts]]}
    for name in list(partials[0])[1:]:
        values = np.concatenate([partial[name] for partial in partials])[sort_order]
        if name in ("counts", "following"):
            merged[name] = np.add.reduceat(values, starts, dtype=np.int64)
        else:
            merged[name] = np.maximum.reduceat(values, starts)
    return merged


def _merge_counts(
    batches: Iterator[pa.RecordBatch], dtypes: dict
) -> dict[str, np.ndarray]:
    totals = {name: np.empty(0, dtype) for name, dtype in dtypes.items()}
    for batch in batches:
        totals = _merged(
            [
                totals,
                {name: unpack_binary(batch[name], dtypes[name]) for name in dtypes},
            ]
        )
    return totals


def _counted(ngrams: Ngrams) -> dict[str, np.ndarray]:
    partials = []
    for context_length, keys in enumerate(ngrams.keys):
        ends = ngrams.predicted(context_length)
        tags = ngrams.tags[ends] * np.uint32(context_length > 0)
        partials.append(
            {"keys": keys[ends], "tags": tags, "counts": np.ones(len(ends), np.uint8)}
        )
    return _downcast_counts(_merged(partials))


def _downcast_counts(columns: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    return {
        name: values.astype(_COUNT_DTYPES[name], copy=False)
        for name, values in columns.items()
    }


def _with_contexts(totals: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Keep unigrams and non-singleton longer n-grams, and sum the latter's repeats by context."""
    keys = totals["keys"]
    tags = totals["tags"]
    counts = totals["counts"]
    is_word = tags == 0
    is_stored = is_word | (counts > 1)
    is_repeated = ~is_word & (counts > 1)
    context_keys = keys[is_repeated] * GOLDEN_GAMMA_INVERSE - tags[is_repeated]

    def build_entries(*columns) -> dict[str, np.ndarray]:
        typed_columns = zip(_SUM_DTYPES.items(), np.broadcast_arrays(*columns))
        return {name: values.astype(dtype) for (name, dtype), values in typed_columns}

    ngram_entries = build_entries(
        keys[is_stored], is_word[is_stored], counts[is_stored], 0
    )
    return _merged(
        [ngram_entries, build_entries(context_keys, False, 0, counts[is_repeated] - 1)]
    )


def _build_shard(totals: dict[str, np.ndarray]) -> dict:
    keys = totals["keys"]
    counts = totals["counts"]
    following = totals["following"]
    statistics = {
        REPEATS: counts - 1,
        FOLLOWING_REPEATS: following,
        FOLLOWERS: np.where(following > 0, counts - following, 0),
    }
    filter_keys = np.concatenate(
        [to_filter_keys(keys, statistic) for statistic in statistics]
    )
    is_word = totals["is_word"] > 0
    arrays = {
        "bits": build_filter(filter_keys, np.concatenate(list(statistics.values()))),
        "words": keys[is_word],
        "counts": counts[is_word],
    }
    return {name: values.tobytes() for name, values in arrays.items()} | {
        "tokens": int(arrays["counts"].sum()),
        "vocabulary": len(arrays["words"]),
        "size": sum(values.nbytes for values in arrays.values()),
    }
