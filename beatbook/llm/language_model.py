"""Text scoring with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Smoothing uses interpolated absolute discounting with a discount of one:

    P(word | context) = (repeats + backoff * P(word | shorter context)) / (total repeats + backoff)

``repeats`` is the n-gram's count minus one, and ``backoff`` is the number of distinct words after
the context plus a constant. Singleton n-grams therefore take no space in the filter, but still
contribute to the backoff mass.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from beatbook.llm.arrays import (
    distinct,
    lookup_sorted,
    sizes_to_offsets,
    find_runs,
    unpack_binary,
)
from beatbook.llm.corpus import session_setting, materialize, select_texts
from beatbook.llm.frequency_filter import FrequencyFilter, dequantize_counts
from beatbook.llm.ngram_counts import (
    FOLLOWERS,
    FOLLOWING_REPEATS,
    REPEATS,
    NgramModel,
    Ngrams,
    repartition_by_shard,
    to_filter_keys,
    pack_by_shard,
    shard_of,
)
from beatbook.llm.words import CHUNK_BYTES, split_batches

WORD_COUNT = 3
_QUANTISED_STATISTICS = (REPEATS, FOLLOWING_REPEATS, FOLLOWERS)
_RESPONSE_SCHEMA = "shard int, block long, levels binary, word_counts binary"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_BLOCK_BYTES = 2 * CHUNK_BYTES
# An Arrow batch is copied several times on its way to Python, and can reach 64 MB by default.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Returns the requested statistic for each key in a sorted array.
StatisticLookup = Callable[[np.ndarray, int], np.ndarray]


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    *,
    concentration: float = 1000.0,
    max_broadcast_bytes: int = 2**28,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row.

    ``score`` is the model's log10 probability of the whole text, including its end token, and
    ``concentration`` is the constant in the backoff mass. ``base_score`` is the equivalent using
    exact unigram counts with add-one smoothing, and ``n_known`` counts the in-vocabulary tokens.
    Rows are scored independently, so ids may be null or duplicated. A null or blank text consists
    of only its end token. If the model has no tokens, both scores are 0.

    A model of up to ``max_broadcast_bytes`` is broadcast to avoid a shuffle. A larger model stays
    sharded, and blocks of texts send lookup requests to its shards. Both give the same scores.
    """
    scorer = _SmoothedScorer(model.order, model.tokens, model.vocabulary, concentration)
    if model.size > max_broadcast_bytes:
        return _score_by_shuffle(select_texts(docs), model, scorer)
    return _score_by_broadcast(select_texts(docs), model, scorer)


class _Counts(NamedTuple):
    """The counts of a single model shard, or of all shards concatenated."""

    bits: np.ndarray
    bounds: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_shard(cls, row: pa.RecordBatch) -> "_Counts":
        """Deserialise a shard's stored row. ``row`` is empty if the shard has no n-grams."""
        bits, words, counts = (
            unpack_binary(row[name], "u8") for name in ("bits", "words", "counts")
        )
        bits = bits if len(bits) else np.zeros(1, np.uint64)
        return cls(bits, sizes_to_offsets([len(bits)]), words, counts)

    def read(self, keys: np.ndarray, statistic: int) -> np.ndarray:
        if statistic == WORD_COUNT:
            found, indices = lookup_sorted(self.words, keys)
            counts = np.zeros(len(keys))
            counts[found] = self.counts[indices]
            return counts
        return dequantize_counts(self.levels(keys, statistic))

    def levels(self, keys: np.ndarray, statistic: int) -> np.ndarray:
        shards = shard_of(keys, len(self.bounds) - 1)
        return FrequencyFilter(self.bits, self.bounds).levels(
            to_filter_keys(keys, statistic), shards
        )


class _SmoothedScorer(NamedTuple):
    order: int
    tokens: int
    vocabulary: int
    concentration: float

    def score(
        self, batch: pa.RecordBatch, read_statistic: StatisticLookup
    ) -> pa.RecordBatch:
        ngrams = Ngrams(batch["text"], self.order)
        unique_ngrams = [np.unique(keys, return_inverse=True) for keys in ngrams.keys]

        def look_up(length: int, statistic: int, ends: np.ndarray) -> np.ndarray:
            keys, inverse = unique_ngrams[length - 1]
            return read_statistic(keys, statistic)[inverse[ends]]

        target_indices = ngrams.predicted(0)
        num_outcomes = self.vocabulary + 1
        repeats = look_up(1, REPEATS, np.arange(len(ngrams.owners)))
        probability = (repeats + 1) / (self.tokens + 1)
        for length in range(2, self.order + 1):
            ends = ngrams.predicted(length - 1)
            total_repeats = look_up(length - 1, FOLLOWING_REPEATS, ends - 1)
            backoff = (
                np.maximum(look_up(length - 1, FOLLOWERS, ends - 1), 1)
                + self.concentration
            )
            # An n-gram is never more frequent than its parts; this catches most false positives.
            max_repeats = np.minimum(repeats[ends], total_repeats)
            repeats[ends] = np.minimum(look_up(length, REPEATS, ends), max_repeats)
            probability[ends] = (repeats[ends] + backoff * probability[ends]) / (
                total_repeats + backoff
            )

        def sum_per_text(values: np.ndarray | None) -> np.ndarray:
            return np.bincount(ngrams.owners[target_indices], values, len(batch))

        counts = look_up(1, WORD_COUNT, target_indices)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": sum_per_text(None),
                "n_known": sum_per_text(counts > 0).astype(np.int64),
                "base_score": sum_per_text(
                    np.log10((counts + 1) / (self.tokens + num_outcomes))
                ),
                "score": sum_per_text(
                    np.log10(np.minimum(probability[target_indices], 1))
                ),
            }
        )


def _score_by_broadcast(
    docs: DataFrame, model: NgramModel, scorer: _SmoothedScorer
) -> DataFrame:
    """Score with a broadcast model. Each worker keeps a copy until the scores are materialised."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        _collect_model_arrays(model)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A reused worker still holds memory from counting n-grams; free it before loading the model.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        for chunk in split_batches(batches):
            yield scorer.score(chunk, _Counts(**broadcast_model.value).read)

    try:
        with session_setting(
            docs.sparkSession, _ARROW_BATCH_BYTES_CONF, 4 * CHUNK_BYTES
        ):
            return materialize(docs.mapInArrow(score_batches, _SCORE_SCHEMA))
    finally:
        broadcast_model.destroy()


def _collect_model_arrays(model: NgramModel) -> dict[str, np.ndarray]:
    """Collect the model's arrays to the driver, one partition at a time.

    The caller must check the model's size first. Every worker holds a copy, so word counts use the
    smallest dtype that fits their sum.
    """
    sizes = np.zeros((2, model.shard_count), np.int64)
    sizes[0] = 1
    for row in model.shards.select("shard", "size", "vocabulary").collect():
        sizes[:, row.shard] = row.size // 8 - 2 * row.vocabulary, row.vocabulary
    bounds = {
        "bits": sizes_to_offsets(sizes[0]),
        "words": sizes_to_offsets(sizes[1]),
        "counts": sizes_to_offsets(sizes[1]),
    }
    dtypes = {
        "bits": np.uint64,
        "words": np.uint64,
        "counts": np.min_scalar_type(model.tokens),
    }
    arrays = {
        name: np.zeros(offsets[-1], dtypes[name]) for name, offsets in bounds.items()
    }
    for row in model.shards.toLocalIterator():
        for name, offsets in bounds.items():
            arrays[name][offsets[row.shard] : offsets[row.shard + 1]] = np.frombuffer(
                row[name], "u8"
            )
    return {**arrays, "bounds": bounds["bits"]}


def _score_by_shuffle(
    docs: DataFrame, model: NgramModel, scorer: _SmoothedScorer
) -> DataFrame:
    """Score each block of texts by looking up its distinct n-grams in the model shards.

    A block's keys can be recomputed from its rows, so responses omit them. A response contains four
    bytes per key (three quantised levels and an in-vocabulary flag) and the flagged words' counts.
    """
    order = model.order
    shard_count = model.shard_count

    def get_block_keys(block: pa.Table) -> np.ndarray:
        return distinct(
            np.concatenate(Ngrams(block.sort_by("text")["text"], order).keys)
        )

    def build_requests(block: pa.Table) -> pa.Table:
        requests = pa.table(pack_by_shard({"keys": get_block_keys(block)}, shard_count))
        return requests.append_column(
            "block", pa.repeat(block["block"][0], len(requests))
        )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        keys = get_block_keys(block)
        block = block.sort_by("text").combine_chunks()
        responses = responses.sort_by("shard")
        values = dequantize_counts(
            unpack_binary(responses["levels"], np.uint8).reshape(len(keys), -1)
        )
        values[values[:, WORD_COUNT] > 0, WORD_COUNT] = unpack_binary(
            responses["word_counts"], np.float64
        )
        scores = scorer.score(
            block.to_batches()[0],
            lambda query_keys, i: values[np.searchsorted(keys, query_keys), i],
        )
        return pa.table(scores).append_column("count", block["count"])

    total_bytes = docs.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    block_id = pmod(xxhash64("doc_id", "text"), total_bytes // _BLOCK_BYTES + 1)
    blocks = materialize(
        docs.groupBy("doc_id", "text").count().withColumn("block", block_id)
    )
    requests = blocks.groupBy("block").applyInArrow(
        build_requests, "shard int, keys binary, block long"
    )
    requests_and_shards = repartition_by_shard(
        requests.unionByName(model.shards, allowMissingColumns=True), shard_count
    )
    sorted_df = requests_and_shards.sortWithinPartitions(
        "shard", asc_nulls_first("block")
    )
    responses = materialize(sorted_df.mapInArrow(_serve_lookups, _RESPONSE_SCHEMA))
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    scores = cogrouped.applyInArrow(score_block, f"{_SCORE_SCHEMA}, count long")
    return scores.withColumn("count", explode(sequence(lit(1), "count"))).drop("count")


def _serve_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serve lookups from rows sorted by shard, with each shard's model row before its requests.

    Every block requests the most frequent words, so a shard's requests are streamed rather than
    loaded into memory at once.
    """
    current_shard = None
    for batch in batches:
        shards = batch["shard"].to_numpy()
        for start, count in zip(*find_runs(shards)):
            rows = batch.slice(start, count)
            num_model_rows = rows["block"].null_count
            if shards[start] != current_shard:
                current_shard = shards[start]
                shard_data = _Counts.of_shard(rows.slice(0, num_model_rows))
            if count > num_model_rows:
                yield _lookup_in_shard(rows.slice(num_model_rows), shard_data)


def _lookup_in_shard(requests: pa.RecordBatch, shard_data: _Counts) -> pa.RecordBatch:
    keys, inverse = np.unique(
        unpack_binary(requests["keys"], np.uint64), return_inverse=True
    )
    word_counts = shard_data.read(keys, WORD_COUNT)
    levels = np.column_stack(
        [*(shard_data.levels(keys, i) for i in _QUANTISED_STATISTICS), word_counts > 0]
    )
    indices_per_request = np.split(
        inverse,
        sizes_to_offsets(pc.binary_length(requests["keys"]).to_numpy() // 8)[1:-1],
    )
    packed = {
        "levels": [levels[idx].tobytes() for idx in indices_per_request],
        "word_counts": [
            word_counts[idx[word_counts[idx] > 0]].tobytes()
            for idx in indices_per_request
        ],
    }
    packed = {name: pa.array(values, pa.binary()) for name, values in packed.items()}
    return pa.record_batch(
        {"shard": requests["shard"], "block": requests["block"], **packed}
    )
