"""Passage deduplication: find long passages shared across documents and keep the first occurrence.

The search uses a sparse suffix array (see ``sparse_suffixes``), partitioned by the leading words of
each suffix. Most suffixes start with words that occur in no other document. These are pruned using
an 8-byte key, so only the remaining suffixes are extracted, shuffled and sorted.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    pmod,
    struct,
    xxhash64,
)

from beatbook.llm.arrays import (
    distinct,
    lookup_sorted,
    to_list_array,
    sizes_to_offsets,
    find_runs,
)
from beatbook.llm.corpus import deduplicate_by_id, materialize, select_texts
from beatbook.llm.sparse_suffixes import (
    MATCH_SCHEMA,
    SUFFIX_SCHEMA,
    extract_suffixes,
    find_anchors,
    match_suffixes,
)
from beatbook.llm.words import TokenizedTexts, split_batches, is_code_point_start

_RESULT_SCHEMA = (
    "doc_id long, n_words long, has_repeat boolean, repeated_words long, removed_words long,"
    " spans array<struct<start: long, end: long>>, text string"
)


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_words: int = 50,
    anchor_words: int = 8,
    part_documents: int = 1024
) -> DataFrame:
    """Return each document's repeated passages and its text with copied passages removed.

    A word is repeated if it is in a run of ``min_words`` consecutive words that also occurs in
    another document. Words are compared by hash, ignoring whitespace and ASCII case.
    ``repeated_words`` counts these words, and ``spans`` gives their code point offsets in the
    original text (end exclusive). The returned ``text`` omits the ``removed_words``: those whose
    passage also occurs in a document with a lower id. Repeats within one document are ignored.

    Null texts become empty strings. Rows with a null id are dropped, and rows with the same id are
    one document (see ``deduplicate_by_id``). Suffixes whose prefix occurs in more than
    ``part_documents`` documents are salted across partitions, which does not change the result.
    """
    if not 0 < anchor_words <= min_words:
        raise ValueError("anchor_words must lie between 1 and min_words")
    docs_with_id = select_texts(docs).filter(col("doc_id").isNotNull())
    corpus = deduplicate_by_id(docs_with_id)
    shared_keys = _find_shared_keys(
        docs_with_id, min_words, anchor_words, part_documents
    )
    matches = _find_matches(corpus.join(shared_keys, "doc_id"), min_words, anchor_words)
    resolved = matches.filter("digest IS NULL").unionByName(
        _resolve_cross_block_matches(matches)
    )
    ranges = collect_list(struct("start", "end", "copied")).alias("ranges")
    docs_with_ranges = corpus.join(
        materialize(resolved.groupBy("doc_id").agg(ranges)), "doc_id", "left"
    )
    return docs_with_ranges.mapInArrow(
        lambda batches: map(_clean_batch, split_batches(batches)), _RESULT_SCHEMA
    )


def _find_shared_keys(
    docs: DataFrame, window_size: int, ngram_size: int, part_documents: int
) -> DataFrame:
    """Return each document's anchor keys that also occur in another document."""

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            anchors = find_anchors(
                TokenizedTexts(chunk["text"]), window_size, ngram_size
            )
            split_points = np.searchsorted(anchors.owner, np.arange(1, len(chunk)))
            keys = [
                distinct(doc_keys) for doc_keys in np.split(anchors.key, split_points)
            ]
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "keys": to_list_array(keys, np.int64)}
            )

    keys_by_doc = materialize(
        docs.mapInArrow(extract_keys, "doc_id long, keys array<long>")
    )
    keys = keys_by_doc.select("doc_id", explode("keys").alias("key"))
    n_parts = ceil(col("count") / part_documents).alias("parts")
    shared_keys = materialize(
        keys.groupBy("key").count().filter("count > 1").select("key", n_parts)
    )
    key_list = collect_list(struct("key", "parts")).alias("shared")
    return materialize(
        keys.join(shared_keys, "key").distinct().groupBy("doc_id").agg(key_list)
    )


def _find_matches(docs: DataFrame, window_size: int, ngram_size: int) -> DataFrame:
    def extract_shared_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            words = TokenizedTexts(chunk["text"])
            anchors = find_anchors(words, window_size, ngram_size)
            shared_keys = chunk["shared"].flatten().sort(by="key")
            found, key_indices = lookup_sorted(
                shared_keys.field("key").to_numpy(), anchors.key
            )
            n_parts = shared_keys.field("parts").to_numpy()[key_indices]
            yield extract_suffixes(
                words, anchors.take(found), n_parts, chunk["doc_id"].to_numpy()
            )

    def match_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            yield from match_suffixes(block, window_size, ngram_size)

    suffixes = docs.mapInArrow(extract_shared_suffixes, SUFFIX_SCHEMA)
    partitioned = suffixes.repartition("key", pmod(xxhash64("doc_id"), "parts"))
    return materialize(
        partitioned.sortWithinPartitions("key").mapInArrow(match_blocks, MATCH_SCHEMA)
    )


def _resolve_cross_block_matches(matches: DataFrame) -> DataFrame:
    """Resolve the pending windows of keys whose suffixes span multiple blocks."""
    pending = matches.filter("digest IS NOT NULL")
    id_bounds = F.min("doc_id").alias("least"), F.max("doc_id").alias("greatest")
    shared_digests = materialize(
        pending.groupBy("digest").agg(*id_bounds).filter("least < greatest")
    )
    joined = pending.join(shared_digests, "digest")
    return joined.withColumn("copied", col("doc_id") > col("least")).select(
        *matches.columns
    )


def _clean_batch(piece: pa.RecordBatch) -> pa.RecordBatch:
    words = TokenizedTexts(piece["text"], fold_case=False)
    n_docs = len(piece)
    ranges = piece["ranges"].flatten()
    ranges_per_text = pc.list_value_length(piece["ranges"]).fill_null(0).to_numpy()
    text_offsets = np.repeat(words.bounds[:-1], ranges_per_text)
    starts, ends = (
        text_offsets + ranges.field(name).to_numpy() for name in ("start", "end")
    )
    is_copied = ranges.field("copied").to_numpy(zero_copy_only=False)
    is_repeated = _coverage_mask(starts, ends, len(words.starts))
    is_removed = _coverage_mask(starts[is_copied], ends[is_copied], len(words.starts))
    repeated_words = np.bincount(words.owners[is_repeated], minlength=n_docs)
    return pa.record_batch(
        {
            "doc_id": piece["doc_id"],
            "n_words": words.counts,
            "has_repeat": repeated_words > 0,
            "repeated_words": repeated_words,
            "removed_words": np.bincount(words.owners[is_removed], minlength=n_docs),
            "spans": _build_spans(words, is_repeated),
            "text": _remove_words(words, is_removed),
        }
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def _find_span_bounds(
    words: TokenizedTexts, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last word index of each contiguous run of selected words in a text."""
    run_starts, run_lengths = find_runs(2 * words.owners + mask)
    return (
        run_starts[mask[run_starts]],
        (run_starts + run_lengths - 1)[mask[run_starts]],
    )


def _build_spans(words: TokenizedTexts, mask: np.ndarray) -> pa.ListArray:
    first, last = _find_span_bounds(words, mask)
    text_indices = words.owners[first]
    continuation_bytes = np.flatnonzero(~is_code_point_start(words.data))

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

    text_offsets = to_char_offsets(words.byte_bounds[text_indices])
    bounds = [
        to_char_offsets(words.starts[first]) - text_offsets,
        to_char_offsets(words.ends[last]) - text_offsets,
    ]
    list_offsets = sizes_to_offsets(
        np.bincount(text_indices, minlength=len(words.counts)), np.int32
    )
    return pa.ListArray.from_arrays(
        list_offsets, pa.StructArray.from_arrays(bounds, ["start", "end"])
    )


def _remove_words(words: TokenizedTexts, mask: np.ndarray) -> pa.StringArray:
    """Return the texts with the selected words and their trailing whitespace removed."""
    first, last = _find_span_bounds(words, mask)
    text_indices = words.owners[first]
    text_ends = words.byte_bounds[1:] - 1
    starts = words.starts[first]
    ends = np.minimum(
        np.append(words.starts, len(words.data))[last + 1], text_ends[text_indices]
    )
    keep_mask = ~_coverage_mask(starts, ends, len(words.data))
    keep_mask[text_ends] = False
    sizes = text_ends - words.byte_bounds[:-1]
    np.subtract.at(sizes, text_indices, ends - starts)
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes, np.int32)),
        pa.py_buffer(words.data[keep_mask]),
    ]
    return pa.Array.from_buffers(pa.string(), len(sizes), buffers)
