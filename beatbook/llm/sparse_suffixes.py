"""Word-level sparse suffix arrays: suffix sampling and matching within sorted blocks.

Each window of ``window_size`` words is anchored at its minimizer, the short n-gram with the lowest
hash (Grabowski and Raniszewski, "Sampling the suffix array with minimizers", 2015). Identical
windows have their anchor at the same offset, so the suffixes at anchors, about one in twenty, are
enough to find every repeated window.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from beatbook.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    find_runs,
    hash_sequences,
    segment_indices,
    unpack_binary,
)
from beatbook.llm.words import TokenizedTexts

SUFFIX_SCHEMA = (
    "key long, parts long, doc_id long, first long, last long, lead long, words binary"
)
MATCH_SCHEMA = "doc_id long, start long, end long, copied boolean, digest long"


class Anchors(NamedTuple):
    """Each anchor's text index, word index, n-gram hash, and left and right window extents."""

    owner: np.ndarray
    word: np.ndarray
    key: np.ndarray
    lead: np.ndarray
    tail: np.ndarray

    def take(self, selector: np.ndarray) -> "Anchors":
        """Return the anchors selected by an index array or boolean mask."""
        return Anchors(*(column[selector] for column in self))


def find_anchors(words: TokenizedTexts, window_size: int, ngram_size: int) -> Anchors:
    """Find the minimizers of all ``window_size``-word windows. Ties go to the leftmost n-gram."""
    text_indices, window_starts = words.windows(window_size)
    positions = np.arange(max(len(words.hashes) - ngram_size + 1, 0))
    ngram_hashes = hash_sequences(words.hashes, positions, ngram_size)
    rolling_min = (ngram_hashes >> 32 << 32) | positions.astype(np.uint64)
    covered = 1
    while step := min(covered, window_size - ngram_size + 1 - covered):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered += step
    minimizers = (rolling_min[window_starts] & 0xFFFFFFFF).astype(np.int64)
    run_starts, run_lengths = find_runs(minimizers)
    word_indices = minimizers[run_starts]
    lead = minimizers[run_starts] - window_starts[run_starts]
    return Anchors(
        text_indices[run_starts],
        word_indices,
        ngram_hashes[word_indices].view(np.int64),
        lead,
        run_lengths - 1 + window_size - lead,
    )


def extract_suffixes(
    words: TokenizedTexts, anchors: Anchors, n_parts: np.ndarray, doc_ids: np.ndarray
) -> pa.RecordBatch:
    """Extract each anchor's suffix and ``lead`` preceding words, up to the end of its last window.

    Periodic text produces identical suffixes close together. These are collapsed into one row
    spanning from the ``first`` anchor to the ``last``.
    """
    sizes = anchors.lead + anchors.tail
    content_hashes = hash_sequences(words.hashes, anchors.word - anchors.lead, sizes)
    order = np.lexsort((anchors.word, content_hashes))
    anchors = anchors.take(order)
    sizes = sizes[order]
    content_hashes = content_hashes[order]
    is_run_start = np.ones(len(order), bool)
    is_run_start[1:] = (np.diff(content_hashes) != 0) | (np.diff(anchors.owner) != 0)
    is_run_start[1:] |= np.diff(anchors.word) > anchors.tail[1:]
    run_starts, run_lengths = find_runs(np.cumsum(is_run_start))
    positions = anchors.word - words.bounds[anchors.owner]
    first_anchors = anchors.take(run_starts)
    sizes = sizes[run_starts]
    suffix_indices, offsets = segment_indices(sizes)
    codes = words.hashes[
        (first_anchors.word - first_anchors.lead)[suffix_indices] + offsets
    ].astype(np.uint32) | np.uint32(1)
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(4 * sizes, np.int32)),
        pa.py_buffer(codes),
    ]
    return pa.record_batch(
        {
            "key": first_anchors.key,
            "parts": n_parts[order[run_starts]],
            "doc_id": doc_ids[first_anchors.owner],
            "first": positions[run_starts],
            "last": positions[run_starts + run_lengths - 1],
            "lead": first_anchors.lead,
            "words": pa.Array.from_buffers(pa.binary(), len(run_starts), buffers),
        }
    )


def match_suffixes(
    block: pa.RecordBatch, window_size: int, ngram_size: int
) -> list[pa.RecordBatch]:
    """Find word ranges shared by multiple documents in a block of suffixes grouped by key.

    A range is ``copied`` if it also occurs in a document with a lower id. Keys whose suffixes may
    continue in another block cannot be resolved locally, so each of their windows is also returned
    with a ``digest``, for the lowest-id document in this block that contains it.
    """
    columns = ("key", "parts", "doc_id", "first", "last", "lead")
    keys, n_parts, doc_ids, first, last, lead = (
        block[name].to_numpy() for name in columns
    )
    codes = unpack_binary(block["words"], np.uint32)
    sizes = pc.binary_length(block["words"]).to_numpy() // 4
    max_lead = window_size - ngram_size
    code_matrix = np.zeros((len(block), max_lead + window_size), ">u4")
    suffix_indices, offsets = segment_indices(sizes)
    code_matrix[suffix_indices, max_lead - lead[suffix_indices] + offsets] = codes
    has_window, in_earlier_doc, in_later_doc = _compare(
        code_matrix, doc_ids, max_lead, window_size
    )

    def build_ranges(
        rows, max_left, min_left, copied: bool, digests=None
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc_id": doc_ids[rows],
                "start": first[rows] - max_left,
                "end": last[rows] - min_left + window_size,
                "copied": np.full(len(rows), copied),
                "digest": (
                    pa.nulls(len(rows), pa.int64()) if digests is None else digests
                ),
            }
        )

    def merge_windows(match_mask: np.ndarray, copied: bool) -> pa.RecordBatch:
        rows = np.flatnonzero(match_mask.any(axis=1))
        max_left = max_lead - match_mask[rows, ::-1].argmax(axis=1)
        return build_ranges(rows, max_left, match_mask[rows].argmax(axis=1), copied)

    may_span_blocks = (n_parts > 1) | (keys == keys[0]) | (keys == keys[-1])
    rows, left = np.nonzero(has_window & ~in_earlier_doc & may_span_blocks[:, None])
    window_starts = sizes_to_offsets(sizes)[rows] + lead[rows] - left
    digests = hash_sequences(
        mix64(codes.astype(np.uint64)), window_starts, window_size
    ).view(np.int64)
    pending = build_ranges(rows, left, left, False, digests)
    return [
        merge_windows(in_earlier_doc, True),
        merge_windows(in_later_doc & ~in_earlier_doc, False),
        pending,
    ]


def _compare(
    code_matrix: np.ndarray, doc_ids: np.ndarray, max_lead: int, window_size: int
):
    """Sort suffixes, find the longest common prefix (LCP) of neighbours, then extend matches left.

    Return three masks indexed by suffix and number of words left of the anchor: whether that window
    exists, whether it occurs in a lower-id document, and whether it occurs in a higher-id document.
    """
    suffixes = np.ascontiguousarray(code_matrix[:, max_lead:])
    order = np.argsort(suffixes.view(f"S{4 * window_size}").ravel())
    code_matrix = code_matrix[order]
    suffixes = suffixes[order]
    doc_ids = doc_ids[order]
    matches_previous = (suffixes[1:] == suffixes[:-1]) & (suffixes[1:] != 0)
    lcp = np.append(0, np.logical_and.accumulate(matches_previous, axis=1).sum(axis=1))
    has_window, in_earlier_doc, in_later_doc = np.zeros(
        (3, len(code_matrix), max_lead + 1), bool
    )
    left_hashes = np.zeros(len(code_matrix), np.uint64)
    for left in range(max_lead + 1):
        left_hashes = mix64(left_hashes + code_matrix[:, max_lead - left])
        rows = np.flatnonzero(
            (code_matrix[:, max_lead - left] != 0)
            & (suffixes[:, window_size - left - 1] != 0)
        )
        prefix_groups = np.cumsum(lcp < window_size - left, dtype=np.uint64)
        _, match_groups = np.unique(
            left_hashes[rows] + prefix_groups[rows] * GOLDEN_GAMMA, return_inverse=True
        )
        min_doc_ids = np.full(len(rows), doc_ids.max())
        max_doc_ids = np.full(len(rows), doc_ids.min())
        np.minimum.at(min_doc_ids, match_groups, doc_ids[rows])
        np.maximum.at(max_doc_ids, match_groups, doc_ids[rows])
        has_window[order[rows], left] = True
        in_earlier_doc[order[rows], left] = min_doc_ids[match_groups] < doc_ids[rows]
        in_later_doc[order[rows], left] = max_doc_ids[match_groups] > doc_ids[rows]
    return has_window, in_earlier_doc, in_later_doc
