"""An R-tree over count vectors that generates candidate pairs for set similarity joins.

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts (Zhang et
al., "An efficient framework for exact set similarity search using tree structure indexes", 2017).
The sum of the element-wise minima of two vectors is an upper bound on the overlap of their sets.
The same sum over the upper corners of two bounding boxes bounds every pair across those boxes.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from beatbook.llm.arrays import find_runs

FANOUT = 8
_MAX_COUNT = 255
_BATCH_BYTES = 2**21
_TOKENS_PER_BATCH = 2**13


def count_vector(tokens: np.ndarray, num_buckets: int) -> np.ndarray:
    """Count the hashed tokens in each bucket, clipping the counts to fit in ``uint8``."""
    counts = np.bincount(
        (tokens % np.uint64(num_buckets)).astype(np.intp), minlength=num_buckets
    )
    return np.minimum(counts, _MAX_COUNT).astype(np.uint8)


def stack_count_vectors(vectors: Sequence[np.ndarray]) -> np.ndarray:
    """Stack vectors of power-of-two length into a matrix, merging buckets to match the shortest."""
    num_buckets = min(map(len, vectors))
    merged = (vector.reshape(-1, num_buckets).sum(axis=0) for vector in vectors)
    return np.array(
        [np.minimum(counts, _MAX_COUNT).astype(np.uint8) for counts in merged]
    )


def overlap_thresholds(
    points: np.ndarray, sizes: np.ndarray, min_percent: int
) -> np.ndarray:
    """Compute each set's contribution to the minimum overlap required of a similar pair.

    The overlap bound of a similar pair is at least the sum of its two thresholds. At similarity
    ``t``, the symmetric difference of two sets is at most ``(1 - t) / (1 + t)`` of their combined
    size. This also bounds the L1 distance between their vectors, even when counts are clipped.
    """
    max_difference = sizes * (100 - min_percent) / (100 + min_percent)
    return (points.sum(axis=1) - max_difference) / 2 - 1e-6


class CountTree:
    """A bulk-loaded R-tree. Box ``i`` has up to ``FANOUT`` children, starting at ``i * FANOUT``."""

    def __init__(self, points: np.ndarray, thresholds: np.ndarray):
        self.order = _spatial_order(
            np.column_stack([thresholds, points]), np.arange(len(points))
        )
        self.levels = [(points[self.order], thresholds[self.order])]
        while len(self.levels[-1][1]) > FANOUT:
            corners, min_thresholds = self.levels[-1]
            starts = np.arange(0, len(min_thresholds), FANOUT)
            boxes = np.maximum.reduceat(corners, starts), np.minimum.reduceat(
                min_thresholds, starts
            )
            self.levels.append(boxes)

    def join(self, other: "CountTree") -> tuple[np.ndarray, np.ndarray]:
        """Return index pairs that satisfy the overlap bound. A self-join returns each pair once."""
        left = np.zeros(1, np.intp)
        right = np.zeros(1, np.intp)
        for level in reversed(range(max(len(self.levels), len(other.levels)))):
            left, right = self._descend(level, left, right)
            right, left = other._descend(level, right, left)
            if other is self:
                is_ordered = left <= right if level else left < right
                left, right = left[is_ordered], right[is_ordered]
            if level < min(len(self.levels), len(other.levels)):
                is_candidate = _may_overlap(
                    self.levels[level], left, other.levels[level], right
                )
                left = left[is_candidate]
                right = right[is_candidate]
        return self.order[left], other.order[right]

    def _descend(self, level: int, boxes: np.ndarray, other_boxes: np.ndarray):
        if level >= len(self.levels):
            return boxes, other_boxes
        children = (boxes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        in_bounds = children < len(self.levels[level][1])
        return children[in_bounds], np.repeat(other_boxes, FANOUT)[in_bounds]


def count_overlaps(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact intersection size of each pair of sets using bitmaps of shared tokens."""
    tokens = np.concatenate(sets)
    order = np.argsort(tokens)
    _, frequencies = find_runs(tokens[order])
    set_indices = np.repeat(
        np.arange(len(sets)), [len(token_set) for token_set in sets]
    )
    set_indices = set_indices[order[np.repeat(frequencies > 1, frequencies)]]
    frequencies = frequencies[frequencies > 1]
    columns = np.repeat(np.arange(len(frequencies)), frequencies)
    overlaps = np.zeros(len(left), np.int64)
    for start, count in zip(*find_runs(columns // _TOKENS_PER_BATCH)):
        bits = columns[start : start + count] % _TOKENS_PER_BATCH
        membership = np.zeros((len(sets), (bits[-1] // 64 + 1) * 64), bool)
        membership[set_indices[start : start + count], bits] = True
        bitmaps = np.packbits(membership, axis=1).view(np.uint64)
        for batch in _batch_slices(len(left), bitmaps[0].nbytes):
            intersection = bitmaps[left[batch]] & bitmaps[right[batch]]
            overlaps[batch] += np.bitwise_count(intersection).sum(
                axis=1, dtype=np.int64
            )
    return overlaps


def _spatial_order(coordinates: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points by recursively partitioning them along the axis with the largest range."""
    if len(indices) <= FANOUT:
        return indices
    split_axis = np.ptp(coordinates[indices], axis=0).argmax()
    indices = indices[np.argsort(coordinates[indices, split_axis], kind="stable")]
    size = FANOUT
    while size * FANOUT < len(indices):
        size *= FANOUT
    boxes = (indices[start : start + size] for start in range(0, len(indices), size))
    return np.concatenate([_spatial_order(coordinates, box) for box in boxes])


def _may_overlap(
    level, boxes: np.ndarray, other_level, other_boxes: np.ndarray
) -> np.ndarray:
    (corners, thresholds), (other_corners, other_thresholds) = level, other_level
    upper_bounds = np.empty(len(boxes), np.uint32)
    for batch in _batch_slices(len(boxes), corners.shape[1]):
        minima = np.minimum(corners[boxes[batch]], other_corners[other_boxes[batch]])
        upper_bounds[batch] = minima.sum(axis=1, dtype=np.uint32)
    return upper_bounds >= thresholds[boxes] + other_thresholds[other_boxes]


def _batch_slices(num_pairs: int, bytes_per_pair: int) -> Iterator[slice]:
    batch_size = max(_BATCH_BYTES // bytes_per_pair, 1)
    return (
        slice(start, start + batch_size) for start in range(0, num_pairs, batch_size)
    )
