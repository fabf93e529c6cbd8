"""A log-frequency Bloom filter (Talbot and Osborne, 2007) for approximate counts.

Keys are not stored. Each count is quantized to a level on a logarithmic scale, and its key is
inserted once per level up to that one. A lookup probes successive levels until the first miss. The
filter never underestimates a level, and overestimates it for about one key in a thousand.
"""

from typing import NamedTuple

import numpy as np

from beatbook.llm.arrays import GOLDEN_GAMMA, mix64, segment_indices

QUANTIZATION_BASE = 1.5
_BITS_PER_ENTRY = 16
# An entry sets five bits in each of two 64-bit words, so a probe needs at most two memory reads.
_WORDS_PER_ENTRY = 2
_PATTERN_BITS = (mix64(np.arange(5 * 2**12, dtype=np.uint64)) & 63).reshape(5, -1)
_PATTERNS = np.bitwise_or.reduce(np.uint64(1) << _PATTERN_BITS)
_LEVEL_MIN_COUNTS = np.unique(np.ceil(QUANTIZATION_BASE ** np.arange(100)))
_LEVEL_MIDPOINTS = np.append(
    0, np.sqrt(_LEVEL_MIN_COUNTS[:-1] * (_LEVEL_MIN_COUNTS[1:] - 1))
)


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build the filter's bit array, sized for the given counts. Zero counts use no space."""
    levels = np.searchsorted(_LEVEL_MIN_COUNTS, counts, side="right")
    bits = np.zeros(levels.sum() * _BITS_PER_ENTRY // 64 + 1, np.uint64)
    key_indices, steps = segment_indices(levels * _WORDS_PER_ENTRY)
    word_indices, masks = _compute_probes(
        keys[key_indices], steps, np.uint64(len(bits))
    )
    np.bitwise_or.at(bits, word_indices, masks)
    return bits


def dequantize_counts(levels: np.ndarray) -> np.ndarray:
    """Map each level to the geometric midpoint of its count range. Level 0 maps to 0."""
    return _LEVEL_MIDPOINTS[levels]


class FrequencyFilter(NamedTuple):
    """The concatenated bit arrays of one or more shards, with shard offsets in ``bounds``."""

    bits: np.ndarray
    bounds: np.ndarray

    def levels(self, keys: np.ndarray, shards: np.ndarray) -> np.ndarray:
        """Return each key's level as ``uint8``, probing its shard until the first miss."""
        starts = self.bounds[shards]
        sizes = np.diff(self.bounds).astype(np.uint64)[shards]
        hit_counts = np.zeros(len(keys), np.intp)
        active = np.arange(len(keys))
        for step in range((len(_LEVEL_MIDPOINTS) - 1) * _WORDS_PER_ENTRY):
            word_indices, masks = _compute_probes(
                keys[active], np.array([step]), sizes[active]
            )
            active = active[self.bits[starts[active] + word_indices] & masks == masks]
            if not len(active):
                break
            hit_counts[active] = step + 1
        return (hit_counts // _WORDS_PER_ENTRY).astype(np.uint8)


def _compute_probes(
    keys: np.ndarray, steps: np.ndarray, sizes
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(keys + steps.astype(np.uint64) * GOLDEN_GAMMA)
    word_indices = (hashes >> 32) * sizes >> 32
    pattern_indices = hashes & (len(_PATTERNS) - 1)
    return word_indices.view(np.int64), _PATTERNS[pattern_indices.view(np.int64)]
