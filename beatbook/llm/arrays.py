"""NumPy helpers for the work inside one task: hashing, runs of equal values and Arrow lists."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def hash_sequences(hashes: np.ndarray, starts: np.ndarray, lengths) -> np.ndarray:
    """One hash for each stretch of ``hashes``, at a cost that does not depend on its length."""
    sums = sizes_to_offsets(
        hashes * np.cumprod(np.full(len(hashes), GOLDEN_GAMMA)), np.uint64
    )
    undo_position = np.cumprod(np.full(len(hashes), GOLDEN_GAMMA_INVERSE))
    return mix64((sums[starts + lengths] - sums[starts]) * undo_position[starts])


def sizes_to_offsets(sizes, dtype=np.int64) -> np.ndarray:
    """Where pieces of these sizes start when laid end to end, and where the last one ends."""
    result = np.zeros(len(sizes) + 1, dtype)
    np.cumsum(sizes, dtype=dtype, out=result[1:])
    return result


def segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of pieces of these sizes: its piece, and its position in that piece."""
    pieces = np.repeat(np.arange(len(sizes)), sizes)
    return pieces, np.arange(len(pieces)) - sizes_to_offsets(sizes)[pieces]


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order. For hashes, sorting is much faster than ``np.unique``."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def lookup_sorted(
    ordered: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Which of the wanted values a sorted array holds, and the positions of those that it does."""
    positions = np.searchsorted(ordered, wanted)
    found = positions < len(ordered)
    found[found] = ordered[positions[found]] == wanted[found]
    return found, positions[found]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """The logistic function, without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def to_list_array(pieces: Sequence[np.ndarray], dtype) -> pa.ListArray:
    """An Arrow list column with one row per piece."""
    values = np.concatenate(pieces).astype(dtype) if len(pieces) else np.empty(0, dtype)
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(piece) for piece in pieces], np.int32), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """An Arrow list column with the rows of a matrix."""
    bounds = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(bounds, matrix.ravel())


def flatten_list_array(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The elements of all lists of an Arrow column."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False)


def unpack_binary(column: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    """The numbers packed into all values of a binary column."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
