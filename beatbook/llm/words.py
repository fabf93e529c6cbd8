"""Vectorized word tokenization and hashing of Arrow batches, without creating Python strings."""

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from beatbook.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    mix64,
    sizes_to_offsets,
    find_runs,
    hash_sequences,
    segment_indices,
)

# Texts are processed in chunks of about this size to bound memory usage per task.
CHUNK_BYTES = 2**20
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``CHUNK_BYTES`` of ``text``."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, count in zip(
            *find_runs(sizes_to_offsets(lengths)[:-1] // CHUNK_BYTES)
        ):
            yield batch.slice(start, count)


class TokenizedTexts:
    """A batch of texts tokenized into words on ASCII whitespace.

    ``fold_case`` lowercases ASCII letters. With ``split_at_punctuation``, every non-alphanumeric
    ASCII character is also a delimiter.

    ``data`` holds the UTF-8 bytes of all texts, each followed by a newline, and ``byte_bounds``
    holds each text's byte offsets. ``starts`` and ``ends`` are the byte offsets of the words in
    ``data``, and ``bounds`` gives each text's range of word indices.
    """

    def __init__(
        self, texts, *, fold_case: bool = True, split_at_punctuation: bool = False
    ):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        lines = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.byte_bounds = sizes_to_offsets(pc.binary_length(lines).to_numpy())
        n_bytes = self.byte_bounds[-1]
        self._padded = np.zeros(n_bytes + 8, np.uint8)
        self.data = data = self._padded[:n_bytes]
        data[:] = np.frombuffer(lines.buffers()[2], np.uint8, n_bytes)
        if fold_case:
            data |= is_between(data, "A", "Z").view(np.uint8) * np.uint8(32)
        if split_at_punctuation:
            self.in_word = is_letter(data) | is_between(data, "0", "9")
        else:
            self.in_word = ~((data == ord(" ")) | is_between(data, "\t", "\r"))
        word_boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = word_boundaries[0::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        return self.span_hashes(self.starts, self.ends)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range in ``data``, reading in 8-byte blocks."""
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", self._padded, strides=(1,))
        lengths = ends - starts
        head_blocks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(head_blocks + lengths.astype(np.uint64) * GOLDEN_GAMMA)
        long_spans = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_spans] - 1) // 8
        span_indices, block_indices = segment_indices(n_tail_blocks)
        offsets = starts[long_spans][span_indices] + 8 * (block_indices + 1)
        tail_blocks = (
            uint64_view[offsets]
            & _LOW_BYTE_MASKS[np.minimum(ends[long_spans][span_indices] - offsets, 8)]
        )
        tail_blocks = mix64(
            mix64(tail_blocks) + block_indices.astype(np.uint64) * GOLDEN_GAMMA
        )
        hashes[long_spans] = mix64(
            hashes[long_spans]
            + np.add.reduceat(tail_blocks, sizes_to_offsets(n_tail_blocks)[:-1])
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word window in a text."""
        text_indices, positions = segment_indices(
            np.maximum(self.counts - width + 1, 0)
        )
        return text_indices, self.bounds[text_indices] + positions

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes.

        A non-empty text with fewer than ``width`` words is a single shingle.
        """
        shingle_counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        text_indices, positions = segment_indices(shingle_counts)
        lengths = np.minimum(self.counts, width)[text_indices]
        shingles = hash_sequences(
            self.hashes, self.bounds[text_indices] + positions, lengths
        )
        offsets = sizes_to_offsets(shingle_counts).tolist()
        return [
            distinct(shingles[start:end]) for start, end in zip(offsets, offsets[1:])
        ]


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are ASCII letters or part of a non-ASCII character."""
    return is_between(data | 32, "a", "z") | (data >= 128)


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that start a UTF-8 code point."""
    return data & 0xC0 != 0x80
