"""Text statistics for quality filtering in any language with whitespace-delimited words."""

import numpy as np

from beatbook.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, hash_sequences
from beatbook.llm.words import (
    TokenizedTexts,
    is_between,
    is_letter,
    is_code_point_start,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
SHORT_WORD = 3

# Each feature is the ratio of two counts.
FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "letterless_share": ("n_letterless_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "line_break_share": ("n_lines", "n_words"),
    "fullness": ("n_words", "n_words"),
}
# Smoothing added to every denominator, so one outlier cannot give a short text an extreme ratio.
_DAMPING = 5


def count_statistics(texts) -> dict[str, np.ndarray]:
    """Compute counts for each text in an Arrow column. All counts are 0 for null or blank texts.

    Characters are code points, and comparisons are case-sensitive. ``n_lines`` counts non-blank
    lines, and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts words
    in trigrams that occur more than once, and ``n_stutters`` words equal to the previous word.
    """
    words = TokenizedTexts(texts, fold_case=False)
    data, n_texts = words.data, len(words.counts)

    def count_bytes_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.byte_bounds))

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(values)[words.bounds])

    def count_bytes_per_word(mask: np.ndarray) -> np.ndarray:
        word_indices = np.searchsorted(words.ends, np.flatnonzero(mask))
        return np.bincount(word_indices, minlength=len(words.starts))

    is_digit = is_between(data, "0", "9")
    is_non_letter = words.in_word & ~is_letter(data)
    word_lengths = (
        words.ends - words.starts - count_bytes_per_word(~is_code_point_start(data))
    )
    is_letterless = count_bytes_per_word(is_non_letter) == word_lengths
    salted_hashes = _salt_by_text(words.hashes, words.owners)
    _, inverse, frequency = np.unique(
        salted_hashes, return_inverse=True, return_counts=True
    )
    text_indices = np.empty(len(frequency), np.int64)
    text_indices[inverse] = words.owners
    top_word_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(top_word_counts, text_indices, frequency)
    adjacent_repeat_texts = words.owners[1:][salted_hashes[1:] == salted_hashes[:-1]]
    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(word_lengths),
        "n_symbols": count_bytes_per_text(
            np.logical_or.reduce([data == ord(c) for c in SYMBOLS])
        ),
        "n_capitals": count_bytes_per_text(is_between(data, "A", "Z")),
        "n_digits": count_bytes_per_text(is_digit),
        "n_punctuation": count_bytes_per_text(is_non_letter & ~is_digit),
        "n_letterless_words": sum_per_text(is_letterless),
        "n_short_words": sum_per_text((word_lengths <= SHORT_WORD) & ~is_letterless),
        "n_distinct_words": np.bincount(text_indices, minlength=n_texts),
        "n_top_word": top_word_counts,
        "n_stutters": np.bincount(adjacent_repeat_texts, minlength=n_texts),
        "n_repeat_words": sum_per_text(_in_repeated_window(words)),
        **_line_counts(words),
    }


def feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row per text and one column per entry in ``FEATURES``."""
    ratios = [
        counts[numerator] / (counts[denominator] + _DAMPING)
        for numerator, denominator in FEATURES.values()
    ]
    return np.column_stack(ratios)


def _salt_by_text(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    return hashes + text_indices.astype(np.uint64) * GOLDEN_GAMMA


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    text_indices, starts = words.windows(REPEAT_WINDOW)
    window_hashes = _salt_by_text(
        hash_sequences(words.hashes, starts, REPEAT_WINDOW), text_indices
    )
    _, inverse, frequency = np.unique(
        window_hashes, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[starts[frequency[inverse] > 1, None] + np.arange(REPEAT_WINDOW)] = True
    return is_repeated


def _line_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.append(0, ends + 1)[:-1]
    has_words = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    starts, ends = starts[has_words], ends[has_words]
    text_indices = np.searchsorted(words.byte_bounds, starts, side="right") - 1
    _, first_indices = np.unique(
        _salt_by_text(words.span_hashes(starts, ends), text_indices), return_index=True
    )
    n_lines = np.bincount(text_indices, minlength=len(words.counts))
    n_distinct_lines = np.bincount(
        text_indices[first_indices], minlength=len(words.counts)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct_lines}
