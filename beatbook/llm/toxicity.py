"""Toxicity scoring: estimate a text's expected severity by ordinal regression on marker terms.

Terms are words and their stems, so the model generalizes to word forms unseen in training. Spark
counts all terms in the labelled sample and selects those associated with toxic texts. Only the
counts of these few markers are collected for fitting. Scoring is a single pass without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log, zeroifnull

from beatbook.llm.arrays import (
    lookup_sorted,
    flatten_list_array,
    to_list_array,
    mix64,
    segment_indices,
)
from beatbook.llm.corpus import sample_labels, materialize, text_hash, select_texts
from beatbook.llm.ordinal_regression import (
    SparseRows,
    exceedance_probabilities,
    fit_ordinal,
)
from beatbook.llm.words import TokenizedTexts, split_batches

_STEM_BYTES = (4, 6)
# A term's strength is a likelihood-ratio (G-test) statistic; the minimum corresponds to p = 0.001.
# Weaker markers are regularized more heavily.
_MIN_STRENGTH = 10.8
_FULL_STRENGTH = 100.0
_MIN_PENALTY = 0.0025


@dataclass(frozen=True)
class SeverityModel:
    """Sorted marker term hashes, their weights, and the grade thresholds."""

    markers: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade_column: str,
    *,
    split_flags: int = 1,
    max_markers: int = 4096,
    max_train_rows: int = 30_000,
) -> SeverityModel:
    """Fit a severity model to ``grade_column`` on at most ``max_train_rows`` labelled documents.

    Grades are integers starting at 0 (non-toxic). If the labels are binary, ``split_flags`` bins
    the positive examples into that many grades of roughly equal size, by quantiles of their scores
    from an initial binary fit.

    Null and negative grades are ignored. Duplicate texts count once, with their highest grade.
    With no toxic examples, the model classifies every text as non-toxic.
    """
    valid_labels = labels.select(
        "doc_id", col(grade_column).cast("long").alias("grade")
    ).filter("grade >= 0")
    labelled_docs = select_texts(docs).join(
        sample_labels(valid_labels, "grade", max_train_rows), "doc_id"
    )
    deduplicated = labelled_docs.groupBy("text").agg(F.max("label").alias("grade"))
    examples = materialize(deduplicated.withColumn("example", text_hash()))
    grade_table = examples.select("example", "grade").toArrow().sort_by("example")
    grades = grade_table["grade"].to_numpy()
    if not grades.any():
        return SeverityModel(
            np.empty(0, np.int64), np.empty(0), np.full(split_flags, np.inf)
        )
    toxic_rate = np.count_nonzero(grades) / (len(grades) + 1)
    markers, strengths = _select_markers(examples, toxic_rate, max_markers)
    penalties = _MIN_PENALTY * np.maximum(_FULL_STRENGTH / strengths, 1) ** 2
    features = _sublinear_tf(_collect_marker_counts(examples, markers))
    weights, thresholds = fit_ordinal(features, grades, grades.max(), penalties)
    if grades.max() == 1 and split_flags > 1:
        raw_scores = features.times(weights)
        cutpoints = np.quantile(
            raw_scores[grades > 0], np.arange(1, split_flags) / split_flags
        )
        grades = grades * (1 + np.searchsorted(cutpoints, raw_scores))
        warm_start = weights, np.append(thresholds, cutpoints)
        weights, thresholds = fit_ordinal(
            features, grades, split_flags, penalties, warm_start
        )
    return SeverityModel(markers[weights > 0], weights[weights > 0], thresholds)


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Return ``doc_id``, ``expected_severity``, ``p_toxic``, ``toxic`` and ``grade`` for each row.

    ``p_toxic`` is the probability of a grade above 0, and ``toxic`` is true if it is at least 0.5.
    ``grade`` is the median of the predicted distribution. Null and empty texts get the model's
    lowest scores. Rows are scored independently on their full text; ids may be null or duplicated.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            raw_scores = _sublinear_tf(
                _count_markers(chunk["text"], model.markers)
            ).times(model.weights)
            exceedance_probs = exceedance_probabilities(raw_scores, model.thresholds)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "expected_severity": exceedance_probs.sum(axis=1),
                    "p_toxic": exceedance_probs[:, 0],
                    "toxic": exceedance_probs[:, 0] >= 0.5,
                    "grade": (exceedance_probs >= 0.5).sum(axis=1, dtype=np.int32),
                }
            )

    schema = "doc_id long, expected_severity double, p_toxic double, toxic boolean, grade int"
    return select_texts(docs).mapInArrow(score_batches, schema)


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every word and stem."""
    words = TokenizedTexts(texts, split_at_punctuation=True)
    hashes = [words.hashes]
    text_indices = [words.owners]
    for stem_size in _STEM_BYTES:
        has_stem = words.ends - words.starts >= stem_size
        hashes.append(
            mix64(
                words.span_hashes(
                    words.starts[has_stem], words.starts[has_stem] + stem_size
                )
            )
        )
        text_indices.append(words.owners[has_stem])
    return np.concatenate(hashes).view(np.int64), np.concatenate(text_indices)


def _count_markers(texts: pa.Array, markers: np.ndarray) -> SparseRows:
    (terms, text_indices), n_columns = _terms(texts), max(len(markers), 1)
    found, marker_indices = lookup_sorted(markers, terms)
    flat_indices, counts = np.unique(
        text_indices[found] * n_columns + marker_indices, return_counts=True
    )
    return SparseRows(
        len(texts), flat_indices // n_columns, flat_indices % n_columns, counts
    )


def _sublinear_tf(counts: SparseRows) -> SparseRows:
    return counts._replace(values=1 + np.log(counts.values))


def _select_markers(
    examples: DataFrame, toxic_rate: float, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms most significantly above the baseline ``toxic_rate`` and their strengths."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            terms, text_indices = _terms(chunk["text"])
            _, first_indices = np.unique(terms ^ text_indices, return_index=True)
            terms, inverse, doc_counts = np.unique(
                terms[first_indices], return_inverse=True, return_counts=True
            )
            is_toxic = chunk["grade"].to_numpy()[text_indices[first_indices]] > 0
            toxic_counts = np.bincount(inverse[is_toxic], minlength=len(terms))
            yield pa.record_batch(
                {"term": terms, "all": doc_counts, "toxic": toxic_counts}
            )

    def log_likelihood_term(observed: Column, expected_rate: float) -> Column:
        return zeroifnull(observed * log(observed / (col("all") * expected_rate)))

    partial_counts = examples.select("text", "grade").mapInArrow(
        count_doc_frequencies, "term long, all long, toxic long"
    )
    term_counts = partial_counts.groupBy("term").agg(
        F.sum("all").alias("all"), F.sum("toxic").alias("toxic")
    )
    n_toxic = col("toxic")
    n_non_toxic = col("all") - col("toxic")
    strength = 2 * (
        log_likelihood_term(n_toxic, toxic_rate)
        + log_likelihood_term(n_non_toxic, 1 - toxic_rate)
    )
    candidates = term_counts.filter(n_toxic > col("all") * toxic_rate).withColumn(
        "strength", strength
    )
    significant_terms = candidates.filter(col("strength") >= _MIN_STRENGTH)
    top_terms = (
        significant_terms.orderBy(desc("strength"), "term")
        .limit(limit)
        .toArrow()
        .sort_by("term")
    )
    return top_terms["term"].to_numpy(), top_terms["strength"].to_numpy()


def _collect_marker_counts(examples: DataFrame, markers: np.ndarray) -> SparseRows:
    """Collect marker counts into a sparse matrix with one row per example, sorted by example id."""

    def count_batch_markers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            _, rows, *entries = _count_markers(chunk["text"], markers)
            split_points = np.searchsorted(rows, np.arange(1, len(chunk)))
            marker_indices, counts = (
                to_list_array(np.split(values, split_points), np.int32)
                for values in entries
            )
            yield pa.record_batch(
                {"example": chunk["example"], "markers": marker_indices, "uses": counts}
            )

    schema = "example long, markers array<int>, uses array<int>"
    count_table = (
        examples.mapInArrow(count_batch_markers, schema).toArrow().sort_by("example")
    )
    rows, _ = segment_indices(pc.list_value_length(count_table["markers"]).to_numpy())
    columns = flatten_list_array(count_table["markers"]).astype(np.intp)
    return SparseRows(
        len(count_table), rows, columns, flatten_list_array(count_table["uses"])
    )
