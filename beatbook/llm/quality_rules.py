"""Quality filtering: two fixed thresholds, then gradient-boosted trees on document statistics."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from beatbook.llm.arrays import flatten_list_array, matrix_to_list_array
from beatbook.llm.boosted_trees import Forest, fit_forest
from beatbook.llm.corpus import sample_labels, select_texts
from beatbook.llm.text_statistics import FEATURES, count_statistics, feature_matrix
from beatbook.llm.words import split_batches

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Monotonic constraints: increasing these features never raises the score, even with noisy labels.
NON_INCREASING_FEATURES = (
    "symbol_share",
    "capital_share",
    "punctuation_share",
    "letterless_share",
    "top_word_share",
    "stutter_share",
    "repeat_share",
    "duplicate_line_share",
)
_REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    non_increasing: tuple[str, ...] = NON_INCREASING_FEATURES,
    non_decreasing: tuple[str, ...] = (),
    max_train_rows: int = 50_000,
) -> Forest:
    """Fit a model to ``labels.quality`` (1 is good) on at most ``max_train_rows`` documents.

    ``non_increasing`` and ``non_decreasing`` name the features with monotonic constraints. Null
    labels and labels with no matching document are ignored, and duplicate ids count once. With no
    labels, every score is 0.5, so only the fixed thresholds reject documents.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            features = matrix_to_list_array(
                feature_matrix(count_statistics(chunk["text"]))
            )
            yield chunk.select(["doc_id", "label"]).append_column("features", features)

    if unknown := {*non_increasing, *non_decreasing} - set(FEATURES):
        raise ValueError(f"no such features: {sorted(unknown)}")
    labelled_docs = select_texts(docs).join(
        sample_labels(labels, "quality", max_train_rows), "doc_id"
    )
    featurized = labelled_docs.withColumn(
        "label", (col("label").cast("int") > 0).cast("double")
    )
    featurized = featurized.mapInArrow(
        extract_features, "doc_id long, label double, features array<double>"
    )
    deduplicated = featurized.groupBy("doc_id", "label").agg(
        F.max("features").alias("features")
    )
    examples = deduplicated.toArrow().sort_by("doc_id")
    constraints = np.array(
        [(name in non_decreasing) - (name in non_increasing) for name in FEATURES]
    )
    features = flatten_list_array(examples["features"]).reshape(-1, len(FEATURES))
    return fit_forest(features, examples["label"].to_numpy(), constraints)


def classify_quality(
    docs: DataFrame, forest: Forest, *, min_score: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, five text counts, ``base_failed``, ``kept`` and ``score`` for each row.

    ``base_failed`` flags texts with fewer than 50 words (including null and empty texts) or with
    over half of their words in repeated trigrams. Other texts are ``kept`` if they score at least
    ``min_score``. Each row is scored independently on its full text, without a shuffle, so
    duplicate rows get identical results and ids may be null.
    """

    def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            results = _classify_texts(chunk["text"], forest, min_score)
            yield pa.record_batch({"doc_id": chunk["doc_id"], **results})

    count_fields = ", ".join(f"{name} long" for name in _REPORTED_COUNTS)
    schema = (
        f"doc_id long, {count_fields}, base_failed boolean, kept boolean, score double"
    )
    return select_texts(docs).mapInArrow(classify_batches, schema)


def filter_by_quality(
    docs: DataFrame, forest: Forest, *, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that pass :func:`classify_quality`, with all columns and no shuffle."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            yield chunk.filter(
                _classify_texts(chunk["text"], forest, min_score)["kept"]
            )

    return docs.mapInArrow(filter_batches, docs.schema)


def _classify_texts(
    texts: pa.Array, forest: Forest, min_score: float
) -> dict[str, np.ndarray]:
    counts = count_statistics(texts)
    n_words = counts["n_words"]
    n_repeat_words = counts["n_repeat_words"]
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    scores = forest.probabilities(feature_matrix(counts))
    results = {
        "base_failed": base_failed,
        "kept": ~base_failed & (scores >= min_score),
        "score": scores,
    }
    return {name: counts[name] for name in _REPORTED_COUNTS} | results
