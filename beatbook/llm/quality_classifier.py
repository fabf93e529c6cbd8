"""A positive-unlabelled (PU) quality classifier that trains without negative examples.

Unlabelled text is a mixture of positives (good text) and negatives. If the fraction of positives is
``prior``, the risk on negatives is the risk on the mixture minus ``prior`` times the risk on
labelled positives. The classifier minimises this unbiased risk, with the negative-class term
clamped at zero (Kiryo et al., "Positive-unlabeled learning with non-negative risk estimator",
2017). The prior is estimated from the highest scores, where the mixture contains only positives
(Garg et al., 2021).

Training uses all unlabelled rows. They are hash-partitioned into blocks, each block is trained
independently against the positive sample, and the blocks' weights are averaged after every epoch.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, posexplode, xxhash64

from beatbook.llm.arrays import flatten_list_array, matrix_to_list_array, sigmoid
from beatbook.llm.corpus import sample_labels, select_texts
from beatbook.llm.text_statistics import FEATURES, count_statistics, feature_matrix
from beatbook.llm.words import split_batches
from beatbook.workspace import store

_STEPS = 300
_BATCH_SIZE = 2048
_LEARNING_RATE = 0.2
_L2_PENALTY = 1e-4
_TAIL_QUANTILE = 0.01
_MIN_SCALE = 0.02
_SCORE_BINS = 100


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over each feature's distance outside its range in the positive sample."""

    low: np.ndarray
    high: np.ndarray
    weights: np.ndarray
    prior: float | None = None

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Return an intercept and each feature's scaled distance below ``low`` and above ``high``."""
        scale = np.maximum(self.high - self.low, _MIN_SCALE)
        distances = np.hstack(
            [(self.low - features) / scale, (features - self.high) / scale]
        )
        return np.column_stack(
            [np.ones(len(features)), np.tanh(np.maximum(distances, 0))]
        )

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each text."""
        return (self.inputs(features) * self.weights).sum(axis=1)


def extract_features(docs: DataFrame) -> DataFrame:
    """Materialise ``doc_id`` and ``features`` for every row. Only this step reads the texts."""

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            features = matrix_to_list_array(
                feature_matrix(count_statistics(chunk["text"]))
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "features": features})

    return store(
        select_texts(docs).mapInArrow(featurise, "doc_id long, features array<double>")
    )


def fit_quality_classifier(
    features_df: DataFrame,
    positives_df: DataFrame,
    *,
    epochs: int = 2,
    block_rows: int = 20_000,
    max_positive_rows: int = 20_000,
) -> QualityModel:
    """Fit on all of ``features_df`` as unlabelled data and the ids in ``positives_df`` as positives.

    At most ``max_positive_rows`` of these ids are used. A warm-up epoch only separates positive
    from unlabelled rows. Each of the following ``epochs`` re-estimates the prior and then minimises
    the non-negative risk. Rows are deduplicated, and the model does not depend on the partitioning.
    If there are no positives, every score is 0.5.
    """
    positive_ids = sample_labels(
        positives_df.select("doc_id", lit(1).alias("good")), "good", max_positive_rows
    )
    positives_by_id = features_df.join(positive_ids, "doc_id").groupBy("doc_id")
    positives = _to_feature_matrix(
        positives_by_id.agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    init_weights = np.zeros(2 * len(FEATURES) + 1)
    if not len(positives):
        return QualityModel(*np.zeros((2, len(FEATURES))), init_weights)
    model = QualityModel(
        *np.quantile(positives, [_TAIL_QUANTILE, 1 - _TAIL_QUANTILE], axis=0),
        init_weights,
    )
    unlabelled = store(features_df.select("doc_id", "features").distinct())
    block_id = pmod(
        xxhash64("doc_id", "features"), unlabelled.count() // block_rows + 1
    )
    blocks = unlabelled.withColumn("block", block_id)
    model = _train_epoch(model, blocks, positives)
    for _ in range(epochs):
        model = replace(model, prior=_estimate_prior(model, unlabelled, positives))
        model = _train_epoch(model, blocks, positives)
    return model


def score_quality(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its text is good.

    Scores depend only on the text. Null and empty texts are scored as texts without words. Rows are
    scored independently, so ids may be null or duplicated.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = sigmoid(model.margins(_to_feature_matrix(batch)))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return features_df.select("doc_id", "features").mapInArrow(
        score_batches, "doc_id long, score double"
    )


def risk_gradient(
    weights: np.ndarray,
    positives: np.ndarray,
    unlabelled: np.ndarray,
    prior: float | None,
) -> np.ndarray:
    """Compute the gradient of the non-negative PU risk under the logistic loss.

    A negative-class risk below zero can only come from overfitting. In that case, return that
    term's negated gradient, so that a descent step moves it back towards zero. If ``prior`` is
    None, all unlabelled rows are treated as negatives.
    """
    positive_margins = positives @ weights
    unlabelled_margins = unlabelled @ weights
    positive_grad = -sigmoid(-positive_margins) @ positives / len(positives)
    unlabelled_grad = sigmoid(unlabelled_margins) @ unlabelled / len(unlabelled)
    if prior is None:
        return positive_grad + unlabelled_grad
    negative_risk = (
        np.logaddexp(0, unlabelled_margins).mean()
        - prior * np.logaddexp(0, positive_margins).mean()
    )
    negative_grad = unlabelled_grad - prior * sigmoid(
        positive_margins
    ) @ positives / len(positives)
    return (
        prior * positive_grad + negative_grad if negative_risk >= 0 else -negative_grad
    )


def _to_feature_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return flatten_list_array(rows["features"]).reshape(-1, len(FEATURES))


def _train_epoch(
    model: QualityModel, blocks: DataFrame, positives: np.ndarray
) -> QualityModel:
    def train_block(block: pa.Table) -> pa.Table:
        features = _to_feature_matrix(block)
        unlabelled = model.inputs(features[np.lexsort(features.T)])
        weights = _descend(model, model.inputs(positives), unlabelled)
        return pa.table({"rows": [len(block)], "weights": [weights]})

    block_weights = blocks.groupBy("block").applyInArrow(
        train_block, "rows long, weights array<double>"
    )
    exploded = block_weights.select(
        "rows", posexplode("weights").alias("input", "weight")
    )
    means = exploded.groupBy("input").agg(
        F.sum(col("rows") * col("weight")) / F.sum("rows")
    )
    # Round so that floating-point summation order does not affect the next epoch.
    return replace(
        model, weights=np.round([mean for _, mean in sorted(means.collect())], 6)
    )


def _descend(
    model: QualityModel, positives: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Run Adam with linear learning rate decay, cycling through mini-batches of both datasets."""
    rng = np.random.default_rng(0)
    positive_batches, unlabelled_batches = (
        np.array_split(rng.permutation(rows), len(rows) // _BATCH_SIZE + 1)
        for rows in (positives, unlabelled)
    )
    weights = model.weights.copy()
    first_moment, second_moment = np.zeros((2, len(weights)))
    for step in range(1, _STEPS + 1):
        batch = (
            positive_batches[step % len(positive_batches)],
            unlabelled_batches[step % len(unlabelled_batches)],
        )
        gradient = risk_gradient(weights, *batch, model.prior) + _L2_PENALTY * weights
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3
        weights -= (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * first_moment
            / (1 - 0.9**step)
            / scale
        )
    return weights


def _estimate_prior(
    model: QualityModel, unlabelled: DataFrame, positives: np.ndarray
) -> float:
    """Estimate the class prior as the ratio of unlabelled to positive fractions above a threshold.

    The score threshold is chosen to minimise the ratio's upper confidence bound.
    """
    positive_margins = model.margins(positives)
    thresholds = np.unique(
        np.quantile(
            positive_margins, np.arange(_SCORE_BINS) / _SCORE_BINS, method="lower"
        )
    )

    def count_above_thresholds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            num_above = (
                model.margins(_to_feature_matrix(batch))[:, None] >= thresholds
            ).sum(axis=0)
            num_rows = np.full(len(thresholds), len(batch))
            yield pa.record_batch(
                {
                    "cut": np.arange(len(thresholds)),
                    "above": num_above,
                    "rows": num_rows,
                }
            )

    counts = unlabelled.mapInArrow(
        count_above_thresholds, "cut long, above long, rows long"
    )
    _, num_above, num_rows = np.array(
        sorted(counts.groupBy("cut").sum("above", "rows").collect())
    ).T
    recall = (positive_margins[:, None] >= thresholds).mean(axis=0)
    margin_of_error = 1.4 * (len(positive_margins) ** -0.5 + num_rows**-0.5)
    best_idx = ((num_above / num_rows + margin_of_error) / recall).argmin()
    return float(
        np.clip(num_above[best_idx] / num_rows[best_idx] / recall[best_idx], 0.01, 0.99)
    )
