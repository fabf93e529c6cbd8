"""The classifier detects junk and estimates the class prior without negative labels."""

import numpy as np
import pytest

from beatbook.llm.corpus import read_table
from beatbook.llm.jobs import quality_scores
from beatbook.llm.quality_classifier import (
    extract_features,
    fit_quality_classifier,
    risk_gradient,
    score_quality,
)
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator, make_documents_df
from tests.support import make_df, collect_sorted


@pytest.mark.parametrize("junk_tenths", [1, 5])
def test_estimates_prior_and_detects_junk_from_positive_labels_only(spark, junk_tenths):
    generator = TextGenerator(11)
    good_mask = np.arange(1_500) % 10 >= junk_tenths
    texts = [generator.text() if is_good else generator.junk() for is_good in good_mask]
    features_df = extract_features(make_documents_df(spark, enumerate(texts)))
    trusted_df = make_df(
        spark, [(int(n),) for n in np.flatnonzero(good_mask)[:400]], "doc_id long"
    )
    model = fit_quality_classifier(features_df, trusted_df, block_rows=600)
    scores = np.array(collect_sorted(score_quality(features_df, model)))[:, 1]
    assert model.prior == pytest.approx(good_mask.mean(), abs=0.03)
    assert (scores[good_mask] >= 0.5).mean() >= 0.98 and (
        scores[~good_mask] < 0.3
    ).mean() >= 0.98


def test_edge_case_scores_are_independent_of_partitioning(spark):
    generator = TextGenerator(12)
    rows = list(enumerate([*EDGE_CASE_TEXTS, *(generator.text() for _ in range(40))]))
    features_df = extract_features(
        make_documents_df(spark, [*rows, rows[20], (None, rows[20][1])])
    )
    trusted_df = make_df(
        spark, [(n,) for n in [None, 0, 20, *range(20, 40), 999]], "doc_id long"
    )
    first, second = (
        collect_sorted(
            score_quality(
                features_df, fit_quality_classifier(train_df, trusted_df, epochs=1)
            )
        )
        for train_df in (features_df, features_df.repartition(5))
    )
    assert first == second and len(first) == len(rows) + 2
    assert (
        all(0 <= score <= 1 for _, score in first)
        and dict(first)[None] == dict(first)[20]
    )
    untrained_scores_df = score_quality(
        features_df, fit_quality_classifier(features_df, trusted_df.limit(0))
    )
    assert {score for _, score in collect_sorted(untrained_scores_df)} == {0.5}


@pytest.mark.parametrize(("shift", "overfitted"), [(0.0, False), (3.0, True)])
def test_gradient_matches_finite_differences_and_reverses_for_negative_risk(
    shift, overfitted
):
    rng = np.random.default_rng(13)
    prior = 0.6
    weights = np.array([1.0, 0.5])
    positives = rng.normal(shift, size=(50, 2))
    unlabelled = rng.normal(size=(80, 2))

    def objective(coefs: np.ndarray) -> float:
        positive_risk = prior * np.logaddexp(0, -positives @ coefs).mean()
        negative_risk = np.logaddexp(0, unlabelled @ coefs).mean()
        negative_risk -= prior * np.logaddexp(0, positives @ coefs).mean()
        assert (negative_risk < 0) == overfitted
        return -negative_risk if overfitted else positive_risk + negative_risk

    numerical_gradient = [
        (objective(weights + step) - objective(weights)) / 1e-6
        for step in 1e-6 * np.eye(2)
    ]
    assert risk_gradient(weights, positives, unlabelled, prior) == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def test_held_out_predictions_match_labels(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "labels")
    held_out_pdf = (
        quality_scores(spark, sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    recall = (
        (held_out_pdf["predicted"] == held_out_pdf["quality"])
        .groupby(held_out_pdf["quality"])
        .mean()
    )
    assert recall[1] >= 0.95 and recall[0] >= 0.9
