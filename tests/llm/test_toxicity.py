"""Ordinal regression recovers severity grades. The test insults are harmless, made-up words."""

import numpy as np
import pytest

from beatbook.llm.corpus import read_table
from beatbook.llm.ordinal_regression import (
    SparseRows,
    exceedance_probabilities,
    fit_ordinal,
)
from beatbook.llm.toxicity import fit_severity, score_severity
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator, make_documents_df
from tests.support import make_df, collect_sorted

INSULTS = ["", "Grumbox,", "SNARFLEZ!", "(vexwug)"]
SEVERITY_SCHEMA = "doc_id long, severity int"


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(14)
    weights = np.array([0.0, 1.0, 2.0, 4.0])
    thresholds = np.array([1.0, 2.0, 4.5])
    dense = (rng.random((8_000, 4)) < 0.3) * 1.0
    grades = (
        rng.random((len(dense), 1))
        < exceedance_probabilities(dense @ weights, thresholds)
    ).sum(axis=1)
    features = SparseRows(len(dense), *np.nonzero(dense), dense[dense > 0])
    fitted_weights, fitted_thresholds = fit_ordinal(features, grades, 3, np.zeros(4))
    assert fitted_weights == pytest.approx(weights, abs=0.15)
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.15)


def test_grades_unseen_texts_regardless_of_insult_position(spark):
    generator = TextGenerator(15)
    grades = [max(i % 8 - 4, 0) for i in range(800)]
    texts = [f"{generator.text()} {INSULTS[grade]}" for grade in grades]
    texts += [f"{generator.text(200_000)} {INSULTS[3]}", *EDGE_CASE_TEXTS]
    grades += [3] + [0] * len(EDGE_CASE_TEXTS)
    rows = list(enumerate(texts))
    docs_df = make_documents_df(spark, [*rows, rows[7], (None, texts[7])])
    labels_df = make_df(
        spark,
        [*enumerate(grades[:600]), (700, None), (None, 1), (701, -1)],
        SEVERITY_SCHEMA,
    )
    scores = score_severity(
        docs_df, fit_severity(docs_df, labels_df, "severity")
    ).collect()
    assert len(scores) == len(rows) + 2
    for row in scores:
        grade = grades[7 if row.doc_id is None else row.doc_id]
        assert (row.grade, row.toxic) == (grade, grade > 0)
        assert row.expected_severity == pytest.approx(grade, abs=0.3)


@pytest.mark.parametrize("flag", [0, 1])
def test_single_class_training_predicts_that_class(spark, flag):
    docs_df = make_documents_df(spark, enumerate(["some words", "other words", None]))
    labels_df = make_df(spark, [(0, flag), (1, flag)], SEVERITY_SCHEMA)
    scores_df = score_severity(
        docs_df, fit_severity(docs_df, labels_df, "severity", split_flags=3)
    )
    assert collect_sorted(scores_df.select("toxic").distinct()) == [(bool(flag),)]


def test_detects_held_out_toxic_documents_from_binary_labels_only(spark, sample_dir):
    large_sample_dir = sample_dir.replace("sf0.01", "sf0.1")
    docs_df, labels_df = (
        read_table(spark, large_sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_severity(
        docs_df, labels_df.where("doc_id % 3 != 0"), "toxic", split_flags=3
    )
    # Exclude junk: some of it was labelled before being corrupted and no longer contains an insult.
    clean_labels_df = labels_df.where("doc_id % 3 = 0 AND quality = 1")
    ground_truth_df = clean_labels_df.selectExpr("doc_id", "toxic = 1 AS flagged")
    held_out_pdf = (
        score_severity(docs_df, model).join(ground_truth_df, "doc_id").toPandas()
    )
    assert (np.diff(model.thresholds) > 0).all() and set(held_out_pdf["grade"]) == {
        0,
        1,
        2,
        3,
    }
    assert held_out_pdf["toxic"][held_out_pdf["flagged"]].mean() >= 0.93
    assert held_out_pdf["toxic"][~held_out_pdf["flagged"]].mean() <= 0.01
