"""Document statistics are exact, and boosted trees detect junk under monotonic constraints."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from beatbook.llm.boosted_trees import fit_forest
from beatbook.llm.corpus import read_table
from beatbook.llm.quality_rules import (
    fit_quality_rules,
    classify_quality,
    filter_by_quality,
)
from beatbook.llm.text_statistics import count_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    TextGenerator,
    make_documents_df,
    tokenize,
)
from tests.support import assert_rows_equal, make_df, collect_sorted

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_expected_counts(text: str | None) -> tuple:
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text("aA#é\U0001f6b2\0\xa0  \n\n\r\t", max_size=60), min_size=1
    )
)
def test_counts_match_reference_implementation(texts):
    counts = count_statistics(pa.array(["skipped", *texts], pa.string())[1:])
    assert list(zip(*(counts[name] for name in COUNT_COLUMNS))) == [
        compute_expected_counts(text) for text in texts
    ]


def test_monotonic_constraints_hold_despite_conflicting_labels():
    rng = np.random.default_rng(0)
    features = rng.random((3_000, 3))
    signal = np.sin(12 * features).sum(axis=1) + 2 * (features[:, 0] - features[:, 1])
    forest = fit_forest(
        features, (signal > 0).astype(float), np.array([1, -1, 0]), trees=20
    )

    def compute_margin_deltas(feature_index: int) -> np.ndarray:
        grid = np.repeat(features[:100, None], 50, axis=1)
        grid[:, :, feature_index] = np.linspace(0, 1, 50)
        return np.diff(forest.margins(grid.reshape(-1, 3)).reshape(100, 50)).round(9)

    assert compute_margin_deltas(0).min() == 0 < compute_margin_deltas(0).max()
    assert compute_margin_deltas(1).min() < 0 == compute_margin_deltas(1).max()
    assert compute_margin_deltas(2).min() < 0 < compute_margin_deltas(2).max()


def test_vectorized_scoring_matches_recursive_tree_traversal():
    features = np.random.default_rng(1).random((300, 2))
    forest = fit_forest(
        features, (features.prod(axis=1) > 0.2) * 1.0, np.zeros(2, int), trees=5
    )

    def traverse(node: int, row: np.ndarray) -> float:
        child = forest.children[
            node, int(row[forest.feature[node]] > forest.threshold[node])
        ]
        return forest.value[node] if child == node else traverse(child, row)

    expected = [
        forest.bias + sum(traverse(root, row) for root in forest.roots)
        for row in features
    ]
    assert np.allclose(forest.margins(features), expected)


def test_held_out_predictions_match_labels(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    predictions_df = classify_quality(
        docs_df, fit_quality_rules(docs_df, labels_df.where("doc_id % 3 != 0"))
    )
    held_out_pdf = (
        predictions_df.where("NOT base_failed AND doc_id % 3 = 0")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert held_out_pdf["kept"][held_out_pdf["quality"] == 1].mean() >= 0.98
    assert held_out_pdf["kept"][held_out_pdf["quality"] == 0].mean() <= 0.1


def test_only_fixed_thresholds_apply_without_labels(spark):
    unique_words = [f"w{i}" for i in range(60)]
    repeated_words = unique_words[:15] * 2
    boundary_cases = [
        unique_words[:49],
        unique_words[:50],
        repeated_words + unique_words[30:],
        repeated_words + unique_words[31:],
    ]
    rows = list(enumerate([*map(" ".join, boundary_cases), *EDGE_CASE_TEXTS]))
    rows += [rows[1], (None, rows[1][1])]
    docs_df = make_documents_df(spark, rows)
    invalid_labels_df = make_df(
        spark, [(1, None), (None, 0), (99, 0)], TABLE_SCHEMAS["labels"]
    )
    forest = fit_quality_rules(docs_df, invalid_labels_df)
    should_pass = [doc_id in (1, 2, None) for doc_id, _ in rows]
    expected = [
        (n, *compute_expected_counts(text), not ok, ok, 0.5)
        for (n, text), ok in zip(rows, should_pass)
    ]
    assert_rows_equal(classify_quality(docs_df, forest), expected)


def test_filter_preserves_input_columns(spark):
    generator = TextGenerator(2)
    texts = [generator.junk() if i % 4 == 0 else generator.text() for i in range(200)]
    docs_df = make_documents_df(spark, enumerate([*texts, generator.text(30_000)]))
    labels_df = make_df(
        spark,
        [(n, int(n % 4 > 0)) for n in [*range(120), 1, 4]],
        TABLE_SCHEMAS["labels"],
    )
    filtered_df = filter_by_quality(
        docs_df, fit_quality_rules(docs_df, labels_df, max_train_rows=100)
    )
    assert collect_sorted(filtered_df) == collect_sorted(
        docs_df.where("doc_id % 4 > 0 OR doc_id = 200")
    )
