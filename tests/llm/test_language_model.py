"""Test the frequency filter's error bounds and compare the n-gram model to an exact-count model."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatbook.llm.frequency_filter import (
    QUANTIZATION_BASE,
    FrequencyFilter,
    build_filter,
    dequantize_counts,
)
from beatbook.llm.jobs import language_model_scores
from beatbook.llm.language_model import score_texts
from beatbook.llm.ngram_counts import fit_ngram_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    tokenize_lowercase,
)
from tests.support import assert_rows_equal, collect_sorted

CONCENTRATION = 5.0


class ExactModel:
    """Reference n-gram model that applies the same smoothing to exact in-memory counts."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.counts = Counter(
            gram for text in texts for grams in self.grams(text) for gram in grams
        )
        self.repeats = Counter()
        self.followers = Counter()
        for gram, count in self.counts.items():
            self.repeats[gram[:-1]] += count - 1
            self.followers[gram[:-1]] += 1
        self.tokens = self.repeats[()] + self.followers[()]

    def grams(self, text: str | None) -> list[list[tuple]]:
        tokens = (None, *tokenize_lowercase(text), None)
        return [
            [
                tokens[end - length : end]
                for length in range(1, min(self.order, end) + 1)
            ]
            for end in range(2, len(tokens) + 1)
        ]

    def probability(self, grams: list[tuple]) -> float:
        probability = max(self.counts[grams[0]], 1) / (self.tokens + 1)
        for gram in grams[1:]:
            backoff_mass = self.followers[gram[:-1]] + CONCENTRATION
            discounted_count = max(self.counts[gram] - 1, 0)
            probability = (discounted_count + backoff_mass * probability) / (
                self.repeats[gram[:-1]] + backoff_mass
            )
        return probability

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(grams)) for grams in self.grams(text))

    def baseline(self, text: str | None) -> tuple:
        counts = [self.counts[grams[0]] for grams in self.grams(text)]
        total = self.tokens + self.followers[()] + 1
        base_score = math.fsum(math.log10((count + 1) / total) for count in counts)
        return len(counts), np.count_nonzero(counts), base_score


def generate_phrase_texts() -> list[str | None]:
    generator = TextGenerator(8)
    phrases = [generator.text(4) for _ in range(150)]
    texts = [
        " ".join([*generator.chance.choices(phrases, k=20), generator.text(9)])
        for _ in range(300)
    ]
    return [*EDGE_CASE_TEXTS, *texts]


def test_filter_never_undercounts_and_has_low_false_positive_rate():
    rng = np.random.default_rng(9)
    keys, absent_keys = rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    counts = np.minimum(rng.zipf(1.5, len(keys)), 10**12)
    bits = build_filter(keys, counts)
    freq_filter = FrequencyFilter(bits, np.array([0, len(bits)]))
    shards = np.zeros(len(keys), int)
    ratios = dequantize_counts(freq_filter.levels(keys, shards)) / counts
    assert (
        ratios.min() >= QUANTIZATION_BASE**-0.5 - 1e-3
        and (ratios > QUANTIZATION_BASE**0.5).mean() < 0.003
    )
    assert (freq_filter.levels(absent_keys, shards) > 0).mean() < 0.003


def test_smoothed_probabilities_sum_to_one_over_vocabulary_and_unknown_token():
    exact_model = ExactModel(generate_phrase_texts(), 2)
    vocabulary = [gram[0] for gram in exact_model.counts if len(gram) == 1] + [
        "never seen"
    ]
    for context in (None, "la", vocabulary[40], "never seen"):
        total = sum(
            exact_model.probability([(word,), (context, word)]) for word in vocabulary
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize("order", [2, 3])
def test_scores_approximate_exact_model_with_broadcast_or_shuffle(spark, order):
    rows = list(enumerate(generate_phrase_texts()))
    train_rows = [*rows[:250], rows[20]]
    exact_model = ExactModel([text for _, text in train_rows], order)
    model = fit_ngram_model(
        make_documents_df(spark, train_rows), order=order, shard_bytes=200_000
    )
    rows += [rows[30], (None, rows[31][1]), (999, TextGenerator(10).text(250_000))]
    docs = make_documents_df(spark, rows)
    scores = score_texts(docs, model, concentration=CONCENTRATION)
    assert model.shard_count > 3 and model.tokens == exact_model.tokens
    assert_rows_equal(
        scores.drop("score"), [(n, *exact_model.baseline(text)) for n, text in rows]
    )
    texts = dict(rows)
    score_rows = collect_sorted(scores)
    for doc_id, tokens, *_, score in score_rows:
        assert score == pytest.approx(
            exact_model.score(texts[doc_id]), abs=0.5 + 0.04 * tokens
        )
    assert_rows_equal(
        score_texts(docs, model, concentration=CONCENTRATION, max_broadcast_bytes=0),
        score_rows,
    )


def test_shard_handles_lookups_across_multiple_arrow_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    generator = TextGenerator(11)
    train_docs = make_documents_df(spark, [(1, generator.text(40)), (2, "la " * 400)])
    model = fit_ngram_model(train_docs, shard_bytes=20)
    assert 8 < model.shards.count() < model.shard_count
    docs = make_documents_df(
        spark, [(n, f"{generator.text()} la la {'x' * 600_000}") for n in range(16)]
    )
    shuffle_scores = score_texts(docs, model, max_broadcast_bytes=0)
    assert_rows_equal(shuffle_scores, collect_sorted(score_texts(docs, model)))


@pytest.mark.parametrize("max_broadcast_bytes", [-1, 2**20])
def test_untrained_model_scores_zero(spark, max_broadcast_bytes):
    model = fit_ngram_model(make_documents_df(spark, []))
    docs = make_documents_df(spark, [(1, "two words"), (2, None)])
    scores = score_texts(docs, model, max_broadcast_bytes=max_broadcast_bytes)
    assert collect_sorted(scores) == [(1, 3, 0, 0, 0), (2, 1, 0, 0, 0)]


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out = language_model_scores(spark, sample_dir).filter("held_out")
    score, base_score = held_out.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0
