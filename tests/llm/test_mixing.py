"""Test domain classification and that the sampling rates meet the target mixture weights."""

from collections import Counter

import numpy as np
import pytest

from beatbook.llm.corpus import read_table
from beatbook.llm.domains import predict_domain_posteriors, fit_domains
from beatbook.llm.jobs import LANGUAGE_WEIGHTS, language_mix
from beatbook.llm.mixing import fit_sampling_rates, resample
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    tokenize,
)
from tests.support import make_df, collect_sorted

MEMBERSHIP_SCHEMA = "doc_id long, tokens long, posteriors array<double>"


def expected_tokens(rates) -> np.ndarray:
    return sum(row.rate * row.tokens * np.array(row.posteriors) for row in rates)


def test_sampling_rates_meet_target_weights_with_soft_memberships(spark):
    rng = np.random.default_rng(17)
    posteriors = rng.dirichlet([0.6, 0.2, 0.2], 3_000)
    tokens = rng.integers(200, size=3_000)
    rows = list(zip(range(3_000), tokens.tolist(), posteriors.tolist()))
    weights = {"a": 2, "b": 5, "c": 3}
    rates = fit_sampling_rates(
        make_df(spark, rows, MEMBERSHIP_SCHEMA), "abc", weights, budget=200_000
    ).collect()
    assert expected_tokens(rates) == pytest.approx([40_000, 100_000, 60_000], rel=0.002)
    assert (
        min(row.rate for row in rates if row.tokens) == 0
        and max(r.rate for r in rates) <= 4
    )
    assert all(abs(row.copies - row.rate) < 1 for row in rates)
    assert sum(row.copies * row.tokens for row in rates) == pytest.approx(
        200_000, rel=0.04
    )


def test_budget_is_limited_by_scarce_domain_but_not_by_empty_domain(spark):
    rows = [
        (1, 900, [1.0, 0.0, 0.0]),
        (2, 100, [0.0, 1.0, 0.0]),
        (3, 0, [0.0, 0.0, 1.0]),
    ]
    memberships = make_df(spark, rows, MEMBERSHIP_SCHEMA)
    weights = dict.fromkeys("abc", 1)
    feasible_rates = fit_sampling_rates(
        memberships, "abc", weights, max_rate=2
    ).collect()
    assert expected_tokens(feasible_rates) == pytest.approx([200, 200, 0])
    capped_rates = fit_sampling_rates(
        memberships, "abc", weights, budget=1_000, max_rate=2
    ).collect()
    assert expected_tokens(capped_rates) == pytest.approx([500, 200, 0])


def test_mixed_domain_text_gets_partial_membership_in_both_domains(spark):
    generators = TextGenerator(18, "abcdefgh"), TextGenerator(19, "stuvwxyz")
    texts = [generators[i % 2].text(200) for i in range(100)]
    texts += [
        " ".join(generator.text(50_000) for generator in generators),
        *EDGE_CASE_TEXTS,
    ]
    docs = make_documents_df(spark, enumerate(texts))
    labels = [
        *((n, "ab"[n % 2]) for n in range(60)),
        (61, None),
        (62, "other"),
        (None, "a"),
    ]
    model = fit_domains(
        docs, make_df(spark, labels, "doc_id long, domain string"), ["a", "b", "c"]
    )
    _, tokens, posteriors = zip(*collect_sorted(predict_domain_posteriors(docs, model)))
    assert model.domains == ["a", "b"] and list(tokens) == [
        len(tokenize(text)) for text in texts
    ]
    assert all(posteriors[i][i % 2] > 0.99 for i in range(100))
    assert 0.2 < posteriors[100][0] < 0.8 and posteriors[101] == pytest.approx(
        [0.5, 0.5]
    )


def test_resample_replicates_rows_and_preserves_schema(spark):
    docs = make_documents_df(
        spark, [(1, "gone"), (2, "twice"), (2, "twice"), (None, "thrice")]
    )
    resampled = resample(
        docs, make_df(spark, [(1, 0), (2, 2), (None, 3)], "doc_id long, copies int")
    )
    assert resampled.dtypes == docs.dtypes
    assert Counter(row.text for row in resampled.collect()) == {"twice": 4, "thrice": 3}


def test_language_mix_matches_target_weights(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    mix = language_mix(spark, sample_dir).join(docs, "doc_id").toPandas()
    shares = (mix["rate"] * mix["tokens"]).groupby(mix["lang"]).sum() / mix[
        "tokens"
    ].sum()
    assert dict(shares) == pytest.approx(LANGUAGE_WEIGHTS, abs=0.01)
