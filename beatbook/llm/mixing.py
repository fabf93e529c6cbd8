"""Corpus mixing to target domain weights, with soft assignment of documents to domains.

A document with ``t`` tokens, posteriors ``p`` and sampling rate ``r`` contributes an expected
``r * t * p[j]`` tokens to domain ``j``. Projected gradient descent finds rates between 0 and a
maximum that minimise

    sum over j of (expected[j] - target[j]) ** 2 / available[j]

where ``available`` is the domain's token count at rate 1. With each document's gradient divided by
its token count, this loss has a curvature of at most 1, so a step size of 1 guarantees descent.
Each step is one aggregation over a narrow table, and only per-domain totals reach the driver.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from beatbook.llm.corpus import build_id_lookup, hash_uniform
from beatbook.workspace import store

_CHECKPOINT_INTERVAL = 10


def fit_sampling_rates(
    memberships: DataFrame,
    domains: Sequence[str],
    weights: Mapping[str, float],
    *,
    budget: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Add ``rate`` and ``copies`` to rows of ``doc_id``, ``tokens`` and ``posteriors``.

    The targets split ``budget`` tokens across domains in proportion to ``weights``. The budget
    defaults to the corpus size, or less if a scarce domain cannot meet its target at ``max_rate``.
    A domain that is not the most likely one for any document gets no target, and its weight is
    redistributed. Infeasible targets are approximated as closely as the rate bounds allow.

    ``copies`` is the rate after unbiased stochastic rounding based on a hash of the id. Documents
    without tokens have rate 0. If there are no targets, all others have rate ``min(1, max_rate)``.
    """
    if max_rate <= 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("max_rate must be positive, and no weight negative")
    initial_rate = when(col("tokens") > 0, min(1.0, max_rate)).otherwise(0.0)
    rates = store(
        memberships.select("doc_id", "tokens", "posteriors", initial_rate.alias("rate"))
    )
    available = _available_tokens(rates, len(domains))
    targets = _target_tokens(
        available, [weights.get(domain, 0.0) for domain in domains], budget, max_rate
    )
    totals = {j: available[j] * min(1.0, max_rate) for j in targets}
    abs_tolerance = tolerance * sum(targets.values())
    for step in range(1, max_steps + 1):
        if all(abs(totals[j] - targets[j]) <= abs_tolerance for j in targets):
            break
        gradient = sum(
            _posterior(j) * ((totals[j] - targets[j]) / available[j]) for j in targets
        )
        upper_bound = when(col("tokens") > 0, float(max_rate)).otherwise(0.0)
        projected = least(greatest(col("rate") - gradient, lit(0.0)), upper_bound)
        rates = rates.withColumn("rate", projected)
        if step % _CHECKPOINT_INTERVAL == 0:
            rates = store(rates)
        expected = (F.sum(col("rate") * col("tokens") * _posterior(j)) for j in targets)
        prev_totals, totals = totals, dict(zip(targets, rates.agg(*expected).first()))
        if all(abs(totals[j] - prev_totals[j]) <= abs_tolerance / 10 for j in targets):
            break
    uniform_draw = hash_uniform(lit("copies"), lit(seed), col("doc_id"))
    return rates.withColumn("copies", floor(col("rate") + uniform_draw).cast("int"))


def resample(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` by its id's ``copies`` in ``rates``, preserving all columns."""
    copies_lookup = build_id_lookup(
        rates.filter("copies > 0").select("doc_id", "copies")
    )
    packed = docs.select(struct("*").alias("row"))
    joined = packed.join(copies_lookup, col("row.doc_id").eqNullSafe(col("doc_id")))
    return joined.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _posterior(domain_index: int) -> Column:
    return col("posteriors")[domain_index]


def _available_tokens(rates: DataFrame, num_domains: int) -> dict[int, float]:
    """Return the expected token count of each domain that is most likely for some document."""
    if num_domains == 0:
        return {}

    def sum_domain_tokens(j: int) -> Column:
        is_top_domain = bool_or(_posterior(j) == array_max("posteriors"))
        return when(is_top_domain, F.sum(col("tokens") * _posterior(j)))

    totals = (
        rates.filter("tokens > 0")
        .agg(*map(sum_domain_tokens, range(num_domains)))
        .first()
    )
    return {j: value for j, value in enumerate(totals) if value}


def _target_tokens(
    available: dict[int, float],
    weights: list[float],
    budget: float | None,
    max_rate: float,
) -> dict[int, float]:
    total_weight = sum(weights[j] for j in available)
    if not total_weight:
        return {}
    if budget is None:
        budget_limits = (
            max_rate * available[j] * total_weight / weights[j]
            for j in available
            if weights[j]
        )
        budget = min(sum(available.values()), *budget_limits)
    return {j: budget * weights[j] / total_weight for j in available}
