"""A naive Bayes classifier that tells the domain of a text from its words, in built-ins only."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode_outer,
    greatest,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from beatbook.llm.corpus import sample_labels, select_texts
from beatbook.workspace import store

# Together these bound the broadcast table of weights at 32 MiB.
WORD_BUCKETS = 2**16
MAX_DOMAINS = 64
_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class DomainModel:
    """The domains, their log priors, and per ``bucket`` of words their ``log_likelihoods``."""

    domains: list[str]
    log_priors: list[float]
    weights: DataFrame


def fit_domains(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    *,
    max_train_rows: int = 20_000,
) -> DomainModel:
    """Learn ``labels.domain`` from the words of at most ``max_train_rows`` labelled documents.

    Labels that are null or not among ``domains`` are ignored. A domain without any labelled word
    is left out of the model, which may so have no domain at all.
    """
    if not 0 < len(domains) <= MAX_DOMAINS:
        raise ValueError(f"there must be between 1 and {MAX_DOMAINS} domains")
    sample = sample_labels(
        labels.filter(col("domain").isin(*domains)), "domain", max_train_rows
    )
    words = _explode_word_buckets(
        select_texts(docs).join(sample, "doc_id"), "label"
    ).dropna()
    per_domain = array(*(count_if(col("label") == domain) for domain in domains))
    counts = store(words.groupBy("bucket").agg(per_domain.alias("counts")))
    sums = (zeroifnull(F.sum(col("counts")[i])) for i in range(len(domains)))
    buckets, *totals = counts.agg(count("*"), *sums).first()
    seen = [i for i, total in enumerate(totals) if total]
    likelihoods = array(
        *(log((col("counts")[i] + 1) / (totals[i] + buckets)) for i in seen)
    )
    return DomainModel(
        [domains[i] for i in seen],
        [math.log(totals[i] / sum(totals)) for i in seen],
        counts.select(
            "bucket", likelihoods.cast("array<double>").alias("log_likelihoods")
        ),
    )


def predict_domain_posteriors(
    docs: DataFrame, model: DomainModel, *, evidence_words: int = 8
) -> DataFrame:
    """Per ``doc_id``: its number of ``tokens`` (words) and its ``posteriors`` over the domains.

    Naive Bayes is all but certain about any long text, even one that mixes two domains. So every
    word is read, but their mean evidence counts for no more than ``evidence_words`` words. A text
    without known words gets the priors. Rows that share an id, null too, are read as one text.
    """
    indices = range(len(model.domains))
    words = _explode_word_buckets(select_texts(docs), "doc_id").join(
        broadcast(model.weights), "bucket", "left"
    )
    summed = words.groupBy("doc_id").agg(
        count("bucket").alias("tokens"),
        *(
            zeroifnull(F.sum(col("log_likelihoods")[i])).alias(f"sum_{i}")
            for i in indices
        ),
    )
    temper = evidence_words / greatest("tokens", lit(evidence_words))
    logits = array(*(model.log_priors[i] + temper * col(f"sum_{i}") for i in indices))
    scored = summed.withColumn("logits", logits.cast("array<double>"))
    odds = transform("logits", lambda logit: exp(logit - array_max("logits")))
    total = aggregate("odds", lit(0.0), lambda so_far, value: so_far + value)
    posteriors = transform("odds", lambda value: value / total).alias("posteriors")
    return scored.withColumn("odds", odds).select("doc_id", "tokens", posteriors)


def _explode_word_buckets(docs: DataFrame, kept: str) -> DataFrame:
    """One row per word; a text without words has one row with a null bucket."""
    words = explode_outer(regexp_extract_all(lower("text"), lit(_WORD), 0))
    return docs.select(kept, words.alias("word")).select(
        kept, _hash_bucket(col("word"))
    )


def _hash_bucket(word: Column) -> Column:
    return when(word.isNotNull(), pmod(xxhash64(word), WORD_BUCKETS)).alias("bucket")
