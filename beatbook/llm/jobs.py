"""Corpus jobs that run on a data directory with production parameters.

The directory contains the tables ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, quality, toxic) for a subset of the documents, and ``benchmark`` (item_id, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from beatbook.llm.boosted_trees import Forest
from beatbook.llm.corpus import in_fold, read_table, select_texts
from beatbook.llm.decontamination import find_contained_items, flag_contaminated
from beatbook.llm.domains import predict_domain_posteriors, fit_domains
from beatbook.llm.jaccard_join import jaccard_join
from beatbook.llm.language_model import score_texts
from beatbook.llm.mixing import fit_sampling_rates
from beatbook.llm.ngram_counts import fit_ngram_model
from beatbook.llm.quality_classifier import (
    extract_features,
    fit_quality_classifier,
    score_quality,
)
from beatbook.llm.quality_rules import fit_quality_rules, classify_quality
from beatbook.llm.repeated_passages import remove_repeated_passages
from beatbook.llm.secret_scan import BASE_KINDS, find_secrets, findings_per_document
from beatbook.llm.sharding import assign_shards, rendezvous_shard
from beatbook.llm.toxicity import fit_severity, score_severity

LANGUAGE_WEIGHTS = {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}
SHARD_WEIGHTS = (1.0,) * 8


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets found in each document, with counts by kind and verdict.

    Each source is treated as an owner, and each of its languages as a repository. ``spans`` lists
    all findings as ``kind:start:end``. ``base_sha256`` is the hash of that list for the three base
    kinds and can be used to compare two scans.
    """
    docs = read_table(spark, data_dir, "documents")
    findings = find_secrets(docs, owner=col("source"), repository=col("lang"))

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def count_findings(field: str, value: str) -> Column:
        return size(filter_findings(field, value)).cast("long").alias(f"n_{value}")

    def format_spans(matches: Column) -> Column:
        spans = transform(
            matches, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return findings_per_document(docs, findings).select(
        "doc_id",
        *(count_findings("kind", kind) for kind in BASE_KINDS),
        sha2(format_spans(filter_findings("kind", *BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
        *(
            count_findings("verdict", verdict)
            for verdict in ("live", "shared", "example", "placeholder")
        ),
        format_spans(filter_findings("verdict", "live")).alias("live_spans"),
    )


def compute_language_rates(
    docs: DataFrame, data_dir: str, *, max_rate: float
) -> DataFrame:
    """Compute the sampling rates that rebalance ``docs`` to ``LANGUAGE_WEIGHTS``.

    The ``lang`` column is trusted only for documents in the ``labels`` table. A model trained on
    those then predicts the language of every document from its text.
    """
    corpus = read_table(docs.sparkSession, data_dir, "documents")
    labelled_ids = read_table(docs.sparkSession, data_dir, "labels").select("doc_id")
    doc_languages = corpus.select("doc_id", col("lang").alias("domain"))
    model = fit_domains(
        corpus,
        doc_languages.join(labelled_ids, "doc_id", "semi"),
        list(LANGUAGE_WEIGHTS),
    )
    memberships = predict_domain_posteriors(docs, model)
    rates = fit_sampling_rates(
        memberships, model.domains, LANGUAGE_WEIGHTS, max_rate=max_rate
    )
    posterior_cols = {f"p_{language}": lit(0.0) for language in LANGUAGE_WEIGHTS}
    posterior_cols |= {
        f"p_{language}": col("posteriors")[j]
        for j, language in enumerate(model.domains)
    }
    return rates.withColumns(posterior_cols).drop("posteriors")


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, sampling rate, copy count and language posteriors.

    The mix targets the size of the corpus and includes each document at most four times.
    """
    return compute_language_rates(
        read_table(spark, data_dir, "documents"), data_dir, max_rate=4.0
    )


def train_quality_forest(spark: SparkSession, data_dir: str) -> Forest:
    """Fit the quality rules on the labelled documents in ``data_dir``."""
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    return fit_quality_rules(docs, labels)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed thresholds and forest."""
    return classify_quality(
        read_table(spark, data_dir, "documents"), train_quality_forest(spark, data_dir)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cleaned text and the passages of 50+ words it shares with others."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good using positive-unlabelled learning.

    One fifth of the ids are ``held_out`` for evaluation: neither their labels nor their texts are
    used in training. A score of 0.3 or more is ``predicted`` as good.
    """
    held_out = in_fold(5, 0)
    features_df = extract_features(read_table(spark, data_dir, "documents"))
    positives_df = read_table(spark, data_dir, "labels").filter(
        (col("quality") == 1) & ~held_out
    )
    scores = score_quality(
        features_df, fit_quality_classifier(features_df.filter(~held_out), positives_df)
    )
    predicted = (col("score") >= 0.3).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across eight shards, and its shard with a ninth added.

    ``size`` is the text's length in UTF-8 bytes plus one for a separator, and ``text_crc32`` is its
    checksum. ``law`` records the assignment guarantee: the shard depends only on the key.
    """
    content = col("text").cast("binary")
    entries = select_texts(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    scaled_out_shard = rendezvous_shard(col("doc_id"), (*SHARD_WEIGHTS, 1.0))
    return assign_shards(entries, SHARD_WEIGHTS).withColumn(
        "grown_shard", scaled_out_shard
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a corpus bigram model and a unigram baseline.

    One seventh of the ids are ``held_out`` from training and excluded from ``train_tokens``.
    """
    held_out = in_fold(7, 2)
    docs = read_table(spark, data_dir, "documents")
    model = fit_ngram_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, find benchmark items with at least 80% five-word shingle containment."""
    docs = read_table(spark, data_dir, "documents")
    matches = find_contained_items(docs, read_table(spark, data_dir, "benchmark"))
    return flag_contaminated(docs, matches)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity, from 0 (harmless) to 3, and a toxicity flag."""
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    return score_severity(docs, fit_severity(docs, labels, "toxic", split_flags=3))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate group (Jaccard threshold 0.8, five-word shingles)."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def near_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of :func:`near_duplicate_groups` with each document's link count."""
    return jaccard_join(read_table(spark, data_dir, "documents"), count_links=True)


JOBS = {
    job.__name__: job
    for job in (
        secret_report,
        language_mix,
        quality_verdicts,
        repeated_passages,
        quality_scores,
        shard_manifest,
        language_model_scores,
        benchmark_leaks,
        toxicity_scores,
        near_duplicate_groups,
        near_duplicate_links,
    )
}
