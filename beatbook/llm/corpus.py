"""Shared Spark utilities for the corpus operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    max_by,
    shiftrightunsigned,
    xxhash64,
)

from beatbook.sources.tables import table_path
from beatbook.workspace import store

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A broadcast hash table of this many ids, each with one numeric value, takes about 100 MB.
MAX_BROADCAST_IDS = 2_000_000


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage with shuffle file cleanup enabled.

    The shuffle files are often as large as the corpus and are no longer needed for fault recovery.
    """
    with session_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, True):
        return store(df)


@contextmanager
def session_setting(
    spark: SparkSession, name: str, value: bool | int
) -> Iterator[None]:
    """Temporarily override a Spark config value for jobs that run within the context."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def build_id_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow id lookup table to join with the documents.

    Tables of up to ``MAX_BROADCAST_IDS`` rows are broadcast to avoid shuffling document text.
    Larger tables fall back to a shuffle join.
    """
    lookup = materialize(df)
    return broadcast(lookup) if lookup.count() <= MAX_BROADCAST_IDS else lookup


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def text_hash() -> Column:
    """Hash ``text`` for use as a tiebreaker between rows with the same id."""
    return xxhash64("text")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null id, keeping the text with the highest hash."""
    valid_docs = select_texts(docs).filter(col("doc_id").isNotNull())
    return valid_docs.groupBy("doc_id").agg(max_by("text", text_hash()).alias("text"))


def sample_labels(labels: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Return ``doc_id`` and ``label`` for up to ``max_rows`` ids, marked for a broadcast join.

    Ids are sampled by hash, so the result is independent of partitioning and row order.
    Null ids and labels are dropped. If an id has multiple labels, the maximum is kept.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col(label_col).alias("label")
    ).dropna()
    deduped = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    return broadcast(
        store(deduped.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows))
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the id string's CRC-32 modulo ``num_folds`` is ``fold``. False for null ids."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return coalesce(checksum % num_folds == fold, lit(False))


def hash_uniform(*keys: Column) -> Column:
    """Hash the keys to a deterministic pseudorandom value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(2**52)
