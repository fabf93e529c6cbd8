"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the previous stage's output and the data folder containing the labels and benchmark
tables. The first four stages preserve the input columns, regardless of their names. Every stage
returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from beatbook.llm.corpus import read_table, materialize
from beatbook.llm.decontamination import drop_contaminated, find_contained_items
from beatbook.llm.jaccard_join import drop_near_duplicates, jaccard_join
from beatbook.llm.jobs import (
    SHARD_WEIGHTS,
    compute_language_rates,
    train_quality_forest,
)
from beatbook.llm.mixing import resample
from beatbook.llm.quality_rules import filter_by_quality
from beatbook.llm.sharding import assign_shards


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    return filter_by_quality(docs, train_quality_forest(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each group of exact and near duplicates, and all rows with a null id."""
    return drop_near_duplicates(docs, jaccard_join(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with a null id are kept."""
    matches = find_contained_items(docs, read_table(spark, sf_dir, "benchmark"))
    return drop_contaminated(docs, matches)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the largest sample without replacement that meets the target language weights."""
    return resample(docs, compute_language_rates(docs, sf_dir, max_rate=1.0))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` in it, overwriting those columns if present."""
    return assign_shards(docs, SHARD_WEIGHTS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
