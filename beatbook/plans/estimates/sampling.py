"""Estimate statistics for a raw export from a random sample of its lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    count_if,
    lit,
    shiftrightunsigned,
    sqrt,
    try_divide,
    xxhash64,
)

from beatbook.functions.arithmetic import percentage
from beatbook.operators.records import parse_records
from beatbook.sources.tables import read_export

# The half-width of a 95 percent confidence interval, in standard errors.
_Z_SCORE_95 = 1.96
_SAMPLE_HASH_BITS = 32


def sample_lines(lines: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample lines by hashing ``line_id``, so the result is independent of input partitioning."""
    line_hash = shiftrightunsigned(
        xxhash64(lit(seed), "line_id"), 64 - _SAMPLE_HASH_BITS
    )
    return lines.filter(line_hash < int(fraction * 2**_SAMPLE_HASH_BITS))


def estimate_domestic_share(
    lines: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return one row with the domestic percentage and margin of error, parsing only a sample."""
    sample = parse_records(sample_lines(lines, fraction, seed), ["domestic"])
    sample_size = count("domestic")
    pct = percentage(count_if("domestic"), sample_size)
    margin = _Z_SCORE_95 * sqrt(try_divide(pct * (100 - pct), sample_size))
    return sample.agg(
        sample_size.alias("sample_size"),
        pct.alias("domestic_pct"),
        margin.alias("margin_pct"),
    )


def sampled_domestic_share(
    spark: SparkSession, data_dir: str, *, seed: int = 0
) -> DataFrame:
    """Estimate the export's domestic share and margin of error from a 10 percent random sample.

    Returns one row with ``sample_size``, ``domestic_pct`` and ``margin_pct`` at 95 percent
    confidence. The sample is deterministic for a given seed.
    """
    return estimate_domestic_share(read_export(spark, data_dir), seed=seed)
