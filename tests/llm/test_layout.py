"""Test that results are independent of row order and partitioning.

A retried task may receive its rows in a different order, and input splits change when a cluster
loses an executor. Failure recovery is only correct if neither affects the results.
"""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from beatbook.llm.jobs import JOBS
from tests.llm.support import TABLE_SCHEMAS
from tests.support import assert_rows_equal, collect_sorted

NUM_FILES = 5
ALTERNATE_PARTITIONING_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}


@pytest.fixture(scope="module")
def reordered_dir(sample_dir, tmp_path_factory) -> str:
    """Split each sample table round-robin across several files, reversing the rows in each."""
    folder = tmp_path_factory.mktemp("reordered")
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        table_dir = Path(folder, f"{name}.parquet")
        table_dir.mkdir()
        for i in range(NUM_FILES):
            pq.write_table(table[i::NUM_FILES][::-1], table_dir / f"{i}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", JOBS.values())
def test_results_are_independent_of_row_order_and_partitioning(
    spark, settings, monkeypatch, sample_dir, reordered_dir, job
):
    expected = collect_sorted(job(spark, sample_dir))
    settings(ALTERNATE_PARTITIONING_CONF)
    monkeypatch.setattr("beatbook.llm.corpus.MAX_BROADCAST_IDS", 0)
    assert_rows_equal(job(spark, reordered_dir), expected)
