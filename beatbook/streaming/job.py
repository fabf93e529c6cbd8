"""Base classes and helpers for starting, resuming and stopping streaming jobs."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from beatbook.sources.keyed_table import KeyedTable
from beatbook.sources.topics import read_topic_stream

# State never expires, so keep it on disk in RocksDB and checkpoint only each batch's changes.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ROWS_PER_FILE = 500_000
_CONF_LOCK = threading.Lock()


class LiveJob(ABC):
    """A streaming query that stores its checkpoint and results in one folder.

    Restarting a job on the same folder resumes it from the checkpoint.
    """

    topics: Sequence[str]
    refresh_seconds = 7
    # Every batch commits one state store per partition, so jobs with low-cardinality keys, such as
    # flags, years or types, use fewer partitions than the cluster's shuffle partition count.
    max_partitions: int | None = None
    # Readers for the static tables passed to the constructor after ``folder``.
    stored_tables: Sequence[Callable[[SparkSession, str], DataFrame]] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @classmethod
    def with_tables(cls, spark: SparkSession, folder: str, data_dir: str) -> "LiveJob":
        """Create the job, reading the static tables it needs from ``data_dir``."""
        return cls(
            spark,
            folder,
            *(read_table(spark, data_dir) for read_table in cls.stored_tables),
        )

    @abstractmethod
    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Build the stream writer for the job's topics, without a checkpoint or trigger."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result, readable while the job runs, even by another application."""

    def prepare(self) -> None:
        """Set up stored tables before the query starts, so that no batch waits on that work."""

    def start(
        self,
        source: str,
        *,
        follow: bool = True,
        options: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start the query: run indefinitely with ``follow``, else process only available data."""
        messages = read_topic_stream(self.spark, source, self.topics, options)
        self.prepare()
        writer = self.writer(messages).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with _override_state_conf(self.spark, self.max_partitions):
            return with_trigger(writer, self.refresh_seconds, follow).start()

    def catch_up(
        self, source: str, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Process all available messages, then stop and return the result."""
        run_concurrently([self], source, follow=False, options=options)
        return self.result()


class MicroBatchJob(LiveJob):
    """A job that writes each micro-batch's changes to its own tables."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._tables: list[KeyedTable] = []

    def prepare(self) -> None:
        for table in self._tables:
            table.compact()

    @abstractmethod
    def changes(self, messages: DataFrame) -> DataFrame:
        """Build the streaming plan. Aggregations emit only the groups that a batch updated."""

    @abstractmethod
    def apply(self, changes: DataFrame, version: int) -> None:
        """Write one micro-batch as the given version of the job's tables.

        A batch may be replayed after a failure, so it must read the tables with ``before=version``
        to stay idempotent. Version 0 is reserved for a table's contents before the first batch.
        """

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        stream_writer = self.changes(messages).writeStream.outputMode(self.output_mode)
        return stream_writer.foreachBatch(
            lambda batch, batch_id: self.apply(batch, batch_id + 1)
        )

    def table(
        self,
        name: str,
        schema: str,
        key_cols: Sequence[str],
        newest_by: Sequence[str] = (),
    ) -> KeyedTable:
        """Register and return a keyed table in the job's folder."""
        table = KeyedTable(
            self.spark, f"{self.folder}/{name}", schema, key_cols, newest_by=newest_by
        )
        self._tables.append(table)
        return table


class RunningAggregateJob(MicroBatchJob):
    """A job that materializes one running aggregate in full."""

    schema: str
    key: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._totals = self.table("totals", self.schema, self.key)

    def apply(self, changes: DataFrame, version: int) -> None:
        with cached(changes):
            self._totals.upsert(coalesce_for_write(changes), version)

    def result(self) -> DataFrame:
        return self._totals.read()


def with_trigger(
    writer: DataStreamWriter, refresh_seconds: int, follow: bool
) -> DataStreamWriter:
    """Set a processing-time trigger if ``follow`` is true, otherwise an available-now trigger."""
    if follow:
        return writer.trigger(processingTime=f"{refresh_seconds} seconds")
    return writer.trigger(availableNow=True)


def run_concurrently(
    jobs: Sequence[LiveJob],
    source: str,
    *,
    follow: bool = True,
    options: Mapping[str, str] | None = None,
) -> None:
    """Run jobs concurrently until all terminate. If one fails, stop the others and raise."""
    with ExitStack() as stack:
        active_queries = []
        for job in jobs:
            active_queries.append(job.start(source, follow=follow, options=options))
            stack.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch within the context, so that multiple actions run its plan only once."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def coalesce_for_write(batch: DataFrame) -> DataFrame:
    """Repartition a cached batch based on its row count, to avoid one file per state store."""
    return batch.repartition(batch.count() // _ROWS_PER_FILE + 1)


@contextmanager
def _override_state_conf(
    spark: SparkSession, max_partitions: int | None
) -> Iterator[None]:
    """Override the state store and shuffle settings while a query starts and copies them.

    State store settings already set on the session take precedence.
    """
    with _CONF_LOCK:
        original_conf = {
            name: spark.conf.get(name, None)
            for name in (*_ROCKSDB_STATE_CONF, _SHUFFLE_PARTITIONS_KEY)
        }
        for name, value in _ROCKSDB_STATE_CONF.items():
            if original_conf[name] is None and max_partitions != 1:
                spark.conf.set(name, value)
        if max_partitions:
            spark.conf.set(
                _SHUFFLE_PARTITIONS_KEY,
                min(max_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))),
            )
        try:
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
