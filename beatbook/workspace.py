"""Persist intermediate results in the cluster's shared folder so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from beatbook.sources.folders import FolderManager

SHARED_FOLDER_KEY = "spark.checkpoint.dir"
_TEMP_FOLDERS: ContextVar[FolderManager | None] = ContextVar(
    "temporary_tables", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Where none is named, a single-machine session gets a temporary folder. On a cluster that would
    be a different folder on every machine, so there it is an error.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_KEY, None) or sc.getCheckpointDir()
    if folder is None:
        if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_KEY} to a folder that all executors share"
            )
        folder = f"file:{tempfile.mkdtemp(prefix='beatbook-')}"
    folder = folder.rstrip("/")
    if f"{urlsplit(folder).path}/" not in f"{sc.getCheckpointDir()}/":
        sc.setCheckpointDir(folder)
    return folder


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_folder: str | None) -> str:
    """Return ``output_folder`` if given, otherwise a new path in the shared folder."""
    return (
        output_folder.rstrip("/") if output_folder else new_folder_path(spark, "output")
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to truncate its lineage and avoid recomputing it when it is reused."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, enabling column pruning and predicate pushdown."""
    spark = df.sparkSession
    manager = _TEMP_FOLDERS.get()
    path = (
        manager.reserve(f"{get_shared_folder(spark)}/table-")
        if manager
        else new_folder_path(spark, "table")
    )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Store the smaller side of a join as a table, so the planner has accurate size statistics.

    Up to the session's broadcast threshold, it is broadcast and the other side is not shuffled.
    Above it, both sides get a plain shuffle, which lets adaptive query execution (AQE) split skewed
    partitions. AQE cannot split them when the join reads directly from an aggregation.
    """
    return store(df)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables that the current thread stored in this context.

    Lazy results may still depend on those tables, so write or show them before exiting. Job outputs
    and other contents of the shared folder are not deleted.
    """
    manager = FolderManager(spark)
    token = _TEMP_FOLDERS.set(manager)
    try:
        yield
    finally:
        _TEMP_FOLDERS.reset(token)
        manager.release_all()
