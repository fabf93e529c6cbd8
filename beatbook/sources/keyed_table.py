"""A merge-on-read Parquet table with one row per key, supporting upserts without a full rewrite.

Each write creates a segment: a new folder named after its version. A segment is committed only once
Spark writes its ``_SUCCESS`` marker, so a failed write leaves the table unchanged and readers never
see partial data. Repeating a write with the same version, as a replayed batch does, is idempotent.
A table supports only one writer at a time.
"""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, isnull, lit
from pyspark.sql.types import LongType, StructType

from beatbook.functions.arithmetic import floor_div
from beatbook.operators.versions import get_latest_rows
from beatbook.sources.folders import FolderManager
from beatbook.workspace import materialize_lookup

_VERSION_COLUMN = "_version"
_SEGMENT_NAME_PATTERN = re.compile(r"v(\d+)-(\d+)-[0-9a-f]{32}")

# Approximate limit on the number of range predicates that a lookup pushes down to the scan.
_MAX_FILTER_RANGES = 32


class _Segment(NamedTuple):
    """A folder containing the rows of versions ``first`` through ``last``."""

    first: int
    last: int
    path: str


class KeyedTable:
    """A versioned table that keeps the latest row per key, by ``newest_by`` and then by version."""

    # An upsert compacts the delta segments when a read would span more segments than this.
    max_parts = 32
    # Number of earlier versions retained for in-flight readers.
    kept_versions = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        *,
        newest_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self._newest_by = list(newest_by)
        self._schema = StructType.fromDDL(f"{schema}, {_VERSION_COLUMN} long")
        self._folders = FolderManager(spark)
        self._complete: dict[str, _Segment] = {}

    def version(self) -> int | None:
        """Return the latest committed version, or ``None`` if nothing has been written."""
        return max((segment.last for segment in self._stored_parts()), default=None)

    def read(self, *, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        return self._merged(_find_covering_segments(self._stored_parts(), before)).drop(
            _VERSION_COLUMN
        )

    def lookup(
        self, keys_df: DataFrame, column: str, *, before: int | None = None
    ) -> DataFrame:
        """Return the rows that match ``keys_df`` on an integer key column.

        Ranges covering the lookup keys are pushed down to the scan, which skips files and row
        groups outside them. ``keys_df`` is read several times and should be materialized.
        """
        segments = _find_covering_segments(self._stored_parts(), before)
        df = self._scan(segments)
        if segments:
            values = materialize_lookup(keys_df.select(column).distinct())
            df = df.filter(_build_range_filter(values, column)).join(
                values, column, "left_semi"
            )
        if len(segments) > 1:
            df = self._newest(df)
        return df.drop(_VERSION_COLUMN)

    def replace(self, df: DataFrame, version: int) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows as stored."""
        self._require_current(version)
        return self._write(self._stamped(df, version), 0, version).drop(_VERSION_COLUMN)

    def upsert(self, df: DataFrame, version: int) -> DataFrame:
        """Upsert ``df``, whose keys must be unique, and return its rows as stored."""
        self._require_current(version)
        written = self._write(self._stamped(df, version), version, version)
        segments = _find_covering_segments(self._stored_parts())
        if len(segments) > self.max_parts:
            self._write(self._merged(segments[1:]), segments[1].first, version)
        return written.drop(_VERSION_COLUMN)

    def compact(self) -> None:
        """Compact the table into one segment if the deltas total at least 25% of the base size.

        An upsert compacts only delta segments, so it never blocks on a full table rewrite.
        """
        segments = _find_covering_segments(self._stored_parts())
        sizes = [self._folders.size(segment.path) for segment in segments]
        if len(segments) > 1 and 4 * sum(sizes[1:]) >= sizes[0]:
            self._write(
                self._merged(segments).orderBy(*self.key),
                segments[0].first,
                segments[-1].last,
            )

    def _merged(self, segments: list[_Segment]) -> DataFrame:
        """Merge segments into one row per key. The base is not shuffled while deltas are small."""
        if len(segments) <= 1:
            return self._scan(segments)

        def select_keys(df: DataFrame) -> DataFrame:
            return df.select(*(col(name).alias(f"_{name}") for name in self.key))

        base = self._scan(segments[:1])
        updates = self._scan(segments[1:])
        join_condition = [equal_null(name, f"_{name}") for name in self.key]
        if self._newest_by:
            # Read only the key and ordering columns to detect stale updates.
            existing = self._near(base, updates).select(
                *self.key, *self._newest_by, _VERSION_COLUMN
            )
            existing = existing.join(select_keys(updates), join_condition, "left_semi")
            updates = updates.unionByName(existing, allowMissingColumns=True)
        latest = self._newest(updates).filter(col(_VERSION_COLUMN) > segments[0].last)
        return base.join(select_keys(latest), join_condition, "left_anti").unionByName(
            latest
        )

    def _near(self, df: DataFrame, updates: DataFrame) -> DataFrame:
        """Prune key ranges that have no updates, if the leading key column is a long."""
        column = self.key[0]
        if self._schema[column].dataType != LongType():
            return df
        return df.filter(_build_range_filter(updates, column) | isnull(column))

    def _newest(self, df: DataFrame) -> DataFrame:
        return get_latest_rows(df, self.key, [*self._newest_by, _VERSION_COLUMN])

    def _scan(self, segments: list[_Segment]) -> DataFrame:
        if not segments:
            # limit(0) lets the optimizer treat this as an empty relation.
            return self.spark.createDataFrame([], self._schema).limit(0)
        return self.spark.read.schema(self._schema).parquet(
            *(segment.path for segment in segments)
        )

    def _stamped(self, df: DataFrame, version: int) -> DataFrame:
        return df.withColumn(_VERSION_COLUMN, lit(version)).to(self._schema)

    def _write(self, df: DataFrame, first: int, last: int) -> DataFrame:
        segment = _Segment(
            first, last, self._folders.reserve(f"{self.path}/v{first:09d}-{last:09d}-")
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(segment.path)
        self._release_superseded(before=last - self.kept_versions + 1)
        return self._scan([segment])

    def _release_superseded(self, before: int) -> None:
        """Delete superseded segments written by this instance. Those of earlier runs are kept."""
        old_segments = [
            segment for segment in self._complete.values() if segment.last < before
        ]
        for segment in set(old_segments) - set(_find_covering_segments(old_segments)):
            self._folders.release(segment.path)

    def _require_current(self, version: int) -> None:
        current_version = self.version()
        if current_version is not None and version < current_version:
            raise ValueError(
                f"{self.path} is at version {current_version} and cannot take version {version}; "
                "a job's tables and its checkpoint must be kept or discarded together"
            )

    def _stored_parts(self) -> list[_Segment]:
        committed = {}
        for name in self._folders.names(self.path):
            match = _SEGMENT_NAME_PATTERN.fullmatch(name)
            path = f"{self.path}/{name}"
            if name in self._complete or (
                match and self._folders.exists(f"{path}/_SUCCESS")
            ):
                committed[name] = _Segment(int(match[1]), int(match[2]), path)
        self._complete = committed
        return list(committed.values())


def _find_covering_segments(
    segments: list[_Segment], before: int | None = None
) -> list[_Segment]:
    """Return the fewest segments that cover each version below ``before`` once, oldest first."""
    selected: list[_Segment] = []
    for segment in sorted(segments, key=lambda s: (-s.last, s.first, s.path)):
        if before is None or segment.last < before:
            selected.append(segment)
            before = segment.first
    return selected[::-1]


def _build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a filter of a few ranges covering the column's values. It may also match others."""
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return lit(False)
    bucket = floor_div(col(column), (max_value - min_value) // _MAX_FILTER_RANGES + 1)
    ranges = df.groupBy(bucket).agg(F.min(column), F.max(column)).dropna().collect()
    return reduce(or_, (col(column).between(low, high) for _, low, high in ranges))
