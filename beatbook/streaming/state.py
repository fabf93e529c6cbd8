"""Streaming operators that keep per-batch work small despite large state and hot keys."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, crc32
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from beatbook.streaming.buckets import serialize_states, deserialize_states

# Determines which bucket holds a key's state, so changing it invalidates existing checkpoints.
# More buckets mean more Python calls for large batches; fewer make small batches copy more bytes.
_STATE_BUCKETS = 2**14


def deduplicate_by_key(stream_df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keep the first row per key. Suits wide rows, since only the key is held in state.

    Each task deduplicates its Arrow batches before the shuffle, so a burst of duplicates does not
    overload the one task that owns their key.
    """
    return preaggregate_max_by_key(stream_df, key_cols, []).dropDuplicates(key_cols)


def preaggregate_max_by_key(
    stream_df: DataFrame, key_cols: list[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep only the greatest row per key, by ``order_cols``, within each Arrow batch."""

    def keep_max_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                batch.sort_by([(name, "descending") for name in order_cols])
                if order_cols
                else batch
            )
            indexed_keys = pa.table(rows.select(key_cols)).append_column(
                "_at", pa.array(range(len(rows)))
            )
            first_indices = indexed_keys.group_by(
                key_cols, use_threads=False
            ).aggregate([("_at", "min")])
            yield rows.take(first_indices["_at_min"].to_numpy())

    return stream_df.mapInArrow(keep_max_rows, stream_df.schema)


def preaggregate(stream_df: DataFrame, agg_funcs: Mapping[str, str]) -> DataFrame:
    """Aggregate the columns in ``agg_funcs`` within each Arrow batch, grouping by all the others.

    ``agg_funcs`` maps a column to ``min``, ``max`` or ``sum``. This gives :func:`apply_with_state`
    the map-side combine that Spark applies to its own aggregations, reducing a hot key to few rows.
    """
    key_cols = [name for name in stream_df.columns if name not in agg_funcs]
    result_cols = [
        f"{name}_{agg_funcs[name]}" if name in agg_funcs else name
        for name in stream_df.columns
    ]
    aggregates = list(agg_funcs.items())

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aggregated = (
                pa.table(batch)
                .group_by(key_cols, use_threads=False)
                .aggregate(aggregates)
            )
            yield from aggregated.select(result_cols).rename_columns(
                batch.column_names
            ).to_batches()

    return stream_df.mapInArrow(aggregate_batches, stream_df.schema)


def apply_with_state(
    stream_df: DataFrame,
    key_cols: Sequence[str],
    transition: Callable,
    state_ddl: str,
    output_ddl: str,
) -> DataFrame:
    """Apply ``transition`` to per-key state in Spark's state store, for the keys in each batch.

    ``transition`` receives the state, with schema ``state_ddl``, and the key's new rows without the
    key columns. The result has the key columns followed by those in ``output_ddl``. Requires append
    mode, and the input rows must not contain nulls.

    Passing a group to Python costs far more than a transition, so keys are hashed into buckets. A
    backlog incurs that overhead once per bucket, however many keys it has, and a small batch loads
    only the buckets of its keys. Buckets are stored serialized, and only the states of the batch's
    keys are converted to Python values, so the other keys cost little more than a copy.
    """
    num_key_cols = len(key_cols)
    value_cols = [name for name in stream_df.columns if name not in key_cols]
    key_fields = [stream_df.schema[name] for name in key_cols]
    output_schema = StructType([*key_fields, *StructType.fromDDL(output_ddl)])
    empty_entries = pa.array(
        [], to_arrow_type(StructType([*key_fields, *StructType.fromDDL(state_ddl)]))
    )

    def update_bucket(
        _bucket: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ):
        rows_by_key = defaultdict(list)
        for pdf in pdf_iter:
            for row in pdf.to_numpy(object).tolist():
                rows_by_key[tuple(row[:num_key_cols])].append(
                    tuple(row[num_key_cols:-1])
                )
        key_states, unchanged_entries = (
            deserialize_states(state.get[0], rows_by_key)
            if state.exists
            else ({}, empty_entries)
        )
        output_rows = []
        for key, rows in rows_by_key.items():
            key_states[key], results = transition(key_states.get(key), rows)
            output_rows += [(*key, *row) for row in results]
        state.update((serialize_states(key_states, unchanged_entries),))
        if output_rows:
            yield pd.DataFrame(output_rows, columns=output_schema.names, dtype=object)

    bucket_id = crc32(concat_ws(",", *key_cols)) % _STATE_BUCKETS
    buckets = stream_df.select(
        *key_cols, *value_cols, bucket_id.alias("_bucket")
    ).groupBy("_bucket")
    return buckets.applyInPandasWithState(
        update_bucket,
        output_schema,
        "packed binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def get_top_k_candidates(
    top_k_df: DataFrame, changes: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the top-k candidates after a batch: the previous top k and the updated counts.

    Running counts only increase, so an unchanged key outside the top k cannot enter it.
    """
    combined_df = top_k_df.select(*key_cols, "total").unionByName(changes)
    return combined_df.groupBy(*key_cols).agg(F.max("total").alias("total"))
