"""State bucket serialization for :func:`beatbook.streaming.state.apply_with_state`.

A bucket is a compressed Arrow batch in which each entry holds the key fields followed by the state
fields. Only the entries a micro-batch looks up are converted to Python values; the rest stay in
columnar form.
"""

import sys
from collections.abc import Collection, Mapping
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def deserialize_states(
    serialized: bytes, keys: Collection[tuple]
) -> tuple[dict[tuple, tuple], pa.StructArray]:
    """Return the stored states for ``keys`` and the remaining entries, still in Arrow format.

    Key fields are matched independently, so a stored key that combines field values from different
    requested keys also matches.
    """
    options = pa.ipc.IpcReadOptions(use_threads=False)
    batch = pa.ipc.open_stream(serialized, options=options).read_next_batch()
    field_masks = [
        pc.is_in(column, pa.array(key_values, column.type))
        for column, key_values in zip(batch.columns, zip(*keys))
    ]
    num_key_cols = len(field_masks)
    mask = reduce(pc.and_, field_masks)
    matched_entries = zip(
        *(
            _structs_to_tuples(column.to_pylist())
            for column in batch.filter(mask).columns
        )
    )
    states = {entry[:num_key_cols]: entry[num_key_cols:] for entry in matched_entries}
    return states, batch.filter(pc.invert(mask)).to_struct_array()


def serialize_states(
    states: Mapping[tuple, tuple], unchanged_entries: pa.StructArray
) -> bytes:
    """Serialize a bucket to compressed Arrow bytes; the inverse of :func:`deserialize_states`."""
    updated_entries = pa.array(
        [(*key, *state) for key, state in states.items()], unchanged_entries.type
    )
    batch = pa.RecordBatch.from_struct_array(
        pa.concat_arrays([unchanged_entries, updated_entries])
    )
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _structs_to_tuples(value):
    """Recursively convert Arrow's struct dicts to the tuples that transition functions expect."""
    if isinstance(value, dict):
        return tuple(map(_structs_to_tuples, value.values()))
    return list(map(_structs_to_tuples, value)) if isinstance(value, list) else value
