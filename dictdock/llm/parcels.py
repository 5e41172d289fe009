"""Batch small per-word records by bucket so they can be shuffled efficiently.

With one row per record, row overhead would dominate the shuffle. Instead, all records that one input slice sends to
one bucket are packed into a single row (a *parcel*) with one array per column.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dictdock.llm.arrays import (
    counts_to_offsets,
    offsets_to_row_indices,
    find_run_offsets,
)
from dictdock.llm.batches import flatten_to_numpy, to_list_array

RECORDS_PER_BUCKET = 500_000

_MIN_BUCKETS = 64


def bucket_count(n_records: int) -> int:
    """Return a bucket count large enough for each bucket to fit in task memory."""
    return max(_MIN_BUCKETS, ceil(n_records / RECORDS_PER_BUCKET))


def assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition hashes evenly by their high bits, so that sorted hashes map to sorted buckets."""
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).astype(
        np.min_scalar_type(n_buckets)
    )


def pack_by_bucket(
    bucket_ids: np.ndarray, ids: np.ndarray | None = None, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack records into one row per bucket. Ascending ``ids`` are delta-encoded as ``id_steps`` to compress well."""
    order = np.argsort(bucket_ids, kind="stable")
    offsets = find_run_offsets(bucket_ids[order])
    first_indices = order[offsets[:-1]]
    packed = {"bucket": bucket_ids[first_indices].astype(np.int64)}
    if ids is not None:
        deltas = np.diff(ids[order], prepend=0)
        deltas[offsets[:-1]] = ids[first_indices]
        packed["id_steps"] = to_list_array(deltas, offsets)
    return pa.record_batch(
        packed
        | {
            name: to_list_array(values[order], offsets)
            for name, values in columns.items()
        }
    )


def unpack_ids(packed: pa.Table) -> np.ndarray:
    """Decode the delta-encoded ``id_steps`` into one id per record."""
    offsets = counts_to_offsets(pc.list_value_length(packed["id_steps"]).to_numpy())
    prefix_sums = counts_to_offsets(flatten_to_numpy(packed["id_steps"]))
    return prefix_sums[1:] - prefix_sums[offsets[:-1]][offsets_to_row_indices(offsets)]
