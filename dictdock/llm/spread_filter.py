"""A distributed log-frequency Bloom filter of arbitrary size, with a size-limited broadcast cache.

The filter is a table with one segment per n-gram order and bucket. Segments that fit within the limit are cached on
workers and probed locally. Keys for the remaining segments are shuffled to them in batched requests, which return a
one-byte level per key. Both paths probe the same bits, so the limit never affects the results.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, length, lit

from dictdock.functions.columns import collection_literal
from dictdock.llm import bloom
from dictdock.llm.arrays import find_run_offsets
from dictdock.llm.parcels import assign_buckets

LOOKUP_SCHEMA = "asker long, n int, bucket long, data binary"
"""``asker`` identifies the requester. ``data`` holds packed keys in a request and their levels in a response."""

_LOOKUP_ARROW_SCHEMA = pa.schema(
    {"asker": pa.int64(), "n": pa.int32(), "bucket": pa.int64(), "data": pa.binary()}
)
_BYTES_PER_SEGMENT = 16
_COLLECT_STEPS = 16


class CachedFilter(NamedTuple):
    """Cached segments for the leading buckets of each n-gram order.

    ``segments`` holds each segment's offset and length in ``words``. ``buckets`` is the total bucket count.
    """

    words: np.ndarray
    segments: list[np.ndarray]
    buckets: int

    @property
    def is_whole(self) -> bool:
        return all(
            len(order_segments) == self.buckets for order_segments in self.segments
        )

    def lacks(self, n: int, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the keys whose segments are not cached."""
        return assign_buckets(keys, self.buckets) >= len(self.segments[n - 1])

    def read(self, n: int, keys: np.ndarray, max_levels: np.ndarray) -> np.ndarray:
        """Look up the levels of keys whose segments are cached."""
        return bloom.lookup_levels(
            self.words, self.segments[n - 1], keys, max_levels, self.buckets
        )


def collect_segments(
    segments: DataFrame, max_order: int, num_buckets: int, max_bytes: int
) -> CachedFilter:
    """Collect at most ``max_bytes`` of ``segments`` (``n``, ``bucket``, ``bits``), prioritizing lower n-gram orders.

    Segments are streamed to the driver one partition at a time to avoid holding a second copy in memory.
    """
    max_sizes = dict(segments.groupBy("n").agg(F.max(length("bits"))).collect())
    cached_counts = []
    for n in range(1, max_order + 1):
        segment_bytes = max_sizes.get(n, 0) + _BYTES_PER_SEGMENT
        cached_counts.append(min(num_buckets, max_bytes // segment_bytes))
        max_bytes -= cached_counts[-1] * segment_bytes
    selected = segments.where(
        col("bucket")
        < element_at(collection_literal(cached_counts, "array<bigint>"), col("n"))
    )
    # Buckets with no n-grams point to the first word, which is always zero.
    data = bytearray(8)
    locations = [np.tile([0, 1], (count, 1)) for count in cached_counts]
    for n, bucket, bits in (
        selected.select("n", "bucket", "bits")
        .repartition(_COLLECT_STEPS)
        .toLocalIterator()
    ):
        locations[n - 1][bucket] = len(data) // 8, len(bits) // 8
        data += bits
    return CachedFilter(np.frombuffer(data, np.uint64), locations, num_buckets)


def build_lookup_requests(
    requester_id: int, n: int, keys: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Build one lookup request per bucket. ``keys`` must be sorted and distinct."""
    bucket_ids = assign_buckets(keys, num_buckets)
    offsets = find_run_offsets(bucket_ids)
    packed = [keys[start:end].tobytes() for start, end in zip(offsets, offsets[1:])]
    return pa.record_batch(
        [
            [requester_id] * len(packed),
            [n] * len(packed),
            bucket_ids[offsets[:-1]].tolist(),
            packed,
        ],
        _LOOKUP_ARROW_SCHEMA,
    )


def resolve_lookup_requests(requests: DataFrame, segments: DataFrame) -> DataFrame:
    """Replace the keys in each request with their levels.

    Each segment sorts before its requests, which are then streamed. A task therefore holds only one segment at a
    time, regardless of how many requests contain the same key.
    """

    def probe_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = words = None
        for batch in batches:
            levels = []
            for requester_id, *segment_key, data in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                values = np.frombuffer(data, np.uint64)
                if requester_id is None:
                    current_key, words = segment_key, values
                elif segment_key == current_key:
                    location = np.array([[0, len(words)]])
                    max_levels = np.full(len(values), bloom.MAX_LEVEL)
                    levels.append(
                        bloom.lookup_levels(words, location, values, max_levels)
                        .astype(np.uint8)
                        .tobytes()
                    )
                else:
                    levels.append(bytes(len(values)))
            request_rows = batch.drop_columns("data").filter(batch["asker"].is_valid())
            yield request_rows.append_column("data", pa.array(levels, pa.binary()))

    combined = requests.union(
        segments.select(lit(None).cast("long"), "n", "bucket", "bits")
    )
    return (
        combined.repartition("n", "bucket")
        .sortWithinPartitions("n", "bucket", "asker")
        .mapInArrow(probe_segments, LOOKUP_SCHEMA)
    )


def unpack_levels(responses: pa.Table, n: int) -> np.ndarray:
    """Unpack the levels for n-gram order ``n`` from one requester's responses, in the original key order."""
    order_responses = responses.filter(responses["n"].to_numpy() == n).sort_by("bucket")
    return np.frombuffer(b"".join(order_responses["data"].to_pylist()), np.uint8)
