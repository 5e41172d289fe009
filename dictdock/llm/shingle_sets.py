"""Reduce each document's shingle set to the elements needed for a similarity join.

Identical sets are deduplicated first. A single shuffle then builds the posting list of every shingle in the corpus.
Shingles that occur in only one set cannot contribute to an intersection and are dropped. Shingles with identical
posting lists always match together, so they are merged into one weighted *element*. This reduces a pair of
near-duplicates to a few elements. Sets with too few shared shingles to reach the threshold are pruned. All
similarities are preserved.

Shingles and posting lists are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    struct,
    xxhash64,
)

from dictdock.llm.arrays import (
    HashSet,
    counts_to_offsets,
    mix,
    offsets_to_row_indices,
    row_sums,
    find_run_offsets,
)
from dictdock.llm.batches import (
    annotate,
    flatten_to_numpy,
    to_list_array,
    slice_text_batches,
)
from dictdock.llm.parcels import (
    bucket_count,
    assign_buckets,
    pack_by_bucket,
    unpack_ids,
)
from dictdock.llm.scratch import Keep
from dictdock.llm.words import HashedWords, distinct, shingles, tokenize_whitespace
from dictdock.operators.skew import broadcast_if_small, skew_safe_join

HOT_LIST_LENGTH = 50_000
TRACER_ODDS = 1024

_MAX_HOT_SHINGLES = 2_000_000
_POSTING_SLICE_BYTES = 4 << 20
_POSTINGS_SCHEMA = "bucket long, id_steps array<long>, shingles array<long>"
_SHARED_POSTINGS_SCHEMA = (
    "bucket long, id_steps array<long>, elements array<long>, holders array<long>"
)
_SETS_SCHEMA = "id long, n long, elements array<long>, weights array<long>, holders array<long>, rests array<long>"


def compute_set_memberships(docs: DataFrame, width: int, keep: Keep) -> DataFrame:
    """Return each row's ``doc_id``, set size ``n`` and ``id``, the smallest ``doc_id`` with the same non-empty set.

    ``listed`` flags the representative rows of each set. ``tracers`` samples one in ``TRACER_ODDS`` of their shingles.
    """

    def summarize_sets(batch: pa.RecordBatch) -> dict:
        hashes, offsets = _build_shingle_sets(batch, width)
        low = row_sums(hashes, offsets)
        high = row_sums(mix(hashes), offsets)
        sample_indices = np.flatnonzero(
            mix(hashes ^ high[offsets_to_row_indices(offsets)])
            <= (2**64 - 1) // TRACER_ODDS
        )
        samples = to_list_array(
            hashes[sample_indices], np.searchsorted(sample_indices, offsets)
        )
        return {
            "n": np.diff(offsets),
            "low": low.view(np.int64),
            "high": high.view(np.int64),
            "tracers": samples,
        }

    texts = docs.select("doc_id", "text", xxhash64("text").alias("text_hash"))
    summaries = keep(
        annotate(
            texts,
            lambda: summarize_sets,
            "n long, low long, high long, tracers array<long>",
        ).drop("text")
    )
    version = struct("low", "high", "text_hash")
    deduplicated = (
        summaries.where("n > 0 AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min(version).alias("chosen"))
    )
    deduplicated = deduplicated.select("doc_id", "chosen", "chosen.low", "chosen.high")
    set_ids = deduplicated.groupBy("low", "high").agg(F.min("doc_id").alias("id"))
    memberships = skew_safe_join(
        summaries,
        skew_safe_join(deduplicated, set_ids, ["low", "high"]).select(
            "doc_id", "chosen", "id"
        ),
        ["doc_id"],
    )
    is_representative = coalesce(
        (col("doc_id") == col("id")) & (version == col("chosen")), lit(False)
    )
    return keep(
        memberships.select(
            "doc_id",
            "text_hash",
            "n",
            "id",
            is_representative.alias("listed"),
            "tracers",
        )
    )


def build_reduced_sets(
    docs: DataFrame, memberships: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the ``id``, size ``n`` and ``elements`` (rarest first) of each set that could reach ``threshold``.

    For each element, ``weights`` is its shingle count, ``holders`` is its posting list length, and ``rests`` is the
    suffix sum of ``weights`` starting at that element.
    """
    representatives = memberships.where("listed")
    num_buckets = bucket_count(representatives.agg(F.sum("n")).first()[0] or 0)
    hot_broadcast = _broadcast_hot_shingles(representatives)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_shingles = HashSet(hot_broadcast.value[0])
        for batch in slice_text_batches(batches, _POSTING_SLICE_BYTES):
            batch = batch.sort_by("doc_id")
            hashes, offsets = _build_shingle_sets(batch, width)
            ids = batch["doc_id"].to_numpy()[offsets_to_row_indices(offsets)]
            shuffle_keys = hashes.copy()
            salted_indices, _ = hot_shingles.find(hashes)
            shuffle_keys[salted_indices] = mix(ids[salted_indices])
            yield pack_by_bucket(
                assign_buckets(shuffle_keys, num_buckets), ids, shingles=hashes
            )

    def emit_shared_postings(packed: pa.Table) -> pa.Table:
        ids, elements, list_lengths = _find_shared_postings(
            unpack_ids(packed),
            flatten_to_numpy(packed["shingles"]),
            *hot_broadcast.value,
        )
        return pa.table(
            pack_by_bucket(
                assign_buckets(mix(ids), num_buckets),
                ids,
                elements=elements,
                holders=list_lengths,
            )
        )

    def emit_set_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            sizes = batch["n"].to_numpy()
            yield pack_by_bucket(
                assign_buckets(mix(ids), num_buckets),
                ids,
                elements=sizes,
                holders=np.zeros_like(sizes),
            )

    def assemble_bucket(packed: pa.Table) -> pa.Table:
        return _assemble_sets(
            unpack_ids(packed),
            flatten_to_numpy(packed["elements"]),
            flatten_to_numpy(packed["holders"]),
            threshold,
        )

    excluded_docs = broadcast_if_small(
        memberships.where("NOT listed").select("doc_id", "text_hash")
    )
    texts = docs.select("doc_id", "text", xxhash64("text").alias("text_hash")).where(
        "doc_id IS NOT NULL"
    )
    postings = (
        texts.join(excluded_docs, ["doc_id", "text_hash"], "left_anti")
        .drop("text_hash")
        .mapInArrow(emit_postings, _POSTINGS_SCHEMA)
    )
    shared_postings = postings.groupBy("bucket").applyInArrow(
        emit_shared_postings, _SHARED_POSTINGS_SCHEMA
    )
    sizes = representatives.select("id", "n").mapInArrow(
        emit_set_sizes, _SHARED_POSTINGS_SCHEMA
    )
    return (
        shared_postings.union(sizes)
        .groupBy("bucket")
        .applyInArrow(assemble_bucket, _SETS_SCHEMA)
    )


def _build_shingle_sets(batch: pa.RecordBatch, width: int) -> HashedWords:
    return distinct(shingles(tokenize_whitespace(batch["text"]), width))


def _broadcast_hot_shingles(listed: DataFrame) -> Broadcast:
    """Broadcast the shingles whose posting lists are too long for one bucket, with estimated lengths.

    Estimates are sufficient because they only guide shuffle partitioning.
    """
    samples = listed.select(explode("tracers").alias("shingle"))
    lengths = samples.groupBy("shingle").agg((count("*") * TRACER_ODDS).alias("length"))
    hot_shingles = lengths.where(col("length") >= HOT_LIST_LENGTH).sort(
        desc("length"), "shingle"
    )
    table = hot_shingles.limit(_MAX_HOT_SHINGLES).toArrow()
    hashes = table["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return listed.sparkSession.sparkContext.broadcast(
        (hashes[order], table["length"].to_numpy()[order])
    )


def _find_shared_postings(
    ids: np.ndarray,
    hashes: np.ndarray,
    hot_shingles: np.ndarray,
    hot_lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set ID, list hash and list length for each of a bucket's postings whose list has multiple sets.

    Hot shingles are salted across all buckets, so each is assumed to be shared and remains a separate element.
    """
    hashes = hashes.view(np.uint64)
    hot_set = HashSet(hot_shingles)
    sorted_hashes = np.sort(hashes)
    candidates = np.union1d(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]],
        sorted_hashes[hot_set.find(sorted_hashes)[0]],
    )
    match_indices, list_indices = HashSet(candidates).find(hashes)
    unique_ids, set_indices = np.unique(ids[match_indices], return_inverse=True)
    postings = np.sort(set_indices << 32 | list_indices)
    postings = postings[find_run_offsets(postings)[:-1]]
    ids = unique_ids[postings >> 32]
    list_indices = postings & 0xFFFFFFFF

    lengths = np.bincount(list_indices, minlength=len(candidates))
    list_hashes = np.zeros(len(candidates), np.uint64)
    np.add.at(list_hashes, list_indices, mix(ids))
    hot_list_indices, hot_shingle_indices = hot_set.find(candidates)
    list_hashes[hot_list_indices], lengths[hot_list_indices] = (
        candidates[hot_list_indices],
        hot_lengths[hot_shingle_indices],
    )
    is_shared = lengths[list_indices] > 1
    return (
        ids[is_shared],
        list_hashes[list_indices[is_shared]],
        lengths[list_indices[is_shared]],
    )


def _assemble_sets(
    ids: np.ndarray, elements: np.ndarray, holders: np.ndarray, threshold: Fraction
) -> pa.Table:
    """Group shared postings into sets. A sentinel record with ``holders == 0`` sorts first and stores the set size."""
    order = np.lexsort((elements, holders, ids))
    run_offsets = find_run_offsets(ids[order], holders[order], elements[order])
    ids, holders, elements = (
        column[order[run_offsets[:-1]]] for column in (ids, holders, elements)
    )
    is_size = holders == 0
    sizes = elements[is_size]
    weights = np.diff(run_offsets)[~is_size]
    offsets = counts_to_offsets(np.diff(find_run_offsets(ids)) - 1)
    prefix_sums = counts_to_offsets(weights)
    suffix_sums = (
        prefix_sums[offsets[1:]][offsets_to_row_indices(offsets)] - prefix_sums[:-1]
    )
    columns = {
        "elements": elements[~is_size],
        "weights": weights,
        "holders": holders[~is_size],
        "rests": suffix_sums,
    }
    sets = pa.table(
        {"id": ids[is_size], "n": sizes}
        | {name: to_list_array(v, offsets) for name, v in columns.items()}
    )
    return sets.filter(
        row_sums(weights, offsets) * threshold.denominator
        >= sizes * threshold.numerator
    )
