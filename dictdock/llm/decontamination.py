"""Detect benchmark contamination in documents without shuffling the corpus.

A sliding window of each item's length moves over every document, one word at a time. Each window's SimHash fingerprint
is looked up in a multi-index of item fingerprints, which returns all items within a Hamming radius. Candidates are then
verified exactly: *similarity* is the fraction of the item's shingle weight contained in the window. Shingles are
weighted by inverse item frequency, so a prompt shared by all items does not cause false positives.

Fingerprints use only the shingles that verification counts: those found in items of the window's length. Each
contributes the square root of its weight, so the angle between a window and an item depends on the fraction of weight
matched, not on which words matched.

Windows are pruned before fingerprinting if their weighted overlap with all items of that length combined is too low to
pass verification. This avoids most of the work without affecting the results.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    struct,
    xxhash64,
)

from dictdock.llm.arrays import (
    HashSet,
    counts_to_offsets,
    concat_ranges,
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
from dictdock.llm.running import with_global_running_totals
from dictdock.llm.scratch import Keep, scratch_tables
from dictdock.llm.simhash import HammingIndex, compute_fingerprints
from dictdock.llm.words import HashedWords, distinct, tokenize_alphanumeric, shingles
from dictdock.operators.skew import broadcast_if_small, skew_safe_join

# Fixed-point scale for weights, so that sums are exact and ties at the threshold are resolved consistently.
_WEIGHT_UNIT = 1 << 20
_WINDOWS_PER_BATCH = 1 << 18
_SHINGLES_PER_BATCH = 1 << 21
_LEAKS_SCHEMA = (
    "doc_id long, item_id long, similarity double, first_word long, n_words long"
)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    min_similarity: float = 0.75,
    width: int = 5,
    radius: int = 23,
    block_shingles: int = 500_000,
    block_items: int = 10_000,
) -> DataFrame:
    """Find benchmark items (``item_id``, ``text``) in documents and return the best window for each matching pair.

    The result has ``doc_id``, ``item_id``, ``similarity``, and the window's ``first_word`` and ``n_words``; ties go to
    the earliest window. Tokenization ignores case and punctuation. A shingle is ``width`` words, weighted by one over
    the number of distinct items containing it. The benchmark is broadcast in blocks, each ending once it reaches
    ``block_shingles`` or ``block_items``, and the corpus is scanned once per block.

    A window missing a quarter of an item's weight is at a Hamming distance of about 11 +/- 3 bits, or more if it also
    contains other items of that length. The default ``radius`` allows for this; a lower ``min_similarity`` needs a
    larger radius.

    An item shorter than ``width`` is treated as a single shingle and matches wherever its words appear consecutively.
    A document shorter than an item is compared in full. Null texts and texts without words never match. Ids are passed
    through, including nulls. Duplicate documents produce duplicate rows, whereas items are deduplicated. Other columns
    are ignored.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("The least similarity must be above 0 and at most 1.")

    def find_block_leaks(block: Broadcast) -> DataFrame:
        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            matchers = None
            for batch in slice_text_batches(batches):
                matchers = matchers or [
                    _LeakMatcher(group, min_similarity, width, radius)
                    for group in _split_by_shingle_width(block, width)
                ]
                words = tokenize_alphanumeric(batch["text"])
                yield from (
                    matcher.leaks(batch["doc_id"], words) for matcher in matchers
                )

        return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
            scan_partition, _LEAKS_SCHEMA
        )

    with scratch_tables(docs.sparkSession) as materialize:
        blocks = _iter_item_blocks(
            items, width, block_shingles, block_items, materialize
        )
        return reduce(
            DataFrame.union,
            [
                find_block_leaks(docs.sparkSession.sparkContext.broadcast(block))
                for block in blocks
            ],
        )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options: float) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark item, unchanged. ``options`` are passed to ``find_leaks``."""
    keyed_docs = docs.select(
        xxhash64("doc_id", "text").alias("doc_id"), "text", struct("*").alias("row")
    )
    contaminated_ids = broadcast_if_small(
        find_leaks(keyed_docs, items, **options).select("doc_id").distinct()
    )
    return keyed_docs.join(contaminated_ids, "doc_id", "left_anti").select("row.*")


def _iter_item_blocks(
    items: DataFrame,
    width: int,
    block_shingles: int,
    block_items: int,
    materialize: Keep,
) -> Iterator[pa.Table]:
    """Yield blocks of items with their lengths, shingle sequences and weights. Weights are computed across all blocks."""

    def extract_shingles(batch: pa.RecordBatch) -> dict:
        words = tokenize_alphanumeric(batch["text"])
        sequences = shingles(words, width)
        return {
            "n_words": np.diff(words.bounds),
            "sequence": to_list_array(*sequences),
            "shingles": to_list_array(*distinct(sequences)),
        }

    items = items.select(col("item_id").cast("bigint"), "text").distinct()
    shingled_items = annotate(
        items,
        lambda: extract_shingles,
        "n_words long, sequence array<long>, shingles array<long>",
    )
    shingled_items = materialize(
        shingled_items.drop("text").withColumn("content", xxhash64("shingles"))
    ).where("n_words > 0")
    occurrences = shingled_items.dropDuplicates(["content"]).select(
        "content", explode("shingles").alias("shingle")
    )
    weights = occurrences.groupBy("shingle").agg(
        ceil(_WEIGHT_UNIT / count("*")).alias("weight")
    )
    weighted_shingles = skew_safe_join(occurrences, weights, ["shingle"]).groupBy(
        "content"
    )
    weighted_shingles = weighted_shingles.agg(
        collect_list(struct("shingle", "weight")).alias("parts")
    )
    weighted_items = skew_safe_join(
        shingled_items.drop("shingles"), weighted_shingles, ["content"]
    ).select(
        "item_id", "n_words", "sequence", "content", "parts.shingle", "parts.weight"
    )

    # Group items of similar length into the same block, so that each block has few window sizes.
    weighted_items = with_global_running_totals(
        materialize(weighted_items),
        ["n_words", "content", "item_id"],
        materialize,
        total=F.size("sequence"),
        rank=lit(1),
    )
    block_by_shingles = floor((col("total") - F.size("sequence")) / block_shingles)
    weighted_items = materialize(
        weighted_items.withColumn(
            "block", block_by_shingles + floor((col("rank") - 1) / block_items)
        )
    )
    for block_id in sorted(
        row.block for row in weighted_items.select("block").distinct().collect()
    ) or [0]:
        yield weighted_items.where(col("block") == block_id).toArrow()


def _split_by_shingle_width(block: Broadcast, width: int) -> list[pa.Table]:
    """Split a block's items into one table per shingle width."""
    widths = np.minimum(block.value["n_words"].to_numpy(), width)
    return [
        block.value.filter(widths == group_width) for group_width in np.unique(widths)
    ]


class _LeakMatcher:
    """Matches batches of documents against benchmark items that have the same shingle width."""

    def __init__(self, items: pa.Table, min_similarity: float, width: int, radius: int):
        self._ids = items["item_id"].combine_chunks()
        self._min_similarity = min_similarity
        sizes = items["n_words"].to_numpy()
        self._width = min(int(sizes[0]), width)
        self._full_width = width
        offsets = counts_to_offsets(pc.list_value_length(items["shingle"]).to_numpy())
        weights = flatten_to_numpy(items["weight"])
        vocabulary, shingle_ids = np.unique(
            flatten_to_numpy(items["shingle"]).view(np.uint64), return_inverse=True
        )
        self._known = HashSet(vocabulary)
        self._weights = np.zeros(len(vocabulary), np.int64)
        self._weights[shingle_ids] = weights
        self._holdings = np.sort(offsets_to_row_indices(offsets) << 32 | shingle_ids)
        self._sized = np.unique(
            sizes[offsets_to_row_indices(offsets)] << 32 | shingle_ids
        )
        self._totals = row_sums(weights, offsets)
        self._needs = {
            size: self._totals[sizes == size].min() * min_similarity
            for size in np.unique(sizes).tolist()
        }

        sequence = flatten_to_numpy(items["sequence"]).view(np.uint64)
        sequence_offsets = counts_to_offsets(
            pc.list_value_length(items["sequence"]).to_numpy()
        )
        self._index = HammingIndex(
            self._prints(
                np.searchsorted(vocabulary, sequence),
                sequence_offsets[:-1],
                sequence_offsets[1:],
            ),
            sizes,
            radius,
        )

    def leaks(self, doc_ids: pa.Array, words: HashedWords) -> pa.RecordBatch:
        doc_shingles = shingles(words, self._width, self._full_width)
        hit_indices, shingle_ids = self._known.find(doc_shingles.hashes)
        hit_rows = np.searchsorted(doc_shingles.bounds, hit_indices, side="right") - 1
        hit_positions = (
            hit_indices - doc_shingles.bounds[hit_rows] + words.bounds[hit_rows]
        )

        matches = [np.zeros((5, 0), np.int64)]
        for rows, starts, sizes, fingerprints in self._windows(
            words, hit_positions, hit_rows, shingle_ids
        ):
            ends = np.minimum(starts + sizes, words.bounds[rows + 1])
            window, item_indices = self._index.search(
                fingerprints.view(np.uint64), sizes
            )
            rows = rows[window]
            starts = starts[window]
            ends = ends[window]
            last_starts = np.maximum(ends - self._width, starts)
            matched_weights = self._held(
                shingle_ids,
                np.searchsorted(hit_positions, starts),
                np.searchsorted(hit_positions, last_starts + 1),
                item_indices,
            )
            is_match = (
                matched_weights >= self._totals[item_indices] * self._min_similarity
            )
            matches.append(
                _select_best_windows(
                    np.array([rows, item_indices, matched_weights, starts, ends])[
                        :, is_match
                    ]
                )
            )
        rows, item_indices, matched_weights, starts, ends = _select_best_windows(
            np.hstack(matches)
        )
        id_columns = {
            "doc_id": doc_ids.take(rows),
            "item_id": self._ids.take(item_indices),
        }
        window = {"first_word": starts - words.bounds[rows], "n_words": ends - starts}
        return pa.record_batch(
            id_columns
            | {"similarity": matched_weights / self._totals[item_indices]}
            | window
        )

    def _prints(
        self, shingle_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        return compute_fingerprints(
            self._known.hashes[shingle_ids],
            np.sqrt(self._weights[shingle_ids]).astype(np.int64),
            starts,
            ends,
        )

    def _windows(
        self,
        words: HashedWords,
        hit_positions: np.ndarray,
        rows: np.ndarray,
        shingle_ids: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield batches of (rows, starts, sizes, fingerprints) for windows that could reach the similarity threshold.

        ``hit_positions`` are the word offsets of the benchmark shingles in ``words``; ``shingle_ids`` identifies them.
        """
        unique_ids, inverse = np.unique(shingle_ids, return_inverse=True)
        pending = []
        for size in self._needs:
            hits = np.flatnonzero(
                _isin_sorted(size << 32 | unique_ids, self._sized)[inverse]
            )
            if len(hits):
                pending.append(
                    self._heavy_windows(
                        words, hit_positions[hits], rows[hits], shingle_ids[hits], size
                    )
                )
            if sum(windows.shape[1] for windows in pending) >= _WINDOWS_PER_BATCH:
                yield np.hstack(pending)
                pending = []
        if pending:
            yield np.hstack(pending)

    def _heavy_windows(
        self,
        words: HashedWords,
        hit_positions: np.ndarray,
        rows: np.ndarray,
        shingle_ids: np.ndarray,
        size: int,
    ) -> np.ndarray:
        """Return the windows of one size with enough shingle weight, keeping only the first of those with the same hits."""
        cumulative_weights = counts_to_offsets(self._weights[shingle_ids])
        doc_starts = words.bounds[rows]
        doc_ends = words.bounds[rows + 1]
        min_starts = np.maximum(
            np.concatenate([[0], hit_positions[:-1] + 1]), doc_starts
        )
        padded_positions = np.append(hit_positions, np.iinfo(np.int64).max // 2)
        threshold_positions = padded_positions[
            np.searchsorted(
                cumulative_weights, cumulative_weights[:-1] + self._needs[size]
            )
            - 1
        ]
        first_starts = np.maximum(
            min_starts, threshold_positions - max(size - self._width, 0)
        )
        counts = np.maximum(
            np.minimum(hit_positions, np.maximum(doc_ends - size, doc_starts))
            - first_starts
            + 1,
            0,
        )
        counts[threshold_positions >= doc_ends] = 0
        if not counts.any():
            return np.zeros((4, 0), np.int64)
        rows = np.repeat(rows, counts)
        starts = concat_ranges(first_starts, counts)
        last_starts = np.maximum(
            np.minimum(starts + size, words.bounds[rows + 1]) - self._width, starts
        )
        hit_starts = np.searchsorted(hit_positions, starts)
        hit_ends = np.searchsorted(hit_positions, last_starts + 1)
        unique_indices = find_run_offsets(hit_starts, hit_ends)[:-1]
        fingerprints = self._prints(
            shingle_ids, hit_starts[unique_indices], hit_ends[unique_indices]
        ).view(np.int64)
        return np.array(
            [
                rows[unique_indices],
                starts[unique_indices],
                np.full_like(unique_indices, size),
                fingerprints,
            ]
        )

    def _held(
        self,
        shingle_ids: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        items: np.ndarray,
    ) -> np.ndarray:
        """For each candidate, sum the weights of its item's distinct shingles found in ``shingle_ids[start:end]``."""
        matched_weights = np.zeros(len(items), np.int64)
        counts = ends - starts
        batch_offsets = find_run_offsets(np.cumsum(counts) // _SHINGLES_PER_BATCH)
        for batch in map(slice, batch_offsets[:-1], batch_offsets[1:]):
            candidates = np.repeat(np.arange(batch.start, batch.stop), counts[batch])
            packed_keys = np.sort(
                candidates << 32
                | shingle_ids[concat_ranges(starts[batch], counts[batch])]
            )
            candidates, batch_shingle_ids = np.divmod(
                packed_keys[find_run_offsets(packed_keys)[:-1]], 1 << 32
            )
            is_in_item = _isin_sorted(
                items[candidates] << 32 | batch_shingle_ids, self._holdings
            )
            np.add.at(
                matched_weights,
                candidates[is_in_item],
                self._weights[batch_shingle_ids[is_in_item]],
            )
        return matched_weights


def _isin_sorted(queries: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, queries), mode="clip")
        == queries
    )


def _select_best_windows(matches: np.ndarray) -> np.ndarray:
    """Keep the highest-weight match for each row and item, breaking ties by earliest start.

    Each column of ``matches`` is (row, item, matched weight, start, end).
    """
    rows, items, matched_weights, starts, _ = matches
    order = np.lexsort((starts, -matched_weights, items, rows))
    return matches[:, order[find_run_offsets(rows[order], items[order])[:-1]]]
