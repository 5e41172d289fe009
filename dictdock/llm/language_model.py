"""Score texts with an n-gram language model stored in a log-frequency Bloom filter.

N-grams in the training texts are counted exactly, quantised, and stored in a Bloom filter that is broadcast to the
executors. Each n-gram's count is recovered by repeated membership probes, and its probability is computed with
Jelinek-Mercer interpolation. An exact unigram model serves as a baseline.

Both broadcasts have a size limit that does not affect scores. The filter always contains every n-gram, and segments
over the limit are queried by distributed lookup; see ``spread_filter``. The baseline's rare words are fetched by a
join. Raw texts are never shuffled. Texts are tokenized on ASCII whitespace, with ASCII letters lowercased and one end
token appended per text. Words and n-grams are identified by 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    xxhash64,
)

from dictdock.llm import bloom, spread_filter
from dictdock.llm.arrays import mix, row_sums, find_run_offsets
from dictdock.llm.batches import (
    annotate,
    flatten_to_numpy,
    to_list_array,
    slice_text_batches,
    text_or_empty,
)
from dictdock.llm.parcels import bucket_count, assign_buckets, pack_by_bucket
from dictdock.llm.scratch import Keep, scratch_tables
from dictdock.llm.spread_filter import LOOKUP_SCHEMA, CachedFilter
from dictdock.llm.words import HashedWords, extend_ngram_hashes, tokenize_whitespace
from dictdock.operators.skew import skew_safe_join
from dictdock.workspace import materialize

SMOOTHING_PSEUDOCOUNT = 0.1

_END_TOKEN = np.uint64(0)
_BYTES_PER_TOKEN = 6
_SLICE_BYTES = 8 << 20
_PARTIAL_COUNTS_SCHEMA = "bucket long, keys array<long>, counts array<long>, n int"
_COUNTS_SCHEMA = "n int, bucket long, keys array<long>, counts array<long>, total long, by_level array<long>, bits binary"
_SCORES_SCHEMA = "n_tokens long, n_known long, log_counts double, score double, rare_words array<long>"

type Levels = Callable[[int, np.ndarray, np.ndarray], np.ndarray]
type Scorer = Callable[[HashedWords, Levels], dict]


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model fitted by ``train_language_model`` on ``tokens`` tokens, of which ``vocabulary`` are distinct.

    ``counts`` has one row per n-gram order and bucket, with its Bloom filter segment in ``bits`` and, for unigrams, the
    exact counts. ``held`` is the broadcast part of the filter, and ``common_words`` has the exact counts of words whose
    quantisation level is at least ``word_level``.
    """

    order: int
    tokens: int
    vocabulary: int
    counts: DataFrame
    held: Broadcast
    is_held_whole: bool
    common_words: Broadcast
    word_level: int

    def rare_words(self) -> DataFrame:
        """Return the ``key`` and ``count`` of each word that is not in ``common_words``."""
        words = self.counts.where("n = 1").select(inline(arrays_zip("keys", "counts")))
        return words.toDF("key", "count").where(
            col("count") < 1 << (self.word_level - 1)
        )


def train_language_model(
    docs: DataFrame,
    order: int = 2,
    max_filter_bytes: int = 128 << 20,
    max_common_words: int = 2_000_000,
) -> LanguageModel:
    """Train a model by counting the n-grams up to ``order`` in each ``text``, without truncation.

    Null texts are treated as empty, and duplicate rows are all counted. ``max_filter_bytes`` and ``max_common_words``
    limit the broadcast sizes. They affect how counts are looked up, not which n-grams the model contains.
    """
    texts = docs.select(text_or_empty().alias("text"))
    sc = docs.sparkSession.sparkContext
    num_buckets = bucket_count(
        (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) // _BYTES_PER_TOKEN
    )
    with scratch_tables(docs.sparkSession):
        counts = materialize(_count_ngrams(texts, order, num_buckets))

    levels = counts.where("n = 1").select(
        posexplode("by_level").alias("level", "keys"), "total"
    )
    # No key has level 0, so that level's row can be used for the total token count.
    level_stats = (
        levels.groupBy("level")
        .agg(F.sum("keys").alias("keys"), F.sum("total").alias("total"))
        .collect()
    )
    word_level = _min_level_within_limit(
        [(row.level, row["keys"]) for row in level_stats], max_common_words
    )
    cached_filter = spread_filter.collect_segments(
        counts, order, num_buckets, max_filter_bytes
    )
    return LanguageModel(
        order=order,
        tokens=sum(row.total for row in level_stats if row.level == 0),
        vocabulary=sum(row["keys"] for row in level_stats),
        counts=counts,
        held=sc.broadcast(cached_filter),
        is_held_whole=cached_filter.is_whole,
        common_words=sc.broadcast(_collect_common_words(counts, word_level)),
        word_level=word_level,
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, context_weight: float = 0.25
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row of ``docs``.

    ``score`` is the model's log10 probability of the full text. When the context is known, each order's relative
    frequency is weighted by ``context_weight`` and the lower orders by the remainder. ``base_score`` is the log10
    probability under exact unigram counts, with additive smoothing by ``SMOOTHING_PSEUDOCOUNT`` and one extra entry for
    out-of-vocabulary words. ``n_known`` is the number of tokens seen in training.

    A null or empty text is a single end token. If the model was trained on an empty corpus, every token is out of
    vocabulary and both scores are 0. Rows are scored independently, and ids are passed through even if null or
    duplicated. Other columns are ignored.
    """
    broadcast_filter = model.held
    common_words = model.common_words
    order = model.order
    has_rare_words = model.word_level > 1
    smoothed_total = model.tokens + SMOOTHING_PSEUDOCOUNT * (model.vocabulary + 1)

    def score_tokens(tokens: HashedWords, read_levels: Levels) -> dict:
        levels = _lookup_ngram_levels(tokens, order, read_levels)
        probabilities = _interpolate(
            levels, tokens.bounds, smoothed_total, context_weight
        )
        exact_counts = _lookup_exact_counts(tokens.hashes, *common_words.value)
        rare_indices = np.flatnonzero((exact_counts == 0) & has_rare_words)
        return {
            "n_tokens": np.diff(tokens.bounds),
            "n_known": row_sums(exact_counts > 0, tokens.bounds),
            "log_counts": row_sums(
                np.log10(exact_counts / SMOOTHING_PSEUDOCOUNT + 1), tokens.bounds
            ),
            "score": row_sums(np.log10(probabilities), tokens.bounds),
            "rare_words": to_list_array(
                tokens.hashes[rare_indices],
                np.searchsorted(rare_indices, tokens.bounds),
            ),
        }

    def score_locally(batch: pa.RecordBatch) -> dict:
        return score_tokens(_tokenize(batch), broadcast_filter.value.read)

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    with scratch_tables(docs.sparkSession) as keep:
        if model.is_held_whole:
            scored = annotate(texts, lambda: score_locally, _SCORES_SCHEMA).drop("text")
        else:
            scored = _score_with_distributed_lookup(texts, model, score_tokens, keep)
        scored = _with_rare_words(
            keep(scored.withColumn("rare_id", xxhash64("rare_words"))), model
        )
        base_score = col("log_counts") + col("n_tokens") * log10(
            lit(SMOOTHING_PSEUDOCOUNT / smoothed_total)
        )
        return materialize(
            scored.select(
                "doc_id", "n_tokens", "n_known", base_score.alias("base_score"), "score"
            )
        )


def _tokenize(batch: pa.RecordBatch) -> HashedWords:
    word_hashes, offsets = tokenize_whitespace(batch["text"])
    return HashedWords(
        np.insert(word_hashes, offsets[1:], _END_TOKEN),
        offsets + np.arange(len(offsets)),
    )


def _iter_ngram_keys(
    tokens: HashedWords, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the keys of the n-grams ending at each token and a mask of which are valid.

    The previous text's end token is the context for a text's first word. No n-gram extends further back.
    """
    keys = tokens.hashes
    is_valid = np.ones(len(tokens.hashes), bool)
    for n in range(1, order + 1):
        if n > 1:
            keys = mix(extend_ngram_hashes(np.roll(keys, 1), tokens.hashes))
        if n > 2:
            is_valid = np.roll(is_valid, 1)
            is_valid[tokens.bounds[:-1]] = False
        yield keys, is_valid


def _count_ngrams(texts: DataFrame, order: int, num_buckets: int) -> DataFrame:
    """Compute exact n-gram counts and build each bucket's Bloom filter segment.

    Counts are pre-aggregated, so each slice shuffles an n-gram only once, however frequent it is.
    """

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            for n, (keys, is_valid) in enumerate(
                _iter_ngram_keys(_tokenize(batch), order), start=1
            ):
                keys = np.sort(keys[is_valid])
                run_offsets = find_run_offsets(keys)
                partial_counts = pack_by_bucket(
                    assign_buckets(keys[run_offsets[:-1]], num_buckets),
                    keys=keys[run_offsets[:-1]],
                    counts=np.diff(run_offsets),
                )
                yield partial_counts.append_column(
                    "n", pa.array(np.full(partial_counts.num_rows, n, np.int32))
                )

    def merge_partial_counts(partial_counts: pa.Table) -> pa.Table:
        keys = flatten_to_numpy(partial_counts["keys"])
        sort_indices = np.argsort(keys)
        run_offsets = find_run_offsets(keys[sort_indices])
        counts = row_sums(
            flatten_to_numpy(partial_counts["counts"])[sort_indices], run_offsets
        )
        keys = keys[sort_indices[run_offsets[:-1]]]
        levels = bloom.quantise(counts)
        unigram_slice = slice(None if partial_counts["n"][0].as_py() == 1 else 0)
        arrays = {
            "keys": keys[unigram_slice],
            "counts": counts[unigram_slice],
            "by_level": np.bincount(levels),
        }
        columns = {
            name: to_list_array(values, [0, len(values)])
            for name, values in arrays.items()
        }
        columns |= {
            "total": [counts.sum()],
            "bits": [bloom.build_segment(keys.view(np.uint64), levels)],
        }
        return pa.table(
            {
                "n": partial_counts["n"][:1],
                "bucket": partial_counts["bucket"][:1],
                **columns,
            }
        )

    return (
        texts.mapInArrow(compute_partial_counts, _PARTIAL_COUNTS_SCHEMA)
        .groupBy("n", "bucket")
        .applyInArrow(merge_partial_counts, _COUNTS_SCHEMA)
    )


def _min_level_within_limit(level_sizes: list[tuple[int, float]], limit: int) -> int:
    """Return the lowest level for which the total size of that level and all higher ones is at most ``limit``."""
    level_sizes = sorted(level_sizes, reverse=True)
    cumulative_sizes = accumulate(size for _, size in level_sizes)
    return next(
        (
            level + 1
            for (level, _), total in zip(level_sizes, cumulative_sizes)
            if total > limit
        ),
        1,
    )


def _collect_common_words(
    counts: DataFrame, min_level: int
) -> tuple[np.ndarray, np.ndarray]:
    words = counts.where("n = 1").select(inline(arrays_zip("keys", "counts")))
    table = words.where(col("counts") >= 1 << (min_level - 1)).toArrow()
    keys = table["keys"].to_numpy().view(np.uint64)
    sort_indices = np.argsort(keys)
    return keys[sort_indices], table["counts"].to_numpy()[sort_indices]


def _lookup_exact_counts(
    tokens: np.ndarray, sorted_words: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return each token's count, or 0 if it is not in ``sorted_words``. Lookups are sorted for cache locality."""
    if not len(sorted_words):
        return np.zeros(len(tokens), np.int64)
    unique_tokens, inverse = np.unique(tokens, return_inverse=True)
    positions = np.minimum(
        np.searchsorted(sorted_words, unique_tokens), len(sorted_words) - 1
    )
    return (counts[positions] * (sorted_words[positions] == unique_tokens))[inverse]


def _lookup_ngram_levels(
    tokens: HashedWords, order: int, read_levels: Levels
) -> list[np.ndarray]:
    """For each order, return the level of the n-gram at each token, capped by the levels of its two (n-1)-grams."""
    levels = []
    for n, (keys, is_valid) in enumerate(_iter_ngram_keys(tokens, order), start=1):
        max_levels = is_valid * (
            np.minimum(levels[-1], np.roll(levels[-1], 1))
            if levels
            else bloom.MAX_LEVEL
        )
        lookup_indices = np.flatnonzero(max_levels)
        sort_indices = lookup_indices[np.argsort(keys[lookup_indices])]
        run_offsets = find_run_offsets(keys[sort_indices])
        unique_indices = sort_indices[run_offsets[:-1]]
        levels.append(np.zeros(len(keys), np.int64))
        levels[-1][sort_indices] = np.repeat(
            read_levels(n, keys[unique_indices], max_levels[unique_indices]),
            np.diff(run_offsets),
        )
    return levels


def _interpolate(
    levels: list[np.ndarray],
    offsets: np.ndarray,
    smoothed_total: float,
    context_weight: float,
) -> np.ndarray:
    """Compute each token's interpolated probability from the levels of the n-grams ending at it."""
    counts = [bloom.dequantise(order_levels) for order_levels in levels]
    probabilities = np.minimum(
        (counts[0] + SMOOTHING_PSEUDOCOUNT) / smoothed_total, 1.0
    )
    for n in range(2, len(counts) + 1):
        context_counts = np.roll(counts[n - 2], 1)
        if n > 2:
            context_counts[offsets[:-1]] = 0
        frequencies = np.minimum(counts[n - 1] / np.maximum(context_counts, 1), 1.0)
        probabilities += (
            context_weight * (context_counts > 0) * (frequencies - probabilities)
        )
    return probabilities


def _score_with_distributed_lookup(
    texts: DataFrame, model: LanguageModel, score_tokens: Scorer, keep: Keep
) -> DataFrame:
    """Score texts in slices, with one lookup per slice for each distinct n-gram whose segment was not broadcast.

    Slices are written to a scratch table as compressed, dictionary-encoded tokens, so retried tasks read the same data.
    """
    broadcast_filter, order = model.held, model.order

    def serialize_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            yield pa.record_batch(
                {"data": [_serialize_tokens(batch["doc_id"], _tokenize(batch))]}
            )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_id, data in (
            row
            for batch in batches
            for row in zip(batch["asker"].to_pylist(), batch["data"])
        ):
            for n, keys in enumerate(
                _find_uncached_keys(_decoded(data)[1], order, broadcast_filter.value),
                start=1,
            ):
                yield spread_filter.build_lookup_requests(
                    slice_id, n, keys, broadcast_filter.value.buckets
                )

    def score_slice(slice_rows: pa.Table) -> pa.Table:
        doc_ids, tokens = _decoded(
            slice_rows["data"][int(slice_rows["n"].to_numpy().argmin())]
        )
        requested_keys = _find_uncached_keys(tokens, order, broadcast_filter.value)

        def read_levels(n: int, keys: np.ndarray, max_levels: np.ndarray) -> np.ndarray:
            levels = np.zeros(len(keys), np.int64)
            is_uncached = broadcast_filter.value.lacks(n, keys)
            levels[~is_uncached] = broadcast_filter.value.read(
                n, keys[~is_uncached], max_levels[~is_uncached]
            )
            levels[is_uncached] = spread_filter.unpack_levels(slice_rows, n)[
                np.searchsorted(requested_keys[n - 1], keys[is_uncached])
            ]
            return np.minimum(levels, max_levels)

        return pa.table({"doc_id": doc_ids} | score_tokens(tokens, read_levels))

    slices = keep(
        texts.mapInArrow(serialize_slices, "data binary").withColumn(
            "asker", monotonically_increasing_id()
        )
    )
    responses = spread_filter.resolve_lookup_requests(
        slices.mapInArrow(build_requests, LOOKUP_SCHEMA), model.counts
    )
    # Add each serialized slice as a row with n = 0 so that it is grouped with its lookup responses.
    scoring_input = responses.union(
        slices.selectExpr("asker", "0 AS n", "0L AS bucket", "data")
    )
    # Repartition explicitly: AQE would coalesce partitions by their small byte size, but cost depends on token count.
    scoring_input = scoring_input.repartition(
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "asker"
    )
    return scoring_input.groupBy("asker").applyInArrow(
        score_slice, f"doc_id {dict(texts.dtypes)['doc_id']}, {_SCORES_SCHEMA}"
    )


def _find_uncached_keys(
    tokens: HashedWords, order: int, cached_filter: CachedFilter
) -> list[np.ndarray]:
    """For each order, return the sorted, distinct n-gram keys whose segments are not in ``cached_filter``."""
    ngrams_by_order = enumerate(_iter_ngram_keys(tokens, order), start=1)
    uncached_keys = (
        np.sort(keys[is_valid & cached_filter.lacks(n, keys)])
        for n, (keys, is_valid) in ngrams_by_order
    )
    return [keys[find_run_offsets(keys)[:-1]] for keys in uncached_keys]


def _serialize_tokens(doc_ids: pa.Array, tokens: HashedWords) -> bytes:
    encoded_tokens = to_list_array(
        pa.array(tokens.hashes).dictionary_encode(), tokens.bounds
    )
    batch = pa.record_batch({"doc_id": doc_ids, "tokens": encoded_tokens})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _decoded(data: pa.BinaryScalar) -> tuple[pa.Array, HashedWords]:
    doc_ids, tokens = pa.ipc.open_stream(data.as_py()).read_next_batch().columns
    return doc_ids, HashedWords(
        tokens.values.dictionary_decode().to_numpy(),
        tokens.offsets.to_numpy().astype(np.int64),
    )


def _with_rare_words(scored: DataFrame, model: LanguageModel) -> DataFrame:
    """Add words that were not broadcast to ``n_known`` and ``log_counts``. Duplicate texts are looked up only once."""
    rare_word_lists = (
        scored.where(F.size("rare_words") > 0)
        .select("rare_id", "rare_words")
        .distinct()
    )
    lookup_keys = rare_word_lists.select("rare_id", explode("rare_words").alias("key"))
    rare_stats = skew_safe_join(
        lookup_keys, model.rare_words(), ["key"], "inner"
    ).groupBy("rare_id")
    log_count = log10(col("count") / SMOOTHING_PSEUDOCOUNT + 1).cast("decimal(18,15)")
    rare_stats = rare_stats.agg(
        count("*").alias("rare_known"),
        F.sum(log_count).cast("double").alias("rare_logs"),
    )
    enriched = skew_safe_join(
        scored.drop("rare_words"), rare_stats, ["rare_id"]
    ).fillna(0, ["rare_known", "rare_logs"])
    return enriched.withColumns(
        {
            "n_known": col("n_known") + col("rare_known"),
            "log_counts": col("log_counts") + col("rare_logs"),
        }
    )
