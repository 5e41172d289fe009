"""Exact Jaccard similarity self-join on word shingles, using the size-aware method of Deng, Tao and Li (2018).

Prefix filtering: with elements sorted by ascending frequency, two similar sets must share shingles in their prefixes.
Small sets enumerate the two-shingle subsets of their prefix and become candidates only if they share a whole subset.
Large sets would have too many subsets, so they scan the inverted lists of their prefix instead. The size boundary
between small and large sets is chosen to minimize the estimated cost.

Sets that share a subset or an inverted list form a *block*. A block of near-duplicates is never expanded into all its
pairs: its members are first compared with one pivot, and then only across the connected components found so far.
"""

from fractions import Fraction
from itertools import accumulate, count
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    length,
    lit,
    log,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from dictdock.llm.arrays import counts_to_offsets, mix, offsets_to_row_indices, row_sums
from dictdock.llm.batches import flatten_to_numpy
from dictdock.llm.scratch import Keep, scratch_tables
from dictdock.llm.shingle_sets import compute_set_memberships, build_reduced_sets
from dictdock.operators.graphs import connected_components
from dictdock.operators.skew import broadcast_if_small, first_per_key, skew_safe_join
from dictdock.workspace import materialize

BLOCK_SLICE = 512

# Approximate cost of shuffling one block entry, relative to comparing one in a join.
_ENTRY_COST = 50
_COMPARISONS_PER_ENTRY = 200
_MEMBER_COLUMNS = ["id", "n", "rest", "scans", "component"]


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    size_boundary: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (its cluster's minimum id) for each row of ``docs``.

    Each document is represented by its set of ``width``-word shingles, with ASCII letters lowercased; a shorter text is
    a single shingle. Two documents are linked if their Jaccard similarity is at least ``threshold``, and clusters are
    the resulting connected components. Sets smaller than ``size_boundary`` use subset enumeration; the boundary is
    chosen by estimated cost if omitted, and never affects the result.

    A null or blank text has an empty set and matches nothing. A row with a null id matches nothing and has a null
    component. Rows that share an id are treated as one document; if their texts differ, one is selected by hash to
    represent them all. Other columns are ignored.
    """
    docs = _select_texts(docs)
    exact_threshold = _to_fraction(threshold)
    with scratch_tables(docs.sparkSession) as keep:
        memberships = compute_set_memberships(docs, width, keep)
        sets = keep(build_reduced_sets(docs, memberships, width, exact_threshold))
        entries = _build_block_entries(
            sets,
            exact_threshold,
            size_boundary or choose_size_boundary(sets, exact_threshold),
        )
        clusters = memberships.select(
            "doc_id", "n", coalesce("id", "doc_id").alias("component")
        )
        for mapping in _compute_component_merges(entries, sets, exact_threshold, keep):
            clusters = _relabel(clusters, mapping)
        return materialize(
            clusters.selectExpr(
                "doc_id", "n AS n_shingles", "component AS component_id"
            )
        )


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    size_boundary: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return similar pairs of distinct sets (``a``, ``b``, ``similarity``) and each ``doc_id``'s ``representative``.

    Identical sets are linked only through their representative. The output is quadratic in the size of a near-duplicate
    group, so prefer ``cluster_near_duplicates``, which uses the same matching rules, unless every pair is needed.
    """
    docs = _select_texts(docs)
    exact_threshold = _to_fraction(threshold)
    with scratch_tables(docs.sparkSession) as keep:
        memberships = compute_set_memberships(docs, width, keep)
        sets = keep(build_reduced_sets(docs, memberships, width, exact_threshold))
        entries = keep(
            _filter_unresolved_blocks(
                _build_block_entries(
                    sets,
                    exact_threshold,
                    size_boundary or choose_size_boundary(sets, exact_threshold),
                )
            )
        )
        edges = materialize(
            _verified(
                _generate_remaining_pairs(entries, exact_threshold),
                sets,
                exact_threshold,
            )
        )
        return edges, materialize(
            memberships.select(
                "doc_id", coalesce("id", "doc_id").alias("representative")
            )
        )


def count_links(edges: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links`` (number of other similar ids) from ``find_similar_pairs`` output.

    Identical sets are counted without being expanded into pairs. Rows that share an id are treated as one document, and
    rows with a null id or no words have no links.
    """
    group_sizes = (
        memberships.dropna()
        .distinct()
        .groupBy("representative")
        .agg(F.count("*").alias("copies"))
    )
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (own, representative)")
    neighbor_counts = skew_safe_join(
        directed_edges, group_sizes, ["representative"], "inner"
    ).selectExpr("own AS representative", "copies")
    link_counts = neighbor_counts.union(
        group_sizes.selectExpr("representative", "copies - 1")
    )
    totals = link_counts.groupBy("representative").agg(F.sum("copies").alias("n_links"))
    return (
        skew_safe_join(memberships, totals, ["representative"])
        .select("doc_id", "n_links")
        .fillna(0, "n_links")
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unmodified minimum-id row per cluster from ``cluster_near_duplicates``.

    All rows with a null id are retained.
    """
    clusters = cluster_near_duplicates(docs, threshold, width).where(
        "doc_id IS NOT NULL"
    )
    id_counts = clusters.groupBy(
        "doc_id", (col("doc_id") == col("component_id")).alias("stays")
    ).count()
    duplicate_ids = broadcast_if_small(id_counts.where("NOT stays OR count > 1"))
    rows = docs.select("doc_id", struct("*").alias("row"))
    deduplicated = rows.join(duplicate_ids, "doc_id", "left_anti")
    repeated_canonical_ids = duplicate_ids.where("stays")
    if not repeated_canonical_ids.isEmpty():
        deduplicated = deduplicated.union(
            first_per_key(
                rows.join(repeated_canonical_ids, "doc_id", "left_semi"),
                ["doc_id"],
                [desc("row.text")],
            )
        )
    return deduplicated.select("row.*")


def choose_size_boundary(sets: DataFrame, threshold: Fraction) -> int:
    """Return the power-of-two set size below which subset enumeration is estimated to be cheaper than list scans.

    Both estimates include a set's entries and the sizes of their blocks. Inverted list lengths are known; the block
    size of a subset is estimated by assuming its two elements are independent.
    """
    list_freqs, subset_freqs = (
        F.slice("holders", 1, _prefix_length(threshold, shared_count))
        for shared_count in (0, 1)
    )
    list_total, subset_total = (
        aggregate(freqs, lit(0.0), lambda acc, x: acc + x)
        for freqs in (list_freqs, subset_freqs)
    )
    subset_count = size(subset_freqs) * (size(subset_freqs) + 1.0) / 2
    subset_cost = subset_count * _ENTRY_COST + subset_total**2 / (
        2 * max(sets.count(), 1)
    )
    scan_cost = size(list_freqs) * float(_ENTRY_COST) + list_total
    costs_by_bit_length = sorted(
        sets.groupBy(length(F.bin("n"))).agg(F.sum(subset_cost - scan_cost)).collect()
    )
    cumulative_costs = accumulate(cost_delta for _, cost_delta in costs_by_bit_length)
    return (
        1
        << min(
            [
                (0.0, 0),
                *zip(
                    cumulative_costs,
                    (bit_length for bit_length, _ in costs_by_bit_length),
                ),
            ]
        )[1]
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("bigint"), "text")


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    return Fraction(threshold).limit_denominator(10**6)


def _meets_threshold(overlap: Column, threshold: Fraction) -> Column:
    return overlap * threshold.denominator >= col("n") * threshold.numerator


def _prefix_length(threshold: Fraction, shared_count: int) -> Column:
    """Return the number of leading elements that may contain the next shingle shared with a similar set."""
    return size(
        F.filter(
            "rests",
            lambda suffix_weight: _meets_threshold(
                suffix_weight + shared_count, threshold
            ),
        )
    )


def _build_block_entries(
    sets: DataFrame, threshold: Fraction, size_boundary: int
) -> DataFrame:
    """Return one row per set and ``block``. ``rest`` is the maximum overlap with a set first matched in that block."""
    n = col("n")
    elements = arrays_zip("elements", "weights", "rests")
    weighted_log_freqs = zip_with(
        "weights", "holders", lambda weight, frequency: weight * log(frequency)
    )
    sets = sets.select(
        "id",
        "n",
        (aggregate(weighted_log_freqs, lit(0.0), lambda acc, x: acc + x) / n)
        .cast("float")
        .alias("centrality"),
        F.slice(elements, 1, _prefix_length(threshold, 0)).alias("firsts"),
        F.slice(elements, 1, _prefix_length(threshold, 1)).alias("seconds"),
    )

    def select_entries(
        rows: DataFrame, block_key: Column, max_overlap: Column, is_probe: Column
    ) -> DataFrame:
        block_columns = (
            block_key.alias("block"),
            max_overlap.alias("rest"),
            is_probe.alias("scans"),
        )
        return rows.select(
            "id", "n", "centrality", col("id").alias("component"), *block_columns
        )

    # Small sets that could match a large set are also added to the inverted lists, but do not scan them.
    first, second = col("first"), col("second")
    indexed_sets = sets.where(
        n * threshold.denominator >= size_boundary * threshold.numerator
    )
    list_entries = select_entries(
        indexed_sets.withColumn("first", explode("firsts")),
        first.elements,
        first.rests,
        n >= size_boundary,
    )

    # An element pairs with itself if it contains multiple shingles, or if one shared shingle can meet the threshold.
    small_sets = sets.where(n < size_boundary)
    subsets = small_sets.withColumn("first", explode("firsts")).withColumn(
        "second", explode("seconds")
    )
    is_valid_self_pair = (second.rests == first.rests) & (
        (first.weights > 1) | _meets_threshold(lit(1), threshold)
    )
    subsets = subsets.where((second.rests < first.rests) | is_valid_self_pair)
    max_overlap = least(first.rests, second.rests + 1)
    return list_entries.union(
        select_entries(
            subsets, xxhash64(first.elements, second.elements), max_overlap, lit(True)
        )
    )


def _compute_component_merges(
    entries: DataFrame, sets: DataFrame, threshold: Fraction, keep: Keep
) -> list[DataFrame]:
    """Return ``node`` to ``component`` mappings that merge all linked sets when applied in order.

    Pivot rounds continue while many comparisons remain and each round at least halves them. All remaining candidate
    pairs are then verified.
    """

    def merge_components(pairs: DataFrame) -> DataFrame:
        edges = _verified(pairs, sets, threshold)
        for endpoint in ("a", "b"):
            for mapping in mappings:
                edges = _relabel(edges, mapping, endpoint)
        mappings.append(broadcast_if_small(connected_components(edges)))
        return mappings[-1]

    mappings, previous_comparisons = [], inf
    for iteration in count():
        pivot_priority = (
            xxhash64("id", lit(iteration)) if iteration else col("centrality")
        )
        entries = keep(
            _filter_unresolved_blocks(
                _relabel(
                    entries,
                    merge_components(
                        _generate_pivot_pairs(entries, pivot_priority, threshold)
                    ),
                )
            )
        )
        entry_count, comparisons = entries.agg(
            F.count("*"), F.sum(when(col("outsider"), col("block_size") * 1.0))
        ).first()
        if not entry_count:
            return mappings
        if (
            comparisons <= _COMPARISONS_PER_ENTRY * entry_count
            or comparisons > previous_comparisons / 2
        ):
            merge_components(_generate_remaining_pairs(entries, threshold))
            return mappings
        previous_comparisons = comparisons


def _relabel(
    rows: DataFrame, mapping: DataFrame, column: str = "component"
) -> DataFrame:
    relabelled = skew_safe_join(
        rows,
        mapping.select(col("node").alias(column), col("component").alias("new")),
        [column],
    )
    return relabelled.withColumn(column, coalesce("new", column)).drop("new")


def _is_candidate_pair(threshold: Fraction) -> Column:
    """Check that an entry and the ``other`` entry are in different components and could meet the threshold."""
    other = col("other")
    numerator = threshold.numerator
    denominator = threshold.denominator
    can_meet_threshold = (
        least("rest", other["rest"]) * (numerator + denominator)
        >= (col("n") + other["n"]) * numerator
    )
    return (
        (col("component") != other["component"])
        & (col("scans") | other["scans"])
        & can_meet_threshold
    )


def _generate_pivot_pairs(
    entries: DataFrame, pivot_priority: Column, threshold: Fraction
) -> DataFrame:
    """Pair each set with the highest-priority candidate among its blocks' pivots, if there is one."""
    pivots = entries.groupBy("block").agg(
        F.max(struct(pivot_priority, *_MEMBER_COLUMNS)).alias("other")
    )
    candidates = skew_safe_join(
        entries, pivots, ["block"], "inner", _is_candidate_pair(threshold)
    )
    return candidates.groupBy(col("id").alias("a")).agg(F.max("other")["id"].alias("b"))


def _filter_unresolved_blocks(entries: DataFrame) -> DataFrame:
    """Keep blocks that span multiple components. ``outsider`` flags entries outside their block's largest component."""
    component_sizes = entries.groupBy("block", "component").count()
    block_stats = component_sizes.groupBy("block").agg(
        F.sum("count").alias("block_size"),
        F.max(struct("count", "component")).alias("largest"),
    )
    unresolved = skew_safe_join(
        entries.drop("block_size"),
        block_stats.where("largest.count < block_size"),
        ["block"],
        "inner",
    )
    return unresolved.withColumn(
        "outsider", col("component") != col("largest.component")
    ).drop("largest")


def _generate_remaining_pairs(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair ``outsider`` entries with other components in their block, salting large blocks across tasks."""
    num_salts = ceil(col("block_size") / BLOCK_SLICE)
    salted = entries.select(
        "block",
        pmod(xxhash64("id"), num_salts).alias("slice"),
        struct(*_MEMBER_COLUMNS).alias("other"),
    )
    replicated = entries.where("outsider").withColumn(
        "slice", explode(sequence(lit(0), num_salts - 1))
    )
    candidates = replicated.join(salted, ["block", "slice"]).where(
        _is_candidate_pair(threshold)
    )
    return candidates.select(
        least("id", "other.id").alias("a"), greatest("id", "other.id").alias("b")
    ).distinct()


def _verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs that meet the threshold, with their ``similarity``. The pivot side, ``b``, is joined last."""

    @arrow_udf("long")
    def compute_weighted_overlap(
        elements: pa.Array, weights: pa.Array, other_elements: pa.Array
    ) -> pa.Array:
        offsets, other_offsets = (
            counts_to_offsets(side.value_lengths().to_numpy())
            for side in (elements, other_elements)
        )
        row_hashes = mix(np.arange(len(elements))).view(np.int64)
        is_shared = np.isin(
            flatten_to_numpy(elements) ^ row_hashes[offsets_to_row_indices(offsets)],
            flatten_to_numpy(other_elements)
            ^ row_hashes[offsets_to_row_indices(other_offsets)],
        )
        return pa.array(row_sums(flatten_to_numpy(weights) * is_shared, offsets))

    with_left_set = skew_safe_join(
        pairs, sets.selectExpr("id AS a", "n", "elements", "weights"), ["a"], "inner"
    )
    with_both_sets = skew_safe_join(
        with_left_set,
        sets.selectExpr("id AS b", "n AS other_n", "elements AS others"),
        ["b"],
        "inner",
    )
    overlap = compute_weighted_overlap("elements", "weights", "others")
    union_size = col("n") + col("other_n") - overlap
    matches = with_both_sets.where(
        overlap * threshold.denominator >= union_size * threshold.numerator
    )
    return matches.select("a", "b", (overlap / union_size).alias("similarity"))
