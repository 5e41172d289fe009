import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import duckdb
import pytest

from dictdock.llm import jaccard, shingle_sets
from dictdock.llm.jaccard import (
    choose_size_boundary,
    drop_near_duplicates,
    count_links,
    find_similar_pairs,
    cluster_near_duplicates,
)
from dictdock.llm.queries import near_duplicate_classes
from dictdock.llm.sql import NEAR_DUPLICATE_CLASSES
from tests.llm.support import documents, generate_words, split_words


def shingle_set(text, width):
    words = split_words(text)
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def brute_force_pairs(rows, threshold, width):
    doc_shingles = [(doc_id, shingle_set(text, width)) for doc_id, text in sorted(rows)]
    return {
        (a, b)
        for (a, x), (b, y) in combinations(doc_shingles, 2)
        if x and len(x & y) >= threshold * len(x | y)
    }


def brute_force_clusters(rows, threshold=0.75, width=5):
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for a, b in brute_force_pairs(rows, threshold, width):
        if b not in clusters[a]:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingle_set(text, width)), min(clusters[doc_id]))
        for doc_id, text in rows
    )


def generate_near_duplicates(seed):
    """Generate groups of near-duplicate texts by successive random edits. Many share a common footer."""
    rng = random.Random(seed)
    footer, texts = generate_words(rng, 9), []
    for length in [1, 2, 4, 5, 6, 8, 9, 12, 20, 33, 60, 150] * 2:
        variants = [
            generate_words(rng, length) + (footer if rng.random() < 0.5 else [])
        ]
        for _ in range(14):
            words = list(rng.choice(variants))
            position = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[position : position + rng.randint(0, 2)] = generate_words(
                rng, rng.randint(0, 2)
            )
            variants.append(words)
        texts += map(" ".join, variants)
    return list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))


@pytest.mark.parametrize(
    ("threshold", "width", "boundary"), [(0.75, 5, 1), (0.75, 2, 1000), (0.5, 3, 12)]
)
def test_finds_all_similar_pairs_for_any_size_boundary(
    spark, monkeypatch, threshold, width, boundary
):
    monkeypatch.setattr(jaccard, "BLOCK_SLICE", 4)
    rows = generate_near_duplicates(width)
    pairs_df, members_df = find_similar_pairs(
        documents(spark, rows), threshold, width, boundary
    )
    representatives = {row.representative for row in members_df.collect()}
    expected = brute_force_pairs(
        [row for row in rows if row[0] in representatives], threshold, width
    )
    assert len(expected) > 100
    assert sorted((row.a, row.b) for row in pairs_df.collect()) == sorted(expected)


def test_clusters_match_brute_force_with_salting_and_repeated_pivots(
    spark, monkeypatch
):
    monkeypatch.setattr(shingle_sets, "TRACER_ODDS", 2)
    monkeypatch.setattr(shingle_sets, "HOT_LIST_LENGTH", 12)
    monkeypatch.setattr(jaccard, "_COMPARISONS_PER_ENTRY", 0)
    rows = generate_near_duplicates(7)
    assert sorted(
        map(tuple, cluster_near_duplicates(documents(spark, rows)).collect())
    ) == brute_force_clusters(rows)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(1)
    pair_counts = []
    original_verified = jaccard._verified

    def spy_verified(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", spy_verified)
    words = generate_words(rng, 120)
    rows = [
        (i, " ".join([*words[: i % 120], f"edit{i}", *words[i % 120 + 1 :]]))
        for i in range(3000)
    ]
    assert {
        row.component_id
        for row in cluster_near_duplicates(documents(spark, rows)).collect()
    } == {0}
    assert sum(pair_counts) < 2 * len(rows)


def test_size_boundary_increases_when_small_sets_have_long_posting_lists(spark):
    def compute_boundary(doc_freq):
        rows = [
            (12, [doc_freq] * 12, list(range(12, 0, -1))),
            (4000, [doc_freq] * 4000, list(range(4000, 0, -1))),
        ]
        df = spark.createDataFrame(
            [rows[0]] * 20_000 + [rows[1]],
            "n long, holders array<long>, rests array<long>",
        )
        return choose_size_boundary(df, Fraction(3, 4))

    assert compute_boundary(2) <= 12 < compute_boundary(1000) <= 4000


def test_deduplication_handles_edge_cases_and_ties(spark):
    long_text = " ".join(generate_words(random.Random(2), 300_000))
    rows = [
        (1, None),
        (2, None),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\tWORDS"),
        (None, "two words"),
        (6, long_text),
    ]
    rows += [
        (7, long_text + " more"),
        *[(8, "a b c d e f g")] * 2,
        (9, "a b c d e f g h"),
        (10, "x"),
        (10, "y"),
    ]
    result = cluster_near_duplicates(documents(spark, rows)).collect()
    assert sorted((row.doc_id or 0, row.component_id) for row in result) == [
        (0, None),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 4),
        (6, 6),
        (7, 6),
        (8, 8),
        (8, 8),
        (9, 8),
        (10, 10),
        (10, 10),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert deduplicated_df.columns == documents(spark, rows).columns
    assert sorted(
        row.doc_id or 0 for row in deduplicated_df.select("doc_id").collect()
    ) == [0, 1, 2, 3, 4, 6, 8, 10]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


def test_report_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(NEAR_DUPLICATE_CLASSES)
        report_df = near_duplicate_classes(spark, corpus_dir)
        assert report_df.columns == expected.columns
        assert sorted(map(tuple, report_df.collect())) == sorted(expected.fetchall())


def test_link_counts_match_brute_force(spark):
    rows = [*generate_near_duplicates(3), (-1, None), (-2, "")]
    degrees = Counter(
        doc_id for pair in brute_force_pairs(rows, 0.75, 5) for doc_id in pair
    )
    rows += [rows[0], (None, rows[0][1])]
    counts_df = count_links(*find_similar_pairs(documents(spark, rows)))
    assert Counter(map(tuple, counts_df.collect())) == Counter(
        (doc_id, degrees[doc_id]) for doc_id, _ in rows
    )
