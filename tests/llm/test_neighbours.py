import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dictdock.llm import neighbours
from dictdock.llm.neighbours import build_index, compute_recall, search_index
from dictdock.llm.queries import nearest_neighbours
from dictdock.llm.vantage_tree import TopKSearch, build_tree
from tests.llm.support import documents

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"


def brute_force_neighbours(ids, vectors, query_indices, k):
    for query in query_indices:
        scores = np.cumsum(vectors * vectors[query], axis=1)[:, -1]
        top_k = [i for i in np.lexsort((ids, -scores))[: k + 1] if i != query][:k]
        yield from (
            (int(ids[query]), rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, start=1)
        )


def make_varied_norm_vectors(count, dim):
    """Generate IDs and vectors with widely varying norms. A third of the vectors are identical."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(count, dim)) * rng.uniform(0.2, 3, size=(count, 1))
    vectors[::3] = 4 * vectors[0] / np.linalg.norm(vectors[0])
    return rng.permutation(count), vectors


def make_clustered_vectors(count, num_clusters, cluster_std):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(num_clusters, 64))[
        rng.integers(num_clusters, size=count)
    ] + rng.normal(0, cluster_std, (count, 64))
    return np.arange(count), vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_df(spark, ids, vectors):
    return spark.createDataFrame(pa.table({"vec_id": ids, "embedding": list(vectors)}))


def test_search_without_relaxation_is_exact_across_shards_and_blocks(spark):
    ids, vectors = make_varied_norm_vectors(1500, 5)
    df = documents(spark, zip(ids.tolist(), vectors.tolist()), VECTORS_SCHEMA)
    index = build_index(df, shard_values=5000, min_shards=1, leaf_size=8)
    result_df = search_index(
        index, df.where("vec_id % 10 = 0"), k=60, relax=1, block_values=1000
    )
    assert index.shards > 1
    assert sorted(map(tuple, result_df.collect())) == sorted(
        brute_force_neighbours(ids, vectors, np.flatnonzero(ids % 10 == 0), 60)
    )


def test_larger_relaxation_factor_prunes_more():
    vectors = np.random.default_rng(1).normal(size=(8000, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.arange(len(vectors))
    exact, relaxed = (
        TopKSearch(build_tree(ids, vectors, 16), ids[:100], vectors[:100], 10, relax)
        for relax in (1, 1.5)
    )
    assert exact.ids.ravel().tolist() == [
        row[2] for row in brute_force_neighbours(ids, vectors, range(100), 10)
    ]
    assert relaxed.compared < exact.compared < 0.4 * 100 * len(ids)
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(exact.ids, relaxed.ids)
            ]
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    ("width", "long_ones", "length"), [(6, 1, 10), (6, 40, 1000), (64, 5, 10)]
)
def test_high_norm_outliers_do_not_degrade_recall_in_deep_tree(
    spark, width, long_ones, length
):
    vectors = np.random.default_rng(2).normal(size=(20_000, width))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[-long_ones:] *= length
    ids = np.arange(len(vectors))
    df = documents(spark, zip(ids.tolist(), vectors.tolist()), VECTORS_SCHEMA)
    result_df = search_index(build_index(df, min_shards=1), df.where("vec_id < 50"))
    assert (
        compute_recall(
            result_df,
            spark.createDataFrame(
                brute_force_neighbours(ids, vectors, range(50), 20), NEIGHBOURS_SCHEMA
            ),
        )
        >= 0.9
    )


def test_default_settings_prune_most_clustered_vectors(spark):
    ids, vectors = make_clustered_vectors(20_000, 16, 0.3)
    df = make_vectors_df(spark, ids, vectors)
    comparisons = spark.sparkContext.accumulator(0)
    result_df = search_index(
        build_index(df), df.where("vec_id < 100"), compared=comparisons
    )
    assert (
        compute_recall(
            result_df,
            spark.createDataFrame(
                brute_force_neighbours(ids, vectors, range(100), 20), NEIGHBOURS_SCHEMA
            ),
        )
        >= 0.9
    )
    assert comparisons.value < 0.25 * 100 * len(ids)


def test_few_candidates_are_shuffled_even_without_pruning(spark, monkeypatch):
    ids, vectors = make_clustered_vectors(6000, 1, 100)
    df = make_vectors_df(spark, ids, vectors)
    original_ranked = neighbours._ranked
    shuffled_counts = []
    monkeypatch.setattr(
        neighbours,
        "_ranked",
        lambda candidates_df, k: shuffled_counts.append(candidates_df.count())
        or original_ranked(candidates_df, k),
    )
    index = build_index(df, shard_values=64 * 60)
    result_df = search_index(index, df.where("vec_id < 50"), k=5, relax=1)
    assert sorted(map(tuple, result_df.collect())) == sorted(
        brute_force_neighbours(ids, vectors, range(50), 5)
    )
    assert index.shards >= 100 and sum(shuffled_counts) < 0.2 * index.shards * 50 * 5


def test_duplicate_vectors_do_not_skew_shard_sizes(spark):
    index = build_index(
        make_vectors_df(spark, *make_varied_norm_vectors(6000, 16)),
        shard_values=16 * 400,
    )
    assert index.trees.selectExpr("max(size(ids)) < 480", "sum(size(ids))").first() == (
        True,
        6000,
    )


def test_search_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    rows = [
        *[(1, [1.0, 0.0])] * 2,
        (3, [-2.0, 1.0]),
        (2, [-2.0, 1.0]),
        (4, [1.0, 1.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    df = documents(spark, [*rows, *enumerate(invalid_vectors, start=5)], VECTORS_SCHEMA)
    assert sorted(map(tuple, search_index(build_index(df), df).collect())) == [
        (1, 1, 2, -2.0),
        (1, 2, 3, -2.0),
        (2, 1, 3, 5.0),
        (2, 2, 1, -2.0),
        (3, 1, 2, 5.0),
        (3, 2, 1, -2.0),
    ]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = documents(spark, [], VECTORS_SCHEMA)
    single_row_df = documents(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert (
        search_index(build_index(empty_df), single_row_df).count()
        == search_index(build_index(single_row_df), empty_df).count()
        == 0
    )
    with pytest.raises(ValueError):
        search_index(build_index(single_row_df), single_row_df, relax=0.5)


def test_report_has_high_recall_against_brute_force(spark, data_root):
    table = pq.read_table(data_root / "sf0.1/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    expected_df = spark.createDataFrame(
        brute_force_neighbours(ids, vectors, np.flatnonzero(ids % 20 == 0), 20),
        NEIGHBOURS_SCHEMA,
    )
    result_df = nearest_neighbours(spark, str(data_root / "sf0.1"))
    assert result_df.dtypes == expected_df.dtypes
    assert compute_recall(result_df, expected_df) >= 0.99
