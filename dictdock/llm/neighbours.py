"""Nearest-neighbour search by inner product, using one vantage-point tree per shard.

Top-level vantage points, the *pivots*, partition vectors into regions by direction. A region too large for one shard
is hash-partitioned, so neither clusters nor duplicates produce oversized shards.

Trees are not shuffled during search; each task streams blocks of queries from a table in the shared folder. A query
first searches its *home* shard, in its own region. Its k-th best score so far is the threshold (``floor``) for pruning
other shards or their subtrees, and only candidates that beat the threshold are shuffled. The remaining shards are
searched in rounds of increasing size, with thresholds updated before each. So even when nothing can be pruned, the
number of candidates per query grows only with the number of rounds.
"""

from collections.abc import Iterator
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from dictdock.llm.batches import flatten_to_numpy, to_list_array
from dictdock.llm.logistic import hash_sample
from dictdock.llm.scratch import scratch_tables
from dictdock.llm.vantage_tree import (
    TopKSearch,
    VantagePointTree,
    build_tree,
    choose_pivots,
    nearest_pivots,
)
from dictdock.operators.skew import broadcast_if_small, skew_safe_join
from dictdock.storage import resolve_filesystem, temporary_folder
from dictdock.workspace import materialize, get_shared_folder, write_through

_TREES_SCHEMA = (
    "region int, part long, parts long, width int, ids array<long>, "
    + ", ".join(f"{name} array<double>" for name in VantagePointTree._fields[1:])
)
_RESULTS_SCHEMA = "query_id long, vec_id long, score double"
_SAMPLES_PER_REGION = 16
_WAVE_GROWTH = 16

type Pivots = dict[int, np.ndarray]


class VectorIndex(NamedTuple):
    """A sharded index: ``trees`` (one row per shard), the number of ``shards``, and region ``pivots`` by dimension."""

    trees: DataFrame
    shards: int
    pivots: Pivots


def build_index(
    vectors: DataFrame,
    shard_values: int = 1 << 21,
    min_shards: int = 8,
    leaf_size: int = 256,
    max_samples: int = 8192,
) -> VectorIndex:
    """Index every valid row (``vec_id``, ``embedding``) in shards of up to roughly ``shard_values`` vector components.

    Pivots are fitted on a hash sample of at most ``max_samples`` vectors and only affect shard assignment.

    A row is dropped if its id is null, or its vector is null, empty, all zeros or has a null or non-finite component.
    Identical rows are deduplicated. Other columns are ignored.
    """
    if leaf_size < 2:
        raise ValueError("A leaf must have room for two points.")
    shard_keys = ["region", "part", "parts", "width"]

    def build_shard(rows: pa.Table) -> pa.Table:
        tree = build_tree(
            rows["vec_id"].to_numpy(), _to_embedding_matrix(rows), leaf_size
        )
        arrays = {
            name: to_list_array(values.ravel(), [0, values.size])
            for name, values in tree._asdict().items()
        }
        return pa.table({name: rows[name][:1] for name in shard_keys} | arrays)

    # Count each vector as at least 16 components to bound a shard's row count as well as its size in bytes.
    valid_vectors = _filter_valid_vectors(vectors)
    part_count = F.ceil(F.sum(greatest("width", lit(16))) / shard_values).alias("parts")
    pivots = _fit_pivots(
        valid_vectors,
        max(min_shards, valid_vectors.agg(part_count).first()[0] or 1),
        max_samples,
    )
    # Set the partition count explicitly: the work is CPU-bound, but Spark would coalesce partitions by size in bytes.
    partition_count = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with scratch_tables(vectors.sparkSession) as persist:
        assigned_vectors = persist(_with_regions(valid_vectors.distinct(), pivots))
        shard_counts = broadcast_if_small(
            assigned_vectors.groupBy("width", "region").agg(part_count)
        )
        sharded_vectors = skew_safe_join(
            assigned_vectors, shard_counts, ["width", "region"], "inner"
        ).withColumn("part", pmod("ticket", "parts"))
        trees = materialize(
            sharded_vectors.repartition(partition_count, *shard_keys)
            .groupBy(*shard_keys)
            .applyInArrow(build_shard, _TREES_SCHEMA)
        )
    return VectorIndex(trees, shard_counts.agg(F.sum("parts")).first()[0] or 0, pivots)


def search_index(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    relax: float = 1.5,
    block_values: int = 1 << 18,
    compared: Accumulator | None = None,
) -> DataFrame:
    """Return the top ``k`` indexed vectors by inner product for each query (``vec_id``, ``embedding``).

    The result has ``query_id``, a one-based ``rank``, ``vec_id`` and the exact double-precision ``score``; ties go to
    the smaller id. With ``relax=1`` the search is exact. A larger factor prunes more and may miss neighbours, but none
    that is closer than the last result by more than that factor, when both scores are converted to distances on the
    sphere whose radius is the missed vector's norm. A task holds one tree and ``block_values`` query vector components
    at a time. The ``compared`` accumulator counts the query-vector pairs that were not pruned.

    A query never matches its own id or a vector of a different dimension; if it has fewer than ``k`` candidates, all
    are returned. Invalid queries (see ``build_index``) produce no rows. Queries with the same id share one ranking.
    """
    if relax < 1:
        raise ValueError("The pruning factor must be at least 1.")

    def search_shards(trees: DataFrame, queries_path: str, at_home: bool) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in (
                batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)
            ):
                tree = _deserialize_tree(shard)
                for block in _iter_query_blocks(
                    shard, queries_path, at_home, block_values
                ):
                    yield _search_query_block(tree, block, k, relax, compared)

        return trees.mapInArrow(search_partition, _RESULTS_SCHEMA)

    spark = queries.sparkSession
    round_count = ceil(log(max(index.shards, 1), _WAVE_GROWTH))
    shard_bucket = pmod(xxhash64("region", "part"), lit(max(index.shards, 1)))
    with (
        scratch_tables(spark) as persist,
        temporary_folder(get_shared_folder(spark)) as folder,
    ):
        # Sort by region so that each shard reads its home queries from only a few row groups.
        assigned_queries = persist(
            _with_regions(_filter_valid_vectors(queries).distinct(), index.pivots)
        )
        staged_queries = write_through(
            assigned_queries.sort("region", "ticket"), f"{folder}/home"
        )
        top_k = _ranked(search_shards(index.trees, f"{folder}/home", at_home=True), k)
        for round_index in range(round_count):
            top_k = persist(top_k)
            thresholds = (
                top_k.where(col("rank") == k)
                .drop("rank")
                .toDF("vec_id", "floor_id", "floor")
            )
            write_through(
                skew_safe_join(staged_queries, thresholds, ["vec_id"]),
                f"{folder}/{round_index}",
            )
            trees = index.trees.where(
                shard_bucket.between(
                    _WAVE_GROWTH**round_index if round_index else 0,
                    _WAVE_GROWTH ** (round_index + 1) - 1,
                )
            )
            top_k = _ranked(
                top_k.drop("rank").union(
                    search_shards(trees, f"{folder}/{round_index}", at_home=False)
                ),
                k,
            )
        return materialize(top_k)


def compute_recall(found: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``found``, or 1 if ``exact`` is empty."""
    joined = exact.join(
        found.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    expected_count, hit_count = joined.agg(count("*"), count("hit")).first()
    return hit_count / expected_count if expected_count else 1.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid rows and add dimension and hash columns. Floats stay single-precision to halve the shuffle size."""
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    rows = vectors.select(col("vec_id").cast("long"), embedding)
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return rows.where(is_valid).withColumns(
        {"width": size("embedding"), "ticket": xxhash64("vec_id", "embedding")}
    )


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        flatten_to_numpy(rows["embedding"])
        .astype(np.float64, copy=False)
        .reshape(rows.num_rows, -1)
    )


def _fit_pivots(
    valid_vectors: DataFrame, region_count: int, max_samples: int
) -> Pivots:
    region_count = max(min(region_count, max_samples // _SAMPLES_PER_REGION), 1)
    sample = hash_sample(
        valid_vectors,
        col("ticket"),
        min(max_samples, 8 * _SAMPLES_PER_REGION * region_count),
    ).toArrow()
    dims = sample["width"].to_numpy()
    return {
        int(dim): choose_pivots(
            _to_embedding_matrix(sample.filter(dims == dim)), region_count
        )
        for dim in np.unique(dims)
    }


def _with_regions(rows: DataFrame, pivots: Pivots) -> DataFrame:
    """Add the ``region`` of the nearest pivot. Vectors whose dimension was absent from the sample go to region 0."""
    broadcast_pivots = rows.sparkSession.sparkContext.broadcast(pivots)

    def assign_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["width"].to_numpy()
            regions = np.zeros(batch.num_rows, np.int32)
            for dim in broadcast_pivots.value.keys() & set(dims.tolist()):
                regions[dims == dim] = nearest_pivots(
                    _to_embedding_matrix(batch.filter(dims == dim)),
                    broadcast_pivots.value[dim],
                )
            yield batch.append_column("region", pa.array(regions))

    return rows.mapInArrow(assign_regions, rows.withColumn("region", lit(0)).schema)


def _deserialize_tree(shard: pa.RecordBatch) -> VantagePointTree:
    dim = shard["width"][0].as_py()
    shapes = {
        "vectors": (-1, dim),
        "vantages": (-1, dim),
        "shells": (-1, 2),
        "centres": (-1, dim),
    }
    return VantagePointTree(
        *(
            flatten_to_numpy(shard[name]).reshape(shapes.get(name, -1))
            for name in VantagePointTree._fields
        )
    )


def _iter_query_blocks(
    shard: pa.RecordBatch, queries_path: str, at_home: bool, block_values: int
) -> Iterator[pa.Table]:
    """Yield blocks of the shard's home queries if ``at_home``, otherwise of all other queries with its dimension."""
    region, part, part_count, dim = (
        shard[name][0].as_py() for name in ("region", "part", "parts", "width")
    )
    (filesystem, path), batch_size = (
        resolve_filesystem(queries_path),
        block_values // max(dim, 16) + 1,
    )
    buffer, row_count = [], 0
    for fragment in ds.dataset(
        path, format="parquet", filesystem=filesystem
    ).get_fragments():
        row_groups = (
            fragment.subset(ds.field("region") == region) if at_home else fragment
        ).row_groups
        with pq.ParquetFile(fragment.path, filesystem=filesystem) as reader:
            for batch in reader.iter_batches(
                batch_size, [group.id for group in row_groups], use_threads=False
            ):
                is_home = (batch["region"].to_numpy() == region) & (
                    batch["ticket"].to_numpy() % part_count == part
                )
                buffer.append(
                    batch.filter(
                        (is_home == at_home) & (batch["width"].to_numpy() == dim)
                    )
                )
                if (row_count := row_count + buffer[-1].num_rows) >= batch_size:
                    yield pa.Table.from_batches(buffer)
                    buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _search_query_block(
    tree: VantagePointTree,
    block: pa.Table,
    k: int,
    relax: float,
    compared: Accumulator | None,
) -> pa.RecordBatch:
    """Return a tree's top ``k`` matches for a block of queries, keeping only those that beat each query's threshold."""
    query_ids = block["vec_id"].to_numpy()
    thresholds = np.full(block.num_rows, -np.inf)
    threshold_ids = np.zeros_like(query_ids)
    if "floor" in block.column_names:
        thresholds = block["floor"].fill_null(-np.inf).to_numpy()
        threshold_ids = block["floor_id"].fill_null(0).to_numpy()
    top_k = TopKSearch(
        tree, query_ids, _to_embedding_matrix(block), k, relax, thresholds
    )
    if compared is not None:
        compared.add(top_k.compared)
    wins_tie = (
        (top_k.scores == thresholds[:, None])
        & (top_k.ids < threshold_ids[:, None])
        & (top_k.scores > -np.inf)
    )
    row_indices, column_indices = np.nonzero(
        (top_k.scores > thresholds[:, None]) | wins_tie
    )
    results = {
        "query_id": query_ids[row_indices],
        "vec_id": top_k.ids[row_indices, column_indices],
        "score": top_k.scores[row_indices, column_indices],
    }
    return pa.record_batch(results)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )
