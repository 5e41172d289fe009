"""Shard documents using balanced label propagation (Ugander and Backstrom, 2013).

Linked documents start evenly distributed. In each step, a join finds the shard holding most of each document's
neighbours, and as many of the proposed moves are applied as shard capacity allows. Unlinked documents are then
assigned to even out the shard sizes.

Assignments are made per hash bucket of documents (the ``lot`` column). The number of buckets does not depend on the
corpus, and only per-bucket aggregates are collected to the driver.
"""

import heapq
from collections.abc import Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    floor,
    greatest,
    least,
    lit,
    log2,
    map_from_entries,
    min_by,
    pmod,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from dictdock.llm.running import hash_range_partition, with_running_totals
from dictdock.llm.scratch import Keep, scratch_tables
from dictdock.operators.skew import broadcast_if_small, skew_safe_join
from dictdock.workspace import materialize

_FILL_BUCKETS_PER_SHARD = 64
_MOVE_BUCKETS = 1 << 15
_MAX_STALLED_STEPS = 4


def build_links_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Link each document (``a``) to the lowest id (``b``) with the same non-null key: a star graph, not all pairs."""
    keyed = docs.select("doc_id", key.alias("key")).dropna()
    hubs = (
        keyed.groupBy("key")
        .agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last"))
        .where("b < last")
    )
    return (
        skew_safe_join(keyed, hubs, ["key"], "inner")
        .where("doc_id != b")
        .select(col("doc_id").alias("a"), "b")
    )


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    size: Column,
    shards: int = 16,
    slack: float = 0.01,
    max_steps: int | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns so that shard sizes are balanced and few ``links`` (``a``, ``b``) are cut.

    No move takes a shard more than the fraction ``slack`` above the mean size, so a group too large for one shard is
    split. ``slot`` is a contiguous zero-based row index within the shard, in shuffled order. The result does not
    depend on input partitioning or row order. Iteration stops when no move fits, when the edge cut has not improved
    for four consecutive steps, or after ``max_steps`` if given.

    Rows that share a ``doc_id`` go to the same shard and each get their own slot. Rows with a null id have no links,
    and a null size counts as 0. Self-loops and links with a null or unknown endpoint are ignored; duplicate links count
    once per occurrence. Ties prefer the document's current shard, then the lowest shard id. Existing ``shard`` and
    ``slot`` columns are overwritten, and all other columns are preserved.
    """
    node = coalesce(col("doc_id"), xxhash64(size)).alias("node")
    with scratch_tables(docs.sparkSession) as checkpoint:
        nodes = docs.groupBy(node).agg(
            F.sum(greatest(size.cast("bigint"), lit(0))).alias("size")
        )
        edges = checkpoint(
            links.where("a != b").selectExpr("stack(2, a, b, b, a) AS (node, other)")
        )
        hubs = edges.groupBy("node").agg((F.min("other") > col("node")).alias("is_hub"))
        nodes = checkpoint(nodes.join(hubs, "node", "left"))

        capacity = (nodes.agg(F.sum("size")).first()[0] or 0) / shards * (1 + slack)
        linked, loads = _fill_shards_greedily(
            nodes.where("is_hub IS NOT NULL"), [0] * shards
        )
        linked, loads = _propagate_labels(
            linked, edges, loads, capacity, max_steps, checkpoint
        )
        unlinked, _ = _fill_shards_greedily(nodes.where("is_hub IS NULL"), loads)
        assignments = broadcast_if_small(
            linked.select("node", "shard").union(unlinked.select("node", "shard"))
        )

    rows = docs.select(node, size.alias("size"), struct("*").alias("row"))
    rows = skew_safe_join(rows, assignments, ["node"], "inner")
    sort_key = xxhash64("node", lit("slot"))
    numbered = with_running_totals(
        rows,
        ["shard"],
        hash_range_partition(rows, sort_key),
        [sort_key, "node", "size"],
        count=lit(1),
    )
    row = (
        col("row").withField("shard", col("shard")).withField("slot", col("count") - 1)
    )
    return numbered.select(row.alias("row")).select("row.*")


def find_cross_shard_links(sharded_docs: DataFrame, links: DataFrame) -> DataFrame:
    """Return the links whose endpoints are in different shards."""
    shards = materialize(sharded_docs.select("doc_id", "shard").distinct())
    endpoint_shards = skew_safe_join(
        skew_safe_join(links.select("a", "b"), shards.toDF("a", "here"), ["a"]),
        shards.toDF("b", "there"),
        ["b"],
    )
    return endpoint_shards.where("here != there").select("a", "b")


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard. Reading a shard's files in name order yields slot order."""
    sharded_docs.sort("shard", "slot").write.partitionBy("shard").parquet(path)


def _fill_shards_greedily(
    nodes: DataFrame, loads: Sequence[int]
) -> tuple[DataFrame, list[int]]:
    """Assign buckets, largest first, to the least loaded shard. Small-document buckets go last and balance the load."""
    magnitude = floor(log2(col("size") + 1) / 2)
    n_buckets = _FILL_BUCKETS_PER_SHARD * len(loads)
    nodes = nodes.withColumn(
        "lot", magnitude * n_buckets + pmod(xxhash64("node"), lit(n_buckets))
    )
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    shard_by_bucket = []
    for size, bucket in sorted(
        nodes.groupBy("lot").sum("size").select("sum(size)", "lot").collect(),
        reverse=True,
    ):
        load, shard = load_heap[0]
        heapq.heapreplace(load_heap, (load + size, shard))
        shard_by_bucket.append((bucket, shard))
    assigned_nodes = nodes.join(
        _broadcast_assignments(nodes, shard_by_bucket, "shard"), "lot"
    ).drop("lot")
    return assigned_nodes, [
        load for load, _ in sorted(load_heap, key=lambda entry: entry[1])
    ]


def _propagate_labels(
    state: DataFrame,
    edges: DataFrame,
    loads: list[int],
    capacity: float,
    max_steps: int | None,
    keep: Keep,
) -> tuple[DataFrame, list[int]]:
    """Move linked documents until the edge cut stops improving. Return the best assignment and its shard loads.

    Neighbours that move simultaneously can swap shards indefinitely. To prevent this oscillation, even steps freeze the
    hubs (nodes with no lower-id neighbour), and odd steps freeze a random half of all documents.
    """
    best, best_step = None, 0
    for step in count():
        can_move = ~col("is_hub") if step % 2 == 0 else xxhash64("node", lit(step)) > 0
        state = keep(
            _with_preferred_shard(state, edges).withColumn(
                "lot", _assign_move_bucket(can_move, len(loads), step)
            )
        )
        buckets = state.groupBy("lot", "shard", "wish").agg(
            *(F.sum(n).alias(n) for n in ("size", "gain", "cut"))
        )
        buckets = sorted(
            buckets.collect(),
            key=lambda bucket: (-bucket.gain / max(bucket.size, 1), bucket.lot),
        )
        edge_cut = sum(bucket.cut for bucket in buckets)
        if best is None or edge_cut < best[0]:
            best, best_step = (edge_cut, state, loads), step
        proposed_moves = [bucket for bucket in buckets if bucket.gain > 0]
        if (
            step in (max_steps, best_step + _MAX_STALLED_STEPS)
            or not _grant(proposed_moves, loads, capacity)[0]
        ):
            break
        accepted_moves, loads = _grant(
            [move for move in proposed_moves if move.lot % 2], loads, capacity
        )
        moved = state.join(
            _broadcast_assignments(state, accepted_moves, "granted"), "lot", "left"
        )
        state = moved.select(
            "node", "size", "is_hub", coalesce("granted", "shard").alias("shard")
        )
    return best[1:]


def _with_preferred_shard(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the shard with the most neighbours (``wish``), the ``gain`` from moving, and the current edge ``cut``."""
    neighbours = skew_safe_join(
        edges,
        state.select(col("node").alias("other"), col("shard").alias("there")),
        ["other"],
    )
    votes = neighbours.dropna().groupBy("node", "there").count()
    vote_stats = votes.groupBy("node").agg(
        map_from_entries(collect_list(struct("there", "count"))).alias("votes"),
        min_by("there", struct(-col("count"), "there")).alias("wish"),
        F.max("count").alias("most"),
        F.sum("count").alias("degree"),
    )
    internal_degree = coalesce(try_element_at("votes", col("shard")), lit(0))
    gain, edge_cut = (
        coalesce(col(name) - internal_degree, lit(0)) for name in ("most", "degree")
    )
    preferred_shard = when(gain > 0, col("wish")).otherwise(col("shard"))
    return state.join(vote_stats, "node", "left").select(
        *state.columns,
        preferred_shard.alias("wish"),
        gain.alias("gain"),
        edge_cut.alias("cut")
    )


def _assign_move_bucket(can_move: Column, shards: int, step: int) -> Column:
    """Bucket moves by source and target shard, capped gain and a hash. Odd ids mark moves eligible in this step."""
    n_salts = max(4, _MOVE_BUCKETS // shards**2)
    shard_pair = col("shard").cast("bigint") * shards + col("wish")
    bucket = (shard_pair * 4 + least("gain", lit(3))) * n_salts + pmod(
        F.hash("node", lit(step)), lit(n_salts)
    )
    return when(col("gain") > 0, bucket * 2 + can_move.cast("int")).otherwise(0)


def _grant(
    wishes: Sequence[Row], loads: Sequence[int], capacity: float
) -> tuple[list[tuple[int, int]], list[int]]:
    """Accept moves in order if the target shard has capacity. Each move frees space, so deferred moves are retried."""
    loads, accepted_moves = list(loads), []
    while True:
        deferred_moves = []
        for move in wishes:
            if loads[move.wish] + move.size <= capacity:
                loads[move.wish] += move.size
                loads[move.shard] -= move.size
                accepted_moves.append((move.lot, move.wish))
            else:
                deferred_moves.append(move)
        if len(deferred_moves) == len(wishes):
            return accepted_moves, loads
        wishes = deferred_moves


def _broadcast_assignments(
    df: DataFrame, shard_by_bucket: Sequence[tuple[int, int]], name: str
) -> DataFrame:
    buckets, shards = zip(*shard_by_bucket) if shard_by_bucket else ((), ())
    table = pa.table(
        {"lot": pa.array(buckets, pa.int64()), name: pa.array(shards, pa.int32())}
    )
    return broadcast(df.sparkSession.createDataFrame(table))
