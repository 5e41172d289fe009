"""Resolve hierarchies and linked records to any depth in a logarithmic number of joins.

Each iteration is checkpointed to the shared folder, which truncates lineage and tolerates executor loss. No graph,
tree or component ever has to fit in one task.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    try_sum,
    when,
)

from dictdock.operators.skew import skew_safe_join
from dictdock.storage import temporary_folder
from dictdock.workspace import materialize, get_shared_folder, write_through


def resolve_chains(
    links: DataFrame, group_keys: Sequence[str], with_path: bool = False
) -> DataFrame:
    """Follow ``next`` from each ``node`` (unique within ``group_keys``) until it is null or references a missing node.

    Returns ``last``, the terminal node; ``next``, that node's dangling link; ``length``, the number of nodes
    visited; and optionally their ``path`` from ``last`` to the node. These are undefined where ``ended``
    is false, because the chain enters a cycle.
    """
    state = links.select(
        *group_keys,
        "node",
        "next",
        col("node").alias("last"),
        lit(1).cast("bigint").alias("length"),
        (array("node") if with_path else lit(None).cast("array<string>")).alias("path"),
        col("next").isNull().alias("ended"),
    )

    def jump_pointers(state: DataFrame) -> DataFrame:
        successor = col("ahead")
        successors = state.select(
            *group_keys,
            col("node").alias("target"),
            struct("next", "last", "length", "path", "ended").alias("ahead"),
        )
        joined = skew_safe_join(
            state.where(~col("ended")).withColumn("target", col("next")),
            successors,
            [*group_keys, "target"],
        )
        # Overlapping paths indicate a cycle; set the path to null so it does not double on every iteration.
        joined_path = when(
            ~arrays_overlap(successor["path"], "path"),
            concat(successor["path"], "path"),
        )
        advanced = joined.withColumns(
            {
                "next": when(successor.isNull(), col("next")).otherwise(
                    successor["next"]
                ),
                "last": coalesce(successor["last"], "last"),
                "length": col("length") + coalesce(successor["length"], lit(0)),
                "path": when(successor.isNull(), col("path")).otherwise(joined_path),
                "ended": coalesce(successor["ended"], lit(True)),
            }
        )
        return state.where("ended").unionByName(advanced.select(*state.columns))

    # Each iteration resolves at least one remaining finite chain, so once progress stops only cyclic chains are left.
    with _iterate_materialized(state, jump_pointers) as states:
        prev_unresolved_count = None
        for state in states:
            unresolved_count = state.where(~col("ended")).count()
            if unresolved_count in (0, prev_unresolved_count):
                break
            prev_unresolved_count = unresolved_count
        return materialize(state)


def subtree_totals(
    nodes: DataFrame, group_keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` over each ``node`` and all its descendants via ``parent``, counting each once.

    ``parent`` is another node with the same ``group_keys``, or null. After k iterations a node holds the sums of nodes
    fewer than 2**k levels below it and points 2**k levels up, so the transitive closure is never materialized.
    Nodes in a cycle share the totals of all nodes that lead into it.
    """
    keys = [*group_keys, "node"]
    own_measures = struct(*measures).alias("own")
    state = nodes.select(
        *keys,
        col("parent").alias("up"),
        col("node").alias("least"),
        own_measures,
        *measures,
    )

    def jump_pointers(state: DataFrame) -> DataFrame:
        ancestors = state.select(
            *group_keys, col("node").alias("up"), struct("up", "least").alias("above")
        )
        active_nodes = state.where(col("up").isNotNull())
        advanced = skew_safe_join(active_nodes, ancestors, [*group_keys, "up"]).select(
            *keys,
            col("above.up"),
            least("least", "above.least").alias("least"),
            (col("above.least") < col("least")).alias("relabelled"),
            "own",
            *measures,
        )
        inactive_nodes = state.where(col("up").isNull()).select(
            *keys, "least", "own", *measures
        )
        contributions = active_nodes.select(
            *group_keys, col("up").alias("node"), lit(True).alias("reached"), *measures
        )
        combined = advanced.unionByName(
            inactive_nodes, allowMissingColumns=True
        ).unionByName(contributions, allowMissingColumns=True)
        return combined.groupBy(*keys).agg(
            *(
                F.max(name).alias(name)
                for name in ("up", "least", "own", "reached", "relabelled")
            ),
            *(try_sum(name).alias(name) for name in measures),
        )

    # The reached set shrinks to exactly the cycle members; each cycle's label then converges to its minimum node.
    with _iterate_materialized(state, jump_pointers) as states:
        prev_reached_count = None
        for state in states:
            reached_count, relabelled_count = (
                state.where("reached").agg(F.count("*"), count_if("relabelled")).first()
            )
            if reached_count in (0, prev_reached_count) and not relabelled_count:
                break
            prev_reached_count = reached_count
        final_state = materialize(state)

    in_cycle = coalesce("reached", lit(False))
    cycle_members = final_state.where(in_cycle).select(
        *keys, col("least").alias("ring")
    )
    contributing_nodes = skew_safe_join(
        final_state,
        cycle_members.withColumnRenamed("node", "up"),
        [*group_keys, "up"],
        "inner",
    )
    cycle_totals = contributing_nodes.groupBy(*group_keys, "ring").agg(
        *(F.sum(f"own.{name}").alias(name) for name in measures)
    )
    member_totals = skew_safe_join(cycle_members, cycle_totals, [*group_keys, "ring"])
    return (
        final_state.where(~in_cycle)
        .select(*keys, *measures)
        .unionByName(member_totals.select(*keys, *measures))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to the minimum node of its ``component``, which itself has no row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Both need only each node's minimum neighbour, which is aggregated before the shuffle.
    """
    node = col("node")
    neighbour = col("component")
    min_neighbour = col("least")
    oriented_edges = edges.where(col("a") != col("b")).select(
        greatest("a", "b").alias("node"), least("a", "b").alias("component")
    )

    def with_min_neighbour(df: DataFrame, oriented_edges: DataFrame) -> DataFrame:
        return skew_safe_join(
            df,
            oriented_edges.groupBy("node").agg(F.min(neighbour).alias("least")),
            ["node"],
        )

    def apply_star_steps(oriented_edges: DataFrame) -> DataFrame:
        # Connect each node's larger neighbours (large-star), then its smaller ones (small-star), to its local minimum.
        reversed_edges = oriented_edges.select(
            neighbour.alias("node"), node.alias("component")
        )
        large_star = with_min_neighbour(reversed_edges, oriented_edges).select(
            neighbour.alias("node"), coalesce(min_neighbour, node).alias("component")
        )
        small_star = with_min_neighbour(large_star, large_star).select(
            when(neighbour == min_neighbour, node).otherwise(neighbour), min_neighbour
        )
        return small_star.toDF("node", "component").distinct()

    def is_star_forest(oriented_edges: DataFrame) -> bool:
        endpoints = oriented_edges.select(
            posexplode(array(node, neighbour)).alias("is_centre", "end")
        )
        degrees = endpoints.groupBy("end").agg(
            F.count("*").alias("edges"), F.min("is_centre").alias("always_centre")
        )
        return degrees.where("always_centre = 0 AND edges > 1").isEmpty()

    with _iterate_materialized(oriented_edges.distinct(), apply_star_steps) as states:
        return materialize(next(filter(is_star_forest, states)))


@contextmanager
def _iterate_materialized(
    start: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> Iterator[Iterator[DataFrame]]:
    """Yield an iterator that repeatedly applies ``step``. Each result is written to a table that is deleted on exit."""

    def iter_states(folder: str) -> Iterator[DataFrame]:
        state = write_through(start, f"{folder}/0")
        for iteration in count(1):
            state = write_through(step(state), f"{folder}/{iteration}")
            yield state

    with temporary_folder(get_shared_folder(start.sparkSession)) as folder:
        yield iter_states(folder)
