"""Mixing sources to target weights by weighted fair queueing, in built-in functions alone.

Each source is a queue of its documents in shuffled order, repeated for a number of epochs. A document *finishes* at
its source's cumulative tokens divided by the source's weight. Serving all queues by finish time gives every prefix
of the mix the target proportions, to within one document per source. A source that runs dry leaves its share to
the others.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from dictdock.llm.batches import text_or_empty
from dictdock.llm.running import (
    hash_range_partition,
    with_running_totals,
    with_global_running_totals,
)
from dictdock.llm.scratch import Keep, scratch_tables
from dictdock.operators.skew import broadcast_if_small, skew_safe_join
from dictdock.workspace import materialize

_DOCUMENT_COLUMNS = ["doc_id", "source", "size"]


class Mix(NamedTuple):
    """The outcome of ``mix_sources``.

    ``schedule`` has one row per draw: ``doc_id``, ``source``, ``size``, ``epoch``, ``finish`` and ``served``, the
    tokens of the mix up to and including it. ``documents`` has one row per input row: ``doc_id``, ``source``,
    ``size``, its source's ``source_size`` and ``target``, and its number of ``draws``.
    """

    schedule: DataFrame
    documents: DataFrame


def word_count() -> Column:
    """The number of words of ``text`` between ASCII white space; 0 for null."""
    return regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """A ``weight`` for each ``source``. In order of name, null last, they take those of ``cycle`` in turn."""
    with scratch_tables(docs.sparkSession) as keep:
        ranked = with_global_running_totals(
            docs.select("source").distinct(),
            [asc_nulls_last("source")],
            keep,
            rank=lit(1),
        )
        weight = lit([float(value) for value in cycle])[
            ((col("rank") - 1) % len(cycle)).cast("int")
        ]
        return materialize(ranked.select("source", weight.alias("weight")))


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    epochs: int = 3,
    seed: int = 0,
) -> Mix:
    """Draw whole documents (``doc_id``, ``source``, ``size``) by the ``weight`` of each ``source``.

    The mix ends before the first document that would exceed ``budget`` tokens, by default the sum of all sizes.
    No row is drawn more than ``epochs`` times. The result depends on the rows and ``seed``, not on their layout.

    A null source is a source of its own, and a null id an id like any other. Never drawn are rows whose size is null
    or not positive, and sources without a positive weight; several weights for one source add up. Repeated rows are
    separate documents. Equal finish times go by source, null first. Other columns are ignored.
    """
    size = greatest(col("size").cast("bigint"), lit(0)).alias("size")
    ticket = xxhash64(lit(seed), *_DOCUMENT_COLUMNS)
    with scratch_tables(sizes.sparkSession) as keep:
        rows = keep(sizes.select("doc_id", "source", size))
        sources = keep(_aggregate_sources(rows, weights))
        if budget is None:
            budget = sources.agg(F.sum("source_size")).first()[0] or 0
        targets = broadcast_if_small(_with_token_targets(sources, budget, epochs, keep))

        queued = with_running_totals(
            rows,
            ["source"],
            hash_range_partition(rows, ticket),
            [ticket, *_DOCUMENT_COLUMNS],
            place=col("size"),
        )
        queued = keep(
            skew_safe_join(
                queued.withColumn("queue", struct("source")), targets, ["queue"]
            )
        )
        arrivals = queued.where("size > 0 AND weight > 0").withColumn(
            "epoch", explode(sequence(lit(0), lit(epochs - 1)))
        )
        finish = (col("epoch") * col("source_size") + col("place")) / col("weight")
        arrivals = arrivals.select(
            *_DOCUMENT_COLUMNS, "queue", "place", "epoch", finish.alias("finish")
        )
        served = with_global_running_totals(
            arrivals, ["finish", "source", "epoch", "place"], keep, served=col("size")
        )
        schedule = materialize(served.where(col("served") <= budget))

        draws = schedule.groupBy("queue", "place", "size").agg(
            count("*").alias("draws")
        )
        documents = queued.join(draws, ["queue", "place", "size"], "left").fillna(
            {"draws": 0}
        )
        documents = materialize(
            documents.select(*_DOCUMENT_COLUMNS, "source_size", "target", "draws")
        )
    return Mix(schedule.drop("queue", "place"), documents)


def materialize_mix(docs: DataFrame, mix: Mix) -> DataFrame:
    """Each row of ``docs``, unchanged, as often as the mix drew it.

    Rows that agree in ``doc_id`` and ``source`` cannot be told apart, so each gets their mean draws, rounded.
    """
    key = struct("doc_id", "source").alias("document")
    draws = (
        mix.documents.groupBy(key)
        .agg(F.round(avg("draws")).cast("int").alias("draws"))
        .where("draws > 0")
    )
    drawn = skew_safe_join(
        docs.select(key, struct("*").alias("row")),
        broadcast_if_small(draws),
        ["document"],
        "inner",
    )
    return drawn.select("row", explode(sequence(lit(1), "draws"))).select("row.*")


def _aggregate_sources(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Size and weight by ``queue``: the source in a struct, in which form null joins with null."""
    queue = struct("source").alias("queue")
    weighed = weights.groupBy(queue).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    sources = (
        rows.groupBy(queue)
        .agg(F.sum("size").alias("source_size"))
        .join(weighed, "queue", "left")
    )
    return sources.withColumn("weight", greatest("weight", lit(0.0)))


def _with_token_targets(
    sources: DataFrame, budget: int, epochs: int, keep: Keep
) -> DataFrame:
    """Add the tokens that each source would get if documents could be cut.

    Were exactly the sources before one, in the order of running dry, exhausted, the others would reach the budget at
    a time that is easy to state. The true time is the latest of these.
    """
    supply = col("source_size") * epochs
    weight = col("weight")
    active = sources.where(weight > 0)
    total_supply = active.agg(F.sum(supply)).first()[0] or 0
    lasting = with_global_running_totals(
        active,
        [desc(supply / weight), "queue"],
        keep,
        supply_left=supply,
        weight_left=weight,
    )
    end = (
        lasting.agg(
            F.max((budget - total_supply + col("supply_left")) / col("weight_left"))
        ).first()[0]
        or 0.0
    )
    return sources.withColumn("target", least(supply.cast("double"), weight * end))
