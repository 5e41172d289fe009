"""Time interval overlaps, computed with sorting and running totals instead of an all-pairs self-join per key."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lead,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
    xxhash64,
)

from dictdock.operators.skew import (
    first_per_key,
    skew_safe_join,
    repartition_for_parallelism,
)
from dictdock.workspace import materialize

SPAN_COLUMNS = ["first_day", "last_day"]
MIN_DAY = -10_000_000
"""Sentinel day number that precedes any date."""

_NUM_BLOCK_LEVELS = (-2 * MIN_DAY).bit_length()
_NUM_BUCKETS = 1024
_SMALL_EVENT_THRESHOLD = 16
_SLOT_MICROS = 600 * 1_000_000


def overlapping_pairs(df: DataFrame, keys: Sequence[str], id_column: str) -> DataFrame:
    """Return each pair of rows with the same key and overlapping spans once, as structs ``a`` and ``b``.

    Spans include both ``first_day`` and ``last_day``; a null last day is open-ended. Sorted by first day, a row
    overlaps exactly those later rows that start on or before its last day. Only these pairs are generated, so the
    cost is proportional to the output size. No key or day requires a full sort: rows are ranked within hash
    buckets of their first day, and running totals use one row per day or bucket.
    """
    bucket = pmod(xxhash64(id_column), lit(_NUM_BUCKETS))
    bucket_keys = [*keys, "first_day", "lane"]
    df = materialize(
        df.withColumns({"end_day": coalesce("last_day", lit(date.max)), "lane": bucket})
    )
    endpoints = df.select(
        *keys, posexplode(array("first_day", "end_day")).alias("is_end", "day")
    )
    daily_counts = endpoints.groupBy(*keys, "day").agg(
        count_if(col("is_end") == 0).alias("begins")
    )
    daily_counts = daily_counts.withColumn(
        "begun", F.sum("begins").over(Window.partitionBy(*keys).orderBy("day"))
    )
    bucket_counts = (
        df.groupBy(*bucket_keys)
        .count()
        .join(daily_counts.withColumnRenamed("day", "first_day"), bucket_keys[:-1])
    )
    remaining_count = F.sum("count").over(
        Window.partitionBy(*keys, "first_day").orderBy(desc("lane"))
    )
    bucket_offsets = bucket_counts.select(
        *bucket_keys, (col("begun") - remaining_count).alias("earlier")
    )
    max_ranks = daily_counts.selectExpr(*keys, "day AS end_day", "begun AS reach")
    joined = skew_safe_join(
        skew_safe_join(df, bucket_offsets, bucket_keys), max_ranks, [*keys, "end_day"]
    )
    rank = col("earlier") + row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(id_column)
    )
    ranked = materialize(
        joined.select(
            *keys,
            struct(id_column, *SPAN_COLUMNS).alias("a"),
            rank.alias("rank"),
            "reach",
        )
    )
    left_rows = repartition_for_parallelism(ranked.where("reach > rank"), *keys, "rank")
    pair_ranks = left_rows.select(
        *keys, "a", expr("explode(sequence(rank + 1, reach)) AS rank")
    )
    return skew_safe_join(
        pair_ranks,
        ranked.select(*keys, "rank", col("a").alias("b")),
        [*keys, "rank"],
        "inner",
    ).drop("rank")


def count_span_overlaps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows that overlap each distinct closed span of a key, including its own rows, as ``touching``.

    The count is the rows started by the span's last day minus those ended before its first day, taken from running
    totals with one row per key and day. The key's distinct first days are numbered from 1 to ``all_starts``; those
    from ``first_start`` to ``last_start`` fall within the span.
    """
    spans = df.groupBy(*keys, *SPAN_COLUMNS).agg(count("*").alias("rows"))
    endpoints = spans.select(
        "*", posexplode(array(*SPAN_COLUMNS)).alias("is_end", "day")
    )
    daily_counts = endpoints.groupBy(*keys, "day").agg(
        F.sum(col("rows") * (1 - col("is_end"))).alias("begins"),
        F.sum(col("rows") * col("is_end")).alias("ends"),
    )
    running_window = Window.partitionBy(*keys).orderBy("day")
    running_totals = daily_counts.select(
        *keys,
        "day",
        F.sum("begins").over(running_window).alias("begun"),
        (F.sum("ends").over(running_window) - col("ends")).alias("ended_before"),
        count_if(col("begins") > 0).over(running_window).alias("starts"),
        count_if(col("begins") > 0).over(Window.partitionBy(*keys)).alias("all_starts"),
    )
    # Running totals are non-decreasing, so min gives the value on a span's first day and max the value on its last.
    return (
        skew_safe_join(endpoints, running_totals, [*keys, "day"], "inner")
        .groupBy(*keys, *SPAN_COLUMNS)
        .agg(
            (F.max("begun") - F.min("ended_before")).alias("touching"),
            F.min("starts").alias("first_start"),
            F.max("starts").alias("last_start"),
            F.max("all_starts").alias("all_starts"),
        )
    )


def min_overlapping_ids(
    df: DataFrame, overlaps: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Return the two smallest overlapping row ids (``least_ids``) for each span from ``count_span_overlaps``.

    A span's own rows are included. Two spans overlap if and only if one contains the other's first day. A key's
    first days are grouped into power-of-two blocks. At each level, a span *starts* in one block and *covers* its
    first and last full block. Overlapping spans therefore share a block in opposite roles, so only two ids per
    block and role are needed.
    """
    span_keys = [*keys, *SPAN_COLUMNS]
    block_keys = [*keys, "level", "block", "covers"]
    span_levels = overlaps.selectExpr(
        "*", "explode(sequence(0, length(bin(all_starts)) - 1)) AS level"
    )
    first_block = expr("((first_start - 1) >> level) + 1")
    last_block = expr("((last_start + 1) >> level) - 1")
    covered_blocks = (
        when(first_block <= last_block, first_block),
        when(first_block < last_block, last_block),
    )
    roles = posexplode(array(expr("first_start >> level"), *covered_blocks)).alias(
        "role", "block"
    )
    blocks = (
        span_levels.select(*span_keys, "level", roles)
        .dropna(subset="block")
        .withColumn("covers", col("role") > 0)
    )

    span_min_ids = first_per_key(
        df.select(*span_keys, id_column), span_keys, [id_column], 2
    )
    ids_by_block = skew_safe_join(blocks, span_min_ids, span_keys, "inner").select(
        *block_keys, id_column
    )
    opposite_role_ids = first_per_key(
        ids_by_block, block_keys, [id_column], 2
    ).withColumn("covers", ~col("covers"))
    # A span is in at most three blocks per level, so the collected set has at most a few hundred ids.
    min_ids = F.slice(sort_array(collect_set(id_column)), 1, 2).alias("least_ids")
    return (
        skew_safe_join(blocks, opposite_role_ids, block_keys, "inner")
        .groupBy(*span_keys)
        .agg(min_ids)
    )


def compute_coverage_segments(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each key's full timeline into segments, flagging those ``covered`` by its spans.

    A segment is the half-open range of day numbers ``[since, until)``. Every day is in exactly one segment, so a join
    on it never duplicates rows, even if spans repeat or overlap. A row with a null first day has no span.
    """

    def make_delta(day: Column, change: int) -> Column:
        return struct(day.alias("since"), lit(change).alias("change"))

    deltas = array(
        make_delta(lit(MIN_DAY), 0),
        make_delta(unix_date("first_day"), 1),
        make_delta(unix_date("last_day") + 1, -1),
    )
    daily_deltas = (
        df.select(*keys, inline(deltas))
        .dropna()
        .groupBy(*keys, "since")
        .agg(F.sum("change").alias("change"))
    )
    window = Window.partitionBy(*keys).orderBy("since")
    until = lead("since", default=-MIN_DAY).over(window)
    return daily_deltas.select(
        *keys,
        "since",
        until.alias("until"),
        (F.sum("change").over(window) > 0).alias("covered"),
    )


def min_per_segment(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return the minimum ``value_column`` of the rows spanning each covered segment from ``compute_coverage_segments``.

    Days are grouped into power-of-two blocks. A span decomposes into at most two blocks per level, and a segment starts
    in one block per level. The two are joined only on those blocks, so the cost is linear in a key's number of spans.
    """
    spans = df.groupBy(*keys, *SPAN_COLUMNS).agg(
        F.min(value_column).alias(value_column)
    )
    block_keys = [*keys, "level", "block"]
    level = explode(sequence(lit(0), lit(_NUM_BLOCK_LEVELS - 1))).alias("level")
    start = unix_date("first_day") - MIN_DAY
    end = coalesce(unix_date("last_day") + 1, lit(-MIN_DAY)) - MIN_DAY
    span_levels = spans.select(
        *keys, value_column, start.alias("_begin"), end.alias("_end"), level
    )
    first_block = expr("((_begin - 1) >> level) + 1")
    last_block = expr("(_end >> level) - 1")
    # Keep the full block at either end unless it merges with its inner neighbour into a block at the next level.
    edge_blocks = array_compact(
        array(
            when(first_block % 2 == 1, first_block),
            when(last_block % 2 == 0, last_block),
        )
    )
    span_blocks = span_levels.where(first_block <= last_block).withColumn(
        "block", explode(edge_blocks)
    )
    block_mins = span_blocks.groupBy(*block_keys).agg(
        F.min(value_column).alias(value_column)
    )
    segments = (
        compute_coverage_segments(spans, keys).where("covered").select("*", level)
    )
    joined = skew_safe_join(
        segments.withColumn("block", expr(f"(since + {-MIN_DAY}) >> level")),
        block_mins,
        block_keys,
        "inner",
    )
    return joined.groupBy(*keys, "since", "until").agg(
        F.min(value_column).alias(value_column)
    )


def match_within_time_window(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], within_hours: int
) -> DataFrame:
    """Match each probe to the ``events`` with the same key within ``within_hours`` of its ``time`` (in microseconds).

    Adds the match count (``matches``) and the maximum ``struct<id, time>`` (``best``). Keys with few events use a
    linear scan per probe. Hot keys, where that would be quadratic, are aggregated by time slot.
    """
    tolerance_micros = within_hours * 3600 * 1_000_000
    capped_groups = first_per_key(
        events, keys, ["id"], _SMALL_EVENT_THRESHOLD + 1
    ).groupBy(*keys)
    events_by_key = materialize(
        capped_groups.agg(collect_list(struct("id", "time")).alias("_events"))
    )
    is_hot_key = coalesce(array_size("_events") > _SMALL_EVENT_THRESHOLD, lit(False))
    matching_events = F.filter(
        "_events", lambda event: F.abs(event["time"] - col("time")) <= tolerance_micros
    )
    small_key_probes = skew_safe_join(probes, events_by_key, keys).where(~is_hot_key)
    match_columns = array_size(matching_events).cast("bigint").alias(
        "matches"
    ), array_max(matching_events).alias("best")
    matched = small_key_probes.select(*probes.columns, *match_columns)

    hot_keys = events_by_key.where(is_hot_key).select(*keys)
    if not hot_keys.isEmpty():
        probes, events = (
            skew_safe_join(df, hot_keys, keys, "left_semi") for df in (probes, events)
        )
        matched = matched.unionByName(
            skew_safe_join(
                probes,
                _match_by_slots(probes, events, keys, tolerance_micros),
                [*keys, "time"],
            )
        )
    return matched.fillna(0, "matches")


def _match_by_slots(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], tolerance_micros: int
) -> DataFrame:
    """Compute ``matches`` and ``best`` for each distinct probe key and time.

    Time is bucketed into ten-minute slots. A probe's range is the end of one slot, a run of full slots and the start
    of another, so it needs two running totals within a slot and one sliding window over per-slot aggregates.
    """
    num_slots = tolerance_micros // _SLOT_MICROS
    slot_keys = [*keys, "slot"]

    def with_slot(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "slot", expr(f"(at - pmod(at, {_SLOT_MICROS})) div {_SLOT_MICROS}")
        )

    def aggregate_over(window: WindowSpec) -> Column:
        return struct(
            F.sum("matches").over(window).alias("matches"),
            F.max("best").over(window).alias("best"),
        )

    agg_exprs = [F.sum("matches").alias("matches"), F.max("best").alias("best")]
    event_stats = with_slot(
        events.groupBy(*keys, col("time").alias("at")).agg(
            count("*").alias("matches"),
            struct(F.max("id").alias("id"), F.max("time").alias("time")).alias("best"),
        )
    )
    probe_times = probes.select(*keys, "time").distinct()

    bounds = probe_times.select(
        "*",
        explode(
            array(col("time") - tolerance_micros, col("time") + tolerance_micros)
        ).alias("at"),
    )
    slot_window = Window.partitionBy(*slot_keys)
    suffix_agg = aggregate_over(slot_window.orderBy(desc("at")))
    prefix_agg = aggregate_over(slot_window.orderBy("at"))
    edge_agg = when(col("at") < col("time"), suffix_agg).otherwise(prefix_agg)
    edge_stats = (
        with_slot(bounds)
        .unionByName(event_stats, allowMissingColumns=True)
        .withColumn("part", edge_agg)
    )

    probe_slots = with_slot(probe_times.withColumn("at", col("time")))
    slot_stats = (
        probe_slots.unionByName(event_stats, allowMissingColumns=True)
        .groupBy(*slot_keys)
        .agg(*agg_exprs)
    )
    sliding_window = (
        Window.partitionBy(*keys)
        .orderBy("slot")
        .rangeBetween(1 - num_slots, num_slots - 1)
    )
    interior_stats = skew_safe_join(
        probe_slots,
        slot_stats.select(*slot_keys, aggregate_over(sliding_window).alias("part")),
        slot_keys,
        "inner",
    )

    partial_stats = edge_stats.where(col("time").isNotNull()).unionByName(
        interior_stats, allowMissingColumns=True
    )
    return (
        partial_stats.select(*keys, "time", "part.*")
        .groupBy(*keys, "time")
        .agg(*agg_exprs)
    )
