"""Compare the graph, similarity, interval and skew operators with brute-force results on adversarial inputs."""

from datetime import date, timedelta
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col, greatest, least, lit, spark_partition_id, when

from dictdock.operators import graphs, intervals, skew
from dictdock.operators.frames import create_metadata_df
from dictdock.operators.similarity import find_similar_pairs
from tests.naive.values import edit_distance
from tests.support.builders import at
from tests.support.compare import assert_same_rows, get_executed_plan

MICROS_PER_HOUR = 3_600_000_000


@pytest.fixture(scope="module")
def parents():
    """Map shuffled node IDs to parents: a long chain, a star, cycles of varied sizes with tails, and a random graph."""
    rng = Random(5)
    edges = (
        {0: None}
        | {i: i - 1 for i in range(1, 150)}
        | dict.fromkeys(range(150, 250), 70)
    )
    for size in (2, 3, 16, 37):
        start = len(edges)
        edges |= {start + i: start + (i + 1) % size for i in range(size)}
        edges |= {start + size + i: start + size + i - 1 for i in range(size // 2)}
    start = len(edges)
    edges |= {
        i: rng.choice([None, *range(start, start + 60)])
        for i in range(start, start + 60)
    }
    node_ids = dict(zip(edges, map(str, rng.sample(range(9999), len(edges)))))
    return {node_ids[node]: node_ids.get(parent) for node, parent in edges.items()}


def get_ancestors(parents, node):
    path = [node]
    while parents[path[-1]] is not None and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def test_resolve_chains_handles_long_chains_and_cycles(spark, parents):
    chains_df = graphs.resolve_chains(
        create_metadata_df(spark, parents.items(), "node string, next string"),
        [],
        with_path=True,
    )
    paths = {node: get_ancestors(parents, node) for node in parents}
    expected = [
        (node, path[-1], len(path), path[::-1])
        for node, path in paths.items()
        if parents[path[-1]] is None
    ]
    assert_same_rows(
        chains_df.where("ended").select("node", "last", "length", "path"), expected
    )
    assert chains_df.count() == len(parents)


def test_subtree_totals_count_each_node_once(spark, parents):
    rows = [(node, parent, 1, int(node)) for node, parent in parents.items()]
    nodes_df = create_metadata_df(
        spark, rows, "node string, parent string, size bigint, weight bigint"
    )
    ancestors = {node: set(get_ancestors(parents, node)) for node in parents}
    subtree_weights = {
        root: [int(node) for node in parents if root in ancestors[node]]
        for root in parents
    }
    expected = [
        (root, len(weights), sum(weights)) for root, weights in subtree_weights.items()
    ]
    assert_same_rows(graphs.subtree_totals(nodes_df, [], ["size", "weight"]), expected)


def test_connected_components(spark, parents):
    edges = [(node, parent) for node, parent in parents.items() if parent]
    components = {node: {node} for node in parents}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_same_rows(
        graphs.connected_components(
            create_metadata_df(spark, edges, "a string, b string")
        ),
        expected,
    )


@pytest.mark.parametrize("small_side", [2, 1000])
def test_finds_all_similar_pairs_regardless_of_bucket_splitting(spark, small_side):
    rng = Random(3)

    def make_affix():
        return "".join(rng.choices("1я😀", k=rng.randrange(7)))

    texts = sorted(
        {
            template.format(make_affix(), make_affix())
            for template in ("клиника{}", "{}abc{}", "{}")
            for _ in range(70)
        }
    )
    distances = ((a, b, edit_distance(a, b)) for a, b in combinations(texts, 2))
    texts_df = create_metadata_df(
        spark,
        [(1, text) for text in texts] + [(2, "клиника")],
        "scope int, text string",
    )
    pairs_df = find_similar_pairs(texts_df, ["scope"], small_side)
    ordered_pairs_df = pairs_df.select(
        least("text_a", "text_b"), greatest("text_a", "text_b"), "distance"
    )
    assert_same_rows(ordered_pairs_df, [pair for pair in distances if pair[2] <= 2])


def test_interval_overlaps_match_brute_force(spark):
    rng = Random(8)
    starts = [date(2024, 1, 1) + timedelta(rng.randrange(300)) for _ in range(300)]
    spans = [
        (i % 3 // 2, i, day, day + timedelta(rng.choice([0, 0, 1, 3, 9, 40])))
        for i, day in enumerate(starts)
    ]
    spans_df = create_metadata_df(
        spark, spans, "key int, id int, first_day date, last_day date"
    )
    overlapping_ids = {
        a: [b[1] for b in spans if a[0] == b[0] and a[2] <= b[3] and b[2] <= a[3]]
        for a in spans
    }

    pairs_df = intervals.overlapping_pairs(spans_df, ["key"], "id").select(
        least("a.id", "b.id"), greatest("a.id", "b.id")
    )
    assert_same_rows(
        pairs_df,
        [(a[1], b) for a, ids in overlapping_ids.items() for b in ids if a[1] < b],
    )
    overlaps_df = intervals.count_span_overlaps(spans_df, ["key"])
    joined_df = overlaps_df.join(
        intervals.min_overlapping_ids(spans_df, overlaps_df, ["key"], "id"),
        ["key", *intervals.SPAN_COLUMNS],
    )
    expected = {
        (a[0], *a[2:], len(ids), tuple(ids[:2])) for a, ids in overlapping_ids.items()
    }
    assert_same_rows(
        joined_df.select("key", *intervals.SPAN_COLUMNS, "touching", "least_ids"),
        expected,
    )


def test_intervals_with_same_start_date_are_paired_once(spark):
    day = date(2024, 1, 1)
    spans = [
        (
            0,
            i,
            day + timedelta(i // 150),
            None if i % 7 == 0 else day + timedelta(i // 150),
        )
        for i in range(200)
    ]
    spans_df = create_metadata_df(
        spark, spans, "key int, id int, first_day date, last_day date"
    )
    pairs_df = intervals.overlapping_pairs(spans_df, ["key"], "id").select(
        least("a.id", "b.id"), greatest("a.id", "b.id")
    )
    assert_same_rows(
        pairs_df,
        [(a[1], b[1]) for a, b in combinations(spans, 2) if b[2] <= (a[3] or date.max)],
    )


def test_min_per_segment_returns_minimum_of_covering_intervals(spark):
    rng, epoch = Random(4), date(1970, 1, 1)
    starts = [epoch + timedelta(rng.randrange(-400, 400)) for _ in range(150)]
    lengths = [rng.choice([0, 1, 2, 7, 8, 31, 64, 200]) for _ in starts]
    spans = [
        (i % 3 // 2, day, day + timedelta(n), n + i % 50)
        for i, (day, n) in enumerate(zip(starts, lengths))
    ]
    spans += [
        (0, epoch, None, 180),
        (2, date(1600, 1, 1), date(9999, 12, 31), 5),
        (2, None, None, 1),
    ]
    spans_df = create_metadata_df(
        spark, spans, "key int, first_day date, last_day date, value int"
    )
    segments = intervals.min_per_segment(spans_df, ["key"], "value").collect()
    for key in range(3):
        for epoch_day in [-200_000, *range(-410, 610), 2_000_000]:
            day = epoch + timedelta(epoch_day)
            candidates = [
                n
                for span_key, first, last, n in spans
                if span_key == key and first and first <= day <= (last or day)
            ]
            actual = [
                row.value
                for row in segments
                if row.key == key and row.since <= epoch_day < row.until
            ]
            assert actual == sorted(candidates)[:1]


def test_time_window_matching_handles_sparse_and_hot_keys(spark):
    rng = Random(2)

    def generate_rows(count):
        times = (
            rng.randrange(-40, 40) * MICROS_PER_HOUR // 4
            + rng.choice([0, 0, 1, -1, 7777])
            for _ in range(count)
        )
        return [
            (rng.choice([0, 0, 0, 1, rng.randrange(40)]), i, time)
            for i, time in enumerate(times)
        ]

    probes = generate_rows(500)
    events = generate_rows(200)
    matches_by_probe = {
        p: [
            e[1:]
            for e in events
            if e[0] == p[0] and abs(e[2] - p[2]) <= 2 * MICROS_PER_HOUR
        ]
        for p in probes
    }
    dfs = (
        create_metadata_df(spark, rows, "key int, id bigint, time bigint")
        for rows in (probes, events)
    )
    expected = [
        (*probe, len(matches), max(matches, default=None))
        for probe, matches in matches_by_probe.items()
    ]
    assert_same_rows(
        intervals.match_within_time_window(*dfs, ["key"], within_hours=2), expected
    )


def test_previous_rows_are_found_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = Random(4)
    rows = sorted(
        (rng.randrange(3), at(rng.randrange(-20, 20) * 20), i) for i in range(150)
    )
    expected = [
        (b[2], a[2] if a[0] == b[0] else None) for a, b in zip([(None,), *rows], rows)
    ]
    df = create_metadata_df(spark, rows, "key int, arrived_at timestamp, id int")
    lagged_df = skew.with_previous(df, ["key"], ["arrived_at", "id"], col("id"))
    assert_same_rows(lagged_df.select("id", "previous"), expected)


def test_skew_safe_join_splits_hot_key_when_lookup_is_aggregated(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 90_000, 1, 8).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id") % 999)
    )
    counts_df = df.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(df.join(counts_df, "key", "left"))
    assert "skew=true" in get_executed_plan(skew.skew_safe_join(df, counts_df, ["key"]))


def test_fan_out_distributes_hot_key_across_partitions(spark):
    df = spark.range(20_000).selectExpr("id", "IF(id < 10, 'quiet', 'hot') AS key")
    rules_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("quiet", 1), ("unused", 1)], "key string, rule int"
    )
    joined_df = skew.fan_out(df, rules_df, ["key"], "id", col("id") % col("rule") == 0)
    partition_sizes = [
        row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 29_995 and max(partition_sizes) < 15_000


def test_null_join_keys_do_not_match(spark):
    df = create_metadata_df(spark, [(1, None), (1, "a")], "x int, y string")
    joined_df = skew.skew_safe_join(df, df.withColumn("hit", lit(1)), ["x", "y"])
    assert_same_rows(joined_df, [(1, None, None), (1, "a", 1)])
    assert_same_rows(skew.skew_safe_join(df, df, ["x", "y"], "left_anti"), [(1, None)])


def test_last_per_key_applies_partial_window_limit_before_shuffle(spark):
    df = spark.range(0, 1000, 1, 4).withColumn("key", col("id") % 2)
    plan = get_executed_plan(skew.last_per_key(df, ["key"], ["id"]))
    assert "row_number(), 1, Partial" in plan[plan.index("Exchange") :]
