import random
from collections import Counter
from itertools import accumulate

import pytest

from dictdock.llm.mixing import materialize_mix, mix_sources
from dictdock.llm.queries import source_mix
from tests.llm.support import documents, split_words

SIZES_SCHEMA = "doc_id long, source string, size long"


def weights(spark, pairs):
    return spark.createDataFrame(pairs, "source string, weight double")


def redistribute_targets(sizes, source_weights):
    targets, budget = {}, sum(sizes.values())
    while True:
        uncapped = [source for source in sizes if source not in targets]
        scale = (budget - sum(targets.values())) / sum(
            source_weights[source] for source in uncapped
        )
        capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if source_weights[source] * scale > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: source_weights[source] * scale for source in uncapped
            }
        targets |= capped


def test_report_meets_redistributed_targets(spark, corpus, tmp_path):
    source_mapping = {"src1": None, "src2": "Émile", "src3": "Zed"}
    docs = [
        (d["doc_id"], d["text"], source_mapping.get(d["source"], d["source"]))
        for d in corpus
    ]
    docs += [
        (-1, "few words", "tiny"),
        (-2, None, "void"),
        (-3, "word " * 200_000, "src0"),
    ]
    documents(spark, docs, "doc_id long, text string, source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = {row.doc_id: row for row in source_mix(spark, str(tmp_path)).collect()}

    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for doc_id, text, source in docs:
        row = rows[doc_id]
        assert row.size == len(split_words(text))
        assert row.taken in {row.size * draws for draws in range(4)}
        sizes[source] += row.size
        sampled_sizes[source] += row.taken
        max_doc_sizes[source] = max(max_doc_sizes[source], row.size)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    targets = redistribute_targets(
        sizes, {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    )
    assert targets["tiny"] == sampled_sizes["tiny"] == 6
    for doc_id, _, source in docs:
        assert (rows[doc_id].source_size, rows[doc_id].target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert (
            targets[source] - max_doc_sizes[source]
            <= sampled_sizes[source]
            <= 1.1 * targets[source]
        )


def test_schedule_is_fair_at_every_prefix_and_independent_of_partitioning(
    spark, configure
):
    rng = random.Random(0)
    rows = [(i, rng.choice("aaab"), rng.randint(1, 20)) for i in range(2000)]
    weights_df = weights(spark, [("a", 1.0), ("b", 3.0)])
    schedule = (
        mix_sources(documents(spark, rows, SIZES_SCHEMA), weights_df, budget=15_000)
        .schedule.sort("served")
        .collect()
    )
    served = Counter()
    for draw in schedule:
        served[draw.source] += draw.size
        assert draw.served == served.total()
        assert abs(served["a"] - served["b"] / 3) <= 20
    assert 15_000 - 20 < served.total() <= 15_000

    configure(
        {
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    repartitioned_mix = mix_sources(
        documents(spark, rows[::-1], SIZES_SCHEMA).repartition(5),
        weights_df,
        budget=15_000,
    )
    assert repartitioned_mix.schedule.sort("served").collect() == schedule


def test_schedule_matches_reference_weighted_fair_queue(spark):
    rng = random.Random(1)
    source_weights = {"a": 1.0, "b": 2.0, "c": 4.0}
    budget = 900
    sizes_df = spark.createDataFrame(
        [(i, rng.choice("aaaaabbbbc"), rng.randint(1, 4)) for i in range(300)],
        SIZES_SCHEMA,
    )
    shuffled = sorted(
        sizes_df.selectExpr("xxhash64(0, doc_id, source, size)", "*").collect()
    )
    cumulative_sizes, queue = Counter(), []
    for epoch in range(3):
        for _, doc_id, source, size in shuffled:
            cumulative_sizes[source] += size
            queue.append(
                (
                    cumulative_sizes[source] / source_weights[source],
                    source,
                    epoch,
                    doc_id,
                    size,
                )
            )
    queue.sort()
    expected = [
        (*entry, total)
        for entry, total in zip(queue, accumulate(e[-1] for e in queue))
        if total <= budget
    ]
    assert len({finish_time for finish_time, *_ in expected}) < len(expected)

    schedule_df = mix_sources(
        sizes_df, weights(spark, list(source_weights.items())), budget
    ).schedule.sort("served")
    assert (
        schedule_df.select(
            "finish", "source", "epoch", "doc_id", "size", "served"
        ).collect()
        == expected
    )


def test_mix_handles_edge_cases_and_ties(spark):
    rows = [
        (1, None, 5),
        (None, "a", 5),
        (2, "a", None),
        (3, "a", 0),
        (4, "unweighted", 5),
        (5, "b", 5),
        (5, "b", 5),
    ]
    docs_df = documents(spark, rows, SIZES_SCHEMA)
    mix = mix_sources(
        docs_df,
        weights(spark, [(None, 1.0), ("a", 1.0), ("b", 0.5), ("b", 0.5), ("c", None)]),
        budget=35,
    )
    draws = sorted((row.doc_id or 0, row.draws) for row in mix.documents.collect())
    assert draws == [(0, 2), (1, 3), (2, 0), (3, 0), (4, 0), (5, 1), (5, 1)]
    sampled_df = materialize_mix(docs_df, mix)
    assert sampled_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in sampled_df.collect()) == {None: 2, 1: 3, 5: 2}


def test_empty_input_returns_empty_mix(spark):
    mix = mix_sources(documents(spark, [], SIZES_SCHEMA), weights(spark, []))
    assert mix.schedule.count() == mix.documents.count() == 0
