"""Test conversation repair against a naive reference implementation. All chat turns are synthetic."""

import random
import tracemalloc
from itertools import product

import pytest
from pyspark.sql.functions import col, format_string, lit, size, when

from dictdock.llm import turn_edits
from dictdock.llm.conversations import (
    CHUNK_BYTES,
    repair_conversations,
    build_repair_report,
)
from tests.llm.naive_repair import find_best_repair, build_report
from tests.llm.support import documents, get_executed_plan
from tests.support.compare import assert_same_rows, collect_rows

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
TEXTS = ["Yes.", "Why? \n", "No!", "and then", "é。", " ", " \t\v", "", None]


def make_turns(codes):
    """Build a (role, text) turn for each turn code: "-" is blank and uppercase is truncated."""
    return [
        (c.lower(), "" if c == "-" else f"{i}{'' if c.isupper() else '.'}")
        for i, c in enumerate(codes)
    ]


def summarize_edits(edits):
    edits = list(edits)
    return sum(edit.cost for edit in edits), "".join(edit.letter for edit in edits)


def expected_reports(rows):
    return [
        (conv_id, *build_report(row[1:] for row in rows if row[0] == conv_id))
        for conv_id in {row[0] for row in rows}
    ]


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(3)

    def make_row(conv_id, length):
        text = (
            rng.choice(TEXTS)
            if rng.random() < 0.5
            else f"Line {rng.randrange(length * 2)}."
        )
        return conv_id, rng.choice([None, *range(-2, length)]), rng.choice(ROLES), text

    lengths = {None: 5, 1000: 90} | {
        conv_id: rng.randint(1, 12) for conv_id in range(120)
    }
    rows = [
        make_row(conv_id, length)
        for conv_id, length in lengths.items()
        for _ in range(length)
    ]
    return [
        *rows,
        *rows[::9],
        *[(1001, 4, "user", "Again.")] * 40,
        (1002, 0, "user", "long " * 200_000),
    ]


def test_short_conversations_get_min_cost_edits_with_lexicographic_tie_break():
    for codes in (
        "".join(chars)
        for length in range(5)
        for chars in product("suaxSUA-", repeat=length)
    ):
        assert (
            summarize_edits(turn_edits.find_min_cost_edits(codes))
            == find_best_repair(make_turns(codes))[:2]
        ), codes


@pytest.mark.parametrize("seed", range(40))
def test_repair_is_independent_of_block_and_chunk_boundaries(seed):
    rng = random.Random(seed)
    chunks = [
        "".join(rng.choices("suaxSUAX-ua", k=rng.randint(1, 9)))
        for _ in range(rng.randint(1, 8))
    ]
    expected = find_best_repair(make_turns("".join(chunks)))[:2]
    boundaries = turn_edits.resolve_boundary_states(
        [turn_edits.crossings(codes) for codes in chunks]
    )
    chunked_edits = [
        edit
        for codes, states in zip(chunks, boundaries)
        for edit in turn_edits.find_min_cost_edits(codes, *states)
    ]
    assert (
        summarize_edits(turn_edits.find_min_cost_edits("".join(chunks)))
        == summarize_edits(chunked_edits)
        == expected
    )


def test_memory_scales_with_square_root_of_row_count():
    def measure_peak_memory(num_rows):
        codes = "uaU-" * (num_rows // 4)
        tracemalloc.start()
        assert sum(edit.cost for edit in turn_edits.find_min_cost_edits(codes))
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak_bytes

    assert measure_peak_memory(16_000) < 8 * measure_peak_memory(1000)


def test_repair_matches_hand_computed_example(spark):
    turns = [
        ("system", "Be kind."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello"),
        ("tool", " "),
        ("user", "So?"),
    ]
    repairs_df = repair_conversations(
        documents(spark, [(7, 2 * i, *turn) for i, turn in enumerate(turns)], SCHEMA)
    )
    violations = (None, None, "duplicate", "truncated", "blank", None)
    repaired = (*turns[:2], ("assistant", "So?"))
    # KKDRDKI also costs 11, but loses the lexicographic tie-break.
    assert collect_rows(
        repairs_df.select("turns.fault", "audit", "cost", "repaired")
    ) == [(violations, "KKDDDR", 11, repaired)]


@pytest.mark.parametrize("stretch_bytes", [CHUNK_BYTES, 700, 1])
def test_edge_cases_match_reference_for_any_chunk_size(spark, odd_rows, stretch_bytes):
    report_df = build_repair_report(
        documents(spark, odd_rows, SCHEMA), stretch_bytes=stretch_bytes
    )
    assert_same_rows(report_df, expected_reports(odd_rows))


def test_skewed_conversation_is_split_into_bounded_chunks(spark):
    role = when(col("id") % 2 == 0, "user").otherwise("assistant")
    valid_df = spark.range(20_000).select(
        lit(1), "id", role, format_string("%d.", "id")
    )
    duplicates_df = spark.range(10_000).select(lit(1), lit(0), lit("user"), lit("0."))
    repairs_df = repair_conversations(
        valid_df.union(duplicates_df).toDF("conv_id", "turn", "role", "text"),
        stretch_bytes=100_000,
    )
    chunks = collect_rows(repairs_df.orderBy("stretch").select(size("turns"), "audit"))
    assert max(num_rows for num_rows, _ in chunks) < 800
    assert "".join(audit for _, audit in chunks) == "K" + "D" * 10_000 + "K" * 19_999


def test_small_conversations_are_shuffled_once(spark, odd_rows):
    assert (
        get_executed_plan(
            repair_conversations(documents(spark, odd_rows, SCHEMA))
        ).count("Exchange")
        == 1
    )


def test_report_handles_missing_conversations_and_empty_input(spark):
    empty_df = documents(spark, [], SCHEMA)
    expected_ids_df = documents(spark, [(1,), (1,), (None,)], "conv_id long")
    assert build_repair_report(empty_df).isEmpty()
    assert_same_rows(
        build_repair_report(empty_df, expected_ids_df),
        [(1, *build_report([])), (None, *build_report([]))],
    )
    rows = [(None, None, "user", "Hi."), (2, 0, "user", "")]
    report_df = build_repair_report(documents(spark, rows, SCHEMA), expected_ids_df)
    assert_same_rows(report_df, [(1, *build_report([])), *expected_reports(rows)])
