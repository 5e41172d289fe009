"""Detect defects in conversations and repair them into an optional system turn followed by user-assistant pairs.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. It is processed in size-bounded *chunks*
of consecutive rows, identified by the ``stretch`` column. Nearly every conversation fits in one chunk and needs one
shuffle. Longer ones are range-partitioned into several chunks, whose boundary states are resolved from their
state-transition costs alone. Texts stay in the JVM during the repair; the search in ``turn_edits`` receives only a
one-character code per row.
"""

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    element_at,
    expr,
    get,
    isnull,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from dictdock.functions.columns import with_columns_evaluated_once
from dictdock.llm import turn_edits
from dictdock.llm.running import with_global_running_totals
from dictdock.operators.skew import broadcast_if_small, skew_safe_join
from dictdock.workspace import materialize

DEFECT_TYPES = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
VALID_ROLE_TRANSITIONS = ["su", "ua", "au"]
CHUNK_BYTES = 4 << 20

# Per-row overhead added to the role and text size, so that a chunk's row count is bounded too.
_ROW_BYTES = 128
_SPACE = " \t\n\v\f\r"
_CHUNK_KEYS = ["conversation", "stretch"]


def repair_conversations(
    turns: DataFrame, stretch_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Repair each conversation using a minimum-cost edit sequence.

    Returns one row per chunk: ``conv_id``, ``stretch``, ``is_whole``, ``turns``, ``audit``, ``cost`` and ``repaired``.

    ``turns`` lists the rows ordered by ``turn``, each with its first matching defect in ``fault``: *blank* (only ASCII
    whitespace), *duplicate* (same role and text as an earlier row) or *truncated* (does not end in ``.``, ``!`` or
    ``?``). ``audit`` holds the initial of each edit: Keep (cost 0), Rerole (2), Delete (3, required for blank and
    duplicate rows) and Insert an empty turn (2); retaining a truncated row adds 1. Ties go to the alphabetically first
    audit. ``repaired`` lists the resulting ``role`` and ``text``. Roles are identified by their first character.

    A conversation larger than ``stretch_bytes`` spans several rows, to be read in ``stretch`` order; chunking does not
    affect the repair. Null roles and texts are treated as empty, null ids form one conversation, and null turn numbers
    sort first. Rows with the same turn number are ordered by role and text, and repeated rows count as duplicates.
    Texts are never split, regardless of length. Other columns are ignored, and empty input produces empty output.
    """
    rows = turns.select(
        struct("conv_id").alias("conversation"),
        col("turn").cast("long"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    row_size = octet_length("text").cast("long") + octet_length("role") + _ROW_BYTES
    conversation_sizes = rows.groupBy("conversation").agg(F.sum(row_size).alias("size"))
    oversized_keys = broadcast_if_small(
        conversation_sizes.where(col("size") > stretch_bytes).select("conversation")
    )
    if oversized_keys.isEmpty():
        return _repair_chunks(_build_single_chunks(rows))
    single_chunks = _build_single_chunks(
        skew_safe_join(rows, oversized_keys, ["conversation"], "left_anti")
    )
    split_chunks = _split_into_chunks(
        skew_safe_join(rows, oversized_keys, ["conversation"], "left_semi"),
        row_size,
        stretch_bytes,
    )
    return _repair_chunks(single_chunks).unionByName(_repair_chunks(split_chunks))


def build_repair_report(
    turns: DataFrame,
    expected: DataFrame | None = None,
    stretch_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Report each conversation's defect counts, ``cost``, ``audit`` and ``repaired_sha256``.

    ``cost`` and ``audit`` come from ``repair_conversations``. ``gaps`` counts missing turn numbers between the minimum
    and maximum, and ``illegal`` counts invalid role transitions between adjacent rows. The checksum covers the repaired
    ``role:text`` lines. A ``conv_id`` in ``expected`` with no rows gets zeros, an empty audit and the checksum of the
    empty string.
    """
    turn_numbers = array_compact("turns.turn")
    role_initials = transform("turns.role", lambda role: substring(role, 1, 1))
    lines = transform(
        "repaired", lambda turn: concat_ws(":", turn["role"], turn["text"])
    )
    chunk_stats = with_columns_evaluated_once(
        repair_conversations(turns, stretch_bytes),
        numbers=turn_numbers,
        initials=role_initials,
    ).select(
        "conv_id",
        "stretch",
        "is_whole",
        "audit",
        "cost",
        *(
            _count_defects(defect_type).alias(defect_type)
            for defect_type in DEFECT_TYPES
        ),
        size(
            F.filter(
                "initials",
                lambda initial, i: _is_invalid_transition(
                    get("initials", i - 1), initial
                ),
            )
        ).alias("illegal"),
        size(array_distinct("numbers")).alias("n_numbers"),
        struct(
            array_min("numbers").alias("turn"), get("initials", 0).alias("initial")
        ).alias("opening"),
        struct(
            array_max("numbers").alias("turn"),
            element_at("initials", -1).alias("initial"),
        ).alias("closing"),
        array_join(lines, "\n").alias("transcript"),
    )
    previous_chunk_end = lag("closing").over(
        Window.partitionBy("conv_id").orderBy("stretch")
    )
    turn_span = F.max("closing.turn").cast("decimal(20)") - F.min("opening.turn") + 1
    num_distinct_turns = F.sum("n_numbers") - count_if(
        col("previous.turn") == col("opening.turn")
    )
    num_invalid_transitions = F.sum("illegal") + count_if(
        _is_invalid_transition(col("previous.initial"), col("opening.initial"))
    )
    report = (
        _with_running_checksum(chunk_stats)
        .withColumn("previous", previous_chunk_end)
        .groupBy("conv_id")
        .agg(
            when(turn_span.isNull(), 0)
            .otherwise(turn_span - num_distinct_turns)
            .try_cast("long")
            .alias("gaps"),
            *(F.sum(defect_type).alias(defect_type) for defect_type in DEFECT_TYPES),
            num_invalid_transitions.alias("illegal"),
            F.sum("cost").alias("cost"),
            array_join(
                sort_array(collect_list(struct("stretch", "audit")))["audit"], ""
            ).alias("audit"),
            max_by("checksum", "stretch").alias("repaired_sha256"),
        )
    )
    return report if expected is None else _add_missing_conversations(report, expected)


def _build_single_chunks(rows: DataFrame) -> DataFrame:
    is_duplicate = (
        row_number().over(
            Window.partitionBy("conversation", "role", "text").orderBy("turn")
        )
        > 1
    )
    classified_rows = rows.repartition("conversation").withColumns(
        {"fault": _classify_defect(is_duplicate), "stretch": expr("0L")}
    )
    boundary_columns = {
        "first": lit(turn_edits.START),
        "last": lit(None).cast("int"),
        "is_whole": lit(True),
    }
    return _collect_turns(
        classified_rows, col("fault").eqNullSafe(DUPLICATE)
    ).withColumns(boundary_columns)


def _split_into_chunks(
    rows: DataFrame, row_size: Column, stretch_bytes: int
) -> DataFrame:
    """Split oversized conversations into chunks and resolve their boundary states.

    The sort key includes a unique row id, so even a conversation of identical rows is spread across partitions.
    """

    @arrow_udf("array<array<long>>")
    def compute_transition_costs(turn_codes: pa.Array) -> pa.Array:
        return pa.array(
            map(turn_edits.crossings, turn_codes.to_pylist()),
            pa.list_(pa.list_(pa.int64())),
        )

    def resolve_boundaries(conversation_chunks: pa.Table) -> pa.Table:
        sorted_chunks = conversation_chunks.sort_by("stretch")
        start_states, end_states = zip(
            *turn_edits.resolve_boundary_states(sorted_chunks["crossings"].to_pylist())
        )
        states = {
            "first": pa.array(start_states, pa.int32()),
            "last": pa.array(end_states, pa.int32()),
        }
        return pa.table({name: sorted_chunks[name] for name in _CHUNK_KEYS} | states)

    rows_with_id = materialize(rows.withColumn("copy", monotonically_increasing_id()))
    ranked_rows = materialize(
        with_global_running_totals(
            rows_with_id,
            rows_with_id.columns,
            materialize,
            place=lit(1),
            filled=row_size,
        )
    )
    dedup_keys = ["conversation", "role", "digest"]
    hashed_rows = ranked_rows.withColumn("digest", unhex(sha2("text", 256)))
    classified_rows = skew_safe_join(
        hashed_rows,
        hashed_rows.groupBy(*dedup_keys).agg(F.min("place").alias("earliest")),
        dedup_keys,
    ).withColumns(
        {
            "fault": _classify_defect(col("place") > col("earliest")),
            "stretch": expr(f"filled div {stretch_bytes}"),
        }
    )
    chunks = materialize(_collect_turns(classified_rows, col("place")))
    transition_costs = chunks.select(
        *_CHUNK_KEYS, compute_transition_costs("marks").alias("crossings")
    )
    schema = (
        chunks.select(*_CHUNK_KEYS)
        .schema.add("first", "integer")
        .add("last", "integer")
    )
    boundary_states = transition_costs.groupBy("conversation").applyInArrow(
        resolve_boundaries, schema
    )
    return chunks.join(broadcast_if_small(boundary_states), _CHUNK_KEYS).withColumn(
        "is_whole", lit(False)
    )


def _classify_defect(is_duplicate: Column) -> Column:
    last_char = substring(rtrim("text", lit(_SPACE)), -1, 1)
    return (
        when(last_char == "", BLANK)
        .when(is_duplicate, DUPLICATE)
        .when(~last_char.isin(*".!?"), TRUNCATED)
    )


def _collect_turns(classified_rows: DataFrame, tiebreaker: Column) -> DataFrame:
    """Collect each chunk's sorted ``turns`` and encode them as ``marks``. ``tiebreaker`` orders identical rows."""

    def encode_turn(turn: Column) -> Column:
        initial = substring(turn["role"], 1, 1)
        role_code = when(initial.isin(*"sua"), initial).otherwise("x")
        code_if_valid = when(turn["fault"].isNull(), role_code)
        return code_if_valid.when(
            turn["fault"] == TRUNCATED, translate(role_code, "suax", "SUAX")
        ).otherwise(turn_edits.DOOMED)

    sorted_turns = sort_array(
        collect_list(struct("turn", "role", "text", tiebreaker.alias("copy"), "fault"))
    )
    chunks = classified_rows.groupBy(*_CHUNK_KEYS).agg(
        transform(sorted_turns, lambda turn: turn.dropFields("copy")).alias("turns")
    )
    return with_columns_evaluated_once(
        chunks, marks=array_join(transform("turns", encode_turn), "")
    )


def _repair_chunks(chunks: DataFrame) -> DataFrame:
    def plan_repair(turn_codes: str, start_state: int, end_state: int | None) -> tuple:
        edits = list(turn_edits.find_min_cost_edits(turn_codes, start_state, end_state))
        row_index = 0
        steps = []
        for edit in edits:
            if edit.letter != "D":
                steps.append((None if edit.letter == "I" else row_index, edit.role))
            row_index += edit.letter != "I"
        return (
            "".join(edit.letter for edit in edits),
            sum(edit.cost for edit in edits),
            steps,
        )

    @arrow_udf("audit string, cost long, steps array<struct<row:int, role:string>>")
    def plan_repairs(
        turn_codes: pa.Array, start_states: pa.Array, end_states: pa.Array
    ) -> pa.Array:
        steps_type = pa.list_(pa.struct({"row": pa.int32(), "role": pa.string()}))
        # Short conversations have few distinct turn patterns, so cache the plans within each batch.
        plans = map(
            cache(plan_repair),
            turn_codes.to_pylist(),
            start_states.to_pylist(),
            end_states.to_pylist(),
        )
        return pa.array(
            plans,
            pa.struct({"audit": pa.string(), "cost": pa.int64(), "steps": steps_type}),
        )

    def build_repaired_turn(step: Column) -> Column:
        source_turn = get("turns", step["row"])
        role = coalesce(step["role"], source_turn["role"])
        text = coalesce(source_turn["text"], lit(""))
        return struct(role.alias("role"), text.alias("text"))

    chunks_with_plan = chunks.withColumn("plan", plan_repairs("marks", "first", "last"))
    repaired = transform("plan.steps", build_repaired_turn).alias("repaired")
    return chunks_with_plan.select(
        "conversation.conv_id",
        "stretch",
        "is_whole",
        "turns",
        "plan.audit",
        "plan.cost",
        repaired,
    )


def _count_defects(defect_type: str) -> Column:
    return size(F.filter("turns.fault", lambda defect: defect == defect_type))


def _is_invalid_transition(previous_initial: Column, current_initial: Column) -> Column:
    return ~concat(previous_initial, current_initial).isin(VALID_ROLE_TRANSITIONS)


def _with_running_checksum(chunks: DataFrame) -> DataFrame:
    """Replace each chunk's ``transcript`` with the running ``checksum`` of its conversation.

    SHA-256 cannot be parallelised, so a single task hashes all chunks of an oversized conversation in order.
    """

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_conv_id = object()
        hasher = None
        separator = b""
        for batch in batches:
            checksums = []
            for conv_id, transcript in zip(
                batch["conv_id"].to_pylist(), batch["transcript"]
            ):
                if conv_id != current_conv_id:
                    current_conv_id = conv_id
                    hasher = hashlib.sha256()
                    separator = b""
                if transcript_bytes := transcript.as_buffer().to_pybytes():
                    hasher.update(separator + transcript_bytes)
                    separator = b"\n"
                checksums.append(hasher.hexdigest())
            yield batch.drop_columns("transcript").append_column(
                "checksum", pa.array(checksums, pa.string())
            )

    single_chunks = (
        chunks.where("is_whole")
        .withColumn("checksum", sha2("transcript", 256))
        .drop("transcript")
    )
    split_chunks = (
        chunks.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "stretch")
    )
    return single_chunks.unionByName(
        split_chunks.mapInArrow(compute_checksums, single_chunks.schema)
    )


def _add_missing_conversations(report: DataFrame, expected: DataFrame) -> DataFrame:
    expected_ids = expected.select(col("conv_id").alias("listed")).distinct()
    joined = report.join(expected_ids, col("conv_id").eqNullSafe(col("listed")), "full")
    defaults = dict.fromkeys(report.columns[1:], 0) | {
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    filled_columns = (
        when(isnull("audit"), value).otherwise(col(name)).alias(name)
        for name, value in defaults.items()
    )
    return joined.select(
        coalesce("conv_id", "listed").alias("conv_id"), *filled_columns
    )
