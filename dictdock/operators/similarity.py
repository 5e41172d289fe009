"""An exact self-join of texts within two edits of each other.

Cut a text into three segments and two edits leave at least one of them intact, near its old position (Li et
al., "Pass-Join", 2011). So only texts that share a segment need comparing. Names share long stretches, though,
which makes some buckets huge. In those, the shared segment is cut out and the same argument is applied to
what is left, again and again, until every bucket has a small side. No candidate is ever dropped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    bit_xor,
    col,
    concat,
    count_if,
    expr,
    floor,
    inline,
    least,
    left,
    length,
    levenshtein,
    reverse,
    split,
    substr,
    substring,
    xxhash64,
    zip_with,
)

from dictdock.functions.columns import collection_literal, with_columns_evaluated_once
from dictdock.operators.frames import union
from dictdock.operators.skew import skew_safe_join
from dictdock.workspace import materialize

MAX_EDIT_DISTANCE = 2
SMALL_SIDE_THRESHOLD = 32

# Where each segment of a text can stand in a near text that is longer by 0, 1 or 2 characters. If the middle
# segment is the only intact one, there is exactly one edit on either side of it.
_SEGMENT_SHIFTS = [
    [(0, 0), (1, -1), (1, 0), (1, 1), (2, 0)],
    [(0, 0), (1, 0), (1, 1), (2, 1)],
    [(0, 0), (1, 1), (2, 2)],
]


def find_similar_pairs(
    texts: DataFrame, scope: Sequence[str], small_side: int = SMALL_SIDE_THRESHOLD
) -> DataFrame:
    """Each pair of different values of ``text`` in one ``scope`` once, as ``text_a``, ``text_b``, ``distance``."""
    roles = [{"is_probe": False, "extra": 0}] + [
        {"is_probe": True, "extra": n} for n in range(MAX_EDIT_DISTANCE + 1)
    ]
    sides = texts.select(*scope, "text").distinct()
    sides = sides.select(
        "*",
        inline(collection_literal(roles, "array<struct<is_probe:boolean, extra:int>>")),
    )
    size = length("text") - col("extra")
    entries = sides.where(size >= 0).withColumns(
        {"rest": col("text"), "bucket": xxhash64(*scope, size)}
    )

    settled = []
    while True:
        entries = materialize(_with_bucket_state(_split_buckets(entries), small_side))
        settled.append(entries.where("settled"))
        crowded = entries.where(~col("settled")).drop("settled")
        if crowded.isEmpty():
            break
        entries = materialize(_trim_common_affixes(crowded))

    candidates = union(settled)
    shorter = candidates.where(~col("is_probe")).selectExpr(
        *scope, "bucket", "text AS text_a", "rest AS rest_a"
    )
    longer = candidates.where("is_probe").selectExpr(
        *scope, "bucket", "extra", "text AS text_b", "rest AS rest_b"
    )
    is_near = expr(
        f"(extra > 0 OR text_a < text_b) AND levenshtein(rest_a, rest_b, {MAX_EDIT_DISTANCE}) >= 0"
    )
    pairs = (
        shorter.join(longer, [*scope, "bucket"])
        .where(is_near)
        .select(*scope, "text_a", "text_b")
        .distinct()
    )
    return with_columns_evaluated_once(
        pairs, distance=levenshtein("text_a", "text_b", MAX_EDIT_DISTANCE)
    ).where("distance > 0")


def _trim_common_affixes(entries: DataFrame) -> DataFrame:
    """Cut off the start and end that a whole bucket shares, and merge buckets that hold the same texts."""

    def shared_length(texts: Column) -> Column:
        # What the least and the greatest text begin with, all texts begin with.
        differs = zip_with(
            split(F.min(texts), ""),
            split(F.max(texts), ""),
            lambda a, b: ~a.eqNullSafe(b),
        )
        return array_position(array_append(differs, True), True).cast("int") - 1

    buckets = entries.groupBy("bucket").agg(
        shared_length(col("rest")).alias("head"),
        shared_length(reverse("rest")).alias("tail"),
        F.min(length("rest")).alias("shortest"),
    )
    middle = expr(
        "substring(rest, head + 1, length(rest) - least(head + tail, shortest))"
    )
    trimmed = (
        skew_safe_join(entries, buckets, ["bucket"])
        .withColumn("rest", middle)
        .select(*entries.columns)
        .distinct()
    )
    members = (name for name in entries.columns if name != "bucket")
    contents = trimmed.groupBy("bucket").agg(
        bit_xor(xxhash64(*members)).alias("contents")
    )
    return (
        skew_safe_join(trimmed, contents, ["bucket"])
        .drop("bucket")
        .withColumnRenamed("contents", "bucket")
        .distinct()
    )


def _split_buckets(entries: DataFrame) -> DataFrame:
    """Move each entry into the finer buckets of its segments and cut the segment out of its ``rest``."""
    shifts = [
        [{"segment": segment, "shift": shift} for segment, shift in options]
        for options in _SEGMENT_SHIFTS
    ]
    options = collection_literal(
        shifts, "array<array<struct<segment:int, shift:int>>>"
    )[col("extra")]
    placed = entries.select("*", inline(options)).where("is_probe OR shift = 0")
    size = length("rest") - col("extra")
    begin, end = (
        floor(size * (col("segment") + n) / 3).cast("int") + col("shift")
        for n in (0, 1)
    )
    moved = placed.where((begin >= 0) & (end <= length("rest"))).withColumns(
        {
            "bucket": xxhash64(
                "bucket", "segment", substring("rest", begin + 1, end - begin)
            ),
            "rest": concat(left("rest", begin), substr("rest", end + 1)),
        }
    )
    return moved.drop("segment", "shift")


def _with_bucket_state(entries: DataFrame, small_side: int) -> DataFrame:
    """Leave out buckets that can hold no pair, and mark as ``settled`` those that are ready to be joined.

    That includes a bucket with at most two characters left to differ in: its pairs are the result itself.
    """
    buckets = entries.groupBy("bucket").agg(
        least(count_if("is_probe"), count_if(~col("is_probe"))).alias("side"),
        (F.min("text") != F.max("text")).alias("mixed"),
        F.min(length("rest")).alias("left"),
    )
    settled = (col("side") <= small_side) | (col("left") <= MAX_EDIT_DISTANCE)
    states = buckets.where("side > 0 AND mixed").select(
        "bucket", settled.alias("settled")
    )
    return skew_safe_join(entries, states, ["bucket"], "inner")
