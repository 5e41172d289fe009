"""Joins and per-key ordering that tolerate data skew, where one key has a large share of all rows."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    getbit,
    lag,
    lit,
    max_by,
    pmod,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from dictdock.functions.columns import collection_literal
from dictdock.workspace import materialize, run_with_observation

MAX_BROADCAST_ROWS = 500_000

_ROWS_PER_SALT = 2000
_NUM_BUCKETS = 1024
_HASH_JOIN_THRESHOLD_CONF = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"


def skew_safe_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    when: Column | None = None,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a lookup ``table`` with few rows per key.

    No broadcast is forced: Spark broadcasts the table only if its measured size is small. Otherwise, adaptive query
    execution (AQE) splits skewed partitions across tasks. AQE does so only if both sides come directly from a
    shuffle that no later step reuses, which is not the case when the table was just aggregated by the same keys.
    Joining on a struct of the keys guarantees both conditions. Null join keys never match, and rows that have one
    are salted by their first id column so that they do not all land in one partition.
    """
    keys_not_null = reduce(and_, (col(name).isNotNull() for name in keys))
    id_columns = [
        name
        for name, data_type in rows.dtypes
        if data_type == "bigint" and name not in keys
    ][:1]
    salt = (
        F.when(keys_not_null, 0).otherwise(F.hash(*id_columns))
        if id_columns and how in ("left", "left_anti")
        else lit(0)
    )
    key = struct(*keys, lit(0).alias("_spread")).alias("_key")
    keyed_table = table.select(
        key, *(name for name in table.columns if name not in keys)
    )
    condition = (struct(*keys, salt.alias("_spread")) == col("_key")) & keys_not_null
    return rows.join(
        keyed_table, condition if when is None else condition & when, how
    ).drop("_key")


@contextmanager
def hashed_lookups(spark: SparkSession) -> Iterator[None]:
    """Let ``skew_safe_join`` use a shuffled hash join, which avoids a sort, for actions run in this context.

    AQE uses a hash join only if every partition of the table is within the advisory size, and falls back to a
    sort-merge join otherwise. Unlike a join hint, this still allows a small table to be broadcast.
    """
    if spark.conf.get(_HASH_JOIN_THRESHOLD_CONF, None) is not None:
        yield
        return
    spark.conf.set(
        _HASH_JOIN_THRESHOLD_CONF,
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes"),
    )
    try:
        yield
    finally:
        spark.conf.unset(_HASH_JOIN_THRESHOLD_CONF)


def broadcast_if_small(summary: DataFrame) -> DataFrame:
    """Materialize a narrow aggregate of a large table, adding a broadcast hint if its row count is small enough.

    Spark estimates an aggregate to be about as large as its input, and gets the actual size only after it has started
    shuffling the other side of the join. A larger aggregate is shuffled, as in any ``skew_safe_join``.
    """
    summary, row_count = run_with_observation(summary, materialize, count("*"))
    return broadcast(summary) if row_count <= MAX_BROADCAST_ROWS else summary


def fan_out(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], id_column: str, when: Column
) -> DataFrame:
    """Run a salted inner join in which each row matches many rows of a much smaller table.

    The cost is driven by the output size, which AQE ignores. Each key therefore gets a number of salts proportional
    to its row count: its rows are salted by id, and its rows in ``table`` are replicated for each salt.
    """
    rows = materialize(rows)
    salt_counts = broadcast_if_small(
        rows.groupBy(*keys).agg(ceil(count("*") / _ROWS_PER_SALT).alias("_salts"))
    )
    salted = skew_safe_join(rows, salt_counts, keys, "inner").withColumn(
        "_salt", pmod(xxhash64(id_column), "_salts")
    )
    replicated = skew_safe_join(table, salt_counts, keys, "inner").withColumn(
        "_salt", expr("explode(sequence(0L, _salts - 1))")
    )
    join_keys = [*keys, "_salt"]
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted, replicated = (
        repartition_for_parallelism(df.drop("_salts"), *join_keys, tasks=tasks)
        for df in (salted, replicated)
    )
    return salted.join(replicated, join_keys).where(when).drop("_salt")


def repartition_for_parallelism(
    rows: DataFrame, *columns: str, tasks: int = 0
) -> DataFrame:
    """Repartition small but expensive-to-process rows that Spark would otherwise pack into very few tasks.

    The partition count is at least ``tasks`` and at least the number of cores. With dynamic allocation, which may
    add cores later, it is also at least the number of shuffle partitions.
    """
    spark = rows.sparkSession
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        tasks = max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return rows.repartition(max(tasks, spark.sparkContext.defaultParallelism), *columns)


def repartition_by_weight(
    rows: DataFrame, key: str, weight: Column, max_weight: int, min_partitions: int = 1
) -> DataFrame:
    """Balance partitions by ``weight``, so that none exceeds ``max_weight`` when its last row is excluded.

    Rows are hashed by ``key`` into a fixed number of ordered buckets, so only bucket totals are collected to the driver.
    """
    bucket = pmod(xxhash64(key), lit(_NUM_BUCKETS)).cast("int")
    bucket_weights = dict(rows.groupBy(bucket).agg(F.sum(weight)).collect())
    *offsets, total_weight = accumulate(
        (bucket_weights.get(bucket_id, 0) for bucket_id in range(_NUM_BUCKETS)),
        initial=0,
    )
    num_partitions = max(-(-total_weight // max_weight), min_partitions)
    running_weight = F.sum(weight).over(
        Window.partitionBy(bucket)
        .orderBy(key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = rows.withColumn(
        "_start",
        collection_literal(offsets, "array<bigint>")[bucket] + running_weight - weight,
    )
    return with_offsets.repartitionById(
        num_partitions,
        expr(f"int(_start div {-(-total_weight // num_partitions) or 1})"),
    ).drop("_start")


def split_by_key_bitmap(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible key matches in ``table`` and definite non-matches.

    Only a fixed-size bitmap of the table's key hashes is broadcast.
    """
    bit_index = pmod(xxhash64(*keys), lit(64 * MAX_BROADCAST_ROWS))
    word_index = shiftright(bit_index, 6)
    bit_offset = (bit_index % 64).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_offset)
    bitmap = table.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    probed = rows.join(broadcast(bitmap), word_index == col("_word"), "left")
    is_set = getbit(coalesce("_bits", lit(0)), bit_offset) == 1
    return probed.where(is_set).drop("_word", "_bits"), probed.where(~is_set).drop(
        "_word", "_bits"
    )


def anti_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], when: Column | None = None
) -> DataFrame:
    """Anti join rows that are costly to shuffle. If the narrow table is too large to broadcast, prefilter by bitmap."""
    table_head = table.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if table_head.num_rows <= MAX_BROADCAST_ROWS:
        return skew_safe_join(
            rows,
            broadcast(rows.sparkSession.createDataFrame(table_head)),
            keys,
            "left_anti",
            when,
        )
    table = materialize(table)
    candidates, unmatched = split_by_key_bitmap(rows, table, keys)
    return unmatched.unionByName(
        skew_safe_join(candidates, table, keys, "left_anti", when)
    )


def semi_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose keys are in ``table``. As in ``anti_join``, very few unmatched rows are shuffled."""
    table, row_count = run_with_observation(
        table.select(*keys), materialize, count("*")
    )
    if row_count <= MAX_BROADCAST_ROWS:
        return skew_safe_join(rows, broadcast(table), keys, "left_semi")
    return skew_safe_join(
        split_by_key_bitmap(rows, table, keys)[0], table, keys, "left_semi"
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows for each key.

    Spark applies this limit within every input partition before it shuffles, so a hot key sends at most
    ``n`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_rank", rank).where(col("_rank") <= n).drop("_rank")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key when sorted by ``order``, with nulls sorting lowest."""
    return first_per_key(rows, keys, [desc(name) for name in order])


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column
) -> DataFrame:
    """Add ``previous``, the ``value`` of the preceding row for the same key. ``order`` must have no ties.

    A plain ``lag`` would sort a hot key in one task. Instead, rows are evenly range-partitioned, and a key's
    first row in each partition takes its value from an aggregate with one row per key and partition.
    """
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*keys, "_range"]
    last_values = partitioned.groupBy(*range_keys).agg(
        max_by(value, struct(*order)).alias("_last")
    )
    boundary_values = last_values.withColumn(
        "_last", lag("_last").over(Window.partitionBy(*keys).orderBy("_range"))
    )
    window = Window.partitionBy(*range_keys).orderBy(*order)
    previous = F.when(row_number().over(window) == 1, col("_last")).otherwise(
        lag(value).over(window)
    )
    return (
        partitioned.join(boundary_values, range_keys)
        .withColumn("previous", previous)
        .drop("_range", "_last")
    )
