"""Compute running totals within an array or across any number of rows, using only built-in functions."""

from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    log2,
    sequence,
    shiftright,
    size,
    spark_partition_id,
    struct,
    transform,
    when,
)

from dictdock.functions.columns import let
from dictdock.llm.scratch import Keep


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute an array's inclusive prefix scan in O(log n) passes; appending element by element would be quadratic."""

    def scan_step(totals: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            totals,
            lambda x, i: when(i < stride, x).otherwise(combine(totals[i - stride], x)),
        )

    def build_steps(array: Column) -> Column:
        return sequence(lit(0), floor(log2(greatest(size(array), lit(1)))))

    return let(values, lambda array: aggregate(build_steps(array), array, scan_step))


def hash_range_partition(rows: DataFrame, hash_col: Column) -> Column:
    """Bucket signed 64-bit hashes into ascending equal-width ranges, at least one per shuffle partition."""
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return shiftright(hash_col, 64 - n_partitions.bit_length())


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    part: Column,
    order: Sequence[Column | str],
    **values: Column
) -> DataFrame:
    """Add an inclusive per-key running total for each entry in ``values``, named after its keyword.

    ``part`` splits each key into buckets and must be non-decreasing in ``order``. Each bucket is sorted independently
    and offset by the total of the preceding buckets, so even a fully skewed key is spread across many tasks. Null is
    treated as a regular key.
    """
    bucket = struct(*keys, part.alias("_part"))
    offset_window = Window.partitionBy(
        struct(lit(0), *(col("_cell")[key] for key in keys))
    ).orderBy("_cell._part")
    offset_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(bucket.alias("_cell")).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offset_cols = [
        coalesce(F.sum(name).over(offset_window), lit(0)).alias(name) for name in values
    ]
    offsets = totals.select("_cell", struct(*offset_cols).alias("_carried"))

    bucket_window = (
        Window.partitionBy("_cell")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = rows.drop("_carried").withColumn("_cell", bucket).join(offsets, "_cell")
    running_totals = {
        name: col("_carried")[name] + F.sum(value).over(bucket_window)
        for name, value in values.items()
    }
    return joined.withColumns(running_totals).drop("_cell", "_carried")


def with_global_running_totals(
    rows: DataFrame, order: Sequence[Column | str], checkpoint: Keep, **values: Column
) -> DataFrame:
    """Apply ``with_running_totals`` to all rows in one global order, using range partitioning.

    Spark resamples range boundaries each time a plan runs, so the range assignments are checkpointed before use.
    """
    partitioned = checkpoint(
        rows.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    return with_running_totals(partitioned, [], col("_range"), order, **values).drop(
        "_range"
    )
