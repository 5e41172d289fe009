"""Time-partitioned history of a stream's rows, so that each micro-batch reads only the partitions it needs.

The ``time`` column holds microseconds since the Unix epoch, and days are UTC epoch days. Rows with a null ``time``
are stored but never match a day filter.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, floor, lit
from pyspark.sql.types import StructType

from dictdock.storage import exists, qualify_path

_MICROS_PER_DAY = 86_400_000_000
_EPOCH_DAY_EXPR = f"((time - pmod(time, {_MICROS_PER_DAY})) div {_MICROS_PER_DAY})"


class HistoryTable:
    """A table partitioned by spans of ``span_days`` days, then by micro-batch.

    A retried micro-batch overwrites its previous attempt, so the table is consistent whenever ``add`` returns.
    """

    def __init__(self, spark: SparkSession, path: str, span_days: int = 28):
        self.spark = spark
        self.uri = qualify_path(spark, path)
        self.span_days = span_days

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Rebalancing coalesces small partitions and splits skewed ones."""
        partitioned = df.withColumns(
            {
                "span": floor(expr(_EPOCH_DAY_EXPR) / self.span_days),
                "batch": lit(batch_id),
            }
        )
        writer = partitioned.hint("rebalance", "span").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("span", "batch").parquet(self.uri, "overwrite")

    def read(self, days: Collection[int], schema: StructType) -> DataFrame:
        """Read the rows for the given days, listing only the partitions that cover them."""
        partition_uris = (
            f"{self.uri}/span={span}"
            for span in sorted({day // self.span_days for day in days})
        )
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*filter(exists, partition_uris)).where(is_on_days(days))


def collect_distinct_days(df: DataFrame) -> set[int]:
    """Collect the distinct epoch days in ``df``. The result size is bounded by the date range, not the row count."""
    return {
        day
        for (day,) in df.select(expr(_EPOCH_DAY_EXPR).alias("day"))
        .dropna()
        .distinct()
        .collect()
    }


def expand_days(days: Collection[int], margin_days: int) -> set[int]:
    """Return all days within ``margin_days`` of any of the given days."""
    return {
        day + offset for day in days for offset in range(-margin_days, margin_days + 1)
    }


def is_on_days(days: Collection[int]) -> Column:
    """Return a predicate that matches rows whose ``time`` falls on one of the given days."""
    return (
        expr(f"{_EPOCH_DAY_EXPR} IN ({', '.join(f'{day}L' for day in sorted(days))})")
        if days
        else lit(False)
    )
