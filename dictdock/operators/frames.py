"""Helpers to create DataFrames from plan-time values, and to union and split DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_metadata_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of plan-time metadata, such as column lists. Spark knows its size when it plans joins."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def split_at_median(df: DataFrame, column: Column) -> list[DataFrame]:
    """Split ``df`` in two at the approximate median of a numeric ``column``. Rows with equal values stay together."""
    median = df.agg(percentile_approx(column, 0.5, 100)).first()[0]
    return [df.where(column <= median), df.where((column > median) | column.isNull())]
