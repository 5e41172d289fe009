"""Tests that cached column expressions are equivalent to newly built ones."""

from pyspark.sql.functions import lit

from dictdock.functions.values import read_as


def test_name_based_expression_is_cached_and_reusable_across_dataframes(spark):
    assert read_as("text", "int") is read_as("text", "int")
    for text, expected in [(" 7", 7), ("x", None)]:
        df = spark.range(1).select(lit(text).alias("text"))
        assert tuple(
            df.select(read_as("text", "int"), read_as(df["text"], "int")).first()
        ) == (expected, expected)
