"""Predict the typical amount of a claim line, so new lines can be assessed even without a listed tariff.

An amount is a unit price times a quantity, and prices are set per provider and service. The model is therefore a
lookup table of median unit prices at several levels of granularity, and each line uses the most specific match.
Medians are robust to mistyped amounts, and a table scales to any number of providers and services.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exp,
    greatest,
    lit,
    log,
    percentile,
    posexplode,
)

from dictdock.functions.columns import with_columns_evaluated_once
from dictdock.functions.values import read_as
from dictdock.operators.claims import amount, normalize_codes
from dictdock.operators.skew import skew_safe_join
from dictdock.sinks.stores import publish
from dictdock.sources.tables import read_for_parsing
from dictdock.workspace import resolve_output_folder

TRAINING_CUTOFF = datetime(2025, 7, 1, tzinfo=UTC)

# Grouping columns, from the most specific level to the global fallback.
FALLBACK_LEVELS = [["sender_id", "code_lpu", "code_usl"], ["code_usl"], ["usl_ok"], []]

# Prices are binned in steps of 0.01%, so even the largest group's exact median needs little memory.
_STEPS_PER_LOG_UNIT = 10_000


def train(lines: DataFrame) -> DataFrame:
    """Compute the median ``unit_price`` per ``level`` and ``group`` from lines with a positive ``amount``."""
    price_bin = F.round(log(col("amount") / _quantity()) * _STEPS_PER_LOG_UNIT).cast(
        "int"
    )
    binned_lines = _with_features(lines).withColumn("step", price_bin)
    groups = posexplode(array(*map(_group_key, FALLBACK_LEVELS))).alias(
        "level", "group"
    )
    histograms = (
        binned_lines.select("step", groups)
        .dropna()
        .groupBy("level", "group", "step")
        .count()
    )
    median = percentile("step", 0.5, col("count"))
    return histograms.groupBy("level", "group").agg(
        exp(median / _STEPS_PER_LOG_UNIT).alias("unit_price")
    )


def predict(model: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each line's ``predicted`` amount, which is null only if the model is empty."""
    priced_lines = _with_features(lines)
    for level, inputs in enumerate(FALLBACK_LEVELS):
        prices = model.where(col("level") == level).select(
            "group", col("unit_price").alias(f"price{level}")
        )
        if inputs:
            priced_lines = skew_safe_join(
                priced_lines.withColumn("group", _group_key(inputs)), prices, ["group"]
            )
        else:
            priced_lines = priced_lines.withColumn(
                f"price{level}", prices.drop("group").scalar()
            )
    unit_price = coalesce(*(f"price{level}" for level in range(len(FALLBACK_LEVELS))))
    return priced_lines.select(
        *lines.columns, (unit_price * _quantity()).alias("predicted")
    )


def claim_cost_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trained_until: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on lines received before ``trained_until``, save the model table to ``output``, and score the rest."""
    lines = with_columns_evaluated_once(
        read_for_parsing(spark, data_dir, "claim_services"), amount=amount()
    ).where("amount > 0")
    is_training = col("received_at") < trained_until
    model = publish(
        train(lines.where(is_training)),
        resolve_output_folder(spark, "cost-model", output),
        ["level"],
    )
    return predict(model, lines.where(~is_training)).select(
        "line_id", "amount", "predicted"
    )


def _with_features(lines: DataFrame) -> DataFrame:
    return normalize_codes(lines, "code_lpu", "code_usl", "usl_ok")


def _group_key(inputs: list[str]) -> Column:
    """Concatenate the ``inputs`` columns into a composite key, which is null if any of them is blank."""
    return concat(
        lit(""), *(concat(col(name).cast("string"), lit("\0")) for name in inputs)
    )


def _quantity() -> Column:
    """Parse a line's quantity, defaulting to 1 if it is unparsable or not positive."""
    return greatest(read_as("kol_usl", "decimal(6,0)").cast("double"), lit(1.0))
