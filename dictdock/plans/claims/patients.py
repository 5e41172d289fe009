"""Identity resolution and distinct patient counts for the claims registry."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    substring,
)

from dictdock.functions.text import normalize_identifier, matches
from dictdock.operators.graphs import connected_components
from dictdock.operators.skew import skew_safe_join
from dictdock.sources.tables import read_for_parsing
from dictdock.workspace import materialize

SKETCH_BITS = 13


def patient_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve patient rows to persons by transitively linking shared policy and social insurance numbers.

    Graph nodes are policies rather than rows, linked when they share a social insurance number. The graph
    therefore contains only reissued policies, and a number that appears on millions of rows is a single node.
    """
    patients = read_for_parsing(spark, data_dir, "claim_patients")
    identifiers = patients.select(
        "row_id",
        normalize_identifier("enp").alias("policy"),
        normalize_identifier("snils").alias("social"),
    )
    min_policies = (
        identifiers.dropna()
        .groupBy("social")
        .agg(F.min("policy").alias("least_policy"))
    )
    identifiers = materialize(skew_safe_join(identifiers, min_policies, ["social"]))
    components = connected_components(
        identifiers.select(col("policy").alias("a"), col("least_policy").alias("b"))
    )

    row_components = skew_safe_join(
        identifiers.withColumn("node", coalesce("policy", "least_policy")),
        components,
        ["node"],
    )
    fallback_key = coalesce(
        concat(lit("social "), "social"), concat(lit("row "), "row_id")
    )
    members = row_components.select(
        "row_id", "policy", coalesce("component", "node", fallback_key).alias("person")
    )
    persons = members.groupBy("person").agg(
        F.min("row_id").alias("person_id"),
        count("*").alias("person_rows"),
        count_distinct("policy").alias("policies"),
    )
    return skew_safe_join(members, persons, ["person"]).drop("person", "policy")


def approx_patients_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sender's distinct policy holders per month and over the trailing twelve months.

    A single pass builds one HyperLogLog sketch per month; each yearly estimate unions up to twelve sketches.
    """
    patients = read_for_parsing(spark, data_dir, "claim_patients").where(
        matches("ot_per", "(0[1-9]|1[0-2])[0-9]{2}")
    )
    insured_patients = patients.select(
        "sender_id", "ot_per", normalize_identifier("enp").alias("policy")
    ).dropna()
    monthly_sketches = insured_patients.groupBy("sender_id", "ot_per").agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("policy", SKETCH_BITS).alias("sketch"),
    )
    month_number = substring("ot_per", 3, 2).cast("int") * 12 + substring(
        "ot_per", 1, 2
    ).cast("int")
    trailing_year = (
        Window.partitionBy("sender_id").orderBy(month_number).rangeBetween(-11, 0)
    )
    return monthly_sketches.select(
        "sender_id",
        "ot_per",
        "n_rows",
        hll_sketch_estimate("sketch").alias("month_estimate"),
        hll_sketch_estimate(hll_union_agg("sketch").over(trailing_year)).alias(
            "year_estimate"
        ),
    )
