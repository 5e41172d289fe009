"""Cost and frequency reports on billed claims."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    expr,
    get,
    grouping_id,
    lit,
    percentile_approx,
    substring,
    when,
)

from dictdock.functions.columns import with_columns_evaluated_once
from dictdock.functions.text import non_blank
from dictdock.functions.values import read_as
from dictdock.operators.claims import (
    amount,
    normalize_diagnosis_code,
    total,
    normalize_codes,
)
from dictdock.operators.graphs import subtree_totals
from dictdock.operators.releases import filter_latest_release
from dictdock.operators.skew import skew_safe_join
from dictdock.sources.tables import read_for_parsing, read_table
from dictdock.workspace import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 2000
FREQUENT_ONE_IN = 500


def claim_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up lines, amounts and providers by year, care setting and diagnosis class, with subtotals and a grand total."""
    diagnosis_classes = (
        read_table(spark, data_dir, "diagnoses")
        .groupBy(normalize_diagnosis_code("mkb").alias("diagnosis"))
        .agg(F.min(non_blank("klass")).alias("klass"))
    )
    lines = normalize_codes(
        read_for_parsing(spark, data_dir, "claim_services"), "code_lpu"
    ).select(
        substring(read_as("date_out", "date").cast("string"), 1, 4).alias(
            "service_year"
        ),
        non_blank("usl_ok").alias("setting"),
        normalize_diagnosis_code("mkb1").alias("diagnosis"),
        "sender_id",
        "code_lpu",
        amount(),
    )
    dimensions = ["service_year", "setting", "klass"]
    # Pre-aggregate by provider so the four rollup levels do not quadruple the claim lines.
    provider_totals = (
        skew_safe_join(lines, diagnosis_classes, ["diagnosis"])
        .fillna("unknown", dimensions)
        .groupBy(*dimensions, "sender_id", "code_lpu")
        .agg(count("*").alias("lines"), F.sum("amount").alias("amount"))
    )
    # Add a zero-count row so the grand total is present even for empty input.
    placeholder = spark.range(1).select(lit(0).alias("lines"))
    rollup = (
        provider_totals.unionByName(placeholder, allowMissingColumns=True)
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("level"),
            F.sum("lines").alias("n_lines"),
            total("amount").alias("amount"),
            count_distinct("sender_id", "code_lpu").alias("n_providers"),
        )
    )
    report = rollup.where("n_lines > 0 OR level = 0").fillna("all", dimensions)
    return report.select("level", *dimensions, "n_lines", "amount", "n_providers")


def provider_group_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claims up the current provider hierarchy, so that each organisation includes all its branches."""
    latest_providers = filter_latest_release(read_table(spark, data_dir, "providers"))
    raw_edges = latest_providers.select(
        "sender_id",
        non_blank("code_lpu").alias("node"),
        non_blank("code_ur").alias("parent"),
    )
    edges = materialize(raw_edges.dropna(subset="node").distinct())
    valid_parents = edges.select(
        "sender_id", col("node").alias("parent"), lit(True).alias("is_listed")
    ).distinct()
    parent = F.min(when(expr("is_listed AND parent != node"), col("parent"))).alias(
        "parent"
    )
    providers = (
        skew_safe_join(edges, valid_parents, ["sender_id", "parent"])
        .groupBy("sender_id", "node")
        .agg(parent)
    )

    claim_totals = (
        read_for_parsing(spark, data_dir, "claim_services")
        .groupBy("sender_id", non_blank("code_lpu").alias("node"))
        .agg(count("*").alias("lines"), F.sum(amount()).alias("amount"))
    )
    nodes = materialize(
        providers.join(claim_totals, ["sender_id", "node"], "left")
        .fillna(0)
        .withColumn("members", lit(1))
    )
    group_totals = subtree_totals(nodes, ["sender_id"], ["members", "lines", "amount"])
    direct_counts = nodes.select(
        "sender_id",
        "node",
        col("parent").alias("parent_code"),
        col("lines").alias("own_lines"),
    )
    return direct_counts.join(group_totals, ["sender_id", "node"]).select(
        "sender_id",
        col("node").alias("code_lpu"),
        "parent_code",
        "members",
        "own_lines",
        col("lines").alias("group_lines"),
        col("amount").cast("decimal(20,2)").alias("group_amount"),
    )


def approx_claim_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of billed amounts per service, with at most 0.05% rank error."""
    lines = normalize_codes(
        read_for_parsing(spark, data_dir, "claim_services"), "code_usl"
    )
    billed_lines = with_columns_evaluated_once(lines, amount=amount()).dropna(
        subset=["code_usl", "amount"]
    )
    service_stats = billed_lines.groupBy("code_usl").agg(
        count("*").alias("n_lines"),
        percentile_approx("amount", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantiles = (get("quantiles", i).alias(name) for i, name in enumerate(QUANTILES))
    return service_stats.select("code_usl", "n_lines", *quantiles)


def frequent_diagnosis_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diagnosis and service pairs that occur on at least one line in 500, with exact counts."""
    lines = read_for_parsing(spark, data_dir, "claim_services")
    pairs = lines.select(
        normalize_diagnosis_code("mkb1").alias("diagnosis"),
        non_blank("code_usl").alias("code_usl"),
    ).dropna()
    counts = materialize(
        pairs.groupBy("diagnosis", "code_usl").agg(count("*").alias("lines_estimate"))
    )
    counts_with_total = counts.withColumn(
        "total_lines", counts.agg(F.sum("lines_estimate")).scalar()
    )
    return counts_with_total.where(
        col("lines_estimate") * FREQUENT_ONE_IN >= col("total_lines")
    )
