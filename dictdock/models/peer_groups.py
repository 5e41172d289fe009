"""Cluster providers into peer groups by their mix of care settings, for like-for-like comparisons."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    lit,
    transform,
    zip_with,
)

from dictdock.functions.columns import collection_literal
from dictdock.operators.claims import normalize_codes
from dictdock.sources.tables import read_table
from dictdock.workspace import materialize, run_concurrently

# Inpatient, day care, outpatient and ambulance.
SETTINGS = ["1", "2", "3", "4"]
MIN_LINES = 10
NUM_PEER_GROUPS = 4
NUM_KMEANS_RUNS = 3

_MIXES_PER_TASK = 200_000


def compute_setting_shares(lines: DataFrame) -> DataFrame:
    """Compute the line count and each care setting's share for providers with at least ``MIN_LINES`` lines."""
    valid_lines = (
        normalize_codes(lines, "code_lpu", "usl_ok")
        .dropna(subset="code_lpu")
        .where(col("usl_ok").isin(SETTINGS))
    )
    shares = (count_if(col("usl_ok") == setting) / count("*") for setting in SETTINGS)
    providers = valid_lines.groupBy("sender_id", "code_lpu").agg(
        count("*").alias("n_lines"), array(*shares).alias("mix")
    )
    return providers.where(col("n_lines") >= MIN_LINES)


def fit_centres(providers: DataFrame) -> list[list[float]]:
    """Return the cluster centres from the best of several k-means runs, sorted so that group numbers are stable."""
    mix_counts = materialize(providers.groupBy("mix").count())
    num_mixes = mix_counts.count()
    if num_mixes <= NUM_PEER_GROUPS:
        return sorted(row.mix for row in mix_counts.take(NUM_PEER_GROUPS))
    # K-means initialization samples by position, so reproducibility requires fixed partitioning and row order.
    sorted_mixes = mix_counts.repartition(
        num_mixes // _MIXES_PER_TASK + 1, "mix"
    ).sortWithinPartitions("mix")
    features = materialize(
        sorted_mixes.withColumn("features", array_to_vector(col("mix")))
    )
    estimators = (
        KMeans(weightCol="count", k=NUM_PEER_GROUPS, maxIter=50, seed=seed)
        for seed in range(NUM_KMEANS_RUNS)
    )
    models = run_concurrently(
        providers.sparkSession,
        (partial(estimator.fit, features) for estimator in estimators),
    )
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )
    return sorted(centre.tolist() for centre in best_model.clusterCenters())


def nearest_centre(mix: Column | str, centres: list[list[float]]) -> Column:
    """Return the zero-based index of the cluster centre nearest to ``mix``."""

    def squared_distance(centre: Column) -> Column:
        squared_diffs = zip_with(mix, centre, lambda share, mean: (share - mean) ** 2)
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    distances = transform(
        collection_literal(centres, "array<array<double>>"), squared_distance
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def provider_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the providers that billed at least ten lines into four peer groups."""
    providers = materialize(
        compute_setting_shares(read_table(spark, data_dir, "claim_services"))
    )
    return providers.withColumn(
        "peer_group", nearest_centre("mix", fit_centres(providers))
    )
