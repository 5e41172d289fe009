"""Reload jobs in which a delivered package replaces all data stored under its key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from dictdock.operators import audit, deliveries, screening
from dictdock.operators.deliveries import PACKAGE_KEY
from dictdock.operators.skew import skew_safe_join, anti_join
from dictdock.sinks.dictionary_store import (
    STORE_KEY,
    DictionaryStore,
    read_stamped_records,
    stamp_selected_members,
)
from dictdock.sinks.stores import ReplaceTable
from dictdock.sources.sizes import read_by_file_size
from dictdock.sources.tables import read_table
from dictdock.sources.xsd import Schemas, read_schemas
from dictdock.workspace import materialize, resolve_output_folder, staged


def reload_manifest(store: ReplaceTable, packages: DataFrame, schemas: Schemas) -> None:
    """Replace each key's manifest rows with those of its latest package. A package with no rows replaces nothing."""
    members = screening.screen_packages(deliveries.standing(packages), schemas)
    store.replace(audit.manifest(members, ["sender_id"]))


def replace_packages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the delivered packages to a stored manifest, seeded from ``manifest_store``, and return all its rows."""
    store = ReplaceTable(
        spark, resolve_output_folder(spark, "manifest-store", output), PACKAGE_KEY
    )
    if not store.versions.exists():
        store.replace(read_table(spark, data_dir, "manifest_store"))
    reload_manifest(
        store, read_table(spark, data_dir, "packages"), read_schemas(spark, data_dir)
    )
    return store.read()


def reload_dictionary_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each key's first package, apply the re-sends, and count each table's records before and after.

    A table that is missing from a re-send, or fails conversion, ends up empty.
    """
    packages = read_table(spark, data_dir, "packages")
    schemas = read_schemas(spark, data_dir)
    store = DictionaryStore(spark, resolve_output_folder(spark, "dictionaries", output))

    def load_and_snapshot(batch: DataFrame, metric_name: str) -> DataFrame:
        """Load ``batch`` and return all stored packages, tagged with the metric that their records count towards."""
        with staged(screening.select_members_for_load(batch, schemas)) as members:
            store.load(members, schemas)
        return materialize(store.packages()).withColumn("figure", lit(metric_name))

    before = load_and_snapshot(
        deliveries.get_earliest_packages(packages), "rows_before"
    )
    first_delivery_ids = before.select("delivery_id")
    after = load_and_snapshot(
        anti_join(deliveries.standing(packages), first_delivery_ids, ["delivery_id"]),
        "rows_after",
    )
    resent = after.join(first_delivery_ids, "delivery_id", "left_anti")

    # Loads never overwrite earlier loads, so a single scan of the store can read both snapshots.
    snapshots = before.union(after)
    join_keys = [*STORE_KEY, "rows_load"]
    row_counts = skew_safe_join(
        store.counts(snapshots),
        snapshots.select(*join_keys, "figure"),
        join_keys,
        "inner",
    )
    delivered_tables = snapshots.select(
        *STORE_KEY, explode("tables").alias("table_name")
    )
    grouped_counts = (
        row_counts.unionByName(delivered_tables, allowMissingColumns=True)
        .fillna(0)
        .groupBy(*STORE_KEY, "table_name")
    )
    metric_exprs = {
        name: when(col("figure") == name, col("n_rows"))
        for name in ("rows_before", "rows_after")
    }
    totals = grouped_counts.agg(
        *(F.sum(expr.otherwise(0)).alias(name) for name, expr in metric_exprs.items())
    )
    return skew_safe_join(
        totals, resent.select(*STORE_KEY, lit(True).alias("reloaded")), STORE_KEY
    ).fillna(False)


def period_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dictionary records of each key's latest package, with the package's year, month and update number.

    Fields may differ between files of the same table, so each record includes its ``columns`` alongside its ``cells``.
    """
    schemas = read_schemas(spark, data_dir)

    def read_records(packages: DataFrame, are_large: bool) -> DataFrame:
        files = stamp_selected_members(screening.winners(packages, schemas), schemas)
        return read_stamped_records(files, schemas, "columns", spread=are_large)

    records = read_by_file_size(
        deliveries.standing(read_table(spark, data_dir, "packages")), read_records
    )
    return records.select(
        "delivery_id", "table_name", "row_index", "columns", "cells", *STORE_KEY
    )
