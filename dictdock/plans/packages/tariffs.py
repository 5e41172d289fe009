"""Tariff reports computed from raw packages. Only the required members are decompressed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, last, lit, when

from dictdock.domain import PROVIDER_TABLE, TARIFF_TABLE
from dictdock.functions.periods import RELEASE_COLUMNS, release_key, stamp
from dictdock.functions.text import non_blank, stripped
from dictdock.functions.values import read_as
from dictdock.operators import deliveries, screening
from dictdock.operators.screening import filter_selected_members
from dictdock.operators.skew import skew_safe_join
from dictdock.sources import dbf
from dictdock.sources.sizes import read_by_file_size
from dictdock.sources.tables import read_table
from dictdock.sources.xsd import read_schemas
from dictdock.workspace import materialize


def tariff_totals_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tariff counts and prices by period and care setting, using the latest package per key."""
    package_columns = ["delivery_id", "ot_per_y", "ot_per_m"]
    records = _read_latest_package_records(
        spark, data_dir, [TARIFF_TABLE], ["usl_ok", "tarif"], package_columns
    )
    tariffs = records.withColumns(
        {
            "usl_ok": coalesce(stripped("usl_ok"), lit("")),
            "price": read_as("tarif", "decimal(10,2)"),
        }
    )
    return tariffs.groupBy("ot_per_y", "ot_per_m", "usl_ok").agg(
        count_distinct("delivery_id").alias("n_packages"),
        count("*").alias("n_rows"),
        count("price").alias("n_priced"),
        F.sum("price").alias("total"),
        F.max("price").alias("highest"),
    )


def package_orphan_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find provider codes in a package's tariffs that are missing from the sender's provider list at that release."""
    tables = [TARIFF_TABLE, PROVIDER_TABLE]
    package_columns = ["sender_id", "release", "delivery_id"]
    records = _read_latest_package_records(
        spark,
        data_dir,
        tables,
        ["code_lpu"],
        [*package_columns, "table_name"],
        keep_empty=True,
    )
    code_counts = materialize(
        records.groupBy(
            *package_columns, "table_name", non_blank("code_lpu").alias("code_lpu")
        ).count()
    )

    is_provider_list = col("table_name") == PROVIDER_TABLE
    delivered_lists = code_counts.groupBy(*package_columns).agg(
        F.max(when(is_provider_list, col("delivery_id"))).alias("own_list")
    )
    # There is one row per latest package, so a sender's window partition holds at most one row per release.
    latest_list_id = last("own_list", ignorenulls=True).over(
        Window.partitionBy("sender_id").orderBy("release")
    )
    effective_lists = delivered_lists.select(
        "delivery_id", latest_list_id.alias("list_delivery_id")
    )

    referenced_providers = (
        code_counts.where(~is_provider_list)
        .dropna(subset="code_lpu")
        .join(effective_lists, "delivery_id")
    )
    known_providers = code_counts.where(is_provider_list).select(
        col("delivery_id").alias("list_delivery_id"), "code_lpu"
    )
    orphans = skew_safe_join(
        referenced_providers,
        known_providers,
        ["list_delivery_id", "code_lpu"],
        "left_anti",
    )
    return orphans.select(
        "delivery_id", "code_lpu", "list_delivery_id", col("count").alias("tariff_rows")
    )


def _read_latest_package_records(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    fields: Sequence[str],
    keep: Sequence[str],
    keep_empty: bool = False,
) -> DataFrame:
    """Read ``fields`` from the DBF ``tables`` of each key's latest package. Large packages are split across tasks."""
    schemas = read_schemas(spark, data_dir)

    def read_records(packages: DataFrame, are_large: bool) -> DataFrame:
        files = filter_selected_members(
            screening.winners(packages, schemas, *tables), "dbf"
        ).withColumns(stamp())
        return dbf.read_fields(
            files.withColumn("release", release_key(*RELEASE_COLUMNS)),
            fields,
            keep,
            keep_empty,
            are_large,
        )

    return read_by_file_size(
        deliveries.standing(read_table(spark, data_dir, "packages")), read_records
    )
