"""Audits of unpacked bundles: table definitions and row count reconciliation against manifests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from dictdock.functions.csv import count_data_rows
from dictdock.operators.definitions import (
    UNBOUNDED_TEXT,
    lenient_type,
    strict_type,
    write_definitions,
)
from dictdock.operators.deliveries import PACKAGE_KEY
from dictdock.operators.skew import skew_safe_join
from dictdock.sources import bundles
from dictdock.sources.bundles import BUNDLE_TABLE_KEY
from dictdock.sources.tables import read_table
from dictdock.sources.xsd import read_schemas
from dictdock.workspace import materialize, resolve_output_folder


def bundle_table_definitions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the SQL column definitions of every bundled table under both strict and lenient type rules.

    A table with an invalid descriptor or no CSV header yields a single row with ordinal -1. For each table
    whose strict types are all known, the DDL is written to ``<output>/<sender_id>/<bundle_name>/<table>.sql``.
    """

    def column_struct(name: Column, strict: Column, lenient: Column) -> Column:
        return struct(
            name.alias("name"), strict.alias("sql_type"), lenient.alias("lenient_type")
        )

    files = read_table(spark, data_dir, "bundle_files")
    text_type = lit(UNBOUNDED_TEXT)
    descriptor_columns = transform(
        "fields",
        lambda field: column_struct(
            field["name"], strict_type(field), lenient_type(field)
        ),
    )
    header_columns = transform(
        "header", lambda name: column_struct(name, text_type, text_type)
    )
    descriptor_tables = bundles.descriptors(files).withColumns(
        {"origin": lit("json"), "columns": descriptor_columns}
    )
    text_tables = bundles.text_tables(files, list(read_schemas(spark, data_dir)))
    text_tables = text_tables.withColumns(
        {"origin": lit("csv"), "columns": header_columns}
    )
    selected_columns = [*BUNDLE_TABLE_KEY, "origin", "columns"]
    definitions = materialize(
        descriptor_tables.select(*selected_columns).unionByName(
            text_tables.select(*selected_columns)
        )
    )

    write_definitions(
        definitions,
        resolve_output_folder(spark, "definitions", output),
        ["sender_id", "bundle_name"],
    )
    return definitions.select(
        "*", posexplode_outer("columns").alias("ordinal", "column")
    ).select(
        *BUNDLE_TABLE_KEY,
        coalesce("ordinal", lit(-1)).alias("ordinal"),
        "origin",
        col("column.name").alias("column_name"),
        col("column.sql_type").alias("strict_type"),
        "column.lenient_type",
    )


def reconcile_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each bundle's CSV row counts with its manifest, and flag tables missing from either side."""
    files = read_table(spark, data_dir, "bundle_files")
    csv_counts = bundles.select_table_files(files, "csv").select(
        *BUNDLE_TABLE_KEY, count_data_rows(col("content")).alias("csv_rows")
    )
    manifest_counts = (
        read_table(spark, data_dir, "manifest_store")
        .groupBy(*PACKAGE_KEY, col("basename").alias("table_name"))
        .agg(sort_array(collect_set("records_read")).alias("manifest_counts"))
    )
    bundle_keys = bundles.with_package_key(
        files.select("sender_id", "bundle_name").distinct()
    )
    joined = skew_safe_join(manifest_counts, bundle_keys, PACKAGE_KEY, "inner").join(
        csv_counts, BUNDLE_TABLE_KEY, "full"
    )
    verdict = (
        when(col("manifest_counts").isNull(), "not_in_manifest")
        .when(col("csv_rows").isNull(), "no_csv")
        .when(array_contains("manifest_counts", col("csv_rows")), "match")
        .otherwise("mismatch")
    )
    expected_counts = coalesce("manifest_counts", array()).alias("manifest_counts")
    return joined.select(
        *BUNDLE_TABLE_KEY, expected_counts, "csv_rows", verdict.alias("verdict")
    )
