"""Read unpacked bundles: ``csv/<table>.csv`` and ``json/<table>.json`` files keyed by sender and bundle name."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_extract

from dictdock.functions.columns import with_columns_evaluated_once
from dictdock.functions.names import BUNDLE_PATTERN
from dictdock.functions.text import captured, matches
from dictdock.sources import csv
from dictdock.sources.descriptors import from_descriptor

BUNDLE_TABLE_KEY = ["sender_id", "bundle_name", "table_name"]


def with_package_key(files: DataFrame) -> DataFrame:
    """Filter to rows with a valid ``bundle_name`` and add the period and update number parsed from it."""
    return files.where(matches("bundle_name", BUNDLE_PATTERN)).withColumns(
        {
            "nsi_ot_per": regexp_extract("bundle_name", BUNDLE_PATTERN, 1),
            "nsi_number": regexp_extract("bundle_name", BUNDLE_PATTERN, 2),
        }
    )


def select_table_files(bundle_files: DataFrame, suffix: str) -> DataFrame:
    """Select the ``table_name`` and ``content`` of each bundle's ``csv`` or ``json`` files."""
    matching_files = with_package_key(bundle_files).where(
        col("path").startswith(f"{suffix}/")
    )
    table_name = captured("path", rf"{suffix}/([^/]+)\.{suffix}", 1)
    return matching_files.select(
        "sender_id", "bundle_name", table_name.alias("table_name"), "content"
    ).dropna(subset="table_name")


def descriptors(bundle_files: DataFrame) -> DataFrame:
    """Parse each descriptor file into ``fields``, which is null if the descriptor is malformed."""
    return with_columns_evaluated_once(
        select_table_files(bundle_files, "json"), fields=from_descriptor(col("content"))
    ).drop("content")


def join_descriptors_with_csv(bundle_files: DataFrame) -> DataFrame:
    """Return the converted DBF tables: each descriptor left-joined to the ``content`` and ``header`` of its CSV."""
    return csv.with_header(
        descriptors(bundle_files).join(
            select_table_files(bundle_files, "csv"), BUNDLE_TABLE_KEY, "left"
        )
    )


def text_tables(bundle_files: DataFrame, tables: list[str]) -> DataFrame:
    """Return the converted XML tables: the CSV files of ``tables`` that have no matching descriptor."""
    files = select_table_files(bundle_files, "csv").where(
        col("table_name").isin(tables)
    )
    return csv.with_header(
        files.join(
            select_table_files(bundle_files, "json"), BUNDLE_TABLE_KEY, "left_anti"
        )
    )
