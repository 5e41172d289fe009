"""Ingest delivered files into the landing tables that all reports read from.

Listing and opening millions of small files is slow, so they are ingested into Parquet once and scanned as a table.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from dictdock.functions.names import BUNDLE_PATTERN
from dictdock.functions.text import captured
from dictdock.operators.skew import last_per_key, repartition_for_parallelism
from dictdock.sinks.stores import LoadTable
from dictdock.sources import archives, large
from dictdock.sources.archives import find_directory_offset
from dictdock.sources.expand import expand
from dictdock.sources.folders import list_files, list_inbox, read_files
from dictdock.sources.large import compute_file_stats
from dictdock.sources.tables import (
    CORRECTABLE_TABLE_KEYS,
    SUPERSEDED_FOLDER,
    read_all_editions,
    read_table,
    table_path,
)
from dictdock.storage import exists, open_file, qualify_path
from dictdock.workspace import SMALL_ROW_GROUP_OPTIONS, STAGED_SIZE_COLUMN, staged

# Key columns that identify a file in each landing table.
FILE_KEYS = {
    "packages": ["delivery_id"],
    "xml_files": ["file_id"],
    "dbf_files": ["file_id"],
    **CORRECTABLE_TABLE_KEYS,
}

MAX_ROW_BYTES = 1900 << 20
"""Parquet values are limited to 2 GiB. Larger files are converted and loaded directly from their folder instead."""

_TAIL_BYTES = 4 << 20


def land_files(
    spark: SparkSession, folder: str, data_dir: str, table: str
) -> DataFrame:
    """Ingest new or changed files under ``folder`` into ``table`` and return the table.

    Schemas are expected under ``xsd/`` and ``registry/``, and bundles as ZIP files under their sender's folder. A
    changed schema or bundle fully replaces its previous edition. Rejected files are recorded, with the reason, in the
    ``<data_dir>/rejected`` table. Previously ingested deliveries and bundles are not fetched again.
    """
    path = qualify_path(spark, table_path(data_dir, table))
    keys = FILE_KEYS[table]
    existing = read_all_editions(spark, data_dir, table) if exists(path) else None

    def filter_new_or_changed(incoming: DataFrame, *version_columns: str) -> DataFrame:
        if existing is None:
            return incoming
        latest_editions = last_per_key(
            existing.select(*keys, "edition", "checksum"), keys, ["edition"]
        )
        return incoming.join(latest_editions, [*keys, *version_columns], "left_anti")

    if table == "schema_files":
        files = read_files(list_files(spark, folder), folder, ["path"], MAX_ROW_BYTES)
        rows = filter_new_or_changed(
            files.withColumn("checksum", large.checksum()), "checksum"
        )
        rows = rows.withColumns(
            {"content": col("content").cast("string"), "origin": col("path")}
        )
    elif table == "bundle_files":
        bundles = filter_new_or_changed(_list_latest_bundles(spark, folder), "checksum")
        bundle_columns = [*keys, "checksum", "path"]
        entries = archives.unpack_stored(
            bundles, folder, bundle_columns, r"\A(csv|json)/", row_bytes=MAX_ROW_BYTES
        )
        entries = entries.withColumns(
            {
                "origin": concat_ws("/", "path", "member_path"),
                "path": col("member_path"),
            }
        )
        rows = entries.select(
            *keys, "path", "content", "checksum", "large", "error", "origin"
        )
    else:
        new_files = filter_new_or_changed(list_inbox(spark, folder, *keys))
        rows = read_files(
            new_files, folder, new_files.drop("size").columns, MAX_ROW_BYTES
        ).withColumnRenamed("path", "origin")

    size_error = when(col("large").isNotNull(), "the file is too large for a table")
    rejection_reason = coalesce(
        size_error, col("error") if "error" in rows.columns else lit(None)
    )
    max_edition = (
        existing.agg(F.max("edition")).first()[0] if existing is not None else 0
    ) or 0
    with staged(
        rows.withColumn("reason", rejection_reason).drop("large", "error")
    ) as staged_files:
        rejected = staged_files.dropna(subset="reason").select(
            lit(table).alias("table"), "origin", "reason"
        )
        LoadTable(spark, f"{data_dir}/rejected").append(rejected)
        accepted = staged_files.dropna(subset="content").drop(
            "origin", "reason", STAGED_SIZE_COLUMN
        )
        accepted.withColumn("edition", lit(max_edition + 1)).write.options(
            **SMALL_ROW_GROUP_OPTIONS
        ).parquet(path, "append")
    if table in CORRECTABLE_TABLE_KEYS:
        _mark_superseded(
            read_all_editions(spark, data_dir, table),
            keys,
            f"{path}/{SUPERSEDED_FOLDER}",
        )
    return read_table(spark, data_dir, table)


def _list_latest_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """List the latest file for each bundle, with a checksum of the file's tail.

    The checksum covers the entire ZIP central directory, which contains the CRC of every entry.
    """
    uri = qualify_path(spark, folder)

    def compute_checksum(path: str, size: int) -> Iterator[tuple]:
        with open_file(f"{uri}/{path}") as file:
            tail_offset = max(size - _TAIL_BYTES, 0)
            directory_offset = find_directory_offset(file)
            file.seek(
                tail_offset
                if directory_offset is None
                else min(tail_offset, directory_offset)
            )
            yield (compute_file_stats(file)["sha256"],)

    bundle_name = captured("file_name", rf"({BUNDLE_PATTERN})\.zip", 1)
    bundle_files = (
        list_inbox(spark, folder, "file_id")
        .withColumn("bundle_name", bundle_name)
        .dropna()
    )
    latest = last_per_key(
        bundle_files, CORRECTABLE_TABLE_KEYS["bundle_files"], ["arrived_at", "file_id"]
    )
    return expand(
        repartition_for_parallelism(latest, "path"),
        compute_checksum,
        ["path", "size"],
        "checksum string",
        latest.columns,
    )


def _mark_superseded(landed_files: DataFrame, keys: list[str], path: str) -> None:
    """Record superseded editions. They are derived from the table itself, so a rerun completes an interrupted run."""
    editions = landed_files.select(*keys, "edition").distinct()
    superseded = editions.subtract(last_per_key(editions, keys, ["edition"]))
    if exists(path):
        superseded = superseded.subtract(
            landed_files.sparkSession.read.schema(editions.schema).parquet(path)
        )
    if not superseded.isEmpty():
        superseded.write.parquet(path, "append")
