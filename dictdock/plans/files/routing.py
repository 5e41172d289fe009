"""Route standalone files to their tables and select the latest source file for each table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, max_by, sha2, struct

from dictdock.operators.frames import create_metadata_df
from dictdock.operators.screening import (
    filter_convertible,
    route_files,
    screen_dbf,
    screen_xml,
)
from dictdock.operators.skew import skew_safe_join
from dictdock.sources.tables import read_for_parsing, read_table
from dictdock.sources.xsd import read_schemas
from dictdock.workspace import materialize


def file_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each standalone file's table and period from its name. Both are null if the name is invalid."""
    has_valid_name = col("table_name").isNotNull().alias("valid_name")
    return _read_routed_files(spark, data_dir).select(
        "kind", "file_id", "file_name", has_valid_name, "table_name", "file_period"
    )


def content_sha256(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each standalone file's SHA-256 hash and count the files with identical content."""
    files = _read_routed_files(spark, data_dir).select(
        "kind", "file_id", sha2("content", 256).alias("sha256")
    )
    file_hashes = materialize(files)
    return skew_safe_join(
        file_hashes,
        file_hashes.groupBy("sha256").agg(count("*").alias("copies")),
        ["sha256"],
    )


def schema_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join XML tables to their schemas, including tables with no schema and unused schemas."""
    schema_rows = (
        (
            (table, "usable", schema.root_name, schema.record_name, schema.column_names)
            if schema.leaves
            else (table, "bad_schema", None, None, None)
        )
        for table, schema in read_schemas(spark, data_dir).items()
    )
    metadata_schema = "table_name string, state string, root_name string, record_name string, column_names array<string>"
    files = route_files(read_table(spark, data_dir, "xml_files"), "xml").dropna(
        subset="table_name"
    )
    usage = files.groupBy("table_name").agg(
        count("*").alias("files"), count_distinct("sender_id").alias("senders")
    )
    joined = create_metadata_df(spark, schema_rows, metadata_schema).join(
        usage, "table_name", "full"
    )
    return joined.fillna({"state": "no_schema", "files": 0, "senders": 0})


def latest_file_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest convertible file per sender and table, preferring DBF over XML when arrival times tie."""
    columns = [
        "sender_id",
        "table_name",
        "arrived_at",
        "kind",
        "file_id",
        "file_name",
        "records",
    ]
    xml_files = screen_xml(
        read_for_parsing(spark, data_dir, "xml_files"), read_schemas(spark, data_dir)
    )
    dbf_files = screen_dbf(read_table(spark, data_dir, "dbf_files"))
    files = (
        filter_convertible(xml_files)
        .select(*columns)
        .unionByName(filter_convertible(dbf_files).select(*columns))
    )
    precedence = struct("arrived_at", col("kind") == "dbf", "file_id")
    latest_files = files.groupBy("sender_id", "table_name").agg(
        max_by(struct("kind", "file_id", "file_name", "records"), precedence).alias(
            "survivor"
        ),
        (count("*") - 1).alias("superseded"),
    )
    return latest_files.select("sender_id", "table_name", "survivor.*", "superseded")


def _read_routed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    xml_files = route_files(read_table(spark, data_dir, "xml_files"), "xml")
    return xml_files.unionByName(
        route_files(read_table(spark, data_dir, "dbf_files"), "dbf")
    )
