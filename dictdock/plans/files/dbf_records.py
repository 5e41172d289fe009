"""Read and analyze records from standalone DBF dictionary files."""

import glob

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    upper,
    when,
)

from dictdock.domain import FACTOR_TABLE, TERRITORY_TABLE
from dictdock.functions.columns import with_columns_evaluated_once
from dictdock.functions.names import extract_dictionary_table, last_segment
from dictdock.functions.text import non_blank
from dictdock.operators.audit import NOT_COUNTABLE
from dictdock.operators.graphs import resolve_chains
from dictdock.operators.layouts import (
    first_of_each_name,
    united_columns,
    united_layouts,
    upper_names,
)
from dictdock.operators.screening import filter_convertible, screen_dbf
from dictdock.operators.skew import last_per_key
from dictdock.sources import dbf
from dictdock.sources.dbf_source import PARTITION_BYTES, dbf_reader
from dictdock.sources.tables import read_for_parsing
from dictdock.storage import qualify_path

# Target schema for the complexity-factor dictionary, applied regardless of the types a file declares.
FACTOR_COLUMNS = {
    "idsl": "decimal(6,0)",
    "code": "string",
    "usl_ok": "decimal(1,0)",
    "npr": "decimal(2,0)",
    "uslkoef": "string",
    "zkoef": "decimal(7,5)",
    "date_in": "date",
    "date_out": "date",
    "kdd": "decimal(5,3)",
}
SKETCH_BITS = 14


def read_convertible(spark: SparkSession, data_dir: str, *tables: str) -> DataFrame:
    """Read the convertible standalone DBF files, optionally filtered to ``tables``."""
    return filter_convertible(
        screen_dbf(read_for_parsing(spark, data_dir, "dbf_files")), *tables
    )


def dbf_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the complexity-factor dictionary into one typed table, handling different code pages and schemas."""
    return dbf.read_typed(
        read_convertible(spark, data_dir, FACTOR_TABLE), FACTOR_COLUMNS, ["file_id"]
    )


def scan_dbf_folder(
    spark: SparkSession, folder: str, table: str, partition_bytes: int = PARTITION_BYTES
) -> DataFrame:
    """Read a table's valid DBF files under ``folder`` into one DataFrame, merging the schemas in their headers.

    Each file is split into blocks that are read in parallel, so it does not need to fit in a single row or task.
    Sort by ``path``, ``first_record`` and ``row_index`` to restore the original record order.
    """

    def read_table_files(row_mode: str) -> DataFrame:
        # The glob is a safe prefilter because a valid file name always contains its table name.
        reader = dbf_reader(spark).options(
            rows=row_mode, pathGlobFilter=f"*{glob.escape(table)}*"
        )
        blocks = reader.load(
            qualify_path(spark, folder), partitionBytes=partition_bytes
        )
        routed_blocks = blocks.withColumn(
            "table_name", extract_dictionary_table(last_segment("path"), "dbf")
        )
        table_blocks = dbf.with_header(routed_blocks.where(col("table_name") == table))
        return table_blocks.withColumn("names", upper_names("dbf.fields.name"))

    merged_schemas = united_layouts(
        read_table_files("headers").select("table_name", "dbf.fields")
    )
    records = dbf.read_records(
        read_table_files("blocks"), ["path", "first_record", "names"], spread=False
    )
    position_columns = ["path", "first_record", "row_index"]
    return records.select(
        *position_columns,
        *united_columns(merged_schemas.get(table, []), position_columns),
    )


def dbf_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's code page and active, deleted and undecodable record counts; ``records`` is -1 if invalid."""
    return dbf.with_header(read_for_parsing(spark, data_dir, "dbf_files")).select(
        "file_id",
        coalesce(dbf.count_records(), lit(NOT_COUNTABLE)).alias("records"),
        dbf.count_records(dbf.DELETED).alias("deleted"),
        when(col("dbf.error").isNull(), col("dbf.code_page")).alias("code_page"),
        dbf.count_undecodable_records().alias("garbled"),
    )


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each field's cardinality, with about 1% error, to cheaply identify key and code columns."""
    files = read_convertible(spark, data_dir)
    with_unique_fields = files.withColumn(
        "dbf", col("dbf").withField("fields", first_of_each_name(col("dbf.fields")))
    )
    records = dbf.read_raw_records(with_unique_fields, ["table_name"]).withColumn(
        "name", col("fields.name")
    )
    cells = records.select("table_name", inline(arrays_zip("name", "cells")))
    field_values = cells.select(
        "table_name",
        upper("name").alias("field_name"),
        non_blank("cells").alias("text"),
    )
    return field_values.groupBy("table_name", "field_name").agg(
        count("text").alias("filled"),
        hll_sketch_estimate(hll_sketch_agg("text", SKETCH_BITS)).alias(
            "distinct_estimate"
        ),
    )


def territory_code_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each sender's old territory codes to their current codes by following changes across files."""
    files = read_convertible(spark, data_dir, TERRITORY_TABLE)
    records = dbf.read_fields(
        files, ["okatoold", "okatonew"], ["sender_id", "arrived_at", "file_id"]
    )
    changes = with_columns_evaluated_once(
        records, node=non_blank("okatoold"), next=non_blank("okatonew")
    ).where("node != next")
    latest_changes = last_per_key(
        changes, ["sender_id", "node"], ["arrived_at", "file_id", "row_index"]
    )
    is_resolved = col("ended")
    return resolve_chains(latest_changes, ["sender_id"]).select(
        "sender_id",
        col("node").alias("old_code"),
        when(is_resolved, col("next")).alias("final_code"),
        when(is_resolved, col("length")).cast("int").alias("hops"),
        (~is_resolved).alias("in_ring"),
    )
