"""Validate the structure of standalone XML files against their schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    regexp_extract,
    size,
    substring_index,
)

from dictdock.functions.columns import collection_literal
from dictdock.functions.names import basename
from dictdock.operators import audit, screening
from dictdock.operators.validation import UNSUPPORTED, find_schema_violations
from dictdock.plans.files.xml_records import read_candidates
from dictdock.sources import xml
from dictdock.sources.tables import read_for_parsing
from dictdock.sources.xsd import read_schemas, usable


def xml_root_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each file with a usable schema is well-formed and has the expected root, and count its records."""
    schemas = usable(read_schemas(spark, data_dir))
    files = screening.screen_xml(
        read_for_parsing(spark, data_dir, "xml_files"), schemas
    )
    return files.where(col("table_name").isin(list(schemas))).select(
        "file_id",
        "table_name",
        screening.expected_root(schemas).alias("expected_root"),
        col("xml.root").alias("actual_root"),
        col("status").alias("verdict"),
        coalesce("records", lit(audit.NOT_COUNTABLE)).alias("records"),
    )


def xml_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's records using the schema for its base name, as the manifest does; report -1 on failure."""
    files = read_for_parsing(spark, data_dir, "xml_files").withColumn(
        "basename", basename("file_name")
    )
    inspected = screening.inspect_xml(
        files, read_schemas(spark, data_dir), col("basename")
    )
    return inspected.select("file_id", "basename", "xml.records").fillna(
        audit.NOT_COUNTABLE, "records"
    )


def missing_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first record missing a declared element, per file and column. Empty elements count as present."""
    files, schemas = read_candidates(spark, data_dir)
    return audit.find_missing_columns(
        xml.read_records(files, schemas, ["file_id", "table_name"]),
        schemas,
        ["file_id"],
    )


def xml_lost_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the repeated values that flattening drops because it keeps only the first child."""
    files, schemas = read_candidates(spark, data_dir)
    column_names = {
        table: {leaf.path: leaf.csv_name for leaf in schema.leaves}
        for table, schema in schemas.items()
    }
    column_name = collection_literal(column_names, "map<string,map<string,string>>")[
        col("table_name")
    ][col("path")]
    unmapped_elements = xml.read_unmapped_elements(
        files, schemas, ["file_id", "table_name"]
    )
    repeated_values = unmapped_elements.withColumns(
        {"column_name": column_name, "value": col("text")}
    )
    return repeated_values.dropna(subset="column_name").select(
        "file_id", "row_index", "column_name", "occurrence", "value"
    )


def xml_undeclared_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report elements within records that are not declared in the schema and are therefore dropped by conversion."""
    files, schemas = read_candidates(spark, data_dir)
    unmapped_elements = xml.read_unmapped_elements(
        files, schemas, ["file_id", "sender_id", "arrived_at", "table_name"]
    )
    is_record = substring_index("path", "/", -1) == screening.record_name(
        schemas, col("table_name")
    )
    counts_per_file = (
        unmapped_elements.where(~col("is_declared") & ~is_record)
        .groupBy(
            "table_name",
            col("path").alias("element_path"),
            "file_id",
            "sender_id",
            "arrived_at",
        )
        .count()
    )
    return counts_per_file.groupBy("table_name", "element_path").agg(
        F.sum("count").alias("occurrences"),
        count("*").alias("files"),
        count_distinct("sender_id").alias("senders"),
        F.min("arrived_at").alias("first_seen"),
    )


def outline_unknown_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each element path in dictionaries that have no schema yet, as a basis for writing one."""
    files = screening.route_files(read_for_parsing(spark, data_dir, "xml_files"), "xml")
    schemaless_files = files.dropna(subset="table_name").where(
        ~col("table_name").isin(list(read_schemas(spark, data_dir)))
    )
    elements = xml.read_elements(schemaless_files, ["file_id", "table_name"]).dropna(
        subset="element"
    )
    return elements.groupBy("table_name", col("path").alias("element_path")).agg(
        count_distinct("file_id").alias("files"),
        count("*").alias("occurrences"),
        F.max("nth").alias("max_repeats"),
        bool_or(size("children") > 0).alias("has_children"),
        F.max(length("text")).alias("max_length"),
    )


def xml_name_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each element's spelling and namespace variants, which conversion normalizes to a single name."""
    files, schemas = read_candidates(spark, data_dir)
    has_expected_root = substring_index("path", "/", 1) == screening.expected_root(
        schemas
    )
    elements = xml.read_elements(files, ["file_id", "table_name"]).where(
        has_expected_root
    )
    tag_variants = elements.groupBy("table_name", "path", "tag").agg(
        count("*").alias("occurrences"), count_distinct("file_id").alias("files")
    )
    return tag_variants.select(
        "table_name",
        col("path").alias("element_path"),
        regexp_extract("tag", r"(?s)\A\{(.*)\}", 1).alias("namespace"),
        substring_index("tag", "}", -1).alias("spelling"),
        "occurrences",
        "files",
    )


def xml_schema_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every file that has a schema and list its order, occurrence, type and restriction violations.

    See ``find_schema_violations`` for the rules. Valid content produces no rows.
    """
    return _validate_xml_files(spark, data_dir, "schema_files").where(
        col("rule") != UNSUPPORTED
    )


def xml_strict_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate like ``xml_schema_validation`` but against ``strict_schemas``, also listing unchecked constraints."""
    return _validate_xml_files(spark, data_dir, "strict_schemas")


def _validate_xml_files(
    spark: SparkSession, data_dir: str, schema_table: str
) -> DataFrame:
    schemas = read_schemas(spark, data_dir, schema_table)
    files = screening.route_files(read_for_parsing(spark, data_dir, "xml_files"), "xml")
    return find_schema_violations(
        files.where(col("table_name").isin(list(schemas))), schemas
    )
