"""Catalog the fields of standalone DBF files and detect schema drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_union,
    col,
    concat,
    explode,
    format_string,
    lit,
    posexplode,
    struct,
    when,
)

from dictdock.operators.deliveries import with_previous_file
from dictdock.operators.layouts import cell_named, upper_names
from dictdock.plans.files.dbf_records import read_convertible
from dictdock.sinks.files import write_files
from dictdock.sources import dbf
from dictdock.sources.descriptors import to_descriptor
from dictdock.sources.folders import read_files
from dictdock.sources.tables import read_for_parsing
from dictdock.workspace import materialize, resolve_output_folder


def write_descriptors(files: DataFrame, output: str) -> DataFrame:
    """Write ``<output>/<file_id>.json`` for each file with a complete header; return its ``path`` and ``fields``."""
    file_schemas = (
        dbf.with_header(files).select("file_id", "dbf.fields").dropna(subset="fields")
    )
    descriptors = file_schemas.withColumns(
        {
            "path": format_string("%d.json", "file_id"),
            "position": lit(0),
            "data": to_descriptor("fields"),
        }
    )
    return write_files(descriptors, output, colocated=True)


def dbf_field_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List fields and write descriptors for all files with a complete header, even misnamed or truncated ones."""
    files = read_for_parsing(spark, data_dir, "dbf_files")
    descriptors = write_descriptors(
        files, resolve_output_folder(spark, "descriptors", output)
    )
    return descriptors.select(
        "file_id", posexplode("fields").alias("ordinal", "field")
    ).select(
        "file_id",
        "ordinal",
        col("field.name").alias("field_name"),
        col("field.type").alias("field_type"),
        col("field.length").alias("field_length"),
        col("field.decimal").alias("field_decimals"),
    )


def json_descriptor_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a JSON descriptor per file and return the written documents."""
    output = resolve_output_folder(spark, "descriptors", output)
    written_files = write_descriptors(
        read_for_parsing(spark, data_dir, "dbf_files"), output
    )
    return read_files(written_files, output, ["file_id"]).select(
        "file_id", col("content").cast("string").alias("document")
    )


def dbf_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields ``added``, ``dropped``, ``retyped``, ``resized`` or ``moved`` since the sender's previous file."""
    files = read_convertible(spark, data_dir).select(
        "file_id", "sender_id", "table_name", "arrived_at", "dbf.fields"
    )
    files_with_previous = with_previous_file(
        materialize(files), struct("file_id", "fields")
    )
    changed_files = files_with_previous.where(
        col("fields") != col("previous.fields")
    ).withColumns(
        {
            "new_names": upper_names("fields.name"),
            "old_names": upper_names("previous.fields.name"),
        }
    )
    field_name = col("field_name")
    field_pairs = changed_files.withColumn(
        "field_name", explode(array_union("new_names", "old_names"))
    ).withColumns(
        {
            "old": cell_named(field_name, "old_names", "previous.fields"),
            "new": cell_named(field_name, "new_names", "fields"),
        }
    )
    old_type = _type_label(col("old"))
    new_type = _type_label(col("new"))
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "dropped")
        .when(col("old.type") != col("new.type"), "retyped")
        .when(old_type != new_type, "resized")
        .when(
            array_position("old_names", field_name)
            != array_position("new_names", field_name),
            "moved",
        )
    )
    return field_pairs.select(
        "file_id",
        "field_name",
        col("previous.file_id").alias("previous_file_id"),
        "table_name",
        change_type.alias("change"),
        old_type.alias("old_type"),
        new_type.alias("new_type"),
    ).dropna(subset="change")


def _type_label(field: Column) -> Column:
    return concat(field["type"], field["length"], lit("."), field["decimal"])
