"""Read standalone XML dictionaries as flat, nested or typed records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, nullif, posexplode, when

from dictdock.domain import AGREEMENT_TABLE, INSURER_TABLE, TREE_TABLE
from dictdock.functions.columns import collection_literal, deduplicate_column_names
from dictdock.operators.casting import cast_columns, xsd_casts
from dictdock.operators.export import xml_column_names
from dictdock.operators.graphs import resolve_chains
from dictdock.operators.screening import route_files
from dictdock.operators.skew import first_per_key
from dictdock.sources import xml
from dictdock.sources.tables import read_for_parsing
from dictdock.sources.xsd import Schemas, read_schemas, usable


def read_candidates(
    spark: SparkSession, data_dir: str, *tables: str
) -> tuple[DataFrame, Schemas]:
    """Return the standalone XML files with a usable schema, optionally filtered to ``tables``, and all schemas.

    File contents are not validated here: record readers skip unconvertible documents in their single parsing pass.
    """
    schemas = read_schemas(spark, data_dir)
    table_names = [table for table in usable(schemas) if not tables or table in tables]
    return (
        route_files(read_for_parsing(spark, data_dir, "xml_files"), "xml").where(
            col("table_name").isin(table_names)
        ),
        schemas,
    )


def xml_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the insurer register as nested records, preserving the repeated groups that flattening drops."""
    files, schemas = read_candidates(spark, data_dir, INSURER_TABLE)
    return xml.read_nested(files, schemas, INSURER_TABLE, ["file_id"]).select(
        "file_id",
        "row_index",
        "record.smocod",
        "record.nam_smop",
        col("record.juraddress").alias("jur_address"),
        col("record.insadvice").alias("ins_advice"),
    )


def xml_flatten(
    spark: SparkSession,
    data_dir: str,
    table: str = INSURER_TABLE,
    separator: str = "-",
    keep_case: bool = False,
) -> DataFrame:
    """Flatten a dictionary into string columns named after each leaf's full path, e.g. ``parent-child``."""
    files, schemas = read_candidates(spark, data_dir, table)
    column_names = (separator.join(leaf.steps) for leaf in schemas[table].leaves)
    column_names = deduplicate_column_names(
        column_names if keep_case else map(str.lower, column_names),
        ["file_id", "row_index"],
    )
    columns = (
        xml.cell_text(ordinal).alias(name) for ordinal, name in enumerate(column_names)
    )
    return xml.read_records(files, schemas, ["file_id"]).select(
        "file_id", "row_index", *columns
    )


def xml_text_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all dictionary values in long format. Missing, empty and blank elements become empty strings."""
    files, schemas = read_candidates(spark, data_dir)
    records = xml.read_records(files, schemas, ["file_id", "table_name"])
    return _unpivot_records(records, xml_column_names(schemas))


def xml_first_child(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that flattening keeps for repeatable columns: the first occurrence at each nesting level."""
    files, schemas = read_candidates(spark, data_dir)
    repeatable_leaves = {
        table: leaves
        for table, schema in schemas.items()
        if (leaves := schema.repeatable_leaves)
    }
    paths = {
        table: [leaf.path for leaf in leaves]
        for table, leaves in repeatable_leaves.items()
    }
    column_names = {
        table: [leaf.csv_name for leaf in leaves]
        for table, leaves in repeatable_leaves.items()
    }
    selected_files = files.where(col("table_name").isin(list(repeatable_leaves)))
    records = xml.read_records(
        selected_files, schemas, ["file_id", "table_name"], paths
    )
    return _unpivot_records(
        records,
        collection_literal(column_names, "map<string,array<string>>")[
            col("table_name")
        ],
    )


def cast_xsd_types(
    spark: SparkSession, data_dir: str, table: str = AGREEMENT_TABLE
) -> DataFrame:
    """Cast a dictionary's columns to their XSD types, recording failed casts in ``_cast_errors``."""
    files, schemas = read_candidates(spark, data_dir, table)
    keys = ["file_id", "row_index"]
    return cast_columns(
        xml.read_records(files, schemas, ["file_id"]),
        xsd_casts(schemas[table], keys),
        before=keys,
    )


def dictionary_tree_paths(
    spark: SparkSession, data_dir: str, table: str = TREE_TABLE
) -> DataFrame:
    """Compute node depths and paths in each file's parent-child hierarchy, flagging orphans and cycles."""
    files, schemas = read_candidates(spark, data_dir, table)
    records = xml.read_records(files, schemas, ["file_id"], {table: ["id", "parent"]})
    node, parent = (nullif(get("cells", i), lit("")) for i in range(2))
    edges = records.select(
        "file_id", "row_index", node.alias("node"), parent.alias("next")
    ).dropna(subset="node")
    chains = resolve_chains(
        first_per_key(edges, ["file_id", "node"], ["row_index"]),
        ["file_id"],
        with_path=True,
    )
    is_resolved = col("ended")
    return chains.select(
        "file_id",
        col("node").alias("node_id"),
        when(~is_resolved, "ring")
        .when(col("next").isNull(), "rooted")
        .otherwise("orphan")
        .alias("state"),
        when(is_resolved, col("last")).alias("top_id"),
        when(is_resolved, col("length") - 1).cast("int").alias("depth"),
        when(is_resolved, col("path")).alias("path"),
    )


def _unpivot_records(records: DataFrame, column_names: Column) -> DataFrame:
    values = records.select(
        "file_id",
        "row_index",
        "table_name",
        posexplode("cells").alias("ordinal", "cell"),
    )
    return values.select(
        "file_id",
        "row_index",
        "table_name",
        column_names[col("ordinal")].alias("column_name"),
        coalesce("cell", lit("")).alias("value"),
        col("cell").isNull().alias("missing"),
    )
