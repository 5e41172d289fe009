"""The audit trail of a conversion: package manifests and missing-column reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    exists,
    isnull,
    lit,
    min_by,
    posexplode,
    size,
    split,
    when,
)

from dictdock.functions.columns import collection_literal
from dictdock.functions.csv import minimal_line
from dictdock.operators.screening import ACCEPTED, is_package_row
from dictdock.sources.xsd import Schemas

MANIFEST_COLUMNS = [
    "package_name",
    "nsi_ot_per",
    "nsi_number",
    "filename",
    "basename",
    "ext",
    "sha256",
    "modified",
    "records_read",
]
MANIFEST_ENTRY = "manifest.csv"
NOT_COUNTABLE = -1


def manifest(members: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    """Return a manifest row per readable data member of screened packages, including misnamed and superseded ones."""
    return (
        _with_manifest_columns(members)
        .where(_is_readable())
        .select(*passthrough_columns, *MANIFEST_COLUMNS)
    )


def build_manifest_lines(
    members: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Build the lines of ``manifest.csv`` for each accepted package; the package-level row produces the header."""
    values = array(*(col(name).cast("string") for name in MANIFEST_COLUMNS))
    line = minimal_line(when(is_package_row(), lit(MANIFEST_COLUMNS)).otherwise(values))
    manifest_rows = _with_manifest_columns(members).where(
        _is_readable() | (col("status") == ACCEPTED)
    )
    entry_columns = {
        "entry": lit(MANIFEST_ENTRY),
        "position": col("member_index"),
        "data": line.cast("binary"),
    }
    return manifest_rows.withColumns(entry_columns).select(
        *passthrough_columns, *entry_columns
    )


def find_missing_columns(
    records: DataFrame, schemas: Schemas, file_key: Sequence[str]
) -> DataFrame:
    """Report each XML file's missing columns: the first affected row, its missing path segment, and the row count."""
    exploded_cells = records.where(exists("cells", isnull)).select(
        *file_key,
        "table_name",
        "row_index",
        "groups",
        posexplode("cells").alias("ordinal", "cell")
    )
    missing_stats = (
        exploded_cells.where(col("cell").isNull())
        .groupBy(*file_key, "table_name", "ordinal")
        .agg(
            F.min("row_index").alias("first_row"),
            min_by("groups", "row_index").alias("groups"),
            count("*").alias("missing_rows"),
        )
    )
    leaves_by_table = {
        table: [{"name": leaf.csv_name, "path": leaf.path} for leaf in schema.leaves]
        for table, schema in schemas.items()
    }
    leaf = collection_literal(
        leaves_by_table, "map<string,array<struct<name:string, path:string>>>"
    )[missing_stats.table_name][missing_stats.ordinal]
    matched_depth = size(
        F.filter(
            "groups", lambda group: leaf["path"].startswith(concat(group, lit("/")))
        )
    )
    issue = concat(lit("NOT_FOUND: "), split(leaf["path"], "/")[matched_depth])
    return missing_stats.select(
        *file_key,
        leaf["name"].alias("column_name"),
        "first_row",
        issue.alias("issue"),
        "missing_rows"
    )


def _is_readable() -> Column:
    return ~is_package_row() & col("error").isNull()


def _with_manifest_columns(members: DataFrame) -> DataFrame:
    records_read = coalesce("records", lit(NOT_COUNTABLE))
    return members.withColumns(
        {"package_name": col("file_name"), "records_read": records_read}
    )
