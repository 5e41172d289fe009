"""Validate dictionary files for conversion and record why any are rejected.

A file's ``status`` is the first that applies of ``bad_member``, ``bad_name``, ``no_schema``, ``parse_error``,
``bad_schema``, ``root_mismatch``, ``superseded`` and ``ok``; ``reason`` gives the details. The package-level
status is ``bad_name``, ``bad_archive`` or ``accepted``.
"""

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, format_string, lit, when

from dictdock.functions.columns import collection_literal, reused
from dictdock.functions.names import (
    DATA_EXTENSIONS,
    basename,
    extract_dictionary_period,
    extract_dictionary_table,
    extension,
    last_segment,
)
from dictdock.operators.deliveries import PACKAGE_KEY, parse_package_names
from dictdock.sources import archives, dbf, large, xml
from dictdock.sources.archives import ARCHIVE_ROW
from dictdock.sources.expand import map_per_file
from dictdock.sources.xsd import Schemas, usable
from dictdock.workspace import STAGED_SIZE_COLUMN

OK = "ok"
SUPERSEDED = "superseded"
ACCEPTED = "accepted"
PACKAGE_COLUMNS = ["delivery_id", "file_name", "arrived_at", *PACKAGE_KEY]

_AUDIT_COLUMNS = ["sha256", "records", "basename", "modified", "xml"]


@reused
def is_package_row() -> Column:
    """Return whether a ``screen_packages`` row represents the package itself rather than one of its members."""
    return col("member_index") == ARCHIVE_ROW


@reused
def is_rejected() -> Column:
    """Return whether a package or file failed validation. Superseded files are valid, so they are not rejected."""
    return ~col("status").isin(OK, SUPERSEDED, ACCEPTED)


def route_files(files: DataFrame, kind: str) -> DataFrame:
    """Add ``kind``, ``table_name`` and ``file_period`` to standalone files; an invalid name gives nulls."""
    return files.withColumns(
        {
            "kind": lit(kind),
            "table_name": extract_dictionary_table("file_name", kind),
            "file_period": extract_dictionary_period("file_name", kind),
        }
    )


def screen_xml(files: DataFrame, schemas: Schemas, flatten: bool = False) -> DataFrame:
    """Route and validate standalone XML files, adding ``status``, ``reason`` and the ``records`` count.

    With ``flatten``, records are extracted in the same parse, so ``xml.read_records`` only has to explode them.
    """
    inspected = inspect_xml(
        route_files(files, "xml"), schemas, col("table_name"), flatten
    )
    return _with_screening_result(
        inspected, _xml_status(schemas), _xml_reason(schemas), col("xml.records")
    )


def screen_dbf(files: DataFrame, code_page: str | None = None) -> DataFrame:
    """Route and validate standalone DBF files, adding ``status``, ``reason`` and the ``records`` count."""
    inspected = dbf.with_header(route_files(files, "dbf"), code_page=code_page)
    return _with_screening_result(
        inspected, _dbf_status(), col("dbf.error"), dbf.count_live_records(files)
    )


def filter_convertible(screened: DataFrame, *tables: str) -> DataFrame:
    """Keep the screened files with status ``ok``. If ``tables`` is given, files for other tables are not inspected."""
    candidates = screened.where(col("table_name").isin(*tables)) if tables else screened
    return candidates.where(col("status") == OK)


def unpack_data_members(
    packages: DataFrame, tables: Sequence[str] = (), with_source: bool = False
) -> DataFrame:
    """Return a row per package and per XML or DBF member of a validly named one, optionally limited to ``tables``."""

    def extract_table_name(path: Column) -> Column:
        return extract_dictionary_table(
            last_segment(path), extension(last_segment(path))
        )

    parsed_packages = large.keep_content_if(
        parse_package_names(packages), col("valid_name")
    )
    return archives.unpack(
        parsed_packages,
        PACKAGE_COLUMNS,
        _member_pattern(tables),
        with_source,
        extract_table_name,
    )


def screen_packages(
    packages: DataFrame,
    schemas: Schemas,
    tables: Sequence[str] = (),
    with_source: bool = False,
    flatten: bool = False,
) -> DataFrame:
    """Unpack packages and assign a ``status`` to each package and data member.

    Only the last convertible member per package and table is ``ok``. XML records are counted using the schema for the
    member's ``basename``, so even a misnamed member has ``records``. With ``flatten``, selected XML members that are not
    large carry parsed records instead of raw bytes. Only the splits of large packages are shuffled.
    """
    required_schemas = {
        table: schema
        for table, schema in schemas.items()
        if not tables or table in tables
    }
    members = _screen_members(
        unpack_data_members(packages, tables, with_source), required_schemas, flatten
    )
    return (
        members.where(is_package_row() | col("table_name").isin(*tables))
        if tables
        else members
    )


def select_members_for_load(
    packages: DataFrame, schemas: Schemas, *tables: str, flatten: bool = True
) -> DataFrame:
    """Run ``screen_packages`` and drop the audit columns, which a load does not need."""
    return screen_packages(packages, schemas, tables, flatten=flatten).drop(
        *_AUDIT_COLUMNS
    )


def winners(packages: DataFrame, schemas: Schemas, *tables: str) -> DataFrame:
    """Return the selected member and its raw bytes for each package and table, optionally limited to ``tables``."""
    return filter_convertible(
        select_members_for_load(packages, schemas, *tables, flatten=False)
    )


def filter_selected_members(members: DataFrame, ext: str) -> DataFrame:
    """Keep the members with status ``ok`` and the given file extension."""
    return filter_convertible(members).where(col("ext") == ext)


def inspect_xml(
    files: DataFrame, schemas: Schemas, table: Column, flatten: bool = False
) -> DataFrame:
    """Add an ``xml`` struct with the root, record count and error of each file whose ``table`` has a schema."""
    return xml.inspect_documents(
        files, schemas, table, table.isin(list(schemas)), flatten
    )


def record_name(schemas: Schemas, table: Column) -> Column:
    """Return the record element name from a table's schema, or null if there is none."""
    return collection_literal(
        {name: schema.record_name for name, schema in schemas.items()},
        "map<string,string>",
    )[table]


def expected_root(schemas: Schemas) -> Column:
    """Return the root element required by the schema for ``table_name``, or null if there is no usable schema."""
    roots = {table: schema.root_name for table, schema in usable(schemas).items()}
    return collection_literal(roots, "map<string,string>")[col("table_name")]


def _member_pattern(tables: Sequence[str]) -> str:
    """Build a regex for the member paths to decompress. A valid file name always contains its table name."""
    stem = rf"({'|'.join(map(re.escape, tables))})[^/]*" if tables else ""
    return rf"{stem}\.({'|'.join(DATA_EXTENSIONS)})\Z"


def _inspect_and_mark_superseded(
    members: DataFrame, schemas: Schemas, flatten: bool
) -> DataFrame:
    """Add the ``xml.inspect_documents`` columns and ``is_outdone``: whether a later package member supplies the table.

    A table's candidate members arrive in reverse order, so the first convertible one is selected without buffering.
    """
    inspect = xml.make_inspector(schemas)

    def inspect_members(rows: Iterator[list]) -> Iterator[tuple]:
        current_delivery_id, resolved_tables = None, set()
        for delivery_id, table, schema_root, is_valid_dbf, *document in rows:
            if delivery_id != current_delivery_id:
                current_delivery_id = delivery_id
                resolved_tables = set()
            is_superseded = table in resolved_tables
            (actual_root, _, _), *_ = inspection = inspect(
                *document, flatten and schema_root is not None and not is_superseded
            )
            if is_valid_dbf or (schema_root is not None and actual_root == schema_root):
                resolved_tables.add(table)
            yield *inspection, is_superseded

    schema_name = when(col("ext") == "xml", coalesce("table_name", "basename"))
    content_columns = (
        when(schema_name.isin(list(schemas)), col(name))
        for name in ("content", "large")
    )
    metadata_columns = (
        col("delivery_id"),
        col("table_name"),
        expected_root(schemas),
        dbf.is_sound(),
    )
    result = map_per_file(
        inspect_members,
        f"{xml.INSPECTION_SCHEMA}, is_outdone boolean",
        *metadata_columns,
        *content_columns,
        schema_name,
        in_order=True,
    )
    return members.withColumn("found", result).select(*members.columns, "found.*")


def _screen_members(unpacked: DataFrame, schemas: Schemas, flatten: bool) -> DataFrame:
    is_xml = col("ext") == "xml"
    members = unpacked.withColumns(
        {
            "table_name": extract_dictionary_table("filename", col("ext")),
            "basename": basename("filename"),
        }
    )
    validated = _with_screening_result(
        _inspect_and_mark_superseded(
            dbf.with_header(members, ~is_xml), schemas, flatten
        ),
        when(is_xml, _xml_status(schemas)).otherwise(_dbf_status()),
        when(is_xml, _xml_reason(schemas)).otherwise(col("dbf.error")),
        coalesce("xml.records", dbf.count_live_records(members)),
    )
    is_corrupt = col("error").isNotNull()
    has_invalid_name = col("nsi_ot_per").isNull()
    status = (
        when(has_invalid_name, "bad_name")
        .when(is_package_row(), when(is_corrupt, "bad_archive").otherwise(ACCEPTED))
        .when(is_corrupt, "bad_member")
        .when(col("is_outdone") & (col("status") == OK), SUPERSEDED)
        .otherwise(col("status"))
    )
    reason = when(
        ~has_invalid_name & (is_corrupt | is_package_row()), col("error")
    ).otherwise(col("reason"))
    file_metadata = {
        "filename": coalesce("filename", "file_name"),
        "sha256": when(~is_package_row(), large.checksum()),
    }
    screened = validated.withColumns(
        {"status": status, "reason": reason, **file_metadata}
    ).drop("is_outdone")
    with_size = large.keep_content_if(
        screened, col("status").isin(OK, ACCEPTED)
    ).withColumn(STAGED_SIZE_COLUMN, large.size_bytes())
    return (
        large.keep_content_if(with_size, col(xml.FLAT).isNull())
        if flatten
        else with_size.drop(xml.FLAT)
    )


def _xml_status(schemas: Schemas) -> Column:
    root = expected_root(schemas)
    return (
        when(~col("table_name").isin(list(schemas)), "no_schema")
        .when(col("xml.error").isNotNull(), "parse_error")
        .when(root.isNull(), "bad_schema")
        .when(col("xml.root") != root, "root_mismatch")
        .otherwise(OK)
    )


def _xml_reason(schemas: Schemas) -> Column:
    root = expected_root(schemas)
    return (
        when(~col("table_name").isin(list(schemas)), "the table has no schema")
        .when(col("xml.error").isNotNull(), col("xml.error"))
        .when(root.isNull(), "the schema has no record element with leaves")
        .when(
            col("xml.root") != root,
            format_string("the root is %s, not %s", "xml.root", root),
        )
    )


@reused
def _dbf_status() -> Column:
    return when(col("dbf.error").isNotNull(), "parse_error").otherwise(OK)


def _with_screening_result(
    files: DataFrame, status: Column, reason: Column, record_count: Column
) -> DataFrame:
    has_invalid_name = col("table_name").isNull()
    return files.withColumns(
        {
            "status": when(has_invalid_name, "bad_name").otherwise(status),
            "reason": when(has_invalid_name, "the name is not valid").otherwise(reason),
            "records": record_count,
        }
    )
