"""Load the XSD files that define the root, record element and columns of each XML dictionary.

Schemas are configuration: they determine the query plans, so they are read once, after a size check.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from xml.etree import ElementTree

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, when

from dictdock.functions.text import captured
from dictdock.settings import CONF_PREFIX, setting
from dictdock.sources.tables import read_table

# XSD types with a dedicated Spark type. All other types map to string.
SPARK_TYPES = {
    "integer": "int",
    "int": "int",
    "long": "bigint",
    "decimal": "decimal(18,2)",
    "double": "double",
    "date": "date",
    "dateTime": "timestamp_ntz",
    "boolean": "boolean",
    "base64Binary": "binary",
}

# Per-file overhead counted towards the size limit, so that the number of files is bounded too.
_FILE_OVERHEAD_BYTES = 256
_XSD_NAMESPACES = {"": "http://www.w3.org/2001/XMLSchema"}


@dataclass(frozen=True)
class Declaration:
    """An XSD element declaration. ``children`` is None for a leaf and ``max_occurs`` is None if unbounded."""

    name: str
    xsd_type: str
    max_occurs: int | None
    children: tuple["Declaration", ...] | None

    def descendants(self) -> Iterator[tuple[tuple[str, ...], "Declaration"]]:
        """Yield ``(path, declaration)`` for every descendant in breadth-first order."""
        level = [((), self)]
        while level := [
            ((*path, child.name), child)
            for path, node in level
            for child in node.children or ()
        ]:
            yield from level


@dataclass(frozen=True)
class Leaf:
    """A column of a flattened dictionary."""

    steps: tuple[str, ...]
    xsd_type: str

    @property
    def path(self) -> str:
        return "/".join(self.steps).lower()

    @property
    def csv_name(self) -> str:
        return "-".join(self.steps).lower()

    @property
    def typed_name(self) -> str:
        return "_".join(self.steps)

    @property
    def data_type(self) -> str:
        return SPARK_TYPES.get(self.xsd_type, "string")


@dataclass(frozen=True)
class Schema:
    """A parsed XSD. ``root`` is its first element and ``record`` is its first unbounded element."""

    text: str | None
    root: Declaration | None = None
    record: Declaration | None = None

    @property
    def leaves(self) -> list[Leaf]:
        descendants = self.record.descendants() if self.record else ()
        return [
            Leaf(steps, node.xsd_type)
            for steps, node in descendants
            if node.children is None
        ]

    @property
    def repeatable_leaves(self) -> list[Leaf]:
        """The leaves that may occur more than once in a record, directly or through a repeatable ancestor."""
        descendants = self.record.descendants() if self.record else ()
        repeatable_paths = [
            steps for steps, node in descendants if node.max_occurs != 1
        ]
        return [
            leaf
            for leaf in self.leaves
            if any(leaf.steps[: len(steps)] == steps for steps in repeatable_paths)
        ]

    @property
    def column_names(self) -> list[str]:
        return [leaf.csv_name for leaf in self.leaves]

    @property
    def root_name(self) -> str | None:
        return self.root.name.lower() if self.root else None

    @property
    def record_name(self) -> str | None:
        return self.record.name.lower() if self.record else None


Schemas = dict[str, Schema]


def parse_schema(text: str | None) -> Schema:
    """Parse an XSD. An unparseable one yields a schema with no leaves, so only that table's files are rejected."""
    try:
        document = ElementTree.fromstring(text or "")
        nodes = (
            document.find(xpath, _XSD_NAMESPACES)
            for xpath in (".//element", ".//element[@maxOccurs='unbounded']")
        )
        return Schema(
            text,
            *(None if node is None else _parse_declaration(node) for node in nodes),
        )
    except (ElementTree.ParseError, RecursionError, ValueError):
        return Schema(text)


def usable(schemas: Schemas) -> Schemas:
    """Return the schemas that have a record element with leaves."""
    return {table: schema for table, schema in schemas.items() if schema.leaves}


def read_schemas(
    spark: SparkSession, data_dir: str, source_table: str = "schema_files"
) -> Schemas:
    """Read schemas from a landing table, keyed by the table each one describes."""
    texts = collect_schema_texts(
        read_table(spark, data_dir, source_table), r"xsd/([^/]+)\.xsd"
    )
    return {table: parse_schema(text) for table, text in texts.items()}


def read_schema_folder(spark: SparkSession, folder: str) -> Schemas:
    """Read schemas from a folder of UTF-8 files named ``<table>.xsd``."""
    return {
        table: parse_schema(text)
        for table, text in read_folder_texts(spark, folder, "xsd").items()
    }


def read_folder_texts(
    spark: SparkSession, folder: str, suffix: str
) -> dict[str, str | None]:
    """Read the text of each ``<table>.<suffix>`` schema or descriptor in a folder, keyed by lower-cased table name."""
    files_df = spark.read.text(
        str(folder), wholetext=True, pathGlobFilter=f"*.{suffix}"
    )
    return collect_schema_texts(
        files_df.selectExpr("lower(_metadata.file_name) AS path", "value AS content"),
        rf"(.+)\.{suffix}",
    )


def collect_schema_texts(
    files_df: DataFrame, path_pattern: str
) -> dict[str, str | None]:
    """Collect the ``content`` of files whose ``path`` matches, keyed by the table name that the pattern captures.

    The total size must not exceed the ``schemaBytes`` setting. A file that exceeds it on its own is treated as
    unreadable: its text is None, and only that table's files are rejected.
    """
    max_bytes = int(setting("schemaBytes"))
    text_col = when(octet_length("content") <= max_bytes, col("content")).alias("text")
    schemas_df = (
        files_df.select(captured("path", path_pattern, 1).alias("table"), text_col)
        .dropna(subset="table")
        .coalesce(1)
    )
    total_bytes = (
        schemas_df.agg(
            F.sum(coalesce(octet_length("text"), lit(0)) + _FILE_OVERHEAD_BYTES)
        ).collect()[0][0]
        or 0
    )
    if total_bytes > max_bytes:
        raise ValueError(
            f"The schemas need {total_bytes} bytes; raise {CONF_PREFIX}schemaBytes."
        )
    return dict(sorted(schemas_df.collect(), key=lambda row: row.table))


def _parse_declaration(node: ElementTree.Element) -> Declaration:
    restriction = node.find("simpleType/restriction", _XSD_NAMESPACES)
    base_type = "string" if restriction is None else restriction.get("base", "string")
    sequence = node.find("complexType//sequence", _XSD_NAMESPACES)
    children = (
        ()
        if sequence is None
        else tuple(
            map(_parse_declaration, sequence.findall("element[@name]", _XSD_NAMESPACES))
        )
    )
    max_occurs = node.get("maxOccurs", "1")
    return Declaration(
        name=node.get("name", ""),
        xsd_type=node.get("type", base_type).rpartition(":")[2],
        max_occurs=None if max_occurs == "unbounded" else int(max_occurs),
        children=(
            None if node.find("complexType", _XSD_NAMESPACES) is None else children
        ),
    )
