"""Test data builders for input file formats and landing tables."""

import io
import json
import re
import struct
import warnings
import zipfile
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from dictdock.sources.tables import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
}


class CorruptMember(bytes):
    """ZIP member content that ``archive`` writes with an invalid CRC."""


def at(minutes: float = 0, year: int = 2025) -> datetime:
    return datetime(year, 1, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def leaf(name: str, xsd_type: str = "string", attributes: str = "") -> str:
    return f'<xs:element name="{name}" type="xs:{xsd_type}" {attributes}/>'


def restricted_leaf(name: str, base: str, *facets: tuple[str, object]) -> str:
    facets_xml = "".join(f'<xs:{facet} value="{value}"/>' for facet, value in facets)
    restriction = f'<xs:restriction base="xs:{base}">{facets_xml}</xs:restriction>'
    return f'<xs:element name="{name}"><xs:simpleType>{restriction}</xs:simpleType></xs:element>'


def parent(name: str, *children: str, repeated: bool = False) -> str:
    """Build a complex XSD element declaration. A child given as a bare name becomes a string element."""
    body = "".join(
        child if child.startswith("<") else leaf(child) for child in children
    )
    occurs = 'minOccurs="0" maxOccurs="unbounded"' if repeated else ""
    content = f"<xs:complexType><xs:sequence>{body}</xs:sequence></xs:complexType>"
    return f'<xs:element name="{name}" {occurs}>{content}</xs:element>'


def xsd(root: str) -> str:
    return f'<xs:schema xmlns:xs="http://www.w3.org/2001/XMLSchema">{root}</xs:schema>'


def flat_xsd(*children: str) -> str:
    return xsd(parent("packet", parent("zap", *children, repeated=True)))


def flat_xml(*records: dict) -> bytes:
    bodies = (
        "".join(
            f"<{name}>{escape(str(value))}</{name}>" for name, value in record.items()
        )
        for record in records
    )
    return (
        f"<packet>{''.join(f'<zap>{body}</zap>' for body in bodies)}</packet>".encode()
    )


def fields_of(layout: str) -> list[tuple[str, str, int, int]]:
    """Parse a layout such as ``"CODE:C6 TARIF:N10.2"`` into ``(name, type, length, decimals)`` tuples."""
    matches = re.findall(r"(\S+):(\w)(\d+)(?:\.(\d+))?", layout)
    return [
        (name, field_type, int(length), int(decimals or 0))
        for name, field_type, length, decimals in matches
    ]


def dbf(layout: str, records=(), language: int = 0xC9, deleted=()) -> bytes:
    codec = "cp866" if language in (0x26, 0x65) else "cp1251"
    fields = fields_of(layout)
    sizes = len(records), 33 + 32 * len(fields), 1 + sum(field[2] for field in fields)
    parts = [struct.pack("<B3xIHH17xB2x", 3, *sizes, language)]
    parts += [
        struct.pack("<11sc4xBB14x", name.encode(codec), field_type.encode(), *size)
        for name, field_type, *size in fields
    ]
    parts.append(b"\r")
    for index, record in enumerate(records):
        parts.append(b"*" if index in deleted else b" ")
        for value, (_, field_type, length, _) in zip(record, fields, strict=True):
            data = (
                value
                if isinstance(value, bytes)
                else str(value).encode(codec, "replace")
            )[:length]
            parts.append(
                data.rjust(length) if field_type in "NF" else data.ljust(length)
            )
    return b"".join(parts) + b"\x1a"


def descriptor(layout: str) -> str:
    return json.dumps(
        {
            "columns": [
                dict(zip(("name", "type", "length", "decimal"), f))
                for f in fields_of(layout)
            ]
        }
    )


def archive(members) -> bytes:
    """Build a ZIP archive from ``(path, content)`` pairs or a mapping. Duplicate paths are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as zip_file:
        for path, content in members.items() if isinstance(members, dict) else members:
            entry = zipfile.ZipInfo(path, (2025, 1, 2, 3, 4, 6))
            zip_file.writestr(
                entry,
                content,
                zipfile.ZIP_DEFLATED if len(content) % 3 else zipfile.ZIP_STORED,
            )
            entry.CRC ^= isinstance(content, CorruptMember)
    return buffer.getvalue()


def arrow_table(name: str, rows) -> pa.Table:
    """Build a landing table from tuples in column order or from dicts. Missing columns are null."""
    columns = dict(column.split(" ") for column in TABLE_SCHEMAS[name].split(", "))
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}),
    )


def write_file_tree(folder: Path, files: dict[str, bytes | str]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def write_landing(folder: Path, **tables) -> str:
    """Write all landing tables and return their folder. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_large_landing(folder: Path, num_senders: int) -> str:
    """Write one package and one standalone XML file per sender, each with a single synthetic 100 kB record.

    A single task reads them all.
    """
    document = flat_xml({"Id": Random(0).randbytes(50_000).hex()})
    package = archive({"V0020125.xml": document})
    return write_landing(
        folder,
        packages=[
            (sender_id, sender_id, "NSI01251.zip", at(sender_id), package)
            for sender_id in range(num_senders)
        ],
        xml_files=[
            (sender_id, sender_id, "V0020125.xml", at(sender_id), document)
            for sender_id in range(num_senders)
        ],
        schema_files=[("xsd/v002.xsd", flat_xsd("Id"))],
    )
