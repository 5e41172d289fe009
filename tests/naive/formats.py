"""Simple in-memory reference parsers for the supported file formats."""

import csv
import io
import json
import re
import struct
import zipfile
import zlib
from contextlib import suppress
from functools import cached_property
from types import SimpleNamespace
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

from tests.naive.values import (
    COMPACT_DATE_PATTERN,
    clean,
    group,
    strip,
    to_date,
    to_decimal,
    to_type,
)

XSD_TYPES = {
    "xs:int": "int",
    "xs:integer": "int",
    "xs:long": "bigint",
    "xs:decimal": "decimal(18,2)",
    "xs:double": "double",
    "xs:date": "date",
    "xs:dateTime": "timestamp_ntz",
    "xs:boolean": "boolean",
    "xs:base64Binary": "binary",
}


def element_name(element):
    return element.localName.lower()


def children(element, name=None):
    return [
        c
        for c in element.childNodes
        if c.nodeType == c.ELEMENT_NODE and name in (None, element_name(c))
    ]


def walk(element):
    yield element
    for child in children(element):
        yield from walk(child)


def element_text(element):
    text = ""
    for node in element.childNodes:
        if node.nodeType == node.ELEMENT_NODE:
            break
        if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
            text += node.data
    return text.strip()


def resolve_path(element, steps):
    """Follow the first matching child at each step and return ``(element, None)`` or ``(None, missing_step)``."""
    for step in steps:
        if not children(element, step.lower()):
            return None, step.lower()
        element = children(element, step.lower())[0]
    return element, None


def value_at_path(element, *steps):
    target, _ = resolve_path(element, steps)
    return None if target is None else element_text(target)


def parse_xml(content):
    with suppress(ExpatError, LookupError, ValueError):
        document = minidom.parseString(content)
        return None if document.doctype else document.documentElement
    return None


def parse_xsd(text):
    document = parse_xml(text)
    elements = (
        [e for e in walk(document) if element_name(e) == "element"] if document else []
    )
    record = next(
        (e for e in elements if e.getAttribute("maxOccurs") == "unbounded"), None
    )
    leaves = []
    declared = set()
    queue = [(record, (), False)] if record else []
    while queue:
        node, steps, parent_repeatable = queue.pop(0)
        for sequence in (
            s for c in children(node, "complextype") for s in children(c, "sequence")
        ):
            for child in children(sequence, "element"):
                path = (*steps, child.getAttribute("name"))
                is_repeatable = parent_repeatable or child.getAttribute(
                    "maxOccurs"
                ) not in ("", "1")
                declared.add("/".join(path).lower())
                if children(child, "complextype"):
                    queue.append((child, path, is_repeatable))
                else:
                    xsd_type = child.getAttribute("type") or "".join(
                        e.getAttribute("base") for e in walk(child)
                    )
                    name = "-".join(path).lower()
                    data_type = XSD_TYPES.get(xsd_type, "string")
                    leaves.append(
                        SimpleNamespace(
                            steps=path, name=name, type=data_type, repeats=is_repeatable
                        )
                    )
    root, record = (
        e and e.getAttribute("name").lower()
        for e in (next(iter(elements), None), record)
    )
    return SimpleNamespace(
        text=text, root=root, record=record, leaves=leaves, declared=declared
    )


class Dbf:
    def __init__(self, content):
        self.fields, self.sound = None, False
        if len(content) < 32:
            return
        row_count, start, width = struct.unpack_from("<IHH", content, 4)
        self.codec = "cp866" if content[29] in (0x26, 0x65) else "cp1251"
        end = next(
            (
                offset
                for offset in range(32, min(start, len(content)), 32)
                if content[offset] == 13
            ),
            None,
        )
        if end is None or len(content) < start:
            return
        descriptors = [content[offset : offset + 32] for offset in range(32, end, 32)]
        self.fields = [
            (
                d[:11].split(b"\0")[0].decode(self.codec, "replace"),
                chr(d[11]),
                d[16],
                d[17],
            )
            for d in descriptors
        ]
        supported = all(field[1] in "CNFDL" for field in self.fields)
        self.sound = (
            supported
            and 1 + sum(f[2] for f in self.fields) == width
            and len(content) >= start + row_count * width
        )
        if self.sound:
            raw = [
                content[start + i * width : start + (i + 1) * width]
                for i in range(row_count)
            ]
            self.deleted = sum(record[:1] == b"*" for record in raw)
            self.stored = [
                self._cut(io.BytesIO(record[1:]))
                for record in raw
                if record[:1] == b" "
            ]

    def _cut(self, record):
        return [
            record.read(field[2]).rstrip(b" \0").decode(self.codec, "replace")
            for field in self.fields
        ]

    def position(self, name):
        return next(
            (
                i
                for i, field in enumerate(self.fields)
                if field[0].upper() == name.upper()
            ),
            None,
        )

    def column(self, name):
        return [
            None if self.position(name) is None else record[self.position(name)]
            for record in self.stored
        ]

    def values(self):
        return [
            [self._value(text, *field[1:]) for text, field in zip(record, self.fields)]
            for record in self.stored
        ]

    @staticmethod
    def _value(text, type_code, length, decimals):
        if type_code == "N":
            number = to_decimal(text, length, decimals)
            return None if number is None else f"{number:f}"
        if type_code == "D":
            return (
                to_date(text, COMPACT_DATE_PATTERN)
                and to_date(text, COMPACT_DATE_PATTERN).isoformat()
            )
        if type_code == "L":
            return {"t": "True", "y": "True", "f": "False", "n": "False"}.get(
                strip(text).lower()
            )
        if type_code == "F":
            return None if to_type(text, "double") is None else strip(text)
        return clean(text)


def parse_csv(content):
    """Return the header and data rows, padded or truncated to the header's width."""
    csv.field_size_limit(1 << 30)
    rows = [
        row
        for row in csv.reader(
            io.StringIO(content.decode("utf-8-sig", "replace"), newline="")
        )
        if row
    ]
    return [(row + [""] * len(rows[0]))[: len(rows[0])] for row in rows]


def parse_json(content):
    with suppress(AttributeError, KeyError, TypeError, ValueError):
        columns = json.loads(content)["columns"]
        return [
            (
                c["name"] + "",
                c["type"] + "",
                c.get("length", 0) | 0,
                c.get("decimal", 0) | 0,
            )
            for c in columns + []
        ]
    return None


def inspect_file(file, name, ext, schemas):
    """Set the table, status, record count and parsed content on a standalone file or archive member."""
    quantifier = {"xml": "{4}", "dbf": "{3,6}"}[ext]
    match = re.fullmatch(
        rf"([a-z0-9]{quantifier})([0-9]{{4}})\.{ext}", name, re.ASCII | re.IGNORECASE
    )
    file.ext, file.table, file.period = (
        ext,
        match and match[1].lower(),
        match and match[2],
    )
    stem = name.rsplit(".", 1)[0].lower()
    file.basename = stem[:-4] if re.fullmatch("[0-9]+", stem[-4:]) else stem
    file.count, errors = -1, {"bad_member": file.content is None, "bad_name": not match}
    if file.content is not None and ext == "dbf":
        file.dbf = Dbf(file.content)
        errors["parse_error"] = not file.dbf.sound
        if file.dbf.sound:
            file.count = len(file.dbf.stored)
            file.header = [f[0] for f in file.dbf.fields]
            file.rows = file.dbf.values()
    elif file.content is not None:
        root, schema = file.root, file.schema = parse_xml(file.content), schemas.get(
            file.basename
        )
        errors |= {"no_schema": not schema, "parse_error": not root}
        if root and schema:
            errors |= {
                "bad_schema": not schema.leaves,
                "root_mismatch": element_name(root) != schema.root,
            }
            file.records = [e for e in walk(root) if element_name(e) == schema.record]
            file.count = len(file.records if schema.record else children(root))
            file.header = [leaf.name for leaf in schema.leaves]
            file.rows = [
                [value_at_path(record, *leaf.steps) for leaf in schema.leaves]
                for record in file.records
            ]
    file.status = next((error for error, failed in errors.items() if failed), "ok")
    return file


class LandingData:
    """Reads a folder's landing tables as lists of rows; delivered files are parsed and sorted by arrival time."""

    def __init__(self, folder):
        self.folder = str(folder)

    def rows(self, name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    @cached_property
    def schemas(self):
        return {
            f.path[4:-4]: parse_xsd(f.content)
            for f in self.rows("schema_files")
            if f.path.startswith("xsd/")
        }

    @cached_property
    def registry(self):
        return {
            f.path[9:-5]: parse_json(f.content)
            for f in self.rows("schema_files")
            if f.path.startswith("registry/")
        }

    @cached_property
    def xml_files(self):
        return self._loose("xml")

    @cached_property
    def dbf_files(self):
        return self._loose("dbf")

    @cached_property
    def packages(self):
        packages = sorted(
            self.rows("packages"), key=lambda p: (p.arrived_at, p.delivery_id)
        )
        for package in packages:
            match = re.fullmatch(
                r"NSI(\d{4})(\d{1,3})\.zip", package.file_name, re.ASCII | re.IGNORECASE
            )
            package.key = match and (package.sender_id, match[1], match[2])
            package.stamp = match and (
                package.sender_id,
                match[1][2:],
                match[1][:2],
                match[2],
            )
            package.entries = _unzip(package.content)
            package.accepted = bool(match) and package.entries is not None
            members = (
                [m for m in package.entries if m.ext in ("xml", "dbf")]
                if package.accepted
                else []
            )
            package.members = [
                inspect_file(member, member.filename, member.ext, self.schemas)
                for member in members
            ]
            package.winners = {
                member.table: member
                for member in package.members
                if member.status == "ok"
            }
        return packages

    @cached_property
    def sends(self):
        return group((p for p in self.packages if p.accepted), lambda p: p.key)

    @cached_property
    def standing(self):
        return [deliveries[-1] for deliveries in self.sends.values()]

    @cached_property
    def bundles(self):
        """Map each (sender, bundle name) to its parsed ``csv`` and ``json`` files, keyed by table."""
        bundles = {}
        for file in self.rows("bundle_files"):
            if re.fullmatch("NSI[0-9]{5,7}_CONVERTED", file.bundle_name):
                bundle = bundles.setdefault(
                    (file.sender_id, file.bundle_name), SimpleNamespace(csv={}, json={})
                )
                if match := re.fullmatch(r"(csv|json)/([^/]+)\.\1", file.path):
                    getattr(bundle, match[1])[match[2]] = (
                        parse_csv if match[1] == "csv" else parse_json
                    )(file.content)
        return bundles

    def _loose(self, ext):
        files = sorted(
            self.rows(f"{ext}_files"), key=lambda f: (f.arrived_at, f.file_id)
        )
        return [inspect_file(file, file.file_name, ext, self.schemas) for file in files]


def filter_convertible(files, table=None):
    return [
        file for file in files if file.status == "ok" and table in (None, file.table)
    ]


def _unzip(content):
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    members = []
    for index, info in enumerate(archive.infolist()):
        filename = info.filename.split("/")[-1]
        ext = filename.rsplit(".", 1)[1].lower() if "." in filename else ""
        modified = "%04d-%02d-%02d %02d:%02d:%02d" % info.date_time
        member = SimpleNamespace(
            index=index,
            path=info.filename,
            filename=filename,
            ext=ext,
            modified=modified,
            content=None,
        )
        with suppress(zipfile.BadZipFile, zlib.error):
            member.content = archive.read(info)
        if filename:
            members.append(member)
    return members
