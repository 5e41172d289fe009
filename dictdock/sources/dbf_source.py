"""``spark.read.format("dbf")``: a splittable data source for dBASE III files of any size.

Records have a fixed width, so partitions are planned from file sizes alone, as for Spark's built-in formats. Each task
reads the header and then the records that start in its byte range. Malformed files are skipped.
"""

import os
import struct
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from fnmatch import fnmatchcase
from itertools import accumulate, takewhile
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrameReader, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from dictdock.sources.dbf import CP866_LANGUAGE_BYTES, FIELD_TYPES
from dictdock.sources.dbf_blocks import with_record_count
from dictdock.storage import resolve_filesystem, open_file

PARTITION_BYTES = 8 << 20

_FILES_PER_PARTITION = 256


class DbfSource(DataSource):
    """Data source for a single DBF file or all DBF files under a folder. Register it with ``dbf_reader``.

    Each non-deleted record becomes a row with ``_path`` (relative to the folder), ``_record`` (its index in the file,
    counting deleted records) and the raw text of each field, or null if its file lacks the field. The inferred schema
    is the union of the upper-cased fields of all files. With an explicit schema, only the requested fields are decoded
    and no headers are read up front. Options:

    - ``pathGlobFilter``: case-insensitive file name pattern; ``*.dbf`` by default.
    - ``partitionBytes``: maximum bytes per partition. Large files are split and small ones packed together.
    - ``codePage``: single-byte code page for all files; by default it is detected from each header.
    - ``rows``: ``records`` (default), ``blocks`` or ``headers``. ``blocks`` returns ``path``, ``first_record`` and
      ``content``, with each range as a standalone DBF file for the expressions in ``sources.dbf``. ``headers`` returns
      one header-only block per file.
    """

    @classmethod
    def name(cls) -> str:
        return "dbf"

    def schema(self) -> StructType:
        files = _FileListing(self.options)
        if files.rows != "records":
            columns = {
                "path": StringType(),
                "first_record": LongType(),
                "content": BinaryType(),
            }
        else:
            with ThreadPoolExecutor() as pool:
                names = [
                    name
                    for fields in pool.map(files.fields_of, files.sizes())
                    for name in fields
                ]
            columns = {"_path": StringType(), "_record": LongType()} | dict.fromkeys(
                names, StringType()
            )
        return StructType([StructField(*column) for column in columns.items()])

    def reader(self, schema: StructType) -> DataSourceReader:
        return _RangeReader(_FileListing(self.options), to_arrow_schema(schema))


def dbf_reader(spark: SparkSession) -> DataFrameReader:
    """Register the data source with the session and return ``spark.read.format("dbf")``."""
    spark.dataSource.register(DbfSource)
    return spark.read.format(DbfSource.name())


class _Header(NamedTuple):
    data: bytes
    declared: int
    record_length: int
    code_page: str
    fields: dict[str, slice]


class _FileListing:
    """The input files selected by the reader options."""

    def __init__(self, options: Mapping[str, str]):
        path = options["path"].rstrip("/")
        self.folder = (
            path if ":" in path.partition("/")[0] else f"file:{os.path.abspath(path)}"
        )
        self.only = None
        filesystem, root = resolve_filesystem(self.folder)
        if filesystem.get_file_info(root).is_file:
            self.folder, _, self.only = self.folder.rpartition("/")
        self.pattern = options.get("pathGlobFilter", "*.dbf").lower()
        self.code_page = options.get("codePage")
        self.rows = options.get("rows", "records")
        self.partition_bytes = options.get("partitionBytes", PARTITION_BYTES)
        if self.rows not in ("records", "blocks", "headers"):
            raise ValueError(f"Rows are records, blocks or headers, not {self.rows}")

    def sizes(self) -> dict[str, int]:
        filesystem, root = resolve_filesystem(self.folder)
        if self.only:
            return {self.only: filesystem.get_file_info(f"{root}/{self.only}").size}
        entries = filesystem.get_file_info(FileSelector(root, recursive=True))
        matching = (
            info
            for info in entries
            if info.is_file and fnmatchcase(info.base_name.lower(), self.pattern)
        )
        return dict(
            sorted((info.path[len(root) + 1 :], info.size) for info in matching)
        )

    def open(self, path: str) -> pa.NativeFile:
        return open_file(f"{self.folder}/{path}")

    def fields_of(self, path: str) -> list[str]:
        with self.open(path) as file:
            return list(header.fields) if (header := self.header_of(file)) else []

    def header_of(self, file: pa.NativeFile) -> _Header | None:
        """Parse the DBF header, or return None if the file is malformed."""
        prefix = file.read(32).ljust(32, b"\0")
        record_count, header_length, record_length, language_byte = struct.unpack_from(
            "<4xIHH17xB", prefix
        )
        if (
            header_length <= 32
            or file.size() < header_length + record_count * record_length
        ):
            return None
        descriptors = file.read(header_length - 32)
        positions = list(
            takewhile(
                lambda pos: descriptors[pos] != ord("\r"),
                range(0, len(descriptors), 32),
            )
        )
        if 32 * len(positions) >= len(descriptors):
            return None
        entries = [
            struct.unpack_from("<11sc4xB", descriptors, pos) for pos in positions
        ]
        offsets = list(accumulate((length for *_, length in entries), initial=1))
        if offsets[-1] != record_length or any(
            dtype.decode("latin-1") not in FIELD_TYPES for _, dtype, _ in entries
        ):
            return None
        code_page = self.code_page or (
            "cp866" if language_byte in CP866_LANGUAGE_BYTES else "cp1251"
        )
        fields = {}
        for (raw_name, _, length), offset in zip(entries, offsets):
            field_name = raw_name.partition(b"\0")[0].decode(code_page, "replace")
            fields.setdefault(field_name.upper(), slice(offset, offset + length))
        return _Header(
            prefix + descriptors, record_count, record_length, code_page, fields
        )


class _RangeReader(DataSourceReader):
    def __init__(self, files: _FileListing, schema: pa.Schema):
        self._files, self._schema = files, schema

    def partitions(self) -> list[InputPartition]:
        max_bytes = int(self._files.partition_bytes)
        bins = [[]]
        bin_bytes = 0
        for path, size in self._files.sizes().items():
            size = 1 if self._files.rows == "headers" else size
            for start in range(0, size, max_bytes):
                end = min(start + max_bytes, size)
                if (
                    bin_bytes + end - start > max_bytes
                    or len(bins[-1]) == _FILES_PER_PARTITION
                ):
                    bins.append([])
                    bin_bytes = 0
                bins[-1].append((path, start, end))
                bin_bytes += end - start
        return [InputPartition(ranges) for ranges in bins]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for path, start, end in partition.value:
            with self._files.open(path) as file:
                if not (header := self._files.header_of(file)):
                    continue
                data_offset, length = len(header.data), header.record_length
                first, stop = (
                    min(len(range(data_offset, bound, length)), header.declared)
                    for bound in (start, end)
                )
                records = file.read_at(
                    (stop - first) * length, data_offset + first * length
                )
            if self._files.rows == "records":
                yield self._decoded(path, header, first, records)
            elif records or start == 0:
                block = with_record_count(header.data, stop - first) + records
                yield pa.record_batch([[path], [first], [block]], self._schema)

    def _decoded(
        self, path: str, header: _Header, first: int, records: bytes
    ) -> pa.RecordBatch:
        text = records.decode(header.code_page, "replace")
        length = header.record_length
        active = {
            first + i: text[i * length : (i + 1) * length]
            for i, flag in enumerate(text[::length])
            if flag == " "
        }

        def build_column(name: str) -> list:
            if field_slice := header.fields.get(name.upper()):
                return [record[field_slice].rstrip(" \0") for record in active.values()]
            return (
                list(active)
                if name == "_record"
                else [path if name == "_path" else None] * len(active)
            )

        return pa.record_batch(
            [build_column(name) for name in self._schema.names], self._schema
        )
