"""Read ZIP archives from a ``content`` column or from storage."""

import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, transform

from dictdock.functions.names import extension, last_segment
from dictdock.operators.skew import repartition_for_parallelism
from dictdock.sources import large
from dictdock.sources.expand import expand
from dictdock.sources.folders import with_file_location, repartition_by_size
from dictdock.sources.large import (
    LARGE_FILE_SCHEMA,
    lazy_content_columns,
    compute_file_stats,
    opened,
)
from dictdock.sources.sizes import read_by_file_size
from dictdock.sources.zip_shares import build_sub_archive, plan_archive_splits

ARCHIVE_ROW = -1
"""The ``member_index`` of the row that represents the archive itself."""

SPLIT_BYTES = 32 << 20
"""The target uncompressed size of each split of a large archive."""

_MEMBER_SCHEMA = f"member_index int, member_path string, modified string, content binary, large {LARGE_FILE_SCHEMA}, error string"
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def is_readable_zip(content: Column, file_ref: Column) -> Column:
    """Check whether a file, given by its ``content`` and ``large`` columns, has a readable ZIP central directory."""

    def has_directory(*source: bytes | dict | None) -> bool:
        with opened(*source) as stream:
            return _try_open_zip(_StoredFile(stream))[0] is not None

    @arrow_udf("boolean")
    def can_open_zip(contents: pa.Array, file_refs: pa.Array) -> pa.Array:
        return pa.array(
            [
                has_directory(data.as_py(), ref.as_py())
                for data, ref in zip(contents, file_refs)
            ],
            pa.bool_(),
        )

    return can_open_zip(content, file_ref)


def unpack(
    archives: DataFrame,
    keep: Sequence[str],
    member_pattern: str = "",
    with_source: bool = False,
    group_key: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return one row per archive (``ARCHIVE_ROW``) and one per member. Listed archives are fetched only at this step.

    Members are extracted into ``content`` or returned as ``large`` file references, which have no size limit.
    Corruption never fails the job: the archive or member row gets an ``error`` instead. Only entries whose path
    contains a match for ``member_pattern`` are extracted. With ``with_source``, the archive row keeps its bytes.

    Large archives are split across tasks by uncompressed member size. Members whose paths have the same
    ``group_key`` go to one task, in reverse order, and are not interleaved with members of other archives.
    """
    row_bytes = large.LARGE_FILE_BYTES

    def extract_archive(
        content: bytes | None, file_ref: dict | None
    ) -> Iterator[tuple]:
        if file_ref:
            with opened(None, file_ref) as file:
                content = file.read()
        with opened(content, None) as stream:
            archive, error = _try_open_zip(_StoredFile(stream))
            yield ARCHIVE_ROW, None, None, (
                content if archive and with_source else None
            ), None, error
            yield from _read_members(
                archive,
                reversed(_entries(archive, member_pattern).items()),
                content,
                row_bytes,
            )

    def read(df: DataFrame, is_large: bool) -> DataFrame:
        df = df.withColumns(lazy_content_columns(df))
        if is_large:
            return _unpack_in_splits(
                df, keep, member_pattern, with_source, group_key, SPLIT_BYTES, row_bytes
            )
        partitioned = repartition_by_size(df) if "uri" in df.columns else df
        return expand(
            partitioned, extract_archive, ["content", "large"], _MEMBER_SCHEMA, keep
        )

    return _with_names(read_by_file_size(archives, read))


def unpack_stored(
    paths: DataFrame,
    folder: str,
    keep: Sequence[str],
    member_pattern: str = "",
    split_bytes: int = SPLIT_BYTES,
    row_bytes: int | None = None,
) -> DataFrame:
    """Like ``unpack``, for archives whose ``path`` is relative to ``folder``. Their sizes need not be known."""
    listing = with_file_location(
        paths.select(F.struct(*keep).alias("kept"), "path", lit(None).alias("size")),
        folder,
    )
    archives = repartition_for_parallelism(
        listing.withColumns(lazy_content_columns(listing)).select(
            "kept.*", "content", "large"
        )
    )
    members = _unpack_in_splits(
        archives,
        keep,
        member_pattern,
        False,
        None,
        split_bytes,
        row_bytes or large.LARGE_FILE_BYTES,
    )
    return _with_names(members)


def find_directory_offset(file: BinaryIO) -> int | None:
    """Return the byte offset of an open archive's central directory, or None if it is missing or unreadable."""
    archive, _ = _try_open_zip(_StoredFile(file))
    return archive and archive.start_dir


class StorageError(Exception):
    """A storage read failed. This does not imply a corrupt archive, so the task fails and is retried."""


class _StoredFile:
    """A file wrapper that raises read errors as ``StorageError`` to distinguish them from archive corruption."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self.seek = file.seek
        self.seekable = file.seekable
        self.tell = file.tell

    def read(self, size: int | None = None) -> bytes:
        try:
            return self._file.read(size)
        except OSError as error:
            raise StorageError(error) from error


def _with_names(members: DataFrame) -> DataFrame:
    filename = last_segment("member_path")
    return members.withColumns({"filename": filename, "ext": extension(filename)})


def _try_open_zip(file: _StoredFile) -> tuple[zipfile.ZipFile | None, str | None]:
    try:
        return zipfile.ZipFile(file), None
    except _CORRUPT_ARCHIVE_ERRORS as error:
        return None, repr(error)


def _unpack_in_splits(
    archives: DataFrame,
    keep: Sequence[str],
    member_pattern: str,
    with_source: bool,
    group_key: Callable[[Column], Column] | None,
    split_bytes: int,
    row_bytes: int,
) -> DataFrame:
    """Plan splits from each archive's central directory and extract them in parallel.

    A split of an archive in storage is a list of members; a split of an inline archive also carries their bytes.
    """

    @arrow_udf("array<string>")
    def list_member_paths(contents: pa.Array, file_refs: pa.Array) -> pa.Array:
        def read_paths(*source: pa.Scalar) -> list[str]:
            with opened(*(scalar.as_py() for scalar in source)) as stream:
                archive, _ = _try_open_zip(_StoredFile(stream))
                return (
                    [entry.orig_filename for entry in archive.infolist()]
                    if archive
                    else []
                )

        return pa.array(map(read_paths, contents, file_refs), pa.list_(pa.string()))

    def plan_splits(
        content: bytes | None, file_ref: dict | None, groups: list[str | None] | None
    ) -> Iterator[tuple]:
        with opened(content, file_ref) as stream:
            archive, error = _try_open_zip(_StoredFile(stream))
        yield 0, None, None, *(
            (content, file_ref) if archive and with_source else (None, None)
        ), error
        entries = _entries(archive, member_pattern)
        sizes = {index: entry.file_size for index, entry in entries.items()}
        for split_number, split in enumerate(
            plan_archive_splits(sizes, groups, split_bytes)
        ):
            positions, split_content = split, content
            if not file_ref:
                # Fall back to the whole archive if its central directory cannot be rewritten for this split.
                with suppress(*_CORRUPT_ARCHIVE_ERRORS):
                    positions, split_content = list(
                        range(len(split))
                    ), build_sub_archive([entries[i] for i in split], archive, content)
            yield split_number, split, positions, split_content, file_ref, None

    def extract_split(
        split: list[int] | None,
        positions: list[int] | None,
        content: bytes | None,
        file_ref: dict | None,
        error: str | None,
    ) -> Iterator[tuple]:
        if split is None:
            yield ARCHIVE_ROW, None, None, content, file_ref, error
            return
        with opened(content, file_ref) as stream:
            archive = zipfile.ZipFile(_StoredFile(stream))
            entries = zip(
                split, (archive.infolist()[position] for position in positions)
            )
            yield from _read_members(
                archive, entries, file_ref["uri"] if file_ref else content, row_bytes
            )

    groups = (
        transform("paths", group_key) if group_key else lit(None).cast("array<string>")
    )
    grouped = archives.withColumn(
        "paths", list_member_paths("content", "large")
    ).withColumn("groups", groups)
    split_schema = f"number int, share array<int>, places array<int>, content binary, large {LARGE_FILE_SCHEMA}, error string"
    splits = expand(
        grouped, plan_splits, ["content", "large", "groups"], split_schema, keep
    )
    spark = archives.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    # Assign each archive's splits to consecutive partitions, starting at an offset derived from its hash.
    partitioned = splits.repartitionById(
        num_partitions, pmod(F.hash(lit(0), *keep), lit(num_partitions)) + col("number")
    )
    return expand(
        partitioned,
        extract_split,
        ["share", "places", "content", "large", "error"],
        _MEMBER_SCHEMA,
        keep,
    )


def _entries(
    archive: zipfile.ZipFile | None, member_pattern: str
) -> dict[int, zipfile.ZipInfo]:
    """Return the file entries that match ``member_pattern``, keyed by their index in the central directory."""
    return {
        index: entry
        for index, entry in enumerate(archive.infolist() if archive else ())
        if not entry.orig_filename.endswith("/")
        and re.search(member_pattern, entry.orig_filename, re.ASCII | re.IGNORECASE)
    }


def _read_members(
    archive: zipfile.ZipFile,
    entries: Iterable[tuple[int, zipfile.ZipInfo]],
    source: str | bytes,
    row_bytes: int,
) -> Iterator[tuple]:
    """Yield one member row per entry. ``source`` is either the archive's URI or its bytes."""
    for index, entry in entries:
        content = file_ref = error = None
        try:
            with archive.open(entry) as member:
                if entry.file_size < row_bytes:
                    # Bound the read so that an entry with an understated size cannot decompress far beyond it.
                    content = member.read(entry.file_size + 1)
                elif (stats := compute_file_stats(member))["size"] < row_bytes:
                    content = archive.read(entry)
                elif isinstance(source, str):
                    file_ref = stats | {"uri": source, "member": index}
                else:
                    file_ref = stats | {
                        "archive": build_sub_archive([entry], archive, source),
                        "member": 0,
                    }
        except _CORRUPT_ARCHIVE_ERRORS as exc:
            error = repr(exc)
        modified = "{:04}-{:02}-{:02} {:02}:{:02}:{:02}".format(*entry.date_time)
        yield index, entry.orig_filename, modified, content, file_ref, error
