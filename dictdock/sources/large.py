"""Support for files too large to store inline in a row.

A large file has null ``content``. Its ``large`` column holds the location to stream it from, plus metadata computed in
a single pass: size, checksum, leading bytes and, for DBF files, the number of non-deleted records.

A *listed* file has a ``uri`` and a size. It has not been read yet, and operators can open it directly from storage.
"""

import hashlib
import io
import struct
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    length,
    lit,
    sequence,
    sha2,
    transform,
    when,
)

from dictdock.operators.skew import repartition_for_parallelism
from dictdock.sources.expand import expand
from dictdock.storage import open_file
from dictdock.workspace import STAGED_SIZE_COLUMN

LARGE_FILE_BYTES = 16 << 20
PIECE_BYTES = 1 << 20

LARGE_FILE_SCHEMA = "struct<uri:string, archive:binary, member:int, size:bigint, sha256:string, head:binary, live:bigint>"

_SPAN_FIELDS = "start:bigint, end:bigint, opening:binary, closing:binary"
RANGES_SCHEMA = f"array<struct<first_row:bigint, {_SPAN_FIELDS}>>"
"""Contiguous byte ranges of a file, each with the prefix and suffix needed to parse it independently."""

# Upper bound on the length of a DBF header.
_HEAD_BYTES = 1 << 16


def ensure_large_column(files: DataFrame) -> DataFrame:
    """Add a null ``large`` column if it is missing. Landing tables always store ``content`` inline."""
    return (
        files
        if "large" in files.columns
        else files.withColumn("large", lit(None).cast(LARGE_FILE_SCHEMA))
    )


def keep_content_if(files: DataFrame, condition: Column) -> DataFrame:
    """Null out ``content``, ``large`` and ``uri`` in rows that do not match ``condition``."""
    content_cols = (
        name for name in ("content", "large", "uri") if name in files.columns
    )
    return files.withColumns(
        {name: when(condition, col(name)) for name in content_cols}
    )


def lazy_content_columns(files: DataFrame) -> dict[str, Column]:
    """Return the ``content`` and ``large`` columns that ``opened`` needs, without fetching listed files."""
    null = lit(None)
    if "uri" not in files.columns:
        return {
            "content": col("content"),
            "large": (
                col("large")
                if "large" in files.columns
                else null.cast(LARGE_FILE_SCHEMA)
            ),
        }
    file_ref = F.struct("uri", null, null, STAGED_SIZE_COLUMN, null, null, null).cast(
        LARGE_FILE_SCHEMA
    )
    return {
        "content": null.cast("binary"),
        "large": when(col("uri").isNotNull(), file_ref),
    }


def size_bytes() -> Column:
    """Return the size in bytes of an inline or large file."""
    return coalesce(length("content").cast("bigint"), "large.size").alias("size_bytes")


def checksum() -> Column:
    """Return the SHA-256 of an inline or large file as lower-case hex."""
    return coalesce(sha2("content", 256), "large.sha256").alias("sha256")


def compute_file_stats(stream: BinaryIO) -> dict:
    """Compute the ``size``, ``sha256``, ``head`` and ``live`` fields of ``large`` in one pass over ``stream``."""
    head = stream.read(_HEAD_BYTES)
    record_count, header_length, record_length = struct.unpack_from(
        "<4xIHH", head.ljust(12, b"\0")
    )
    digest = hashlib.sha256()
    size = 0
    active_count = 0
    chunk = head
    while chunk:
        digest.update(chunk)
        if record_length:
            offset = max(header_length - size, (header_length - size) % record_length)
            active_count += chunk[
                offset : max(
                    header_length + record_count * record_length - size, 0
                ) : record_length
            ].count(b" ")
        size += len(chunk)
        chunk = stream.read(PIECE_BYTES)
    return {
        "size": size,
        "sha256": digest.hexdigest(),
        "head": head,
        "live": active_count,
    }


@contextmanager
def opened(content: bytes | None, large: dict | None) -> Iterator[BinaryIO]:
    """Open an inline or large file as a binary stream."""
    with ExitStack() as stack:
        if large is None:
            stream = io.BytesIO(content)
        else:
            stream = (
                stack.enter_context(open_file(large["uri"]))
                if large["uri"]
                else io.BytesIO(large["archive"])
            )
            if large["member"] is not None:
                archive = zipfile.ZipFile(stream)
                stream = stack.enter_context(
                    archive.open(archive.infolist()[large["member"]])
                )
        yield stream


def cut(
    files: DataFrame,
    splitter: Callable[..., Iterable[tuple[int, bytes]]],
    keep: Sequence[str],
    *arg_cols: str,
) -> DataFrame:
    """Split each file into rows of ``first_row`` and ``content`` using ``splitter(stream, *arg_cols)``.

    A row with neither ``content`` nor ``large`` is kept as a single split with null content.
    """

    def split_file(
        content: bytes | None, large: dict | None, *args: object
    ) -> Iterator[tuple]:
        if content is None and large is None:
            yield 0, None
            return
        with opened(content, large) as stream:
            yield from splitter(stream, *args)

    return expand(
        ensure_large_column(files),
        split_file,
        ["content", "large", *arg_cols],
        "first_row bigint, content binary",
        keep,
    )


def split_into_ranges(
    files: DataFrame, ranges: Column, keep: Sequence[str], spread: bool = True
) -> DataFrame:
    """Return one row per file range, with ``first_row`` and either ``content`` or a ``span`` for ``read_range_bytes``.

    For files in storage only the offsets are shuffled, and each task fetches its own ranges. Inline files and archive
    members are split while streaming. A row with neither ``content`` nor ``large`` is kept as a single split with null
    content.
    """
    result_schema = (
        f"first_row bigint, content binary, span struct<uri:string, {_SPAN_FIELDS}>"
    )
    with_ranges = ensure_large_column(files).withColumn("spans", ranges)
    splits = expand(
        with_ranges, range_pieces, ["content", "large", "spans"], result_schema, keep
    )
    return repartition_for_parallelism(splits) if spread else splits


def range_pieces(
    content: bytes | None, large: dict | None, spans: list[dict] | None
) -> Iterator[tuple]:
    """Yield ``(first_row, content, span)`` for each split of one file, as used by ``split_into_ranges``."""
    if content is None and large is None:
        yield 0, None, None
    elif spans and large and large["member"] is None:
        yield from (
            (span["first_row"], None, span | {"uri": large["uri"]}) for span in spans
        )
    elif spans:
        with opened(content, large) as stream:
            for span in spans:
                data = stream.read(span["end"] - span["start"])
                yield span["first_row"], span["opening"] + data + span["closing"], None


def read_range_bytes(content: bytes | None, span: dict | None) -> bytes | None:
    """Return the bytes of a split produced by ``split_into_ranges``."""
    if span is None:
        return content
    with open_file(span["uri"]) as file:
        return (
            span["opening"]
            + file.read_at(span["end"] - span["start"], span["start"])
            + span["closing"]
        )


def read_file_splits(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Read the ``content`` of large staged files in parallel splits, with the split index in ``first_row``."""

    def build_range(start: Column, index: Column) -> Column:
        return F.struct(
            index,
            start,
            least(start + PIECE_BYTES, STAGED_SIZE_COLUMN),
            lit(b""),
            lit(b""),
        )

    ranges = transform(
        sequence(lit(0), col(STAGED_SIZE_COLUMN) - 1, lit(PIECE_BYTES)), build_range
    ).cast(RANGES_SCHEMA)
    splits = split_into_ranges(files, ranges, keep)
    keep = [*keep, "first_row"]
    return expand(
        splits,
        lambda *split: [(read_range_bytes(*split),)],
        ["content", "span"],
        "content binary",
        keep,
    )


def iter_chunks(stream: BinaryIO) -> Iterator[bytes]:
    """Iterate over the rest of ``stream`` in chunks of at most ``PIECE_BYTES``."""
    return iter(lambda: stream.read(PIECE_BYTES), b"")
