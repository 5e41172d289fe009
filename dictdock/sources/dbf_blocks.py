"""Split DBF files of any size into small chunks.

Records have a fixed width, so a task can fetch any range of them. Each chunk gets a copy of the header with an
updated record count, which makes it a standalone DBF file that ``sources.dbf`` can read.
"""

import struct
from collections.abc import Iterator
from typing import BinaryIO

from dictdock.sources.large import PIECE_BYTES


def record_pieces(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Split a valid DBF file into chunks, yielding each with the number of live records before it.

    Chunks without live records are skipped. A file with no live records yields a single empty chunk.
    """
    header_prefix = stream.read(12)
    record_count, header_length, record_length = struct.unpack("<4xIHH", header_prefix)
    header = header_prefix + stream.read(header_length - 12)
    records_per_chunk = max(PIECE_BYTES // record_length, 1)
    row_offset = 0
    for start in range(0, record_count, records_per_chunk):
        count = min(records_per_chunk, record_count - start)
        records = stream.read(count * record_length)
        if live_count := records[::record_length].count(b" "):
            yield row_offset, with_record_count(header, count) + records
            row_offset += live_count
    if not row_offset:
        yield 0, with_record_count(header, 0)


def with_record_count(header: bytes, count: int) -> bytes:
    """Return a copy of ``header`` with its record count set to ``count``."""
    return header[:4] + count.to_bytes(4, "little") + header[8:]
