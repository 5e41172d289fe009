"""Pack tokenized documents into training sequences using Sum-of-Squares bin packing.

A document first fills as many whole windows as it can. The remainder is placed, unsplit, at the fill level that
minimizes the sum of squared counts of partially filled windows (Csirik et al., "On the Sum-of-Squares Algorithm for Bin
Packing", 2006). This keeps a few windows open at many levels, so later documents tend to find an exact fit.

The algorithm is online, so each task encodes and packs its own documents in a single pass with no shuffle.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, substring, transform
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dictdock.llm.batches import slice_text_batches, text_or_empty
from dictdock.llm.token_ids import ID_TYPE, TokenEncoder

ID_BYTES = ID_TYPE.itemsize

_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, ids binary, "
    "pieces array<struct<doc_id:long, start:long, length:long, doc_tokens:long, offset:long>>"
)
_SEQUENCES_PER_TASK = 1 << 33
_TOKENS_PER_BATCH = 1 << 20
_NO_WINDOW = 1 << 40


class Piece(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at token offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, begin: int, end: int) -> "Piece":
        return Piece(
            self.doc_id,
            self.doc_tokens,
            self.start + begin,
            self.ids[begin * ID_BYTES : end * ID_BYTES],
        )


class OpenWindows:
    """Partially filled windows, indexed by fill level."""

    def __init__(self, size: int):
        self.size, self.count = size, 0
        self.levels: list[list[list[Piece]]] = [[] for _ in range(size)]
        # Change in the sum of squares when a window leaves or reaches a level. Empty and full windows are excluded.
        self._leaving = np.full(size + 1, _NO_WINDOW)
        self._reaching = np.ones(size + 1, np.int64)
        self._leaving[0] = self._reaching[size] = 0

    def place(self, piece: Piece) -> list[Piece] | None:
        """Place a piece to minimize the sum of squares (ties go to the fullest window). Return the window if full."""
        max_level = self.size - piece.length
        cost_deltas = self._leaving[: max_level + 1] + self._reaching[piece.length :]
        level = max_level - int(cost_deltas[::-1].argmin())
        window = self._take(level) if level else []
        window.append(piece)
        if level == max_level:
            return window
        self.levels[level + piece.length].append(window)
        self._recount(level + piece.length, 1)
        return None

    def close(self, max_padding: int) -> Iterator[list[Piece]]:
        """Flush all windows, fullest first, filling gaps larger than ``max_padding`` from the emptiest windows."""
        remaining = [
            self._take(level)
            for level in range(self.size)
            for _ in range(len(self.levels[level]))
        ]
        donor_index, donor_pieces = 0, []
        while donor_index < len(remaining) or donor_pieces:
            window = remaining.pop() if donor_index < len(remaining) else []
            gap = self.size - sum(piece.length for piece in window)
            while (gap > max_padding or not window) and (
                donor_pieces or donor_index < len(remaining)
            ):
                if not donor_pieces:
                    donor_pieces = remaining[donor_index]
                    donor_index = donor_index + 1
                piece = donor_pieces.pop()
                window.append(piece.part(0, gap))
                if piece.length > gap:
                    donor_pieces.append(piece.part(gap, piece.length))
                gap -= window[-1].length
            yield window

    def _take(self, level: int) -> list[Piece]:
        window = self.levels[level].pop()
        self._recount(level, -1)
        return window

    def _recount(self, level: int, delta: int) -> None:
        self.count += delta
        n_windows = len(self.levels[level])
        self._leaving[level], self._reaching[level] = (
            1 - 2 * n_windows if n_windows else _NO_WINDOW
        ), 1 + 2 * n_windows


def fill_windows(
    documents: Iterable[Piece], size: int, max_padding: int, max_open: int
) -> Iterator[list[Piece]]:
    """Pack a stream of whole documents, buffering at most ``max_open`` windows."""
    open_windows = OpenWindows(size)
    for document in documents:
        for begin in range(0, document.length, size):
            if full_window := open_windows.place(document.part(begin, begin + size)):
                yield full_window
        if open_windows.count >= max_open:
            yield from open_windows.close(max_padding)
    yield from open_windows.close(max_padding)


def pack_sequences(
    docs: DataFrame,
    tokenizer: str | None = None,
    window: int = 1024,
    end_id: int = 0,
    max_padding: int = 32,
    max_open: int = 16384,
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``ids`` (32-bit little-endian) and ``pieces``.

    Each document is encoded with the ``tokenizer`` file (by default, one in ``TOKENIZER_DIR``) and terminated with
    ``end_id``. Every token belongs to exactly one piece, which covers ``length`` of the document's ``doc_tokens``
    tokens, beginning at ``start`` in the document and at ``offset`` in the sequence. Sequences are padded to
    ``window`` with ``end_id``, unless their length is a power of two.

    Open windows are flushed when a task ends or has buffered ``max_open`` of them. Windows that would need more than
    ``max_padding`` padding tokens are first filled by splitting the emptiest ones, so at most one per flush exceeds
    that limit. With ``max_padding=window``, only documents longer than a window are split.

    Null or empty text encodes to just ``end_id``, and long text spans multiple windows. Every row is packed, including
    duplicates and rows with a null id. Other columns are ignored, and empty input produces no sequences. Documents are
    sorted by id and text within each input partition, so task retries are deterministic. Sequence ids are unique but
    not consecutive.
    """
    if window < 1 or max_padding < 0:
        raise ValueError(
            "The window must hold a token, and the padding cannot be negative"
        )
    encoder = docs.sparkSession.sparkContext.broadcast(TokenEncoder(tokenizer))
    schema = to_arrow_schema(StructType.fromDDL(_SEQUENCE_SCHEMA))
    end_bytes = np.array([end_id], ID_TYPE).tobytes()

    def encode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in slice_text_batches(batches):
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            ):
                ids = encoder.value.encode(text)
                yield Piece(doc_id, len(ids) + 1, 0, ids.tobytes() + end_bytes)

    def build_row(sequence_id: int, pieces: list[Piece]) -> tuple:
        *offsets, n_tokens = accumulate((piece.length for piece in pieces), initial=0)
        padding = b"" if n_tokens.bit_count() == 1 else end_bytes * (window - n_tokens)
        piece_metadata = [
            (p.doc_id, p.start, p.length, p.doc_tokens, offset)
            for p, offset in zip(pieces, offsets)
        ]
        return (
            sequence_id,
            n_tokens,
            b"".join(piece.ids for piece in pieces) + padding,
            piece_metadata,
        )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = fill_windows(encode_documents(batches), window, max_padding, max_open)
        indexed_windows = enumerate(
            windows, TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        )
        for chunk in batched(indexed_windows, _TOKENS_PER_BATCH // window + 1):
            yield pa.record_batch(
                [list(column) for column in zip(*(build_row(*item) for item in chunk))],
                schema,
            )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, _SEQUENCE_SCHEMA
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``pack_sequences`` output to one row per piece, with its ``sequence_id`` and its slice of ``ids``."""

    def with_ids(piece: Column) -> Column:
        byte_offset, byte_length = (
            ID_BYTES * piece[name].cast("int") for name in ("offset", "length")
        )
        return piece.withField("ids", substring("ids", byte_offset + 1, byte_length))

    return sequences.select("sequence_id", inline(transform("pieces", with_ids)))
