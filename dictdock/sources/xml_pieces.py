"""Check that an XML document is well-formed and find its split points in a single streaming pass."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import cache
from itertools import chain
from typing import BinaryIO
from xml.parsers import expat
from xml.sax.saxutils import quoteattr

from dictdock.sources.large import PIECE_BYTES, iter_chunks


class MalformedXmlError(Exception):
    """A document is not well-formed, or has a DOCTYPE, which could expand entities or reference external ones."""


def check(parser: "expat.XMLParserType", chunks: Iterable[bytes]) -> int:
    """Validate a whole document by feeding it to ``parser``, and return its size in bytes."""

    def reject_doctype(*_declaration: object) -> None:
        raise MalformedXmlError("a DOCTYPE is not allowed")

    parser.StartDoctypeDeclHandler, size = reject_doctype, 0
    for chunk in chain(filter(None, chunks), [b""]):
        size += len(chunk)
        try:
            parser.Parse(chunk, not chunk)
        except (expat.ExpatError, LookupError, ValueError) as error:
            raise MalformedXmlError(str(error)) from error
    return size


def index_records(stream: BinaryIO, record_name: str) -> tuple[str, int, list[tuple]]:
    """Validate a document and return its root name, record count and byte ranges (``large.RANGES_SCHEMA``).

    Range boundaries fall at the start of a record that is not nested in another. Ancestors open at a boundary are
    closed at the end of one range and reopened, with their namespaces, at the start of the next.
    """
    parser, ancestors, namespaces, ranges = (
        expat.ParserCreate(namespace_separator="}"),
        [],
        [],
        [],
    )
    record_count = record_depth = first_row = start = 0
    leading_bytes, header, root = stream.read(2), b"", None
    codec = {
        b"\xff\xfe": "utf-16-le",
        b"<\0": "utf-16-le",
        b"\xfe\xff": "utf-16-be",
        b"\0<": "utf-16-be",
    }.get(leading_bytes)
    prolog = "\N{ZERO WIDTH NO-BREAK SPACE}" if codec else ""
    is_record = cache(lambda tag: _local_name(tag) == record_name)

    def handle_xml_declaration(
        _version: str, encoding: str | None, _standalone: int
    ) -> None:
        nonlocal codec, prolog
        if encoding and not codec:
            codec, prolog = encoding, f'<?xml version="1.0" encoding="{encoding}"?>'

    def handle_namespace(prefix: str | None, uri: str | None) -> None:
        namespaces.append(
            f" xmlns{':' + prefix if prefix else ''}={quoteattr(uri or '')}"
        )

    def split_at(end: int) -> None:
        nonlocal first_row, start, header
        footer = "".join(f"</{name}>" for name, _ in reversed(ancestors))
        ranges.append((first_row, start, end, header, footer.encode(codec or "utf-8")))
        next_header = prolog + "".join(
            f"<{name}{xmlns_attrs}>" for name, xmlns_attrs in ancestors
        )
        first_row, start, header = (
            record_count,
            end,
            next_header.encode(codec or "utf-8", "xmlcharrefreplace"),
        )

    def handle_start_element(tag: str, _attributes: dict[str, str]) -> None:
        nonlocal record_count, record_depth
        if is_record(tag):
            if (
                record_count
                and not record_depth
                and parser.CurrentByteIndex - start >= PIECE_BYTES
            ):
                split_at(parser.CurrentByteIndex)
            record_count, record_depth = record_count + 1, record_depth + 1
        elif not record_depth:
            ancestors.append((_qualified_name(tag), "".join(namespaces)))
        namespaces.clear()

    def handle_end_element(tag: str) -> None:
        nonlocal record_depth, root
        root = tag
        if record_depth:
            record_depth -= is_record(tag)
        else:
            ancestors.pop()

    (
        parser.namespace_prefixes,
        parser.XmlDeclHandler,
        parser.StartNamespaceDeclHandler,
    ) = (True, handle_xml_declaration, handle_namespace)
    parser.StartElementHandler, parser.EndElementHandler = (
        handle_start_element,
        handle_end_element,
    )
    size = check(parser, chain([leading_bytes], iter_chunks(stream)))
    return (
        _local_name(root),
        record_count,
        [*ranges, (first_row, start, size, header, b"")],
    )


def iter_element_splits(
    stream: BinaryIO, names: Mapping[str, str]
) -> Iterator[tuple[bytes, int, list[tuple]]]:
    """Split a document of any structure, yielding each split's bytes, first new element index and ancestor states.

    A boundary may fall before any start tag. The next split is prefixed with the original bytes of each open ancestor,
    up to its first child, and carries their state from ``_EnclosingElement.resumed``. No end tags are added,
    so every element ends in exactly one split.
    """
    parser, buffer, completed_splits = (
        expat.ParserCreate(namespace_separator="}"),
        bytearray(),
        [],
    )
    # One stack entry per open element: index, start offset, first child's offset and child runs since the last split.
    stack, ancestors, header = [], [], b""
    next_index = first_index = split_start = 0
    split_threshold = PIECE_BYTES

    def emit_split(end: int) -> None:
        closed_flags = [
            depth >= len(stack) or stack[depth][0] != ancestor.number
            for depth, ancestor in enumerate(ancestors)
        ]
        ancestor_states = [
            ancestor.resumed(is_closed)
            for ancestor, is_closed in zip(ancestors, closed_flags)
        ]
        completed_splits.append(
            (header + buffer[: end - split_start], first_index, ancestor_states)
        )
        del ancestors[closed_flags.count(False) :]

    def split_at(offset: int) -> None:
        nonlocal header, first_index, split_start, split_threshold
        emit_split(offset)
        nth = 1
        for depth, (element_index, start, head_end, runs) in enumerate(stack):
            if depth == len(ancestors):
                ancestors.append(
                    _EnclosingElement(
                        element_index,
                        nth,
                        buffer[start - split_start : head_end - split_start],
                        runs,
                    )
                )
            nth = ancestors[depth].advance()
        del buffer[: offset - split_start]
        header, first_index, split_start = (
            b"".join(ancestor.head for ancestor in ancestors),
            next_index,
            offset,
        )
        # Grow the split size with the header, so repeated headers add no more bytes than the document itself.
        split_threshold = offset + max(PIECE_BYTES, len(header))

    def handle_start_element(tag: str, _attributes: dict[str, str]) -> None:
        nonlocal next_index
        offset = 0
        if stack:
            offset, parent, name = parser.CurrentByteIndex, stack[-1], names[tag]
            parent[2] = parent[2] or offset
            if offset >= split_threshold:
                split_at(offset)
            runs = parent[3]
            if runs and runs[-1][0] == name:
                runs[-1][2] += 1
            else:
                runs.append([name, next_index, 1])
        stack.append([next_index, offset, 0, []])
        next_index += 1

    parser.StartElementHandler, parser.EndElementHandler = (
        handle_start_element,
        lambda _tag: stack.pop(),
    )
    for chunk in chain(iter_chunks(stream), [b""]):
        buffer += chunk
        parser.Parse(chunk, not chunk)
        if not chunk:
            emit_split(split_start + len(buffer))
        yield from completed_splits
        completed_splits.clear()


class _EnclosingElement:
    """An element spanning splits. ``runs`` holds its child runs in the current split and ``earlier`` the prior ones."""

    def __init__(self, number: int, nth: int, head: bytearray, runs: list[list]):
        self.number = number
        self.nth = nth
        self.head = head
        self.runs = runs
        self.counts, self.earlier = Counter(), []

    def resumed(self, is_closed: bool) -> tuple:
        """Return resume state: index, ``nth``, prior counts of this split's child names and, if closed, prior runs."""
        counts = {name: self.counts[name] for name, _, _ in self.runs}
        return (
            self.number,
            self.nth,
            list(counts.items()),
            self.earlier if is_closed else [],
        )

    def advance(self) -> int:
        """Merge the current split's runs into ``earlier`` and return the ``nth`` of the latest child."""
        for name, run_start, run_length in self.runs:
            self.counts[name] += run_length
            _, run_start, prior_length = (
                self.earlier.pop()
                if self.earlier and self.earlier[-1][0] == name
                else (name, run_start, 0)
            )
            self.earlier.append((name, run_start, prior_length + run_length))
        self.runs.clear()
        return self.counts[self.earlier[-1][0]] if self.earlier else 0


def _qualified_name(tag: str) -> str:
    """Convert an expat name (``local``, ``namespace}local`` or ``namespace}local}prefix``) to a qualified name."""
    return ":".join(reversed(tag.split("}")[1:] or [tag]))


def _local_name(tag: str) -> str:
    return _qualified_name(tag).rpartition(":")[2].lower()
