"""Read XML documents of any size, from a ``content`` column or ``large`` file references, as record or element rows.

Spark's XML source requires one case-sensitive row tag and one schema per scan, keeps only the last of repeated
elements and returns the records that precede a parse error. Documents are therefore tokenized in Python, in bounded
memory, and all downstream processing uses DataFrames. Elements match by lower-cased local name; an element's
text is the stripped text before its first child.

A typical document is parsed once: the readers validate it while reading, and ``inspect_documents`` can flatten it
while validating. A document too big for an in-memory tree is validated first, then streamed record by record. A large
file gets one serial pass that validates it and indexes record byte offsets; those ranges are then parsed in parallel.
"""

import io
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache, partial
from itertools import chain, islice, starmap
from typing import BinaryIO
from xml.etree.ElementTree import (
    Element,
    ParseError,
    XMLPullParser,
    fromstring,
    iterparse,
)
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    expr,
    inline,
    lit,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from dictdock.operators.skew import repartition_for_parallelism
from dictdock.sources import large as large_files
from dictdock.sources.expand import (
    expand,
    collect_array,
    limit_arrow_batch_size,
    map_per_file,
)
from dictdock.sources.large import (
    LARGE_FILE_SCHEMA,
    RANGES_SCHEMA,
    iter_chunks,
    split_into_ranges,
    opened,
    read_range_bytes,
    range_pieces,
    ensure_large_column,
)
from dictdock.sources.sizes import read_by_file_size, explode_records
from dictdock.sources.xml_pieces import (
    MalformedXmlError,
    check,
    iter_element_splits,
    index_records,
)
from dictdock.sources.xsd import Declaration, Schemas, usable

_PARSE_RESULT_DDL = "root string, records bigint, error string"
_FLAT_RECORD_DDL = "cells array<string>, groups array<string>"
_FLAT_RECORD_ARROW_TYPE = pa.struct(
    {"cells": pa.list_(pa.string()), "groups": pa.list_(pa.string())}
)

INDEX, FLAT = "record_ranges", "flat_records"
INSPECTION_SCHEMA = f"xml struct<{_PARSE_RESULT_DDL}>, {INDEX} {RANGES_SCHEMA}, {FLAT} array<struct<{_FLAT_RECORD_DDL}>>"

_MAX_IN_MEMORY_TREE_BYTES = 3 << 20
_MAX_BUFFERED_BYTES = 64 << 10
_XSI_NIL = "{http://www.w3.org/2001/XMLSchema-instance}nil"
_DOCTYPE_MARKERS = [b"<!DOCTYPE", "<!DOCTYPE".encode("utf-16-le")[:-1]]

_RecordMapper = Callable[[str, Element, Mapping[str, str]], Iterable[tuple]]


def inspect_documents(
    files: DataFrame,
    schemas: Schemas,
    table: Column,
    applies: Column | None = None,
    flatten: bool = False,
) -> DataFrame:
    """Validate every document, or those matching ``applies``, and add ``xml``: ``struct<root, records, error>``.

    ``error`` is null for a well-formed document. ``records`` counts the record elements declared by the schema of
    ``table`` or, if it declares none, the root's children. To save the readers a pass, convertible documents also get
    ``record_ranges`` and, if ``flatten`` is set and they are not large, ``flat_records``.
    """
    source_cols = F.col("content"), (
        F.col("large")
        if "large" in files.columns
        else lit(None).cast(LARGE_FILE_SCHEMA)
    )
    input_cols = (col if applies is None else when(applies, col) for col in source_cols)
    inspection = map_per_file(
        partial(starmap, make_inspector(schemas)),
        INSPECTION_SCHEMA,
        *input_cols,
        table,
        lit(flatten),
    )
    inspected_df = limit_arrow_batch_size(files).select("*", inline(array(inspection)))
    return inspected_df if flatten else inspected_df.drop(FLAT)


def make_inspector(
    schemas: Schemas,
) -> Callable[[bytes | None, dict | None, str | None, bool], tuple]:
    """Build a function that maps ``(content, large, table, flatten)`` to an ``INSPECTION_SCHEMA`` row."""
    record_names = {table: schema.record_name for table, schema in schemas.items()}
    root_names = {table: schema.root_name for table, schema in usable(schemas).items()}
    flatten_record = _make_flattener(_get_leaf_paths(schemas))
    large_file_bytes = large_files.LARGE_FILE_BYTES

    def inspect_document(
        content: bytes | None, large: dict | None, table: str | None, flatten: bool
    ) -> tuple:
        if content is None and large is None:
            return (None, None, None), None, None
        record_name = record_names.get(table, "")
        rows = None
        ranges = [(0, 0, len(content or b""), b"", b"")]
        try:
            if table in root_names and (large or len(content) >= large_file_bytes):
                with opened(content, large) as stream:
                    root, record_count, ranges = index_records(stream, record_name)
            elif table in root_names and flatten:
                root, indexed_rows = _parse(content, table, record_name, flatten_record)
                rows = collect_array(
                    (row[1:] for row in indexed_rows), _FLAT_RECORD_ARROW_TYPE
                )
                record_count = len(rows)
            else:
                root, record_count = _count(content, large, record_name)
        except MalformedXmlError as error:
            return (None, None, str(error)), None, None
        return (root, record_count, None), *(
            (ranges, rows) if root == root_names.get(table) else (None, None)
        )

    return inspect_document


def read_records(
    files: DataFrame,
    schemas: Schemas,
    keep: Sequence[str],
    paths: Mapping[str, Sequence[str]] | None = None,
    keep_empty: bool = False,
    spread: bool | None = None,
) -> DataFrame:
    """Return one row per record, for files from any mix of tables (``table_name``) that have a usable schema.

    ``cells`` holds the text at each of the table's ``paths`` (by default, its schema's columns), following the
    first matching child at each level; a missing element yields null. ``groups`` lists the paths of the ancestor
    elements that are present. A document that is malformed or has an unexpected root yields no rows. With
    ``keep_empty``, any other file without records or without content yields one row with a null ``row_index``.
    ``spread`` turns repartitioning on or off for all files; by default, only large files are repartitioned.
    """

    def read_flattened(df: DataFrame, is_large: bool) -> DataFrame:
        if is_large:
            return read_records(
                df.drop(FLAT), schemas, keep, keep_empty=keep_empty, spread=True
            )
        return explode_records(df, F.col(FLAT), keep, keep_empty, spread=False).select(
            *keep, "row_index", "record.*"
        )

    if FLAT in files.columns and paths is None:
        return read_by_file_size(files, read_flattened)
    flatten_record = _make_flattener(
        _get_leaf_paths(schemas) if paths is None else paths
    )
    return _expand_records(
        files,
        schemas,
        flatten_record,
        StructType.fromDDL(_FLAT_RECORD_DDL),
        keep,
        keep_empty,
        spread,
    )


def read_records_with_repeats(
    files: DataFrame,
    schemas: Schemas,
    keep: Sequence[str],
    paths: Sequence[str],
    repeated: str,
) -> DataFrame:
    """Read like ``read_records`` with ``keep_empty``, using the same ``paths`` for every table, and add ``repeats``.

    ``repeats`` holds the text of every element at the path ``repeated``, across all parent groups, in document order.
    """
    flatten_record = _make_flattener(dict.fromkeys(schemas, paths))
    segments = repeated.split("/")

    def flatten_with_repeats(
        table: str, record: Element, names: Mapping[str, str]
    ) -> list[tuple]:
        matches = [record]
        for segment in segments:
            matches = [
                child
                for parent in matches
                for child in parent
                if names[child.tag] == segment
            ]
        return [
            (*row, [*map(_leading_text, matches)])
            for row in flatten_record(table, record, names)
        ]

    output_schema = StructType.fromDDL(f"{_FLAT_RECORD_DDL}, repeats array<string>")
    return _expand_records(
        files, schemas, flatten_with_repeats, output_schema, keep, keep_empty=True
    )


def cell_text(ordinal: int) -> Column:
    """Return the value at ``ordinal`` in a record's ``cells``, or an empty string if the element is missing."""
    return expr(f"coalesce(cells[{ordinal}], '')")


def cell_texts() -> Column:
    """Return a record's ``cells`` with nulls replaced by empty strings."""
    return transform("cells", lambda cell: coalesce(cell, lit("")))


def read_nested(
    files: DataFrame, schemas: Schemas, table: str, keep: Sequence[str]
) -> DataFrame:
    """Return one row per record of ``table``, as a ``record`` struct with lower-case fields and all repeats.

    Repeatable elements become arrays. A missing group is null and a missing leaf is an empty string.
    """
    declaration = schemas[table].record

    def to_nested_value(
        element: Element | None, declared: Declaration, names: _LocalNameCache
    ) -> dict | str | None:
        if not declared.children:
            return "" if element is None else (element.text or "").strip()
        if element is None:
            return None
        children_by_name = defaultdict(list)
        for child in element:
            children_by_name[names[child.tag]].append(child)
        value = {}
        for child in declared.children:
            name = child.name.lower()
            if child.max_occurs == 1:
                value[name] = to_nested_value(
                    next(iter(children_by_name[name]), None), child, names
                )
            else:
                value[name] = [
                    to_nested_value(occurrence, child, names)
                    for occurrence in children_by_name[name]
                ]
        return value

    output_schema = StructType([StructField("record", _nested_type(declaration))])
    return _expand_records(
        files,
        schemas,
        lambda _table, record, names: [(to_nested_value(record, declaration, names),)],
        output_schema,
        keep,
    )


def read_unmapped_elements(
    files: DataFrame, schemas: Schemas, keep: Sequence[str]
) -> DataFrame:
    """Return the elements that flattening skips in each record: repeats after the first, and undeclared elements.

    ``occurrence`` indexes elements with the same ``path`` in a record. Descendants of undeclared elements are omitted.
    """
    declared_paths = {
        table: {"/".join(steps).lower() for steps, _ in schema.record.descendants()}
        for table, schema in usable(schemas).items()
    }

    def iter_unmapped(
        table: str, record: Element, names: Mapping[str, str]
    ) -> Iterator[tuple]:
        occurrences = {}
        parents = [(record, "", True)]
        for parent, prefix, parent_is_mapped in parents:
            for child in parent:
                path = prefix + names[child.tag]
                occurrence = occurrences[path] = occurrences.get(path, -1) + 1
                is_declared = path in declared_paths[table]
                is_mapped = is_declared and parent_is_mapped and occurrence == 0
                if not is_mapped:
                    yield path, is_declared, occurrence, (child.text or "").strip()
                if is_declared and len(child):
                    parents.append((child, path + "/", is_mapped))

    output_schema = StructType.fromDDL(
        "path string, is_declared boolean, occurrence int, text string"
    )
    return _expand_records(files, schemas, iter_unmapped, output_schema, keep)


def read_elements(
    files: DataFrame,
    keep: Sequence[str],
    spread: bool | None = None,
    label: Callable[[str, str], int | None] | None = None,
) -> DataFrame:
    """Return one row per element for documents of any structure, checking well-formedness while reading.

    A file without content yields one row of nulls. So does a malformed file, but with the parse error in ``text``.

    ``element`` is the index in start-tag order, ``path`` starts at the root, ``nth`` is the 1-based position among
    same-named siblings and ``tag`` is the original name, preceded by any ``{namespace}``. ``children`` run-length
    encodes the child names, with the index of each run's ``first`` element, and ``is_nil`` reflects ``xsi:nil``. If
    ``label``, a function of ``table_name`` and ``path``, is given, its result is added as a column and ``text`` holds
    all direct text verbatim, as validation requires. See ``read_records`` for ``spread``.
    """
    if spread is None:
        return read_by_file_size(
            files, lambda df, large: read_elements(df, keep, large, label)
        )
    table_cols, get_text = (
        (["table_name"], _direct_text) if label else ([], _leading_text)
    )

    def add_labels(rows: Iterable[tuple], *table: str) -> Iterable[tuple]:
        get_label = cache(lambda path: path and label(*table, path))
        return ((*row, get_label(row[1])) for row in rows) if label else rows

    def parse_document(
        content: bytes | None, large: dict | None, *table: str
    ) -> Iterable[tuple]:
        return add_labels(_iter_validated_elements(content, large, get_text), *table)

    def split_document(content: bytes | None, large: dict | None) -> Iterator[tuple]:
        parse_error = _find_parse_error(content, large)
        if parse_error or (content is None and large is None):
            yield None, None, None, parse_error
            return
        with opened(content, large) as stream:
            yield from (
                (*split, None)
                for split in iter_element_splits(stream, _LocalNameCache())
            )

    def parse_split(
        content: bytes | None,
        first: int,
        ancestor_states: list[dict],
        fault: str | None,
        *table: str,
    ) -> Iterable[tuple]:
        if content is None:
            return add_labels([_placeholder_row(fault)], *table)
        return add_labels(
            _iter_split_elements(
                content, first, map(deserialize_state, ancestor_states), get_text
            ),
            *table,
        )

    def deserialize_state(state: dict) -> tuple:
        return (
            state["element"],
            state["nth"],
            state["counts"],
            [tuple(run.values()) for run in state["children"]],
        )

    runs_ddl = "array<struct<name:string, first:bigint, count:bigint>>"
    output_ddl = f"element bigint, path string, nth bigint, tag string, text string, children {runs_ddl}, is_nil boolean"
    output_ddl += ", label int" if label else ""
    if not spread:
        return expand(
            ensure_large_column(files),
            parse_document,
            ["content", "large", *table_cols],
            output_ddl,
            keep,
        )
    state_ddl = f"struct<element:bigint, nth:bigint, counts:map<string,bigint>, children:{runs_ddl}>"
    split_ddl = f"content binary, first_element bigint, enclosing array<{state_ddl}>, fault string"
    splits_df = repartition_for_parallelism(
        expand(
            ensure_large_column(files),
            split_document,
            ["content", "large"],
            split_ddl,
            dict.fromkeys([*keep, *table_cols]),
        )
    )
    input_cols = ["content", "first_element", "enclosing", "fault", *table_cols]
    return expand(splits_df, parse_split, input_cols, output_ddl, keep)


def distinct_paths(content: Column) -> Column:
    """Return a document's distinct element paths in sorted order, or null unless it is well-formed."""

    def extract_paths(document: pa.Scalar) -> list[str] | None:
        return (
            sorted(
                {row[1] for row in _iter_validated_elements(document.as_py(), None)}
                - {None}
            )
            or None
        )

    @arrow_udf("array<string>")
    def element_paths(contents: pa.Array) -> pa.Array:
        return pa.array(map(extract_paths, contents), pa.list_(pa.string()))

    return element_paths(content)


def _expand_records(
    files: DataFrame,
    schemas: Schemas,
    map_record: _RecordMapper,
    output_schema: StructType,
    keep: Sequence[str],
    keep_empty: bool = False,
    spread: bool | None = None,
) -> DataFrame:
    """Apply ``map_record`` to each record of the convertible documents and return the rows with their ``row_index``."""
    if spread is None:
        return read_by_file_size(
            files,
            lambda df, is_large: _expand_records(
                df, schemas, map_record, output_schema, keep, keep_empty, is_large
            ),
        )
    expected_names = {
        table: (schema.root_name, schema.record_name)
        for table, schema in usable(schemas).items()
    }
    indexed_schema = StructType([StructField("row_index", LongType()), *output_schema])
    placeholder_rows = [(None,) * len(indexed_schema)] * keep_empty

    def parse_document(
        table: str, content: bytes | None, span: dict | None = None, start: int = 0
    ) -> Iterable[tuple]:
        if (content := read_range_bytes(content, span)) is None:
            return placeholder_rows
        root_name, record_name = expected_names[table]
        try:
            root, rows = _parse(content, table, record_name, map_record, start)
        except MalformedXmlError:
            return []
        return (
            chain(list(islice(rows, 1)) or placeholder_rows, rows)
            if root == root_name
            else []
        )

    def parse_ranges(
        table: str, *file_fields: bytes | dict | list | None
    ) -> Iterator[tuple]:
        for first_row, content, span in range_pieces(*file_fields):
            yield from parse_document(table, content, span, first_row)

    if not spread and "large" not in files.columns:
        return expand(
            files, parse_document, ["table_name", "content"], indexed_schema, keep
        )
    inspected_df = (
        files
        if INDEX in files.columns
        else inspect_documents(files.drop("xml"), schemas, F.col("table_name"))
    )
    if not spread:
        # With no repartition, split and parse in one step: a separate split step would need another Python worker.
        return expand(
            inspected_df,
            parse_ranges,
            ["table_name", "content", "large", INDEX],
            indexed_schema,
            keep,
        )
    splits_df = split_into_ranges(
        inspected_df, F.col(INDEX), list(dict.fromkeys([*keep, "table_name"]))
    )
    return expand(
        splits_df,
        parse_document,
        ["table_name", "content", "span", "first_row"],
        indexed_schema,
        keep,
    )


def _get_leaf_paths(schemas: Schemas) -> dict[str, list[str]]:
    return {
        table: [leaf.path for leaf in schema.leaves]
        for table, schema in schemas.items()
    }


def _make_flattener(paths: Mapping[str, Sequence[str]]) -> _RecordMapper:
    layouts = {
        table: (list(table_paths), _get_ancestor_paths(table_paths))
        for table, table_paths in paths.items()
    }

    def flatten_record(
        table: str, record: Element, names: Mapping[str, str]
    ) -> list[tuple]:
        leaf_paths, group_paths = layouts[table]
        elements_by_path = {names[child.tag]: child for child in reversed(record)}
        for group in group_paths:
            elements_by_path.update(
                {
                    f"{group}/{names[child.tag]}": child
                    for child in reversed(elements_by_path.get(group, ()))
                }
            )
        cells = [
            (
                (elements_by_path[path].text or "").strip()
                if path in elements_by_path
                else None
            )
            for path in leaf_paths
        ]
        return [(cells, [group for group in group_paths if group in elements_by_path])]

    return flatten_record


class _LocalNameCache(dict):
    """Per-document cache that maps tags to lower-cased local names."""

    def __missing__(self, tag: str) -> str:
        name = self[tag] = tag.rpartition("}")[2].lower()
        return name


def _parse(
    content: bytes,
    table: str,
    record_name: str,
    map_record: _RecordMapper,
    start: int = 0,
) -> tuple[str, Iterator[tuple]]:
    """Check that a document is well-formed, then return its root name and a lazy iterator of indexed rows."""
    # The tree builder would expand entities, so first verify that any DOCTYPE marker is only text, not a declaration.
    if len(content) > _MAX_IN_MEMORY_TREE_BYTES or any(
        marker in content for marker in _DOCTYPE_MARKERS
    ):
        chunks = (
            content[offset : offset + _MAX_BUFFERED_BYTES]
            for offset in range(0, len(content), _MAX_BUFFERED_BYTES)
        )
        check(expat.ParserCreate(namespace_separator="}"), chunks)
    names = _LocalNameCache()
    records = enumerate(_iter_records(content, record_name, names), start)
    try:
        prefetched = list(islice(records, 1))
    except (ParseError, LookupError, ValueError) as error:
        raise MalformedXmlError(str(error)) from error
    rows = (
        (row_index, *row)
        for row_index, record in chain(prefetched, records)
        for row in map_record(table, record, names)
    )
    # The root's name is always the first cache entry.
    return next(iter(names.values())), rows


def _count(
    content: bytes | None, large: dict | None, record_name: str | None
) -> tuple[str, int]:
    """Return a document's root name and record count. No elements are built unless ``record_name`` is None."""
    names = _LocalNameCache()
    tag_counts = Counter()
    end_tags = []

    def iter_chunks_and_count_tags(stream: BinaryIO) -> Iterator[bytes]:
        for chunk in iter_chunks(stream):
            yield chunk
            tag_counts.update(end_tags[:-1])
            del end_tags[:-1]

    parser = expat.ParserCreate(namespace_separator="}")
    parser.EndElementHandler = end_tags.append
    with opened(content, large) as stream:
        check(parser, iter_chunks_and_count_tags(stream))
    tag_counts.update(end_tags)
    if record_name is None:
        with opened(content, large) as stream:
            return names[end_tags[-1]], sum(
                path.count("/") == 1 for _, path, *_ in _iter_elements(stream)
            )
    return names[end_tags[-1]], sum(
        count for tag, count in tag_counts.items() if names[tag] == record_name
    )


def _iter_records(
    content: bytes, record_name: str, names: _LocalNameCache
) -> Iterator[Element]:
    """Yield complete record elements in start-tag order. In a large document, each is freed after use."""
    if len(content) <= _MAX_IN_MEMORY_TREE_BYTES:
        yield from [
            element
            for element in fromstring(content).iter()
            if names[element.tag] == record_name
        ]
        return
    pending_records = []
    ancestors = [Element("document")]
    for event, element in iterparse(io.BytesIO(content), ("start", "end")):
        if event == "start":
            if names[element.tag] == record_name:
                pending_records.append(element)
            elif not pending_records:
                ancestors.append(element)
        elif not pending_records:
            ancestors.pop()
            ancestors[-1].clear()
        elif element is pending_records[0]:
            yield from pending_records
            pending_records.clear()
            ancestors[-1].clear()


def _leading_text(element: Element) -> str:
    return (element.text or "").strip()


def _direct_text(element: Element) -> str:
    return "".join([element.text or "", *(child.tail or "" for child in element)])


def _iter_validated_elements(
    content: bytes | None,
    large: dict | None,
    get_text: Callable[[Element], str] = _leading_text,
) -> Iterator[tuple]:
    """Yield all element rows of a well-formed document, or one placeholder row if it is malformed or missing.

    Rows are buffered until parsing ends. A document that is too big for that, or may have a DOCTYPE, is checked first.
    """
    if content is None and large is None:
        yield _placeholder_row(None)
    elif (
        not large
        and len(content) <= _MAX_IN_MEMORY_TREE_BYTES
        and not any(marker in content for marker in _DOCTYPE_MARKERS)
    ):
        try:
            rows = list(_iter_elements(io.BytesIO(content), get_text))
        except (ParseError, LookupError, ValueError) as error:
            rows = [_placeholder_row(str(error))]
        yield from rows
    elif parse_error := _find_parse_error(content, large):
        yield _placeholder_row(parse_error)
    else:
        with opened(content, large) as stream:
            yield from _iter_elements(stream, get_text)


def _find_parse_error(content: bytes | None, large: dict | None) -> str | None:
    """Return a document's parse error message, or None if it is well-formed or missing."""
    if content is None and large is None:
        return None
    try:
        with opened(content, large) as stream:
            check(expat.ParserCreate(namespace_separator="}"), iter_chunks(stream))
    except MalformedXmlError as error:
        return str(error)
    return None


def _placeholder_row(fault: str | None) -> tuple:
    return None, None, None, None, fault, None, None


def _iter_elements(
    stream: BinaryIO, get_text: Callable[[Element], str] = _leading_text
) -> Iterator[tuple]:
    """Yield element rows in end-tag order, so the root comes last."""
    return _iter_closed_elements(iterparse(stream, ("start", "end")), 0, (), get_text)


def _iter_split_elements(
    content: bytes,
    first: int,
    ancestor_states: Iterable[tuple],
    get_text: Callable[[Element], str] = _leading_text,
) -> Iterator[tuple]:
    """Yield rows for the elements that end in one split from ``iter_element_splits``, as a full parse would."""
    parser = XMLPullParser(("start", "end"))
    parser.feed(content)
    # Parser versions that may defer trailing input provide flush() to force it to be parsed.
    if hasattr(parser, "flush"):
        parser.flush()
    return _iter_closed_elements(parser.read_events(), first, ancestor_states, get_text)


def _iter_closed_elements(
    events: Iterable[tuple[str, Element]],
    number: int,
    ancestor_states: Iterable[tuple],
    get_text: Callable[[Element], str],
) -> Iterator[tuple]:
    """Yield a row per end tag. Leading start tags restore ``ancestor_states``; the rest are indexed from ``number``."""
    names = _LocalNameCache()
    pending_states = list(ancestor_states)[::-1]
    ancestors = [(None, "", 1, {}, [])]
    for event, element in events:
        if event == "end":
            element_index, path, nth, _, runs = ancestors.pop()
            is_nil = element.get(_XSI_NIL, "").strip() in ("true", "1")
            yield element_index, path, nth, element.tag, get_text(element), runs, is_nil
            # Tail text belongs to the parent, so preserve it when clearing the element.
            tail = element.tail
            element.clear()
            element.tail = tail
            continue
        _, parent_path, _, counts, runs = ancestors[-1]
        name = names[element.tag]
        if pending_states:
            element_index, nth, counts, runs = pending_states.pop()
            ancestors.append(
                (
                    element_index,
                    f"{parent_path}/{name}" if element_index else name,
                    nth,
                    dict(counts),
                    runs,
                )
            )
            continue
        counts[name] = counts.get(name, 0) + 1
        _, run_start, run_length = (
            runs.pop() if runs and runs[-1][0] == name else (name, number, 0)
        )
        runs.append((name, run_start, run_length + 1))
        ancestors.append(
            (number, f"{parent_path}/{name}" if number else name, counts[name], {}, [])
        )
        number += 1


def _get_ancestor_paths(paths: Sequence[str]) -> list[str]:
    """Return the distinct ancestor paths of the given leaf paths, with parents before their children."""
    return sorted(
        {path[:end] for path in paths for end, char in enumerate(path) if char == "/"}
    )


def _nested_type(declared: Declaration) -> DataType:
    if not declared.children:
        return StringType()
    field_types = {
        child.name.lower(): (
            _nested_type(child)
            if child.max_occurs == 1
            else ArrayType(_nested_type(child))
        )
        for child in declared.children
    }
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )
