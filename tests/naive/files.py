"""Pure-Python reference implementations of the queries on standalone XML and DBF files."""

import json
import re
from collections import Counter
from datetime import date
from hashlib import sha256
from itertools import combinations, pairwise

from tests.naive.formats import (
    children,
    filter_convertible,
    resolve_path,
    element_name,
    element_text,
    value_at_path,
    walk,
)
from tests.naive.values import (
    COMPACT_DATE_PATTERN,
    DOTTED_DATE_PATTERN,
    NUMBER_PATTERN,
    clean,
    group,
    is_unparsable,
    strip,
    to_date,
    to_decimal,
    to_date_range,
    to_type,
)


def _nulls_to_empty(row):
    return [value or "" for value in row]


def _output_rows(files):
    for file in filter_convertible(files):
        for index, row in enumerate([file.header, *file.rows], -1):
            yield file.file_id, index, file.table, _nulls_to_empty(row)


def _group_by_sender_and_table(files):
    return group(filter_convertible(files), lambda file: (file.sender_id, file.table))


def _path(element):
    parent = element.parentNode
    return (
        f"{_path(parent)}/{element_name(element)}"
        if parent.nodeType == parent.ELEMENT_NODE
        else element_name(element)
    )


def _unpivot(data, only_repeatable):
    for file in filter_convertible(data.xml_files):
        for index, row in enumerate(file.rows):
            for leaf, value in zip(file.schema.leaves, row):
                if leaf.repeats or not only_repeatable:
                    yield file.file_id, index, file.table, leaf.name, value or "", value is None


def _follow_links(links, node):
    """Return the path through ``links`` starting at ``node``, or None if it reaches a cycle."""
    path = [node]
    while links[path[-1]] in links:
        if links[path[-1]] in path:
            return None
        path.append(links[path[-1]])
    return path


def convert_xml_files(data):
    return _output_rows(data.xml_files)


def convert_dbf_files(data):
    return _output_rows(data.dbf_files)


def schema_lookup(data):
    files = group(
        (file for file in data.xml_files if file.table), lambda file: file.table
    )
    for table in {*files, *data.schemas}:
        schema = data.schemas.get(table)
        schema_info = ("bad_schema" if schema else "no_schema", None, None, None)
        if schema and schema.leaves:
            schema_info = (
                "usable",
                schema.root,
                schema.record,
                [leaf.name for leaf in schema.leaves],
            )
        yield table, *schema_info, len(files[table]), len(
            {file.sender_id for file in files[table]}
        )


def last_file_wins(data):
    for key, files in _group_by_sender_and_table(
        data.xml_files + data.dbf_files
    ).items():
        latest = max(
            files, key=lambda file: (file.arrived_at, file.ext == "dbf", file.file_id)
        )
        yield *key, latest.ext, latest.file_id, latest.file_name, latest.count, len(
            files
        ) - 1


def xml_root_check(data):
    for file in data.xml_files:
        if file.table and file.schema and file.schema.leaves:
            yield file.file_id, file.table, file.schema.root, file.root and element_name(
                file.root
            ), file.status, file.count


def xml_record_count(data):
    return [(file.file_id, file.basename, file.count) for file in data.xml_files]


def missing_field_report(data):
    for file in filter_convertible(data.xml_files):
        for leaf in file.schema.leaves:
            missing = [
                (i, step)
                for i, record in enumerate(file.records)
                if (step := resolve_path(record, leaf.steps)[1])
            ]
            if missing:
                yield file.file_id, leaf.name, missing[0][
                    0
                ], f"NOT_FOUND: {missing[0][1]}", len(missing)


def xml_scan(data):
    def get_values(element, *names):
        return [value_at_path(element, name) or "" for name in names]

    for file in filter_convertible(data.xml_files, "f002"):
        for index, record in enumerate(file.records):
            address = next(
                (
                    get_values(e, "index_j", "addr_j")
                    for e in children(record, "juraddress")
                ),
                None,
            )
            advice = [
                get_values(e, "year_work", "duved", "kol_zl")
                for e in children(record, "insadvice")
            ]
            yield file.file_id, index, *get_values(
                record, "smocod", "nam_smop"
            ), address, advice


def xml_flatten(data):
    return [
        (f.file_id, i, *_nulls_to_empty(row))
        for f in filter_convertible(data.xml_files, "f002")
        for i, row in enumerate(f.rows)
    ]


def xml_text_value(data):
    return _unpivot(data, only_repeatable=False)


def xml_first_child(data):
    return _unpivot(data, only_repeatable=True)


def cast_xsd_types(data):
    for file in filter_convertible(data.xml_files, "x008"):
        for index, row in enumerate(file.rows):
            cells = list(zip(file.schema.leaves, _nulls_to_empty(row)))
            errors = [
                "_".join(leaf.steps)
                for leaf, text in cells
                if is_unparsable(text, leaf.type)
            ]
            yield file.file_id, index, *(
                to_type(text, leaf.type) for leaf, text in cells
            ), errors


def dictionary_tree_paths(data):
    for file in filter_convertible(data.xml_files, "m002"):
        parents = {
            value_at_path(r, "id"): value_at_path(r, "parent")
            for r in reversed(file.records)
            if value_at_path(r, "id")
        }
        for node in parents:
            if path := _follow_links(parents, node):
                yield (
                    file.file_id,
                    node,
                    "orphan" if parents[path[-1]] else "rooted",
                    path[-1],
                    len(path) - 1,
                    path[::-1],
                )
            else:
                yield file.file_id, node, "ring", None, None, None


def xml_lost_repeats(data):
    for file in filter_convertible(data.xml_files):
        for index, record in enumerate(file.records):
            for leaf in file.schema.leaves:
                matches = [record]
                for step in leaf.steps:
                    matches = [
                        child
                        for parent in matches
                        for child in children(parent, step.lower())
                    ]
                for occurrence, element in enumerate(matches):
                    if element is not resolve_path(record, leaf.steps)[0]:
                        yield file.file_id, index, leaf.name, occurrence, element_text(
                            element
                        )


def xml_undeclared_elements(data):
    def find_undeclared(element, prefix, schema):
        for child in children(element):
            if (path := prefix + element_name(child)) in schema.declared:
                yield from find_undeclared(child, path + "/", schema)
            elif element_name(child) != schema.record:
                yield path

    occurrences = [
        (f, path)
        for f in filter_convertible(data.xml_files)
        for r in f.records
        for path in find_undeclared(r, "", f.schema)
    ]
    for key, matches in group(
        occurrences, lambda pair: (pair[0].table, pair[1])
    ).items():
        files = [file for file, _ in matches]
        yield *key, len(matches), len({f.file_id for f in files}), len(
            {f.sender_id for f in files}
        ), files[0].arrived_at


def outline_unknown_xml(data):
    occurrences = [
        (f, e)
        for f in data.xml_files
        if f.status == "no_schema" and f.root
        for e in walk(f.root)
    ]
    for key, matches in group(
        occurrences, lambda pair: (pair[0].table, _path(pair[1]))
    ).items():
        elements = [element for _, element in matches]
        max_occurs = max(Counter(id(e.parentNode) for e in elements).values())
        stats = (
            max_occurs,
            any(map(children, elements)),
            max(len(element_text(e)) for e in elements),
        )
        yield *key, len({file.file_id for file, _ in matches}), len(matches), *stats


def xml_name_fold(data):
    occurrences = [
        ((f.table, _path(e), e.namespaceURI or "", e.localName), f.file_id)
        for f in filter_convertible(data.xml_files)
        for e in walk(f.root)
    ]
    return [
        (*key, len(matches), len(set(matches)))
        for key, matches in group(occurrences, lambda pair: pair[0]).items()
    ]


def xml_column_profile(data):
    for table, files in group(
        filter_convertible(data.xml_files), lambda file: file.table
    ).items():
        for name, values in zip(
            files[0].header, zip(*(row for file in files for row in file.rows))
        ):
            non_empty = [value for value in values if value]
            most_common = min(
                Counter(non_empty).items(),
                key=lambda item: (-item[1], item[0]),
                default=(None, 0),
            )
            type_counts = sum(
                bool(re.fullmatch(NUMBER_PATTERN, v)) for v in non_empty
            ), sum(bool(to_date(v, DOTTED_DATE_PATTERN)) for v in non_empty)
            missing_counts = values.count(None), values.count("")
            yield table, name, len(values), *missing_counts, len(
                set(non_empty)
            ), *type_counts, max(map(len, non_empty), default=0), *most_common


def dictionary_record_changes(data):
    for files in _group_by_sender_and_table(data.xml_files).values():
        for previous, current in pairwise([None, *files]):
            old, new = (
                Counter(
                    tuple(_nulls_to_empty(row)) for row in (file.rows if file else [])
                )
                for file in (previous, current)
            )
            yield (
                current.file_id,
                current.table,
                previous and previous.file_id,
                (old & new).total(),
                (new - old).total(),
                (old - new).total(),
            )


def code_validity_overlaps(data):
    for file in filter_convertible(data.xml_files):
        if {"datebeg", "dateend"} <= set(file.header):
            intervals = [
                to_date_range(
                    value_at_path(record, "datebeg"), value_at_path(record, "dateend")
                )
                for record in file.records
            ]
            for code, indices in group(
                (i for i, interval in enumerate(intervals) if interval),
                lambda i: file.rows[i][0],
            ).items():
                for a, b in combinations(indices if code else [], 2):
                    start = max(intervals[a][0], intervals[b][0])
                    end = min(
                        filter(None, (intervals[a][1], intervals[b][1])), default=None
                    )
                    if start <= (end or date.max):
                        yield file.file_id, a, b, file.table, code, start, end


def stream_new_xml_versions(data):
    versions = group(
        filter_convertible(data.xml_files),
        lambda f: (f.sender_id, f.table, sha256(f.content).hexdigest()),
    )
    return [
        (*key, files[0].count, len(files), files[0].arrived_at)
        for key, files in versions.items()
    ]


def dbf_field_catalog(data):
    return [
        (file.file_id, i, *field)
        for file in data.dbf_files
        for i, field in enumerate(file.dbf.fields or [])
    ]


def json_descriptor_sink(data):
    for file in data.dbf_files:
        if file.dbf.fields is not None:
            columns = [
                dict(zip(("name", "type", "length", "decimal"), field))
                for field in file.dbf.fields
            ]
            yield file.file_id, json.dumps(
                {"columns": columns}, ensure_ascii=False, separators=(",", ":")
            )


def dbf_record_count(data):
    for file in data.dbf_files:
        if file.dbf.sound:
            text_rows = [
                [
                    text
                    for text, field in zip(record, file.dbf.fields)
                    if field[1] == "C"
                ]
                for record in file.dbf.stored
            ]
            undecodable_count = sum(
                "\N{REPLACEMENT CHARACTER}" in "".join(record) for record in text_rows
            )
            yield file.file_id, file.count, file.dbf.deleted, file.dbf.codec, undecodable_count
        else:
            yield file.file_id, -1, None, None, None


def dbf_scan(data):
    names = "idsl code usl_ok npr uslkoef zkoef date_in date_out kdd".split()
    for file in filter_convertible(data.dbf_files, "ksl"):
        for index, (
            idsl,
            code,
            setting,
            npr,
            title,
            factor,
            begin,
            end,
            kdd,
        ) in enumerate(zip(*map(file.dbf.column, names))):
            codes = (
                to_decimal(idsl, 6, 0),
                clean(code),
                to_decimal(setting, 1, 0),
                to_decimal(npr, 2, 0),
                clean(title),
            )
            dates = to_date(begin, COMPACT_DATE_PATTERN), to_date(
                end, COMPACT_DATE_PATTERN
            )
            yield file.file_id, index, *codes, to_decimal(
                factor, 7, 5
            ), *dates, to_decimal(kdd, 5, 3)


def dbf_schema_drift(data):
    for files in _group_by_sender_and_table(data.dbf_files).values():
        for pair in pairwise(files):
            for name in {name.upper() for file in pair for name in file.header}:
                positions = [file.dbf.position(name) for file in pair]
                old, new = (
                    None if pos is None else "{1}{2}.{3}".format(*f.dbf.fields[pos])
                    for f, pos in zip(pair, positions)
                )
                changes = {
                    "added": not old,
                    "dropped": not new,
                    "retyped": old and new and old[0] != new[0],
                    "resized": old != new,
                    "moved": positions[0] != positions[1],
                }
                if change := next(filter(changes.get, changes), None):
                    yield pair[1].file_id, name, pair[0].file_id, pair[
                        1
                    ].table, change, old, new


def territory_code_chains(data):
    for sender, files in group(
        filter_convertible(data.dbf_files, "ctd"), lambda file: file.sender_id
    ).items():
        pairs = [
            map(strip, pair)
            for f in files
            for pair in zip(f.dbf.column("OKATOOLD"), f.dbf.column("OKATONEW"))
        ]
        changes = {old: new for old, new in pairs if old and new and old != new}
        for code in changes:
            path = _follow_links(changes, code)
            yield (
                (sender, code, changes[path[-1]], len(path), False)
                if path
                else (sender, code, None, None, True)
            )


def stream_current_tariffs(data):
    for sender, files in group(
        filter_convertible(data.dbf_files, "tmu"), lambda file: file.sender_id
    ).items():
        file = max(reversed(files), key=lambda file: (file.period[2:], file.period[:2]))
        for index, (provider, service, price) in enumerate(
            zip(*map(file.dbf.column, ("CODE_LPU", "CODE_USL", "TARIF")))
        ):
            yield sender, index, file.file_id, file.period, clean(provider), clean(
                service
            ), to_decimal(price, 10, 2)
