"""Pure-Python reference implementations of the package queries."""

from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal
from hashlib import sha256
from itertools import pairwise

from tests.naive.values import (
    group,
    is_unparsable,
    release_sort_key,
    strip,
    to_decimal,
    to_type,
    common_supertype,
)


def _digest(content):
    return None if content is None else sha256(content).hexdigest()


def _size(content):
    return None if content is None else len(content)


def _manifest_rows(package):
    for m in package.members:
        if m.content is not None:
            yield (
                m.index,
                package.file_name,
                *package.key[1:],
                m.filename,
                m.basename,
                m.ext,
                _digest(m.content),
                m.modified,
                m.count,
            )


def _selected_members(data, ext, table=None):
    return [
        (p, m)
        for p in data.standing
        for m in p.winners.values()
        if m.ext == ext and table in (None, m.table)
    ]


def convert_packages(data):
    for p in data.packages:
        if not p.accepted:
            yield p.delivery_id, -1, p.file_name, None, (
                "bad_archive" if p.key else "bad_name"
            ), None
        for m in p.members:
            is_selected = p.winners.get(m.table) is m
            status = "superseded" if m.status == "ok" and not is_selected else m.status
            yield p.delivery_id, m.index, m.filename, m.table, status, (
                m.count if is_selected else None
            )


def package_manifest(data):
    return [(p.delivery_id, *row) for p in data.packages for row in _manifest_rows(p)]


def bundle_sink(data):
    for p in data.standing:
        bundle = p.sender_id, f"NSI{p.key[1]}{p.key[2]}_CONVERTED.zip"
        yield *bundle, f"source/{p.file_name}", None, _digest(p.content)
        for table, schema in data.schemas.items():
            yield *bundle, f"xsd/{table}.xsd", None, _digest(schema.text.encode())
        for table, m in p.winners.items():
            yield *bundle, f"csv/{table}.csv", m.count, None
            if m.ext == "dbf":
                yield *bundle, f"json/{table}.json", len(m.header), None


def resume_conversion(data):
    for key, deliveries in data.sends.items():
        first_batch, latest = [
            p for p in deliveries if p.arrived_at < datetime(2024, 1, 1, tzinfo=UTC)
        ], deliveries[-1]
        run = 1 if len(first_batch) == len(deliveries) else 2
        replaced_id = first_batch[-1].delivery_id if first_batch and run == 2 else None
        yield *key, latest.delivery_id, run, replaced_id, len(latest.winners), sum(
            m.count for m in latest.winners.values()
        )


def convert_named_package(data):
    latest = {
        (p.sender_id, p.file_name): p
        for p in sorted(data.packages, key=lambda p: (p.arrived_at, p.delivery_id))
    }
    for request in {
        (row.sender_id, row.package_name) for row in data.rows("manifest_store")
    }:
        p = latest.get(request)
        if p is None:
            yield *request, None, "not_found", *[None] * 5
        elif not p.accepted:
            yield *request, p.delivery_id, "bad_archive" if p.key else "bad_name", *[
                None
            ] * 5
        else:
            names = (
                f"NSI_report_{p.key[1]}_{p.key[2]}.csv",
                f"NSI{p.key[1]}{p.key[2]}_CONVERTED.zip",
            )
            counts = (
                len(list(_manifest_rows(p))),
                len(p.winners),
                sum(m.count for m in p.winners.values()),
            )
            yield *request, p.delivery_id, "ok", *names, *counts


def distinct_package_keys(data):
    for key, deliveries in data.sends.items():
        arrival_times = deliveries[0].arrived_at, deliveries[-1].arrived_at
        yield *key, len(deliveries), len(
            {p.content for p in deliveries}
        ), *arrival_times, deliveries[-1].delivery_id


def archive_explode(data):
    for p in data.packages:
        for m in p.entries or []:
            yield (
                p.delivery_id,
                m.index,
                m.path,
                m.filename,
                m.ext,
                m.ext in ("xml", "dbf"),
                _size(m.content),
                _digest(m.content),
            )


def member_filter(data):
    for p in data.packages:
        for m in p.members:
            yield p.delivery_id, m.index, m.filename, m.ext, m.content is not None, _size(
                m.content
            )


def delivery_coverage(data):
    expected = {*data.schemas, "lpu", "mkb", "smo", "tmu"}
    for p in data.standing:
        received = {m.table for m in p.members if m.table}
        for table in expected | received:
            if table in p.winners:
                status = "delivered" if p.winners[table].count else "empty"
                row_count = p.winners[table].count
            else:
                status = "failed" if table in received else "absent"
                row_count = None
            yield p.delivery_id, table, table in expected, status, row_count


def sender_scorecard(data):
    for key, packages in group(
        data.packages, lambda p: (p.sender_id, p.arrived_at.year)
    ).items():
        accepted = [p for p in packages if p.accepted]
        resent = sum(data.sends[p.key][0] is not p for p in accepted)
        late = sum(
            (p.arrived_at.year, p.arrived_at.month)
            > (2000 + int(p.stamp[1]), int(p.stamp[2]))
            for p in accepted
        )
        failed = [m.status != "ok" for p in accepted for m in p.members]
        failure_rate = sum(failed) / len(failed) if failed else None
        yield *key, len(packages), len(packages) - len(accepted), resent, late, len(
            failed
        ), sum(failed), failure_rate


def resend_differences(data):
    for deliveries in data.sends.values():
        for previous, current in pairwise(deliveries):
            old, new = (
                {
                    m.filename.lower(): m.content
                    for m in p.members
                    if m.content is not None
                }
                for p in (previous, current)
            )
            for name in old | new:
                if name in old and name in new:
                    change = "same" if old[name] == new[name] else "changed"
                else:
                    change = "added" if name in new else "removed"
                yield current.delivery_id, name, previous.delivery_id, change, _size(
                    old.get(name)
                ), _size(new.get(name))


def update_gaps(data):
    stored = [
        (r.sender_id, r.nsi_ot_per, r.nsi_number) for r in data.rows("manifest_store")
    ]
    keys = [
        key
        for key in [*data.sends, *stored]
        if release_sort_key(key[1][2:], key[1][:2], key[2])
    ]
    for period, received_keys in group(keys, lambda key: key[:2]).items():
        rejected = [
            int(p.key[2])
            for p in data.packages
            if p.key and p.key[:2] == period and not p.accepted
        ]
        for low, high in pairwise(sorted({0, *(int(key[2]) for key in received_keys)})):
            if high - low > 1:
                yield *period, low + 1, high - 1, sum(
                    low < number < high for number in rejected
                )


def replace_packages(data):
    incoming = [
        (p.sender_id, *row[1:]) for p in data.standing for row in _manifest_rows(p)
    ]
    keys = {(row[0], row[2], row[3]) for row in incoming}
    stored = data.rows("manifest_store")
    return incoming + [
        tuple(vars(r).values())
        for r in stored
        if (r.sender_id, r.nsi_ot_per, r.nsi_number) not in keys
    ]


def incremental_ingest(data):
    return [
        (*p.stamp, table, p.delivery_id, m.count)
        for p in data.standing
        for table, m in p.winners.items()
        if m.count
    ]


def reload_dictionary_tables(data):
    for deliveries in data.sends.values():
        before, after = (
            {table: m.count for table, m in p.winners.items()}
            for p in (deliveries[0], deliveries[-1])
        )
        for table in before | after:
            yield *deliveries[0].stamp, table, before.get(table, 0), after.get(
                table, 0
            ), len(deliveries) > 1


def period_stamp(data):
    for p in data.standing:
        for table, m in p.winners.items():
            header = [name.lower() for name in m.header]
            names = [
                f"{name} (column {i + 1})" if name in header[:i] else name
                for i, name in enumerate(header)
            ]
            for i, row in enumerate(m.rows):
                yield p.delivery_id, table, i, names, (
                    [cell or "" for cell in row] if m.ext == "xml" else row
                ), *p.stamp


def load_xml_tables(data):
    for (table, year), files in group(
        _selected_members(data, "xml"), lambda pair: (pair[1].table, pair[0].stamp[1])
    ).items():
        columns = zip(*(row for _, m in files for row in m.rows))
        for ordinal, (leaf, raw_values) in enumerate(
            zip(data.schemas[table].leaves, columns)
        ):
            values = [to_type(text or "", leaf.type) for text in raw_values]
            stats = (
                values.count(None),
                sum(is_unparsable(t, leaf.type) for t in raw_values),
                len(set(values) - {None}),
            )
            yield table, year, ordinal, "_".join(leaf.steps), leaf.type, len(
                values
            ), *stats


def load_dbf_tables(data):
    loadable = [
        m
        for _, m in _selected_members(data, "dbf")
        if all(field[1] != "F" for field in m.dbf.fields)
    ]
    for table, files in group(loadable, lambda m: m.table).items():
        for name in {name.upper() for m in files for name in m.header}:
            sources = [
                (m, m.dbf.position(name))
                for m in files
                if m.dbf.position(name) is not None
            ]
            data_type = common_supertype([m.dbf.fields[pos] for m, pos in sources])
            values = [
                row[pos] for m, pos in sources for row in m.rows if row[pos] is not None
            ]
            distinct = set(
                map(Decimal, values) if data_type.startswith("decimal") else values
            )
            row_count = sum(m.count for m in files)
            yield table, name, data_type, len(sources), row_count, row_count - len(
                values
            ), len(distinct)


def dictionary_database_load(data):
    sql_types = {
        "double": "FLOAT",
        "timestamp_ntz": "DATETIME2",
        "boolean": "BIT",
        "binary": "VARBINARY(MAX)",
    }

    def profile_column(files, data_type, values, length="MAX"):
        sql_type = (
            f"NVARCHAR({length})"
            if data_type == "string"
            else sql_types.get(data_type, data_type.upper())
        )
        row_count, values = sum(m.count for _, m in files), [
            value for value in values if value is not None
        ]
        total = (
            sum(values)
            if values and data_type.startswith(("int", "bigint", "decimal"))
            else None
        )
        max_length = max(map(len, values)) if values and data_type == "string" else None
        return (
            sql_type,
            row_count,
            len({p.key for p, m in files if m.count}),
            row_count - len(values),
            total,
            max_length,
        )

    loadable = [
        (p, m)
        for p, m in _selected_members(data, "dbf")
        if all(field[1] != "F" for field in m.dbf.fields)
    ]
    tables = group(
        [*_selected_members(data, "xml"), *loadable],
        lambda pair: (pair[1].ext, pair[1].table),
    )
    for (ext, table), files in tables.items():
        if not any(m.count for _, m in files):
            continue
        for pos, leaf in enumerate(data.schemas[table].leaves if ext == "xml" else []):
            values = [
                to_type(row[pos] or "", leaf.type) for _, m in files for row in m.rows
            ]
            yield ext, table, "_".join(leaf.steps), *profile_column(
                files, leaf.type, values
            )
        for name in {
            name.upper() for _, m in files for name in m.header if ext == "dbf"
        }:
            sources = [
                (m, m.dbf.position(name))
                for _, m in files
                if m.dbf.position(name) is not None
            ]
            fields = [m.dbf.fields[pos] for m, pos in sources]
            values = [
                to_type(row[pos], common_supertype(fields))
                for m, pos in sources
                for row in m.rows
            ]
            length = (
                max(field[2] for field in fields)
                if {field[1] for field in fields} == {"C"}
                else "MAX"
            )
            yield ext, table, name, *profile_column(
                files, common_supertype(fields), values, length
            )


def tariff_totals_by_period(data):
    records = [
        ((*p.stamp[1:3], strip(setting)), p.delivery_id, to_decimal(price, 10, 2))
        for p, m in _selected_members(data, "dbf", "tmu")
        for setting, price in zip(m.dbf.column("USL_OK"), m.dbf.column("TARIF"))
    ]
    for key, rows in group(records, lambda record: record[0]).items():
        prices = [row[2] for row in rows if row[2] is not None]
        yield (
            *key,
            len({row[1] for row in rows}),
            len(rows),
            len(prices),
            sum(prices) if prices else None,
            max(prices, default=None),
        )


def package_orphan_tariffs(data):
    provider_lists = sorted(
        _selected_members(data, "dbf", "lpu"),
        key=lambda pair: release_sort_key(*pair[0].stamp[1:]),
    )
    for p, m in _selected_members(data, "dbf", "tmu"):
        provider_delivery_id, provider_codes = None, set()
        for q, providers in provider_lists:
            if q.sender_id == p.sender_id and release_sort_key(
                *q.stamp[1:]
            ) <= release_sort_key(*p.stamp[1:]):
                provider_delivery_id = q.delivery_id
                provider_codes = set(map(strip, providers.dbf.column("CODE_LPU")))
        for code, row_count in Counter(map(strip, m.dbf.column("CODE_LPU"))).items():
            if code and code not in provider_codes:
                yield p.delivery_id, code, provider_delivery_id, row_count
