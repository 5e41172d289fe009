"""Reference implementations of the queries on unpacked bundles."""

from tests.naive.values import (
    field_type,
    group,
    is_invalid_value,
    is_unparsable,
    to_type,
    common_supertype,
)


def _column_values(rows, name):
    """Return a column's values by case-insensitive header name, or nulls if the column is missing."""
    header = [cell.upper() for cell in rows[0]]
    return [
        row[header.index(name.upper())] if name.upper() in header else None
        for row in rows[1:]
    ]


def _text_tables(data, bundle):
    return {
        table: rows
        for table, rows in bundle.csv.items()
        if table in data.schemas and table not in bundle.json
    }


def _strict_status(fields, rows):
    if fields is None:
        return "bad_descriptor"
    if any(
        dbf_type not in ("C", "N", "D", "L") or (dbf_type == "N" and length > 38)
        for _, dbf_type, length, _ in fields
    ):
        return "bad_type"
    return "ok" if rows else "no_data"


def _strict_type(field):
    return "string" if field[1] == "L" else field_type(field)


def bundle_table_definitions(data):
    for key, bundle in data.bundles.items():
        for table, fields in bundle.json.items():
            if fields is None:
                yield *key, table, -1, "json", None, None, None
            for ordinal, (name, dbf_type, length, scale) in enumerate(fields or []):
                common_types = {"N": f"DECIMAL({length}, {scale})", "D": "DATE"}
                strict_types = common_types | {
                    "C": f"NVARCHAR({length})",
                    "L": "NVARCHAR(MAX)",
                }
                lenient_types = common_types | {
                    "C": f"VARCHAR({'MAX' if length > 8000 else length})",
                    "L": "BIT",
                    "F": "FLOAT",
                }
                yield *key, table, ordinal, "json", name, strict_types.get(
                    dbf_type
                ), lenient_types.get(dbf_type, "VARCHAR(MAX)")
        for table, rows in _text_tables(data, bundle).items():
            if not rows:
                yield *key, table, -1, "csv", None, None, None
            for ordinal, name in enumerate(rows[0] if rows else []):
                yield *key, table, ordinal, "csv", name, "NVARCHAR(MAX)", "NVARCHAR(MAX)"


def reconcile_record_counts(data):
    manifest_rows = data.rows("manifest_store")
    for (sender, name), bundle in data.bundles.items():
        bundle_entries = (
            r
            for r in manifest_rows
            if (r.sender_id, r.nsi_ot_per, r.nsi_number)
            == (sender, name[3:7], name[7:-10])
        )
        manifest = group(bundle_entries, lambda row: row.basename)
        for table in {*manifest, *bundle.csv}:
            expected_counts = sorted({row.records_read for row in manifest[table]})
            row_count = len(bundle.csv[table][1:]) if table in bundle.csv else None
            status_checks = {
                "not_in_manifest": not expected_counts,
                "no_csv": row_count is None,
                "match": row_count in expected_counts,
                "mismatch": True,
            }
            yield sender, name, table, expected_counts, row_count, next(
                filter(status_checks.get, status_checks)
            )


def csv_text_scan(data):
    for key, bundle in data.bundles.items():
        for table, rows in bundle.csv.items():
            yield from (
                (*key, table, rows[0], index, row) for index, row in enumerate(rows[1:])
            )


def load_bundle_text_tables(data):
    for key, bundle in data.bundles.items():
        for table, rows in _text_tables(data, bundle).items():
            yield from ((*key, table, index, row) for index, row in enumerate(rows, -1))


def load_bundle_typed_tables(data):
    for key, bundle in data.bundles.items():
        for table, fields in bundle.json.items():
            if (status := _strict_status(fields, bundle.csv.get(table))) != "ok":
                yield *key, table, -1, status, *[None] * 6
                continue
            for ordinal, field in enumerate(fields):
                raw_values, data_type = _column_values(
                    bundle.csv[table], field[0]
                ), _strict_type(field)
                values = [
                    value
                    for text in raw_values
                    if (value := to_type(text, data_type)) is not None
                ]
                counts = (
                    len(raw_values),
                    len(raw_values) - len(values),
                    sum(
                        is_invalid_value(text, field, data_type) for text in raw_values
                    ),
                )
                total = sum(values) if values and field[1] == "N" else None
                max_date = max(values) if values and field[1] == "D" else None
                yield *key, table, ordinal, "ok", field[0], *counts, total, max_date


def cast_dbf_strict(data):
    tmu_tables = [
        (key, b.json["tmu"], b.csv.get("tmu"))
        for key, b in data.bundles.items()
        if "tmu" in b.json
    ]
    valid_tables = [
        (key, fields, rows)
        for key, fields, rows in tmu_tables
        if _strict_status(fields, rows) == "ok"
    ]
    field_variants = group(
        (item for _, fields, _ in valid_tables for item in enumerate(fields)),
        lambda item: item[1][0].upper(),
    )
    columns = sorted(
        field_variants, key=lambda name: (min(field_variants[name])[0], name)
    )
    for key, fields, rows in tmu_tables:
        if (status := _strict_status(fields, rows)) != "ok":
            yield *key, -1, status, *[None] * len(columns), None
    for key, fields, rows in valid_tables:
        for index, raw_values in enumerate(
            zip(*(_column_values(rows, field[0]) for field in fields))
        ):
            values = {
                field[0].upper(): to_type(text, _strict_type(field))
                for field, text in zip(fields, raw_values)
            }
            for name, value in values.items():
                if (
                    value is not None
                    and common_supertype([field for _, field in field_variants[name]])
                    == "string"
                ):
                    values[name] = str(value)
            errors = [
                field[0]
                for field, text in zip(fields, raw_values)
                if is_invalid_value(text, field, _strict_type(field))
            ]
            yield *key, index, "ok", *map(values.get, columns), errors


def cast_dbf_lenient(data):
    types = {"usl_ok": "decimal(1,0)", "actual": "logical", "value": "double"}
    columns = "code name usl_ok actual value text rank basis".split()
    for key, bundle in data.bundles.items():
        if bundle.json.get("kdg") is None or not bundle.csv.get("kdg"):
            continue
        fields = {field[0].lower(): field for field in reversed(bundle.json["kdg"])}
        for index, cells in enumerate(
            zip(*(_column_values(bundle.csv["kdg"], name) for name in columns))
        ):
            raw_values = {
                name: cell
                for name, cell in zip(columns, cells)
                if name in fields and cell is not None
            }
            overlong_columns = {
                n
                for n, text in raw_values.items()
                if fields[n][1] == "C" and fields[n][2] < min(len(text), 8001)
            }
            errors = [
                n
                for n, text in raw_values.items()
                if (
                    is_unparsable(text, types[n])
                    if n in types
                    else n in overlong_columns
                )
            ]
            yield *key, index, *(
                to_type(raw_values.get(name), types.get(name, "string"))
                for name in columns
            ), errors
