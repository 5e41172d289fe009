"""Reference implementations of the claim and provider queries that are hard to express in SQL."""

from itertools import combinations

from tests.naive.values import (
    clean,
    edit_distance,
    field_type,
    group,
    is_invalid_value,
    release_sort_key,
    strip,
    to_identifier,
    to_date_range,
    to_type,
)


def cast_claim_services(data):
    for line in data.rows("claim_services"):
        cells = [
            (field, getattr(line, field[0].lower(), None))
            for field in data.registry["u"]
        ]
        errors = [
            field[0].lower()
            for field, text in cells
            if is_invalid_value(text, field, field_type(field))
        ]
        yield line.line_id, *(
            to_type(text, field_type(field)) for field, text in cells
        ), errors


def load_registry_tables(data):
    sources = {"u": data.rows("claim_services"), "p": data.rows("claim_patients")}
    for table in "ca cb d g i k m n p u x y z".split():
        if data.registry.get(table) is None:
            yield table, -1, "error" if table in data.registry else "missing", *[
                None
            ] * 5
        for ordinal, field in enumerate(data.registry.get(table) or []):
            raw_values = [
                getattr(row, field[0].lower(), None) for row in sources.get(table, [])
            ]
            data_type = field_type(field)
            null_count = sum(to_type(text, data_type) is None for text in raw_values)
            error_count = sum(
                is_invalid_value(text, field, data_type) for text in raw_values
            )
            yield table, ordinal, "ok", field[0], data_type.replace(
                "logical", "boolean"
            ), len(raw_values), null_count, error_count


def decode_claims(data):
    def get_min_name(names):
        return min(filter(None, (strip(clean(name)) for name in names)), default=None)

    def get_release_key(row):
        return row.sender_id, release_sort_key(row.ot_per_y, row.ot_per_m, row.ot_per_n)

    providers = group(data.rows("providers"), get_release_key)
    diagnoses = group(
        data.rows("diagnoses"), lambda row: strip(row.mkb).upper() or None
    )
    code_lookup = group(
        data.rows("code_lists"), lambda row: (row.list_name, strip(row.code) or None)
    )
    code_list_by_field = {
        "profil": "v002",
        "usl_ok": "v006",
        "vid_mp": "v008",
        "res_gosp": "v009",
        "ish_mov": "v012",
    }
    for line in data.rows("claim_services"):
        date_out, period = to_type(line.date_out, "date"), line.ot_per or ""
        cutoff = release_sort_key(period[2:], period[:2], "999")
        eligible_releases = [
            release
            for sender, release in providers
            if sender == line.sender_id and release and cutoff and release <= cutoff
        ]
        effective_providers = (
            providers[line.sender_id, max(eligible_releases)]
            if eligible_releases
            else []
        )
        titles = (
            get_min_name(
                entry.title
                for entry in code_lookup[list_name, strip(getattr(line, field))]
                if date_out
                and (date_range := to_date_range(entry.datebeg, entry.dateend))
                and date_range[0] <= date_out <= (date_range[1] or date_out)
            )
            for field, list_name in code_list_by_field.items()
        )
        provider = get_min_name(
            p.name_lpu
            for p in effective_providers
            if strip(p.code_lpu) == strip(line.code_lpu) != ""
        )
        diagnosis = get_min_name(
            row.diag_name for row in diagnoses[strip(line.mkb1).upper()]
        )
        yield line.line_id, line.sender_id, date_out, to_type(
            line.sum_rub, "decimal(10,2)"
        ), provider, diagnosis, *titles


def similar_provider_names(data):
    def get_release_key(row):
        return release_sort_key(row.ot_per_y, row.ot_per_m, row.ot_per_n)

    def normalize_name(name):
        return "".join(
            char for char in (name or "").lower() if char.isalpha() or char.isdecimal()
        )

    for sender, rows in group(
        filter(get_release_key, data.rows("providers")), lambda row: row.sender_id
    ).items():
        latest_release = max(map(get_release_key, rows))
        providers = {
            (strip(row.code_lpu), normalize_name(row.name_lpu))
            for row in rows
            if get_release_key(row) == latest_release
        }
        candidates = sorted(
            (code, name) for code, name in providers if code and len(name) >= 8
        )
        pairs = [
            (code_a, code_b, edit_distance(name_a, name_b))
            for (code_a, name_a), (code_b, name_b) in combinations(candidates, 2)
            if code_a != code_b
        ]
        for matches in group(
            (pair for pair in pairs if pair[2] <= 2), lambda pair: pair[:2]
        ).values():
            yield sender, *min(matches)


def patient_identity_groups(data):
    def get_match_keys(row):
        return {
            (id_type, identifier)
            for id_type in ("enp", "snils")
            if (identifier := to_identifier(getattr(row, id_type)))
        }

    keys_by_row = {
        row.row_id: get_match_keys(row) for row in data.rows("claim_patients")
    }
    rows_by_key = group(
        ((key, row_id) for row_id in keys_by_row for key in keys_by_row[row_id]),
        lambda pair: pair[0],
    )
    unvisited = set(keys_by_row)
    while unvisited:
        component = [unvisited.pop()]
        for row_id in component:
            neighbors = {
                neighbor_id
                for key in keys_by_row[row_id]
                for _, neighbor_id in rows_by_key.pop(key, [])
            } & unvisited
            unvisited -= neighbors
            component.extend(neighbors)
        policies = {
            key
            for row_id in component
            for key in keys_by_row[row_id]
            if key[0] == "enp"
        }
        component_summary = min(component), len(component), len(policies)
        yield from ((row_id, *component_summary) for row_id in component)
