"""Validate claim lines against the control rules that each sender delivers as its q023 dictionary.

Each file contains a sender's complete rule set. A line is validated against the set with the latest period on or before
its own, and is skipped if its period cannot be parsed. A rule has these elements (names are case-insensitive):

``ID_EL``
    The field to check, resolved on the line first and then on its patient. Types come from the registry descriptors.
``VAL_EL``
    Optional test: ``REQUIRED``, ``TYPE``, ``IN a;b``, ``MASK 99-A``, or a comparison such as ``<= DATE_OUT``.
``USL_TEST``
    Optional precondition: a field and a test that a line must pass for the rule to apply.
``NSI_OBJ`` and ``NSI_EL``
    Optional lookup: a code list or ``mkb``, and the column in it that must contain the value.
``TYPE_D``
    The care settings to which the rule applies. If empty, it applies to all settings.
``DATEBEG`` and ``DATEEND``
    The range of care end dates to which the rule applies. Lines whose end date cannot be parsed are still checked.

Only ``REQUIRED`` can fail on a blank value. An invalid rule is reported and never partially applied.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_min,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    lit,
    lower,
    nullif,
    replace,
    size,
    split,
    struct,
    transform,
    unix_date,
    when,
    zip_with,
)

from dictdock.domain import DIAGNOSIS_TABLE, RULE_TABLE
from dictdock.functions.columns import (
    collection_literal,
    let,
    with_columns_evaluated_once,
)
from dictdock.functions.periods import RELEASE_COLUMNS, stamp
from dictdock.functions.text import captured, non_blank, stripped
from dictdock.functions.values import read_as, parse_date_range
from dictdock.operators.claims import with_patient
from dictdock.operators.frames import union
from dictdock.operators.releases import (
    RELEASE_KEY,
    get_effective_periods,
    with_release,
    with_effective_release,
)
from dictdock.operators.screening import route_files
from dictdock.operators.skew import (
    broadcast_if_small,
    fan_out,
    last_per_key,
    skew_safe_join,
    semi_join,
)
from dictdock.plans.claims.load import read_registry_descriptors
from dictdock.sinks.stores import publish
from dictdock.sources import xml
from dictdock.sources.descriptors import Field
from dictdock.sources.tables import read_for_parsing, read_table
from dictdock.sources.xsd import Schemas, read_schemas, usable
from dictdock.workspace import materialize, resolve_output_folder

RULE_SOURCES = ["rule_files", "xml_files"]
RULE_COLUMNS = [
    "id_test",
    "id_el",
    "usl_test",
    "nsi_obj",
    "nsi_el",
    "val_el",
    "datebeg",
    "dateend",
]
USABLE = "usable"
NO_LINE = -1

_RULE_KEY = ["origin", "file_id", "row_index"]
_SETTING_PATH = "type_md/type_d"
_TEST_PATTERN = r"(?s)(REQUIRED|TYPE)|(IN|MASK|<=|>=|<|>|=) (.+)"


class _FieldSpec(NamedTuple):
    text: Column
    data_type: str
    length: int


def apply_control_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate all claim lines against their senders' rules and return one row per line and violated rule.

    Rules arrive as standalone files in ``rule_files`` and ``xml_files``; each ``origin`` has its own effective rule sets.
    ``problem`` is ``test`` or ``dictionary``. An invalid rule in any file yields one ``unusable`` row with ``NO_LINE`` as
    its line ID. ``<output>/rules`` records the reason, and ``<output>/violations`` also includes the offending values.
    """
    schemas = read_schemas(spark, data_dir)
    descriptors = read_registry_descriptors(spark, data_dir)
    lines = read_for_parsing(spark, data_dir, "claim_services")
    patients = read_table(spark, data_dir, "claim_patients")
    line_fields = _fields(descriptors.get("u"), lines)
    fields = _fields(descriptors.get("p"), patients, "patient.") | line_fields
    reference_values = materialize(
        _get_reference_values(
            *(read_table(spark, data_dir, name) for name in ("code_lists", "diagnoses"))
        )
    )
    rule_files = union(
        _select_rule_files(read_table(spark, data_dir, name), name, schemas)
        for name in RULE_SOURCES
    )
    parsed_rules = materialize(
        _parse_rules(_extract_rules(rule_files, schemas), fields, reference_values)
    )
    rule_sets = parsed_rules.select(
        "origin", "file_id", "arrived_at", *RELEASE_KEY, *RELEASE_COLUMNS
    )
    latest_files = materialize(
        last_per_key(rule_sets, ["origin", *RELEASE_KEY], ["arrived_at", "file_id"])
    )
    rules = parsed_rules.dropna(subset="row_index")
    is_usable = col("status") == USABLE
    effective_rules = semi_join(
        rules.where(is_usable), latest_files, ["origin", "file_id"]
    )

    # Prune fields that no rule references before shuffling lines for the patient and rule joins.
    referenced_fields = _get_referenced_fields(effective_rules, fields)
    patient = struct(
        *(
            name
            for name in patients.columns
            if name in referenced_fields and name not in line_fields
        )
    )
    enriched_lines = with_patient(
        _with_effective_rule_sets(lines, latest_files, effective_rules),
        patients,
        patient,
    )
    facts = _build_facts(enriched_lines, fields, referenced_fields)
    output = resolve_output_folder(spark, "control", output)
    violations = publish(
        _find_violations(facts, effective_rules, fields, reference_values),
        f"{output}/violations",
    )
    rule_statuses = publish(
        rules.select(*_RULE_KEY, "sender_id", "id_test", "field_name", "status"),
        f"{output}/rules",
    )
    unusable_rules = rule_statuses.where(~is_usable).withColumns(
        {"line_id": lit(NO_LINE), "problem": lit("unusable")}
    )
    report = violations.unionByName(
        unusable_rules, allowMissingColumns=True
    ).withColumnRenamed("id_test", "rule_id")
    return report.select(
        *_RULE_KEY, "line_id", "rule_id", "field_name", "problem"
    ).fillna("")


def _fields(
    descriptor: list[Field] | None, rows: DataFrame, prefix: str = ""
) -> dict[str, _FieldSpec]:
    def build_spec(field: Field) -> _FieldSpec:
        text = (
            col(prefix + field.name.lower())
            if field.name.lower() in rows.columns
            else lit(None)
        )
        data_type = {"N": f"decimal({field.length},{field.decimal})", "D": "date"}.get(
            field.type, "string"
        )
        return _FieldSpec(text.cast("string"), data_type, field.length)

    return {
        field.name.lower(): build_spec(field) for field in reversed(descriptor or [])
    }


def _get_reference_values(code_lists: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Return each distinct trimmed ``value`` (null if blank) per ``source``, a dictionary and string column pair."""

    def unpivot_values(rows: DataFrame, dictionary: Column) -> DataFrame:
        string_columns = [
            name for name, data_type in rows.dtypes if data_type == "string"
        ]
        cells = rows.withColumn("dictionary", dictionary).unpivot(
            "dictionary", string_columns, "column", "text"
        )
        return cells.select(
            _source_key("dictionary", "column").alias("source"),
            non_blank("text").alias("value"),
        )

    return (
        unpivot_values(code_lists, col("list_name"))
        .union(unpivot_values(diagnoses, lit(DIAGNOSIS_TABLE)))
        .distinct()
    )


def _source_key(dictionary: str, column: str) -> Column:
    return nullif(lower(concat_ws("/", dictionary, column)), lit(""))


def _select_rule_files(files: DataFrame, origin: str, schemas: Schemas) -> DataFrame:
    """Select rule files by file name and derive each file's release from its period."""
    rule_files = route_files(files, "xml").where(
        (col("table_name") == RULE_TABLE) & lit(RULE_TABLE in usable(schemas))
    )
    versioned_files = rule_files.withColumn("update", lit("0")).withColumns(
        stamp("file_period", "update")
    )
    return with_release(versioned_files).withColumn("origin", lit(origin))


def _extract_rules(files: DataFrame, schemas: Schemas) -> DataFrame:
    """Extract each rule's elements (null if blank) and all its ``settings``, since flattening would keep only one.

    A convertible file with no records still supersedes the previous set, so it yields a row with a null ``row_index``.
    """
    metadata_columns = [
        "origin",
        "file_id",
        "arrived_at",
        *RELEASE_KEY,
        *RELEASE_COLUMNS,
    ]
    records = xml.read_records_with_repeats(
        files, schemas, metadata_columns, RULE_COLUMNS, _SETTING_PATH
    )
    rule_columns = (
        nullif(get("cells", i), lit("")).alias(name)
        for i, name in enumerate(RULE_COLUMNS)
    )
    settings = array_distinct(array_remove("repeats", "")).alias("settings")
    return records.select(*metadata_columns, "row_index", *rule_columns, settings)


def _parse_rules(
    rules: DataFrame, fields: Mapping[str, _FieldSpec], listed: DataFrame
) -> DataFrame:
    """Parse and validate each rule once, to avoid regex matching on the rule text for every line."""
    if_field, if_test = (
        captured("usl_test", "(?s)([^ ]+) (.+)", group) for group in (1, 2)
    )
    normalized = with_columns_evaluated_once(
        rules, field_name=lower("id_el"), if_field=lower(if_field), if_test=if_test
    )
    field_names = array("if_field", "field_name")
    test_texts = array("if_test", "val_el")
    tests = zip_with(
        field_names, test_texts, lambda name, text: _parse_test(name, text, fields)
    )
    parsed_columns = {
        "tests": tests,
        "span": parse_date_range("datebeg", "dateend"),
        "source": _source_key("nsi_obj", "nsi_el"),
    }
    parsed = with_columns_evaluated_once(normalized, **parsed_columns)
    condition = col("tests")[0]
    test = col("tests")[1]
    status = (
        when(test["place"].isNull(), "unknown_field")
        .when(col("val_el").isNotNull() & ~test["is_valid"], "unknown_test")
        .when(col("usl_test").isNotNull() & ~condition["is_valid"], "unknown_condition")
        .when(
            col("source").isNotNull() & col("is_known").isNull(), "unknown_dictionary"
        )
        .when(col("span").isNull(), "no_span")
        .otherwise(USABLE)
    )
    known_sources = listed.select("source", lit(True).alias("is_known")).distinct()
    return skew_safe_join(parsed, known_sources, ["source"]).withColumn(
        "status", status
    )


def _parse_test(name: Column, text: Column, fields: Mapping[str, _FieldSpec]) -> Column:
    field_metadata = {
        key: {"place": index, "type": field.data_type, "length": field.length}
        for index, (key, field) in enumerate(fields.items())
    }
    field_lookup = collection_literal(
        field_metadata, "map<string,struct<place:int, type:string, length:int>>"
    )
    field = field_lookup[name]
    keyword = coalesce(
        captured(text, _TEST_PATTERN, 1), captured(text, _TEST_PATTERN, 2)
    )
    argument = captured(text, _TEST_PATTERN, 3)
    other_index = field_lookup[lower(argument)]["place"]
    bound = _to_comparable_number(argument, field["type"], fields)
    can_compare = (field["type"] != "string") & (
        other_index.isNotNull() | bound.isNotNull()
    )
    is_valid = field.isNotNull() & (
        keyword.isin("REQUIRED", "TYPE", "IN", "MASK") | can_compare
    )
    struct_fields = {
        **{key: field[key] for key in ("place", "type", "length")},
        "keyword": keyword,
        "mask": argument,
        "items": transform(split(argument, ";"), lambda item: stripped(item)),
        "other": other_index,
        "bound": bound,
        "is_valid": coalesce(is_valid, lit(False)),
    }
    return struct(*(value.alias(key) for key, value in struct_fields.items()))


def _to_comparable_number(
    text: Column, data_type: Column, fields: Mapping[str, _FieldSpec]
) -> Column:
    """Parse text as a per-row type into an order-preserving number: epoch days or the unscaled decimal value."""

    def parse_as(type_name: str) -> Column:
        value = read_as(text, type_name)
        return (
            unix_date(value)
            if type_name == "date"
            else replace(value.try_cast("string"), lit("."))
        )

    cases = when(text.isNull(), None)
    for type_name in sorted(
        {field.data_type for field in fields.values()} - {"string"}
    ):
        cases = cases.when(
            data_type == type_name, parse_as(type_name).cast("decimal(38,0)")
        )
    return cases.cast("decimal(38,0)")


def _get_referenced_fields(
    rules: DataFrame, fields: Mapping[str, _FieldSpec]
) -> set[str]:
    """Return the fields referenced by any rule's test, precondition or comparison operand."""
    field_indices = (
        rules.select(explode(concat("tests.place", "tests.other"))).dropna().distinct()
    )
    field_names = list(fields)
    return {field_names[index] for (index,) in field_indices.collect()}


def _with_effective_rule_sets(
    lines: DataFrame, files: DataFrame, rules: DataFrame
) -> DataFrame:
    """Add a column per origin with the effective release, if it has rules, and drop lines with no such release."""
    releases_with_rules = materialize(rules.select("origin", *RELEASE_KEY).distinct())
    for origin in RULE_SOURCES:
        matches_origin = col("origin") == origin
        effective_periods = get_effective_periods(
            files.where(matches_origin), only=releases_with_rules.where(matches_origin)
        )
        lines = with_effective_release(lines, effective_periods).withColumnRenamed(
            "release", origin
        )
    return lines.dropna(how="all", subset=RULE_SOURCES)


def _build_facts(
    enriched_lines: DataFrame,
    fields: Mapping[str, _FieldSpec],
    referenced_fields: set[str],
) -> DataFrame:
    """Return one row per line and ``origin`` with a ``release``. Unreferenced fields are null in ``values``."""
    values = (
        non_blank(field.text) if name in referenced_fields else lit(None)
        for name, field in fields.items()
    )
    fact_columns = {
        "day": read_as("date_out", "date"),
        "setting": non_blank("usl_ok"),
        "values": array(*values).cast("array<string>"),
    }
    lines = with_columns_evaluated_once(enriched_lines, **fact_columns)
    id_columns = ["line_id", "sender_id", *fact_columns]
    return lines.unpivot(id_columns, RULE_SOURCES, "origin", "release").dropna(
        subset="release"
    )


def _find_violations(
    facts: DataFrame,
    rules: DataFrame,
    fields: Mapping[str, _FieldSpec],
    listed: DataFrame,
) -> DataFrame:
    is_undated = col("day").isNull()
    in_date_range = is_undated | col("day").between(
        col("span.first_day"), coalesce("span.last_day", "day")
    )
    in_setting = (size("settings") == 0) | array_contains("settings", col("setting"))
    line_rules = fan_out(
        facts, rules, ["origin", *RELEASE_KEY], "line_id", in_date_range & in_setting
    )
    results = col("results")
    evaluated = with_columns_evaluated_once(
        line_rules,
        results=transform("tests", lambda test: _evaluate_test(test, fields)),
    ).withColumns(
        {
            "applies": col("usl_test").isNull() | results[0],
            "passes": results[1],
            "value": get("values", col("tests")[1]["place"]),
        }
    )
    needs_lookup = col("source").isNotNull() & col("value").isNotNull()
    candidates = evaluated.where(col("applies") & (~col("passes") | needs_lookup))
    joined = skew_safe_join(
        candidates,
        broadcast_if_small(listed.withColumn("is_listed", lit(True))),
        ["source", "value"],
    )
    problem = (
        when(~col("passes"), "test")
        .when(col("is_listed").isNull(), "dictionary")
        .alias("problem")
    )
    findings = joined.select(
        *_RULE_KEY,
        "id_test",
        "line_id",
        "field_name",
        "value",
        problem,
        is_undated.alias("undated"),
    )
    return findings.dropna(subset="problem")


def _evaluate_test(test: Column, fields: Mapping[str, _FieldSpec]) -> Column:
    """Return whether a line's ``values`` pass a parsed test, or null if the result is undetermined."""
    keyword = test["keyword"]
    text = get("values", test["place"])

    def matches_mask_char(char: Column, mask_char: Column) -> Column:
        is_digit = char.between("0", "9")
        is_uppercase = char.between("A", "Z")
        return (
            when(mask_char == "9", is_digit)
            .when(mask_char == "A", is_uppercase)
            .otherwise(char == mask_char)
        )

    def check_operands(operands: Column) -> Column:
        left = operands[0]
        right = coalesce(test["bound"], operands[1])
        comparison = (
            when(left < right, "<").when(left > right, ">").when(left == right, "=")
        )
        return when(keyword == "TYPE", left.isNotNull()).otherwise(
            keyword.contains(comparison)
        )

    all_chars_match = array_min(
        zip_with(split(text, ""), split(test["mask"], ""), matches_mask_char)
    )
    raw_operands = array(text, get("values", test["other"]))
    operands = transform(
        raw_operands,
        lambda operand: _to_comparable_number(operand, test["type"], fields),
    )
    return (
        when(keyword == "REQUIRED", text.isNotNull())
        .when(text.isNull() | keyword.isNull(), None)
        .when(keyword == "IN", array_contains(test["items"], text))
        .when(
            keyword == "MASK",
            (F.length(text) == F.length(test["mask"])) & all_chars_match,
        )
        .when(test["type"] == "string", F.length(text) <= test["length"])
        .otherwise(let(operands, check_operands))
    )
