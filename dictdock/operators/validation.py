"""Full XSD validation of XML files, implemented by joining elements to their schema declarations."""

import re
from collections.abc import Callable, Mapping
from dataclasses import replace
from operator import attrgetter

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_intersect,
    array_join,
    array_position,
    array_repeat,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    get,
    inline,
    length,
    lit,
    regexp_replace,
    size,
    struct,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

from dictdock.functions.columns import (
    collection_literal,
    let,
    with_columns_evaluated_once,
)
from dictdock.functions.xsd_types import (
    FACETS,
    LEXICAL_PATTERNS,
    has_type,
    satisfies_facet,
)
from dictdock.operators.frames import create_metadata_df
from dictdock.sources import xml
from dictdock.sources.xsd import Schemas
from dictdock.sources.xsd_content import find_first_violation
from dictdock.sources.xsd_model import ANY_TYPE, ElementModel, parse_element_models
from dictdock.sources.xsd_patterns import java_pattern, stackless_pattern

WHOLE_FILE = -1
"""The ``element_index`` of a file-level violation."""

UNSUPPORTED = "unsupported"

_UNDECLARED_LABEL = -1
_TYPES_BY_WHITE_SPACE = {
    "preserve": "string",
    "replace": "normalizedString",
    "collapse": "token",
}

# Java matches repeated groups recursively, so longer text is matched in Python to avoid a stack overflow.
_MAX_JAVA_REGEX_TEXT_LENGTH = 1000
_REPEATED_GROUP_PATTERN = r"\)[*+{]"

_CHILD_SCHEMA = "struct<name:string, rank:int, min_occurs:bigint, max_occurs:bigint, choice:int, choice_required:boolean>"
_FACET_SCHEMA = "struct<kind:string, limits:array<string>, stated:array<string>>"
_FLAGS = ["is_mixed", "is_nillable", "has_default", "is_intricate", "is_open"]
_DECLARATION_SCHEMA = (
    "table_name string, label int, max_occurs bigint, xsd_type string, "
    f"facets array<{_FACET_SCHEMA}>, declared array<{_CHILD_SCHEMA}>, unsupported array<string>, "
    f"{', '.join(f'{flag} boolean' for flag in _FLAGS)}"
)
_FAULT_SCHEMA = "struct<rule:string, name:string>"
_ORDER_STATE_SCHEMA = "struct<seen:array<bigint>, place:int, fault:string>"


def find_schema_violations(files: DataFrame, schemas: Schemas) -> DataFrame:
    """Return one row per violation in routed XML files, with ``element_index``, ``element_path``, ``rule`` and ``detail``.

    - ``root_mismatch`` or ``undeclared``: the element is not declared at this path. Its content is not validated.
    - ``too_many``: the element exceeds ``maxOccurs``. It is still validated.
    - ``missing``: a child occurs fewer than ``minOccurs`` times. Reported with the parent's index and the child's path.
    - ``order``: a group's children are out of sequence, ignoring undeclared and excess children.
    - ``choice``: a group contains multiple alternatives of a choice, or none of a required choice.
    - ``type``, or else ``restriction``: a leaf's direct text is invalid for its type, or violates a facet.
    - ``unsupported``: the element has a schema constraint that was not checked.

    A file that cannot be validated is reported with its status as the rule, index ``WHOLE_FILE`` and an empty path.
    As in conversion, name matching ignores case and namespace, and a group's direct text is ignored. For the children
    of nested or repeating groups, only the first violation is reported. Elements are never shuffled: each row includes
    its list of children, and the declarations, which are bounded by the size of the schemas, are broadcast.
    """
    spark = files.sparkSession
    models = {
        table: [
            _compile_model(spark, model)
            for model in parse_element_models(schemas[table].text)
        ]
        for table in schemas
    }
    elements = _with_file_rejection(
        xml.read_elements(
            files, ["file_id", "table_name"], label=_build_model_resolver(models)
        ),
        models,
    )
    get_constraints = attrgetter(
        "max_occurs", "xsd_type", "facets", "children", "unsupported", *_FLAGS
    )
    rows = (
        (table, model_index, *get_constraints(model))
        for table in models
        for model_index, model in enumerate(models[table])
    )
    declarations = broadcast(create_metadata_df(spark, rows, _DECLARATION_SCHEMA))
    joined = elements.where("label IS NOT NULL OR element < 0").join(
        declarations, ["table_name", "label"], "left"
    )

    # Fast path: most elements are plain text leaves or groups with exactly the declared children, and need no more checks.
    is_plain_leaf = expr(
        "xsd_type = 'string' AND size(facets) = 0 AND size(children) = 0"
    )
    is_plain_group = expr(
        "children.name = declared.name AND array_max(declared.min_occurs) <= 1 AND array_max(declared.choice) IS NULL"
    )
    matches_declaration = when(col("declared").isNull(), is_plain_leaf).otherwise(
        is_plain_group
    )
    is_plain = coalesce(matches_declaration, lit(False))
    candidates = joined.where(
        ~is_plain
        | expr("nth > max_occurs OR size(unsupported) > 0 OR is_intricate OR is_nil")
    )
    candidates = with_columns_evaluated_once(
        candidates.withColumnRenamed("text", "written"),
        text=_normalize_whitespace("written"),
    )
    candidates = _with_content_fault(_with_long_matches(candidates, models), models)
    violations = concat(
        _element_violations(models), coalesce(_child_violations(), array())
    )
    return candidates.select("file_id", "table_name", inline(array_compact(violations)))


def _with_file_rejection(
    elements: DataFrame, models: Mapping[str, list[ElementModel]]
) -> DataFrame:
    """For each file that cannot be validated, mark one row as ``WHOLE_FILE``, with the status and reason in ``refusal``."""

    def rejection_struct(status: str, reason: Column) -> Column:
        return struct(lit(status).alias("status"), reason.alias("reason"))

    has_model = col("table_name").isin([table for table in models if models[table]])
    rejection = when(
        col("element").isNull(), rejection_struct("parse_error", col("text"))
    ).when(
        (col("element") == 0) & ~has_model,
        rejection_struct("bad_schema", lit("the schema cannot be read")),
    )
    is_rejected = col("refusal").isNotNull()
    file_level_values = {"element": WHOLE_FILE, "path": "", "children": None}
    overrides = {
        name: when(is_rejected, value).otherwise(col(name))
        for name, value in file_level_values.items()
    }
    return elements.withColumn("refusal", rejection).withColumns(overrides)


def _build_model_resolver(
    models: Mapping[str, list[ElementModel]],
) -> Callable[[str, str], int | None]:
    """Return a function that resolves a table name and element path to the index of the element's model."""
    roots = {
        table: table_models[0].name
        for table, table_models in models.items()
        if table_models
    }
    transitions = {
        table: [(model.below, _undeclared_child_label(model)) for model in table_models]
        for table, table_models in models.items()
    }

    def resolve_model_index(table: str, path: str) -> int | None:
        if table not in roots:
            return None
        root, *names = path.split("/")
        model_index = 0 if root == roots[table] else _UNDECLARED_LABEL
        for name in names:
            if model_index in (None, _UNDECLARED_LABEL):
                return None
            child_indices, default_label = transitions[table][model_index]
            model_index = child_indices.get(name, default_label)
        return model_index

    return resolve_model_index


def _undeclared_child_label(model: ElementModel) -> int | None:
    """Return the label that flags an undeclared child as a violation, or None if the model is open or untyped."""
    return (
        None
        if model.is_open or (model.children is None and model.xsd_type == ANY_TYPE)
        else _UNDECLARED_LABEL
    )


def _normalize_whitespace(text_col: str) -> Column:
    """Preserve, replace or collapse whitespace according to the element's XSD type."""
    replaced = translate(text_col, "\t\n\r", "   ")
    return (
        when(col("xsd_type").isin("string", "anySimpleType", ANY_TYPE), col(text_col))
        .when(col("xsd_type") == "normalizedString", replaced)
        .otherwise(trim(regexp_replace(replaced, " +", " ")))
    )


def _compile_model(spark: SparkSession, model: ElementModel) -> ElementModel:
    """Translate the model's facets, keeping their original values, and list uncheckable constraints as unsupported."""
    facets = []
    unsupported = list(model.unsupported)
    xsd_type = model.xsd_type
    for kind, raw_limits in model.facets:
        limits = raw_limits
        if kind == "whiteSpace":
            is_text = xsd_type in _TYPES_BY_WHITE_SPACE.values()
            xsd_type = (
                _TYPES_BY_WHITE_SPACE.get(limits[0], xsd_type) if is_text else xsd_type
            )
            continue
        try:
            if kind == "pattern":
                limits = [rf"\A(?:{'|'.join(map(java_pattern, limits))})\z"]
                spark._jvm.java.util.regex.Pattern.compile(limits[0])
                if re.search(_REPEATED_GROUP_PATTERN, limits[0]):
                    stackless_pattern(limits[0])
        except (IllegalArgumentException, Py4JError, ValueError):
            kind = "malformed pattern"
        if kind in FACETS:
            facets.append((kind, limits, raw_limits))
        else:
            unsupported.append(f"the facet {kind}")
    if xsd_type not in LEXICAL_PATTERNS:
        unsupported.append(f"the type {xsd_type}")
        xsd_type = ANY_TYPE
    return replace(
        model,
        xsd_type=xsd_type,
        facets=facets,
        unsupported=list(dict.fromkeys(unsupported)),
    )


def _exceeds_java_regex_limit(facet: Column) -> Column:
    has_repeated_group = (facet["kind"] == "pattern") & facet["limits"][0].rlike(
        _REPEATED_GROUP_PATTERN
    )
    return (length("text") > _MAX_JAVA_REGEX_TEXT_LENGTH) & has_repeated_group


def _with_long_matches(
    elements: DataFrame, models: Mapping[str, list[ElementModel]]
) -> DataFrame:
    """Evaluate in Python the patterns that could overflow the Java stack, and add those that match as ``long_matches``."""
    facets = (
        facet
        for table_models in models.values()
        for model in table_models
        for facet in model.facets
    )
    if not any(
        kind == "pattern" and re.search(_REPEATED_GROUP_PATTERN, limits[0])
        for kind, limits, _ in facets
    ):
        return elements.withColumn("long_matches", array().cast("array<string>"))

    @arrow_udf("array<string>")
    def match_patterns_udf(texts: pa.Array, patterns: pa.Array) -> pa.Array:
        matches = [
            [
                pattern
                for pattern in row_patterns or ()
                if stackless_pattern(pattern).fullmatch(text.as_py())
            ]
            for text, row_patterns in zip(texts, patterns.to_pylist())
        ]
        return pa.array(matches, pa.list_(pa.string()))

    patterns = transform(
        F.filter("facets", _exceeds_java_regex_limit), lambda facet: facet["limits"][0]
    )
    return with_columns_evaluated_once(
        elements,
        long_matches=match_patterns_udf(
            when(size(patterns) > 0, col("text")), patterns
        ),
    )


def _with_content_fault(
    elements: DataFrame, models: Mapping[str, list[ElementModel]]
) -> DataFrame:
    """Add ``fault``, the first content model violation among the children of each ``is_intricate`` element."""
    content_models = {
        (table, model_index): (model.content, model.is_open, set(model.below))
        for table in models
        for model_index, model in enumerate(models[table])
        if model.is_intricate
    }
    if not content_models:
        return elements.withColumn("fault", lit(None).cast(_FAULT_SCHEMA))

    def validate_content(
        table: str, model_index: int, runs: list[dict] | None
    ) -> tuple | None:
        if runs is None:
            return None
        content, is_open, declared_names = content_models[table, model_index]
        allowed_runs = (run for run in runs if is_open or run["name"] in declared_names)
        return find_first_violation(
            content, ((run["name"], run["count"]) for run in allowed_runs)
        )

    @arrow_udf(_FAULT_SCHEMA)
    def validate_content_udf(
        tables: pa.Array, model_indices: pa.Array, children: pa.Array
    ) -> pa.Array:
        violations = map(
            validate_content,
            tables.to_pylist(),
            model_indices.to_pylist(),
            children.to_pylist(),
        )
        return pa.array(
            violations, pa.struct({"rule": pa.string(), "name": pa.string()})
        )

    children = when(col("is_intricate"), col("children"))
    return with_columns_evaluated_once(
        elements, fault=validate_content_udf("table_name", "label", children)
    )


def _violation_struct(
    rule: Column | str, detail: Column | str, child_name: Column | None = None
) -> Column:
    """Build a violation struct for the element, or for its child if ``child_name`` is given."""
    return struct(
        col("element").alias("element_index"),
        (
            col("path") if child_name is None else concat_ws("/", "path", child_name)
        ).alias("element_path"),
        lit(rule).alias("rule"),
        lit(detail).alias("detail"),
    )


def _element_violations(models: Mapping[str, list[ElementModel]]) -> Column:
    text, xsd_type = col("text"), col("xsd_type")

    def violates_facet(facet: Column) -> Column:
        is_satisfied = when(
            _exceeds_java_regex_limit(facet),
            array_contains("long_matches", facet["limits"][0]),
        )
        return ~is_satisfied.otherwise(
            satisfies_facet(text, xsd_type, facet["kind"], facet["limits"])
        )

    def restriction_violation(violated_facets: Column) -> Column:
        constraints = transform(
            violated_facets,
            lambda facet: concat_ws(
                " ", facet["kind"], array_join(facet["stated"], "|")
            ),
        )
        detail = format_string("'%s' breaks %s", text, array_join(constraints, ", "))
        return when(size(violated_facets) > 0, _violation_struct("restriction", detail))

    roots = collection_literal(
        {
            table: table_models[0].name
            for table, table_models in models.items()
            if table_models
        },
        "map<string,string>",
    )
    root_mismatch_detail = format_string(
        "the root is %s, not %s", "path", roots[col("table_name")]
    )
    undeclared_detail = format_string(
        "its parent declares no %s", substring_index("path", "/", -1)
    )
    has_valid_type = has_type(
        text,
        xsd_type,
        {model.xsd_type for table_models in models.values() for model in table_models},
    )
    is_empty = (col("written") == "") & (size("children") == 0)
    content_violation = (
        when(
            col("refusal").isNotNull(),
            _violation_struct(col("refusal.status"), col("refusal.reason")),
        )
        .when(
            xsd_type.isNull() & (col("element") == 0),
            _violation_struct("root_mismatch", root_mismatch_detail),
        )
        .when(xsd_type.isNull(), _violation_struct("undeclared", undeclared_detail))
        .when(
            expr("is_nil AND NOT is_nillable"),
            _violation_struct("type", "the element is nil, but may not be"),
        )
        .when(
            col("is_nil"),
            when(
                ~is_empty,
                _violation_struct("type", "the element is nil, but not empty"),
            ),
        )
        .when(col("declared").isNotNull() | (col("has_default") & is_empty), lit(None))
        .when(
            ~has_valid_type,
            _violation_struct(
                "type", format_string("'%s' is not a valid %s", text, xsd_type)
            ),
        )
        .otherwise(let(F.filter("facets", violates_facet), restriction_violation))
    )
    max_occurs_violation = _violation_struct(
        "too_many", format_string("occurrence %d of at most %d", "nth", "max_occurs")
    )
    unchecked = concat_ws(", ", "unsupported")
    unsupported = _violation_struct(
        UNSUPPORTED, concat(lit("not checked: "), unchecked)
    )
    return array(
        content_violation,
        when(col("nth") > col("max_occurs"), max_occurs_violation),
        when(unchecked != "", unsupported),
    )


def _child_violations() -> Column:
    declared = col("declared")

    def update_order_state(state: Column, run: Column) -> Column:
        """Add a run of children to the occurrence counts and record the first out-of-order child."""

        def update_at(position: Column) -> Column:
            child = get(declared, position)
            seen_count = get(state["seen"], position)
            counts = transform(
                state["seen"],
                lambda count, i: count + when(i == position, run["count"]).otherwise(0),
            )
            previous = get(declared, state["place"])
            detail = format_string(
                "%s follows %s, but must precede it", child["name"], previous["name"]
            )
            first_error = coalesce(
                state["fault"], when(child["rank"] < previous["rank"], detail)
            )
            is_allowed = child.isNotNull() & coalesce(
                seen_count < child["max_occurs"], lit(True)
            )
            return when(
                is_allowed,
                struct(counts, position, first_error).cast(_ORDER_STATE_SCHEMA),
            ).otherwise(state)

        return let(
            array_position(declared["name"], run["name"]).cast("int") - 1, update_at
        )

    def check_min_occurs(child: Column) -> Column:
        runs = F.filter("children", lambda run: run["name"] == child["name"])
        occurrences = aggregate(
            runs, lit(0).cast("bigint"), lambda total, run: total + run["count"]
        )
        detail = format_string("%d of at least %d", occurrences, child["min_occurs"])
        is_below_min = (occurrences < child["min_occurs"]) & (
            child["choice"].isNull() | (occurrences > 0)
        )
        return when(is_below_min, _violation_struct("missing", detail, child["name"]))

    def check_choice(child: Column, i: Column) -> Column:
        alternatives = F.filter(
            declared, lambda other: other["choice"] == child["choice"]
        )["name"]
        present_count = size(array_intersect(alternatives, "children.name"))
        detail = format_string(
            "%d of %s instead of one", present_count, array_join(alternatives, ", ")
        )
        is_invalid = (present_count > 1) | (
            child["choice_required"] & (present_count == 0)
        )
        return when(
            (child["choice"] == i) & is_invalid, _violation_struct("choice", detail)
        )

    initial_state = struct(
        array_repeat(lit(0), size(declared)), lit(None), lit(None)
    ).cast(_ORDER_STATE_SCHEMA)
    order_error = aggregate("children", initial_state, update_order_state)["fault"]
    content_error = coalesce(
        concat("fault.name", lit(" is not allowed there")),
        lit("the children end too early"),
    )
    sequence_violations = array(
        let(
            order_error,
            lambda detail: when(detail.isNotNull(), _violation_struct("order", detail)),
        ),
        when(
            col("fault.rule").isNotNull(),
            _violation_struct(col("fault.rule"), content_error),
        ),
    )
    violations = concat(
        sequence_violations,
        transform(declared, check_min_occurs),
        transform(declared, check_choice),
    )
    return when(~col("is_nil") & declared.isNotNull(), violations)
