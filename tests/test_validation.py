"""Tests for XML schema validation, using synthetic files."""

import re
from collections import Counter
from itertools import groupby, product
from xml.etree.ElementTree import fromstring

from hypothesis import given, settings
from hypothesis import strategies as st

from dictdock.plans.files.xml_structure import (
    xml_schema_validation,
    xml_strict_validation,
)
from dictdock.sources.xsd_content import find_first_violation, group, repeat_term
from tests.support.builders import (
    at,
    flat_xsd,
    leaf,
    parent,
    restricted_leaf,
    write_landing,
    xsd,
)
from tests.support.compare import assert_same_rows, collect_rows

SCHEMA = flat_xsd(
    leaf("id", "int"),
    restricted_leaf("code", "string", ("pattern", "[A-Z]+"), ("maxLength", 3)),
    restricted_leaf("kind", "string", ("enumeration", "a"), ("enumeration", "b")),
    restricted_leaf(
        "rate",
        "decimal",
        ("minExclusive", 0),
        ("maxInclusive", 100),
        ("fractionDigits", 1),
    ),
    parent("notes", leaf("note", attributes='minOccurs="0" maxOccurs="2"')),
)
VALID_XML = "<packet><zap><id>1</id><code>AB</code><kind>a</kind><rate>9.50</rate><notes/></zap></packet>"


def test_detects_each_schema_violation(spark, tmp_path):
    cases = [
        (("", ""), []),
        (("<notes/>", "<NOTES><note/><note/></NOTES>"), []),
        ((">1<", ">1.0<"), [(2, "id", "type")]),
        (("AB", "ABCd"), [(3, "code", "restriction")]),
        ((">a<", ">c<"), [(4, "kind", "restriction")]),
        (("9.50", "0"), [(5, "rate", "restriction")]),
        (("9.50", "9.55"), [(5, "rate", "restriction")]),
        (("<id>1</id>", ""), [(1, "id", "missing")]),
        (
            ("<notes/>", "<notes><note/><note/><note/></notes>"),
            [(9, "notes/note", "too_many")],
        ),
        (("<notes/>", "<notes>words</notes>"), []),
        ((">1<", ">\n 1 <"), []),
        ((">1<", ">\N{NO-BREAK SPACE}1<"), [(2, "id", "type")]),
        ((">a<", "> a<"), [(4, "kind", "restriction")]),
        ((">1<", ">1<b/>x<"), [(2, "id", "type"), (3, "id/b", "undeclared")]),
        (
            ("<notes/>", "<notes/><x/><x/>"),
            [(7, "x", "undeclared"), (8, "x", "undeclared")],
        ),
        (
            ("<notes/>", "<notes/><id>x</id>"),
            [(7, "id", "too_many"), (7, "id", "type")],
        ),
        (("AB", "AB<b><i/></b>"), [(4, "code/b", "undeclared")]),
        (
            ("<id>1</id><code>AB</code>", "<code>AB</code><x/><id>1</id>"),
            [(3, "x", "undeclared"), (1, "", "order")],
        ),
    ]
    files = [
        (i, 1, "T0010125.xml", at(), VALID_XML.replace(*change).encode())
        for i, (change, _) in enumerate(cases)
    ]
    landing = write_landing(
        tmp_path, xml_files=files, schema_files=[("xsd/t001.xsd", SCHEMA)]
    )
    result = xml_schema_validation(spark, landing)
    file_violations = (
        (i, violation)
        for i, (_, violations) in enumerate(cases)
        for violation in violations
    )
    expected = [
        (i, element, f"packet/zap/{path}".rstrip("/"), rule)
        for i, (element, path, rule) in file_violations
    ]
    assert_same_rows(
        result.select("file_id", "element_index", "element_path", "rule"), expected
    )
    assert collect_rows(result.where("file_id = 3").select("detail")) == [
        ("'ABCd' breaks pattern [A-Z]+, maxLength 3",)
    ]


def test_reports_root_mismatch_and_parse_errors(spark, tmp_path):
    contents = {
        "T0010125.xml": b"<other><zap/></other>",
        "T0010225.xml": b"<",
        "Z0010125.xml": b"<a/>",
        "x.xml": b"",
    }
    files = [
        (i, 1, name, at(), content)
        for i, (name, content) in enumerate(contents.items())
    ]
    landing = write_landing(
        tmp_path, xml_files=files, schema_files=[("xsd/t001.xsd", SCHEMA)]
    )
    expected = [
        (0, "t001", 0, "other", "root_mismatch"),
        (1, "t001", -1, "", "parse_error"),
    ]
    assert_same_rows(xml_schema_validation(spark, landing).drop("detail"), expected)


def collect_violations(spark, folder, schema, bodies):
    """Map each record body to the sorted list of rules it violates under strict validation."""
    documents = (f"<packet><zap>{body}</zap></packet>".encode() for body in bodies)
    files = [
        (i, 1, "T0010125.xml", at(), document) for i, document in enumerate(documents)
    ]
    landing = write_landing(
        folder, xml_files=files, strict_schemas=[("xsd/t001.xsd", schema)]
    )
    violations = xml_strict_validation(spark, landing).collect()
    return {
        body: sorted(row.rule for row in violations if row.file_id == i)
        for i, body in enumerate(bodies)
    }


def record_schema(content, *named_types):
    record = f'<xs:element name="zap"><xs:complexType>{content}</xs:complexType></xs:element>'
    return xsd(parent("packet", record) + "".join(named_types))


def test_types_and_patterns_follow_xsd_semantics(spark, tmp_path):
    cases = {
        restricted_leaf("name", "string", ("pattern", r"\i\c*")): (
            ["Ёж-1"],
            ["1a", "a b"],
            "restriction",
        ),
        restricted_leaf("hard", "string", ("pattern", "[a-z-[aeiou]]+")): (
            ["xyz"],
            ["aei"],
            "restriction",
        ),
        restricted_leaf("sign", "string", ("pattern", r"^\d$|[^&amp;\s]")): (
            ["^٣$", "x"],
            ["33", "&amp;"],
            "restriction",
        ),
        restricted_leaf("one", "decimal", ("enumeration", "1.0")): (
            ["1", "+1.00"],
            ["2"],
            "restriction",
        ),
        leaf("small", "short"): (["-32768", "+7"], ["abc", "32768", ""], "type"),
        leaf("large", "long"): (
            ["9223372036854775807"],
            ["9223372036854775808", "9" * 50],
            "type",
        ),
        leaf("ratio", "float"): (["1e3", ".5", "-INF"], ["abc"], "type"),
        leaf("moment", "dateTime"): (
            ["2024-01-01T10:00:00Z"],
            ["2023-02-29T10:00:00"],
            "type",
        ),
        leaf("midnight", "dateTime"): (
            ["2024-02-29T24:00:00+03:00"],
            ["2024-02-29T24:00:01"],
            "type",
        ),
        '<xs:element name="count" type="few"/>': (["9"], ["abc"], "type"),
        '<xs:element name="number" type="few"/>': (["1"], ["0", "10"], "restriction"),
    }
    named_types = (
        f'<xs:simpleType name="{name}"><xs:restriction base="{base}">{facet}</xs:restriction></xs:simpleType>'
        for name, base, facet in [
            ("some", "xs:int", '<xs:minExclusive value="0"/>'),
            ("few", "some", '<xs:maxInclusive value="9"/>'),
        ]
    )
    expected = {}
    for declaration, (valid, invalid, rule) in cases.items():
        tag = declaration.split('"')[1]
        expected |= {
            f"<{tag}>{text}</{tag}>": [rule] * (text in invalid)
            for text in valid + invalid
        }
    schema = record_schema(f"<xs:choice>{''.join(cases)}</xs:choice>", *named_types)
    assert collect_violations(spark, tmp_path, schema, expected) == expected


def test_repeated_pattern_groups_validate_short_and_long_values_consistently(
    spark, tmp_path
):
    cases = [
        ("(a|b)*", "ab", "c"),
        (r"(\i\c*;)+", "Ёж-1;", "1;"),
        ("([a-z-[aeiou]]|_)+", "x_", "e"),
        ("([^a-z-[0-4]]|_)+", "7_", "3"),
        ("([a-z-[a-f-[c]]]|_)+", "cx", "d"),
        (r"(\p{IsCyrillic}\p{IsGreek}\p{IsLatin-1Supplement}\d\W)+", "яλé٣.", "zλé٣."),
        (r"([^\S]?[\D]\P{Lu})+", "ab", "aB"),
        ("([a||b~~c][:alpha:])+", "|:~p", "ab"),
        (r"([^\d\D]|[a-[\p{L}\P{L}]]|_)+", "_", "a"),
        ("([+--][--/][a-c-])+", ",.-", "+0a"),
    ]
    members = [
        restricted_leaf(f"p{i}", "string", ("pattern", case[0]))
        for i, case in enumerate(cases)
    ]
    members.append(restricted_leaf("twice", "string", ("pattern", "(ab){2}")))
    expected = {
        "<twice>abab</twice>": [],
        f"<twice>{'ab' * 501}</twice>": ["restriction"],
    }
    for i, (_, valid, invalid) in enumerate(cases):
        for text in (valid, valid * 50_000):
            expected |= {
                f"<p{i}>{text}</p{i}>": [],
                f"<p{i}>{text}{invalid}</p{i}>": ["restriction"],
            }
    actual = collect_violations(
        spark,
        tmp_path,
        record_schema(f"<xs:choice>{''.join(members)}</xs:choice>"),
        expected,
    )
    assert list(actual.values()) == list(expected.values())


def test_choices_and_unordered_groups(spark, tmp_path):
    choice = (
        f"<xs:choice>{leaf('a')}{leaf('b', attributes='maxOccurs="2"')}</xs:choice>"
    )
    content = f'<xs:sequence>{choice}<xs:element name="pair" type="both" minOccurs="0"/></xs:sequence>'
    pair_type = f'<xs:complexType name="both"><xs:all>{leaf("x")}{leaf("y")}</xs:all></xs:complexType>'
    expected = {
        "<a/>": [],
        "<b/><b/><pair><y/><x/></pair>": [],
        "": ["choice"],
        "<a/><b/><pair><x/><y/></pair>": ["choice"],
        "<a/><a/>": ["too_many"],
        "<pair><x/></pair><a/>": ["missing", "order"],
    }
    assert (
        collect_violations(spark, tmp_path, record_schema(content, pair_type), expected)
        == expected
    )


def test_unsupported_constructs_are_reported_without_failing(spark, tmp_path):
    members = [
        restricted_leaf("open", "string", ("pattern", "(a")),
        restricted_leaf("deep", "string", ("pattern", "(a|b)*")),
        leaf("odd", "madeUp"),
        '<xs:element name="tree" type="node"/>',
        '<xs:element name="free"><xs:complexType><xs:attribute name="x"/></xs:complexType></xs:element>',
    ]
    node_content = (
        '<xs:sequence><xs:element name="n" type="node" minOccurs="0"/></xs:sequence>'
    )
    node_type = f'<xs:complexType name="node">{node_content}</xs:complexType>'
    unsupported_bodies = ["<open/>", "<odd>x</odd>", "<free/>"]
    expected = {
        "<tree><n/></tree>": [],
        "<deep>abc</deep>": ["restriction"],
        f"<deep>{'ab' * 50_000}</deep>": [],
    }
    expected |= {
        "<tree><n><n/></n></tree>": [],
        f"<tree>{'<n>' * 50}<x/>{'</n>' * 50}</tree>": ["undeclared"],
    }
    expected |= dict.fromkeys(unsupported_bodies, ["unsupported"])
    schema = record_schema(f"<xs:choice>{''.join(members)}</xs:choice>", node_type)
    assert collect_violations(spark, tmp_path, schema, expected) == expected


def test_shared_types_nested_groups_nil_and_defaults(spark, tmp_path):
    def build_element(name, content):
        return f'<xs:element name="{name}"><xs:complexType>{content}</xs:complexType></xs:element>'

    a = leaf("a")
    b = leaf("b")
    nil = 'xmlns:i="http://www.w3.org/2001/XMLSchema-instance" i:nil="true"'
    int_fields = "".join(leaf(f"n{i}", "int", 'minOccurs="0"') for i in range(40))
    members = [
        *(f'<xs:element name="g{i}" type="wide"/>' for i in range(100)),
        build_element("twice", f"<xs:sequence>{a}{b}{a}</xs:sequence>"),
        build_element(
            "pairs",
            f'<xs:sequence maxOccurs="2">{a}<xs:choice>{b}{leaf("c", "int")}</xs:choice></xs:sequence>',
        ),
        build_element("open", f'<xs:sequence>{a}<xs:any minOccurs="0"/></xs:sequence>'),
        leaf("maybe", "int", 'nillable="true"'),
        leaf("usual", "int", 'default="5"'),
        leaf("set", "int", 'fixed="5"'),
    ]
    expected = {
        "<g99><n39>1</n39></g99>": [],
        "<g99><n39>abc</n39></g99>": ["type"],
        "<twice><a/><b/><a/></twice>": [],
        "<twice><a/><b/></twice>": ["missing"],
        "<twice><a/><a/><b/></twice>": ["order"],
        "<pairs><a/><c>1</c><a/><b/></pairs>": [],
        "<pairs><a/><x/><c>x</c></pairs>": ["type", "undeclared"],
        "<pairs><a/><b/><a/><b/><a/><b/></pairs>": ["order"],
        "<open><a/><anything/></open>": ["unsupported"],
        f"<maybe {nil}/>": [],
        f"<maybe {nil}>1</maybe>": ["type"],
        "<maybe/>": ["type"],
        "<usual/>": [],
        f"<usual {nil}/>": ["type"],
        "<set/>": [],
        "<set>6</set>": ["restriction"],
    }
    wide_type = f'<xs:complexType name="wide"><xs:sequence>{int_fields}</xs:sequence></xs:complexType>'
    schema = record_schema(f"<xs:choice>{''.join(members)}</xs:choice>", wide_type)
    assert collect_violations(spark, tmp_path, schema, expected) == expected


def _build_group_term(kind, parts, least, extra):
    """Return a content model term and its equivalent regular expression."""
    terms, patterns = zip(*parts)
    max_occurs = None if extra is None else least + extra
    body = ("|" if kind == "choice" else "").join(patterns)
    return (
        repeat_term(group(kind, terms), least, max_occurs),
        f"(?:{body}){{{least},{'' if max_occurs is None else max_occurs}}}",
    )


def _group_strategy(parts):
    kinds = st.sampled_from(["sequence", "choice"])
    extras = st.sampled_from([0, 1, None])
    return st.builds(
        _build_group_term,
        kinds,
        st.lists(parts, min_size=1, max_size=3),
        st.integers(0, 2),
        extras,
    )


NAMES = st.sampled_from([("a", "a"), ("b", "b"), ("*", ".")])


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(_group_strategy(NAMES | _group_strategy(NAMES)))
def test_group_validation_matches_equivalent_regex(content):
    term, pattern = content
    for children in (
        "".join(tags) for length in range(6) for tags in product("ab", repeat=length)
    ):
        runs = [(name, len(list(run))) for name, run in groupby(children)]
        assert (find_first_violation(term, runs) is None) == bool(
            re.fullmatch(pattern, children)
        ), children


def find_structural_violations(element, declaration, path, indices):
    """Recursively yield an element's structural violations against a schema of plain sequences."""
    if declaration.find("{*}complexType") is None and not (
        declaration.get("type") or len(declaration)
    ):
        return
    declared = {
        node.get("name").lower(): node
        for node in declaration.findall("{*}complexType/{*}sequence/{*}element")
    }
    counts, positions = Counter(), []
    for child in element:
        name = child.tag.rpartition("}")[2].lower()
        if name not in declared:
            yield indices[child], f"{path}/{name}", "undeclared"
            continue
        counts[name] += 1
        if counts[name] > float(
            declared[name].get("maxOccurs", "1").replace("unbounded", "inf")
        ):
            yield indices[child], f"{path}/{name}", "too_many"
        else:
            positions.append(list(declared).index(name))
        yield from find_structural_violations(
            child, declared[name], f"{path}/{name}", indices
        )
    missing = (
        name
        for name, node in declared.items()
        if counts[name] < int(node.get("minOccurs", "1"))
    )
    yield from ((indices[element], f"{path}/{name}", "missing") for name in missing)
    if positions != sorted(positions):
        yield indices[element], path, "order"


def test_structural_validation_of_sample_files_matches_reference_implementation(
    spark, sample
):
    expected = []
    for file in sample.xml_files:
        if file.status == "parse_error":
            expected.append((file.file_id, file.table, -1, "", "parse_error"))
        elif file.table in sample.schemas:
            root, declaration = fromstring(file.content), fromstring(
                sample.schemas[file.table].text
            ).find("{*}element")
            name = root.tag.rpartition("}")[2].lower()
            indices = {node: i for i, node in enumerate(root.iter())}
            root_matches = name == declaration.get("name").lower()
            violations = (
                find_structural_violations(root, declaration, name, indices)
                if root_matches
                else [(0, name, "root_mismatch")]
            )
            expected += [
                (file.file_id, file.table, *violation) for violation in violations
            ]
    result = xml_schema_validation(spark, sample.folder)
    assert result.columns == [
        "file_id",
        "table_name",
        "element_index",
        "element_path",
        "rule",
        "detail",
    ]
    assert_same_rows(
        result.where("rule NOT IN ('type', 'restriction')").drop("detail"), expected
    )
