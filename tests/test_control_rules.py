"""Tests for control rules, using synthetic rules and claims as well as the sample data."""

import pytest

from dictdock.plans.claims import control_rules
from dictdock.plans.claims.control_rules import RULE_COLUMNS, apply_control_rules
from dictdock.sinks.stores import LoadTable
from tests.support.builders import (
    at,
    descriptor,
    flat_xml,
    flat_xsd,
    parent,
    write_landing,
)
from tests.support.compare import assert_same_rows, get_executed_plan

# Rule ID -> (rule definition, IDs of the violating lines or the reason the rule is not applied).
RULES = {
    "required": ({"id_el": "sum_rub", "val_el": "REQUIRED"}, [3]),
    "list": ({"id_el": "USL_OK", "val_el": "IN 1; 2"}, [3]),
    "number": ({"id_el": "KOL_USL", "val_el": "TYPE"}, [3]),
    "text": ({"id_el": "NHISTORY", "val_el": "TYPE"}, [2]),
    "last day": ({"id_el": "DATE_OUT", "val_el": "TYPE"}, [4]),
    "mask": ({"id_el": "NHISTORY", "val_el": "MASK A.9"}, [2, 3]),
    "order": ({"id_el": "DATE_IN", "val_el": "<= date_out"}, [2]),
    "rounded": ({"id_el": "KOL_USL", "val_el": "= 5.4"}, [2]),
    "other type": ({"id_el": "KOL_USL", "val_el": ">= SUM_RUB"}, [2]),
    "patient": ({"id_el": "BIRTHDAY", "val_el": "REQUIRED"}, [3]),
    "listed": (
        {
            "id_el": "PROFIL",
            "nsi_obj": "V002",
            "nsi_el": "CODE",
            "usl_test": "KOL_USL > 0",
        },
        [2],
    ),
    "diagnosis": ({"id_el": "PROFIL", "nsi_obj": "mkb", "nsi_el": "klass"}, [1, 2, 4]),
    "settings": (
        {"id_el": "PROFIL", "val_el": "IN none", "type_md": "SETTINGS"},
        [2, 3],
    ),
    "expired": ({"id_el": "USL_OK", "val_el": "IN 9", "dateend": "29.02.2024"}, [4]),
    "field": ({"id_el": "Выдумка"}, "unknown_field"),
    "words": ({"id_el": "USL_OK", "val_el": "in 1;2"}, "unknown_test"),
    "text order": ({"id_el": "NHISTORY", "val_el": "> 1"}, "unknown_test"),
    "bad constant": ({"id_el": "DATE_IN", "val_el": "> 1.1.2024"}, "unknown_test"),
    "condition": ({"id_el": "USL_OK", "usl_test": "if it rains"}, "unknown_condition"),
    "dictionary": (
        {"id_el": "USL_OK", "nsi_obj": "V999", "nsi_el": "CODE"},
        "unknown_dictionary",
    ),
    "span": ({"id_el": "USL_OK", "datebeg": "2024"}, "no_span"),
}


def test_reports_violations_and_status_for_each_rule_type(spark, tmp_path):
    def build_rule_file(rules):
        settings = b"<type_d>3</type_d></type_md><type_md><type_d/><type_d>2</type_d>"
        records = (
            {"id_test": name, "datebeg": "01.01.2024"} | definition
            for name, (definition, _) in rules.items()
        )
        return flat_xml(*records).replace(b"SETTINGS", settings)

    earlier_rules = {"earlier": ({"id_el": "PROFIL", "val_el": "IN none"}, [5])}
    files = [
        (
            1,
            1,
            "Q0230224.xml",
            at(0),
            build_rule_file(
                {"replaced": RULES["required"], "old field": RULES["field"]}
            ),
        ),
        (2, 1, "Q0230224.xml", at(1), build_rule_file(RULES)),
        (3, 1, "Q0230224.xml", at(2), build_rule_file(RULES)[:-9]),
        (4, 1, "Q0231223.xml", at(9), build_rule_file(earlier_rules)),
        (5, 1, "Q0230125.xml", at(9), build_rule_file({})),
    ]
    columns = "line_id sender_id ot_per perscode usl_ok kol_usl sum_rub nhistory date_in date_out profil".split()
    claim_lines = [
        (1, 1, "0324", "P", " 1", "5", "5.49", "Q.1", "2024-03-01", "2024-03-01", "7"),
        (2, 1, "0224", "P", "2", "10", "10.5", "Q.12", "2024-03-02", "2024-03-01", "8"),
        (3, 1, "1324", "Q", "3", "x", " ", "Qx1", "1.3.2024", "2024-03-01", "9"),
        (4, 1, "0324", "P", "1", "5", "1", None, "2024-03-01", "2024-02-30", "7"),
        (5, 1, "0124", "Q", "3", "x", None, "abcd", None, "2024-03-01", "9"),
        (6, 2, "0324", "Q", "3", "x", None, "abcd", None, "2024-03-01", "9"),
        (7, 1, None, "Q", "3", "x", None, "abcd", None, "2024-03-01", "9"),
        (8, 1, "0125", "Q", "3", "x", None, "abcd", None, "2024-03-01", "9"),
    ]
    layout = "USL_OK:N1 KOL_USL:N6 SUM_RUB:N10.2 NHISTORY:C3 DATE_IN:D8 DATE_OUT:D8 PROFIL:N3"
    landing = write_landing(
        tmp_path / "in",
        schema_files=[
            ("xsd/q023.xsd", flat_xsd(*RULE_COLUMNS, parent("TYPE_MD", "TYPE_D"))),
            ("registry/u.json", descriptor(layout)),
            ("registry/p.json", descriptor("BIRTHDAY:D8")),
        ],
        rule_files=files,
        code_lists=[{"list_name": "v002", "code": code} for code in ("7 ", "7", None)],
        diagnoses=[{"klass": "9"}],
        claim_services=[dict(zip(columns, line), batch_id=1) for line in claim_lines],
        claim_patients=[
            {"row_id": 1, "batch_id": 1, "perscode": "P", "birthday": "2000-02-29"}
        ],
    )
    report_df = apply_control_rules(spark, landing, str(tmp_path / "out"))
    outcomes = {name: outcome for name, (_, outcome) in (RULES | earlier_rules).items()}
    applied = {name: ids for name, ids in outcomes.items() if isinstance(ids, list)}
    unusable = {
        name: reason for name, reason in outcomes.items() if name not in applied
    } | {"old field": "unknown_field"}
    problems = dict.fromkeys(["listed", "diagnosis"], "dictionary")
    expected = [
        (name, line_id, problems.get(name, "test"))
        for name, ids in applied.items()
        for line_id in ids
    ]
    expected += [(name, -1, "unusable") for name in unusable]
    assert_same_rows(report_df.select("rule_id", "line_id", "problem"), expected)
    assert_same_rows(
        report_df.where("rule_id = 'field'"),
        [("rule_files", 2, 14, -1, "field", "выдумка", "unusable")],
    )
    statuses_df = (
        LoadTable(spark, tmp_path / "out/rules").read().select("id_test", "status")
    )
    assert_same_rows(
        statuses_df,
        (dict.fromkeys([*applied, "replaced"], "usable") | unusable).items(),
    )


@pytest.fixture
def sparse_rules(tmp_path):
    """Write synthetic rules that cover few claim lines and fields, with duplicate IDs, null keys and empty rule sets."""

    def build_rule_file(*rule_names):
        return flat_xml(
            *(
                {"id_test": name, "datebeg": "01.01.2024"} | RULES[name][0]
                for name in rule_names
            )
        )

    columns = "line_id sender_id ot_per perscode date_in date_out sum_rub".split()
    claim_lines = [
        (1, 1, "0124", "P", "2024-01-09", "2024-01-08", None),
        (1, 1, "0124", "P", "2024-01-09", "2024-01-08", None),
        (2, 1, "0224", None, None, None, None),
        (3, 1, "0324", "Q", "2024-03-09", "2024-03-08", None),
        (4, 1, "0424", "Q", "2024-04-09", "2024-04-08", None),
        (5, 1, None, "Q", None, None, None),
        (6, None, "0124", "Q", None, None, None),
        (7, 2, "0124", "Q", None, None, None),
    ]
    return write_landing(
        tmp_path / "in",
        schema_files=[
            ("xsd/q023.xsd", flat_xsd(*RULE_COLUMNS)),
            (
                "registry/u.json",
                descriptor("NHISTORY:C3 SUM_RUB:N10.2 DATE_IN:D8 DATE_OUT:D8"),
            ),
            ("registry/p.json", descriptor("FAM:C9 BIRTHDAY:D8")),
        ],
        rule_files=[
            (1, 1, "Q0230124.xml", at(0), build_rule_file("mask")),
            *[(2, 1, "Q0230124.xml", at(1), build_rule_file("order", "patient"))] * 2,
            (3, 1, "Q0230324.xml", at(0), build_rule_file()),
        ],
        xml_files=[
            (1, 1, "Q0230224.xml", at(0), build_rule_file("required")),
            (2, 1, "Q0230424.xml", at(0), build_rule_file("field")),
        ],
        claim_services=[
            dict(zip(columns, line), batch_id=1, nhistory="unread")
            for line in claim_lines
        ],
        claim_patients=[
            {"row_id": 1, "batch_id": 1, "perscode": "P", "fam": "unread"},
            {
                "row_id": 2,
                "batch_id": 1,
                "perscode": "P ",
                "fam": "unread",
                "birthday": "2000-02-29",
            },
            {
                "row_id": 3,
                "batch_id": 1,
                "perscode": None,
                "fam": "unread",
                "birthday": "2000-02-29",
            },
        ],
    )


def test_handles_duplicate_ids_null_keys_and_empty_rule_sets(spark, sparse_rules):
    expected = [("rule_files", "order", 1)] * 4 + [("rule_files", "patient", 2)] * 2
    expected += [
        ("xml_files", "required", 2),
        ("xml_files", "required", 3),
        ("xml_files", "field", -1),
    ]
    assert_same_rows(
        apply_control_rules(spark, sparse_rules).select("origin", "rule_id", "line_id"),
        expected,
    )


def test_prunes_unused_rows_and_columns_before_shuffle(
    spark, sparse_rules, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    captured_args = {}

    def spy_on(name):
        operator = getattr(control_rules, name)
        monkeypatch.setattr(
            control_rules,
            name,
            lambda *args: operator(*captured_args.setdefault(name, args)),
        )

    spy_on("with_patient")
    spy_on("fan_out")
    apply_control_rules(spark, sparse_rules)
    (lines_df, patients_df, patient_col), (facts_df, rules_df, *_) = (
        captured_args["with_patient"],
        captured_args["fan_out"],
    )
    assert_same_rows(lines_df.select("line_id"), [(1,), (1,), (2,), (3,)])
    assert patients_df.select(patient_col).schema[0].dataType.names == ["birthday"]
    expected_matches = [
        (1, "rule_files"),
        (1, "rule_files"),
        (2, "rule_files"),
        (2, "xml_files"),
        (3, "xml_files"),
    ]
    assert_same_rows(facts_df.select("line_id", "origin"), expected_matches)
    assert facts_df.where("array_contains(values, 'unread')").isEmpty()
    assert "ShuffleQueryStage" not in get_executed_plan(rules_df)


def test_checks_lines_with_no_patient_rules_or_no_rules(spark, tmp_path):
    rule_xml = flat_xml(
        {"id_test": "required", "datebeg": "01.01.2024"} | RULES["required"][0]
    )
    tables = {
        "schema_files": [
            ("xsd/q023.xsd", flat_xsd(*RULE_COLUMNS)),
            ("registry/u.json", descriptor("SUM_RUB:N10.2")),
        ],
        "claim_services": [
            {
                "line_id": 1,
                "sender_id": 1,
                "batch_id": 1,
                "perscode": "P",
                "ot_per": "0124",
            }
        ],
        "claim_patients": [{"row_id": 1, "batch_id": 1, "perscode": "P"}],
    }
    landing_with_rule = write_landing(
        tmp_path / "ruled",
        rule_files=[(1, 1, "Q0230124.xml", at(0), rule_xml)],
        **tables
    )
    assert_same_rows(
        apply_control_rules(spark, landing_with_rule).select("rule_id", "line_id"),
        [("required", 1)],
    )
    assert apply_control_rules(
        spark, write_landing(tmp_path / "free", **tables)
    ).isEmpty()


def test_most_sample_rules_are_usable_and_some_report_violations(
    spark, sample, tmp_path
):
    report_df = apply_control_rules(spark, sample.folder, str(tmp_path))
    assert report_df.schema.simpleString() == (
        "struct<origin:string,file_id:bigint,row_index:bigint,line_id:bigint,rule_id:string,field_name:string,"
        "problem:string>"
    )
    rows = report_df.collect()
    rules = (
        LoadTable(spark, tmp_path / "rules")
        .read()
        .where("origin = 'rule_files'")
        .collect()
    )
    usable_keys = {rule[:3] for rule in rules if rule.status == "usable"}
    assert len({row[:4] for row in rows}) == len(rows)
    assert len(rules) / 2 < len(usable_keys) < len(rules)
    assert (
        set()
        < {row[:3] for row in rows if row.origin == "rule_files" and row.line_id >= 0}
        < usable_keys
    )
