"""Test dictionary table reloads using synthetic packages."""

import re

from dictdock.plans.packages.reload import reload_dictionary_tables
from tests.support.builders import archive, at, flat_xml, flat_xsd, write_landing
from tests.support.compare import assert_same_rows, get_executed_plan


def test_before_and_after_row_counts_use_single_scan(spark, configure, tmp_path):
    def make_package(delivery_id, sender_id, **record_counts):
        members = {
            f"{table}0125.xml": flat_xml(*[{"Id": 7}] * count)
            for table, count in record_counts.items()
        }
        return delivery_id, sender_id, "NSI01251.zip", at(delivery_id), archive(members)

    packages = [
        make_package(1, 1, V002=3, V006=1),
        make_package(2, 1, V002=2, V008=1),
        make_package(3, 2, V002=2, V006=0),
        *[make_package(4, 3, V002=1)] * 2,
        make_package(5, None, V002=1),
        (6, 2, "NSI01251.zip", at(6), None),
        (7, 2, None, at(7), b"no archive"),
    ]
    schemas = [
        (f"xsd/{table}.xsd", flat_xsd("Id")) for table in ("v002", "v006", "v008")
    ]
    configure({"spark.sql.maxMetadataStringLength": 1000})
    report_df = reload_dictionary_tables(
        spark, write_landing(tmp_path / "in", packages=packages, schema_files=schemas)
    )
    expected = [
        (1, "v002", 3, 2, True),
        (1, "v006", 1, 0, True),
        (1, "v008", 0, 1, True),
        (2, "v002", 2, 2, False),
        (2, "v006", 0, 0, False),
        (3, "v002", 1, 1, False),
        (0, "v002", 0, 0, False),
    ]
    assert_same_rows(
        report_df.select(
            "sender_id", "table_name", "rows_before", "rows_after", "reloaded"
        ),
        expected,
    )
    assert re.findall(
        r"FileScan [^\n]*/(rows|versions)/load=", get_executed_plan(report_df)
    ) == ["rows"]
