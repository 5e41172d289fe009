"""Test that files too large to inline in a row are streamed with the same results. The corrupt files are synthetic."""

import hashlib
import io
import zipfile
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dictdock.catalog import reports
from dictdock.plans.files.convert import (
    convert_dbf_folder,
    convert_xml_folder,
    read_converted,
)
from dictdock.sources import dbf_blocks, folders, large, xml, xml_pieces
from dictdock.sources.folders import read_inbox
from tests.support.builders import dbf, flat_xml, flat_xsd, write_file_tree
from tests.support.compare import assert_same_rows, collect_rows

CODES = flat_xml(*({"Id": f'{i}"\n'} for i in range(300)))
PRICES = dbf("ID:N6", [(i,) for i in range(400)], deleted=range(0, 400, 4))


@pytest.fixture
def tiny_rows(monkeypatch):
    monkeypatch.setattr(large, "LARGE_FILE_BYTES", 200)
    for module in (large, xml_pieces, dbf_blocks):
        monkeypatch.setattr(module, "PIECE_BYTES", 150)


def test_large_standalone_files_are_converted_and_read_back(spark, tiny_rows, tmp_path):
    files = {
        "V0020125.xml": CODES,
        "V0020225.xml": CODES[:-1],
        "TMU0125.dbf": PRICES,
        "TMU0225.dbf": PRICES[:-9],
    }
    inbox = write_file_tree(tmp_path / "in", files)
    schemas = write_file_tree(tmp_path / "xsd", {"v002.xsd": flat_xsd("Id")})
    xml_results_df = convert_xml_folder(spark, inbox, schemas, f"{tmp_path}/x")
    dbf_results_df = convert_dbf_folder(spark, inbox, f"{tmp_path}/d")
    for results_df in (xml_results_df, dbf_results_df):
        assert sorted(row.status for row in results_df.collect()) == [
            "bad_name",
            "bad_name",
            "ok",
            "parse_error",
        ]
    converted_df = read_converted(xml_results_df, f"{tmp_path}/x").select(
        "row_index", "cells"
    )
    assert_same_rows(
        converted_df, [(-1, ["id"]), *((i, [f'{i}"']) for i in range(300))]
    )
    assert read_converted(dbf_results_df, f"{tmp_path}/d").count() == 301


def test_partition_count_scales_with_inbox_size(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(folders, "TASK_BYTES", 10)
    inbox_df = read_inbox(
        spark,
        write_file_tree(tmp_path, {"a.zip": bytes(700), "b.zip": bytes(700)}),
        "id",
    )
    assert inbox_df.rdd.getNumPartitions() == 140


FRAGMENTS = [
    *[
        "<zap><a>я{}</a></zap>",
        "<n:ZAP b='1'><a>{}</a></n:ZAP >",
        "<zap/>",
        "<zap><zap><a>{}</a></zap></zap>",
    ]
    * 3,
    *[
        "<!-- </zap>{}<zap> -->",
        "<![CDATA[</zap><zap>]]>",
        "<?x </zap> ?>",
        "<zapper>{}</zapper>",
        "\n",
    ],
    *[
        "</г><г>",
        "</г><zap>{}</zap><г>",
        "</г><г xmlns:m='m&amp;'><zap></zap><m:zap>{}</m:zap>",
    ],
]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12),
    st.integers(1, 60),
    st.sampled_from(["utf-8", "cp1251", "utf-16"]),
)
def test_xml_splitting_preserves_records_and_row_indices(
    fragments, split_bytes, encoding
):
    def parse_records(document):
        return [
            [*record.itertext()]
            for record in xml._iter_records(document, "zap", xml._LocalNameCache())
        ]

    body = "".join(fragment.format(i) for i, fragment in enumerate(fragments))
    document = f"<?xml version='1.0' encoding='{encoding}'?><packet xmlns:n='n'><г>{body}</г></packet>".encode(
        encoding
    )
    with patch.object(xml_pieces, "PIECE_BYTES", split_bytes), patch.object(
        large, "PIECE_BYTES", 7
    ):
        root, count, ranges = xml_pieces.index_records(io.BytesIO(document), "zap")
    assert (root, count) == ("packet", len(parse_records(document)))
    assert b"".join(document[start:end] for _, start, end, _, _ in ranges) == document
    splits = [
        (first_index, prefix + document[start:end] + suffix)
        for first_index, start, end, prefix, suffix in ranges
    ]
    indexed_records = [
        row
        for first_index, split in splits
        for row in enumerate(parse_records(split), first_index)
    ]
    assert indexed_records == [*enumerate(parse_records(document))]
    assert len(splits) == 1 or all(parse_records(split) for _, split in splits)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40),
    st.integers(1, 200),
    st.sampled_from(["utf-8", "cp1251", "utf-16"]),
)
def test_xml_splitting_preserves_elements(fragments, split_bytes, encoding):
    body = "".join(fragment.format(i) for i, fragment in enumerate(fragments))
    document = f"<?xml version='1.0' encoding='{encoding}'?><p xmlns:n='n'>ё&lt;<г>{body}</г></p>".encode(
        encoding
    )
    with patch.object(xml_pieces, "PIECE_BYTES", split_bytes), patch.object(
        large, "PIECE_BYTES", 7
    ):
        splits = list(
            xml_pieces.iter_element_splits(io.BytesIO(document), xml._LocalNameCache())
        )
    assert [row for split in splits for row in xml._iter_split_elements(*split)] == [
        *xml._iter_elements(io.BytesIO(document))
    ]


def test_large_file_elements_are_distributed_across_partitions(spark, tiny_rows):
    files_df = spark.createDataFrame(
        [(1, CODES), (2, b"<a/>"), (3, None)], "file_id long, content binary"
    )
    elements_df = xml.read_elements(files_df, ["file_id"])
    expected = [(1, *row) for row in xml._iter_elements(io.BytesIO(CODES))]
    assert_same_rows(
        elements_df, [*expected, (2, 0, "a", 1, "a", "", [], False), (3, *[None] * 7)]
    )
    partition_ids = set(
        collect_rows(
            elements_df.where("file_id = 1").selectExpr("spark_partition_id()")
        )
    )
    assert len(partition_ids) >= min(4, spark.sparkContext.defaultParallelism)


@pytest.mark.parametrize(
    "name", ["xml_schema_validation", "outline_unknown_xml", "xml_name_fold"]
)
def test_element_reports_are_unchanged_by_splitting(spark, awkward, request, name):
    unsplit_rows = collect_rows(reports()[name](spark, awkward.folder))
    request.getfixturevalue("tiny_rows")
    assert unsplit_rows
    assert_same_rows(reports()[name](spark, awkward.folder), unsplit_rows)


def test_non_deleted_records_are_counted_across_chunks():
    content = (
        dbf("TEXT:C200", [(" ",)] * 20_000, deleted=range(0, 20_000, 3)) + b" " * 999
    )
    assert large.compute_file_stats(io.BytesIO(content))["live"] == 13_333
