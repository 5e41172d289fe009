"""Check that worker memory does not grow with a file's record count. All documents, truncated or not, are synthetic."""

import mmap
import re
import tracemalloc
from itertools import starmap
from pathlib import Path

import pytest

from dictdock.operators import screening
from dictdock.plans.packages.reload import period_stamp
from dictdock.sinks.dictionary_store import DictionaryStore
from dictdock.sources import large, xml
from dictdock.sources.expand import expand, limit_arrow_batch_size, map_per_file
from dictdock.sources.xsd import parse_schema
from dictdock.streaming.dictionaries import incremental_ingest
from tests.support.builders import archive, at, flat_xml, flat_xsd, write_landing
from tests.support.compare import assert_same_rows, get_executed_plan
from tests.support.watching import track_batch_sizes

NUM_RECORDS = 60_000
XSD = flat_xsd("Id", "Name", "Note")
SCHEMAS = {"v002": parse_schema(XSD)}
LONG = flat_xml(*({"Id": i, "Name": f"наименование {i}"} for i in range(NUM_RECORDS)))
MAX_PEAK_BYTES = 3 << 20


def measure_peak_memory(fn):
    """Return the result of ``fn`` and its peak Python memory allocation in bytes."""
    # Warm up first so that Arrow's lazy imports are not measured.
    fn()
    tracemalloc.start()
    try:
        return fn(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_flattening_large_document_uses_bounded_memory():
    inspect = xml.make_inspector(SCHEMAS)
    (summary, _, records), peak_bytes = measure_peak_memory(
        lambda: inspect(LONG, None, "v002", True)
    )
    assert (summary, len(records)) == (("packet", NUM_RECORDS, None), NUM_RECORDS)
    assert peak_bytes < MAX_PEAK_BYTES


def test_non_record_elements_of_large_document_are_freed():
    document = (
        b"<packet>"
        + b"<note><line>between records</line></note>" * 80_000
        + b"<part><zap/></part></packet>"
    )
    inspect = xml.make_inspector(SCHEMAS)
    (summary, _, records), peak_bytes = measure_peak_memory(
        lambda: inspect(document, None, "v002", True)
    )
    assert (summary, records) == (("packet", 1, None), [([None] * 3, [])])
    assert peak_bytes < MAX_PEAK_BYTES


def test_flattened_records_count_towards_batch_size_limit(
    spark, table, monkeypatch, tmp_path
):
    wide_schemas = {"v002": parse_schema(flat_xsd(*(f"F{i}" for i in range(50))))}
    files = table(
        "xml_files",
        [(i, 1, "V0020125.xml", at(), flat_xml(*[{}] * 500)) for i in range(100)],
    ).coalesce(1)
    get_max_batch_bytes = track_batch_sizes(spark, monkeypatch, tmp_path / "batches")
    flattened_df = screening.screen_xml(files, wide_schemas, flatten=True)
    assert_same_rows(
        flattened_df.selectExpr("file_id", f"size({xml.FLAT})"),
        [(i, 500) for i in range(100)],
    )
    assert get_max_batch_bytes() < MAX_PEAK_BYTES


def test_large_member_is_fully_ingested_and_truncated_member_is_skipped(
    spark, tmp_path
):
    packages = [
        (i, i, "NSI01251.zip", at(), archive({"V0020125.xml": doc}))
        for i, doc in enumerate([LONG, LONG[:-1]])
    ]
    landing = write_landing(
        tmp_path / "landing", packages=packages, schema_files=[("xsd/v002.xsd", XSD)]
    )
    assert_same_rows(
        incremental_ingest(spark, landing, f"{tmp_path}/out"),
        [(0, "25", "01", "1", "v002", 0, NUM_RECORDS)],
    )
    stored_df = (
        DictionaryStore(spark, f"{tmp_path}/out/dictionaries")
        .table("v002")
        .select("id", "name", "note")
    )
    assert_same_rows(
        stored_df, [(str(i), f"наименование {i}", "") for i in range(NUM_RECORDS)]
    )


def test_large_document_rows_are_yielded_lazily(table, monkeypatch):
    monkeypatch.setattr(
        xml, "expand", lambda _files, row_generator, *_columns: row_generator
    )
    iter_rows = xml.read_records(
        screening.route_files(table("xml_files", []), "xml"), SCHEMAS, [], spread=False
    )
    count, peak_bytes = measure_peak_memory(
        lambda: sum(1 for _ in iter_rows("v002", LONG))
    )
    assert count == NUM_RECORDS
    assert peak_bytes < MAX_PEAK_BYTES


@pytest.mark.parametrize("row_bytes", [len(LONG), large.LARGE_FILE_BYTES])
def test_member_is_split_and_tagged_with_period_without_extra_python_worker(
    spark, monkeypatch, tmp_path, row_bytes
):
    monkeypatch.setattr(large, "LARGE_FILE_BYTES", row_bytes)
    # The builder skips compression for certain member lengths, so pad if needed to keep the package small.
    document = LONG if len(LONG) % 3 else LONG + b" "
    packages = [(1, 1, "NSI01251.zip", at(), archive({"V0020125.xml": document}))]
    records = period_stamp(
        spark,
        write_landing(
            tmp_path, packages=packages, schema_files=[("xsd/v002.xsd", XSD)]
        ),
    )
    # XML and DBF each use three Python operators: read, select and extract members.
    expected_operators = ["MapInArrow", "ArrowEvalPython", "MapInArrow"] * 2
    assert (
        re.findall(r"\w+EvalPython|MapInArrow", get_executed_plan(records))
        == expected_operators
    )
    expected = [
        (i, [str(i), f"наименование {i}", ""], "25") for i in range(NUM_RECORDS)
    ]
    assert_same_rows(records.select("row_index", "cells", "ot_per_y"), expected)


@pytest.mark.parametrize("as_expression", [False, True])
def test_worker_releases_memory_after_large_file(spark, as_expression):
    def echo_with_rss(content):
        return (
            content,
            int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE,
        )

    content_expr = "binary(repeat('x', if(id IN (4, 5), 15000000, 2200000))) AS content"
    files = limit_arrow_batch_size(
        spark.range(0, 12, numPartitions=1).selectExpr("id", content_expr)
    )
    schema = "content binary, held bigint"
    if as_expression:
        rss_df = files.select(
            "id",
            map_per_file(
                lambda rows: starmap(echo_with_rss, rows), schema, files.content
            )["held"],
        )
    else:
        rss_df = expand(
            files, lambda content: [echo_with_rss(content)], ["content"], schema, ["id"]
        ).drop("content")
    rss_by_id = dict(rss_df.collect())
    assert rss_by_id[11] - rss_by_id[3] < 15_000_000
