"""Check each deterministic report against its reference SQL or implementation, on synthetic and sample data."""

import tomllib
from concurrent.futures import ThreadPoolExecutor
from fnmatch import fnmatchcase
from pathlib import Path

import pytest

from dictdock.catalog import load_reference_sql, reports
from dictdock.sources import dbf_blocks, large, sizes, xml_pieces
from dictdock.sources.tables import read_table
from dictdock.streaming import runner
from dictdock.workspace import materialize
from tests.naive import discover_reference_implementations
from tests.support.builders import write_landing
from tests.support.compare import assert_same_rows, run_duckdb_sql

REFERENCE_IMPLEMENTATIONS = discover_reference_implementations()
EXPECTED_COLUMNS = tomllib.loads(
    Path(__file__).with_name("report_columns.toml").read_text()
)


@pytest.fixture(scope="module")
def results(spark, landing, request):
    """Return a completed future per selected report. The jobs are small, so running them concurrently saves minutes."""

    def run_report(name):
        return materialize(reports()[name](spark, landing.folder))

    names = {
        test.callspec.params["name"]
        for test in request.session.items
        if "results" in test.fixturenames
    }
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_report, name) for name in sorted(names)}


@pytest.mark.parametrize("name", load_reference_sql())
def test_report_matches_reference_sql(landing, results, name):
    expected = run_duckdb_sql(load_reference_sql()[name], landing.folder)
    result = results[name].result()
    assert expected.num_rows > 0
    assert result.columns == expected.column_names
    assert_same_rows(result, expected.to_pylist())


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_report_matches_reference_implementation(landing, results, name):
    expected = list(REFERENCE_IMPLEMENTATIONS[name](landing))
    assert expected
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize(
    "name", sorted({*load_reference_sql(), *REFERENCE_IMPLEMENTATIONS})
)
def test_report_matches_published_schema(results, name):
    columns = " ".join(map(":".join, results[name].result().dtypes))
    assert fnmatchcase(columns, " ".join(EXPECTED_COLUMNS[name].split()))


@pytest.mark.parametrize(
    ("name", "table_name"),
    [("csv_sink_quoted", "xml_files"), ("csv_sink_minimal", "dbf_files")],
)
def test_csv_sink_reports_status_and_row_count_per_file(
    landing, results, name, table_name
):
    expected = [
        (f.file_id, f.status, f.count if f.status == "ok" else None)
        for f in getattr(landing, table_name)
    ]
    assert_same_rows(
        results[name].result().select("file_id", "status", "rows_written"), expected
    )


@pytest.mark.parametrize(
    "name",
    [
        "convert_xml_files",
        "xml_scan",
        "xml_lost_repeats",
        "convert_dbf_files",
        "dbf_scan",
        "package_orphan_tariffs",
        "archive_explode",
        "period_stamp",
        "load_bundle_typed_tables",
        "cast_dbf_lenient",
    ],
)
def test_splitting_large_files_preserves_results(
    spark, awkward, configure, monkeypatch, name
):
    monkeypatch.setattr(large, "LARGE_FILE_BYTES", 200)
    monkeypatch.setattr(sizes, "RECORDS_PER_SLICE", 3)
    monkeypatch.setattr("dictdock.plans.files.convert._MANY_ROWS", 5)
    for module in (large, xml_pieces, dbf_blocks):
        monkeypatch.setattr(module, "PIECE_BYTES", 150)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    assert_same_rows(
        reports()[name](spark, awkward.folder), REFERENCE_IMPLEMENTATIONS[name](awkward)
    )


@pytest.mark.parametrize(("files", "batches"), [(1, 2), (3, 4)])
def test_table_is_streamed_in_batches_without_copying(
    spark, awkward, monkeypatch, tmp_path, files, batches
):
    read_table(spark, awkward.folder, "dbf_files").repartition(files).write.parquet(
        f"{tmp_path}/dbf_files.parquet"
    )
    max_batch_bytes = sum(
        sorted(
            path.stat().st_size for path in tmp_path.glob("dbf_files.parquet/part-*")
        )[-2:]
    )
    monkeypatch.setattr(runner, "batch_bytes", lambda _spark: max_batch_bytes)
    name = "stream_current_tariffs"
    assert_same_rows(
        reports()[name](spark, str(tmp_path), f"{tmp_path}/out"),
        REFERENCE_IMPLEMENTATIONS[name](awkward),
    )
    assert len(list(tmp_path.glob("out/checkpoint/commits/[0-9]*"))) == batches
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == [
        "checkpoint",
        "tariffs",
    ]


@pytest.mark.parametrize(
    "name",
    ["territory_code_chains", "provider_peer_groups", "claim_cost_rollup"],
)
def test_empty_input_returns_no_rows_except_grand_total(spark, tmp_path, name):
    expected = (
        [(0, "all", "all", "all", 0, 0, 0)] if name == "claim_cost_rollup" else []
    )
    assert_same_rows(reports()[name](spark, write_landing(tmp_path)), expected)
