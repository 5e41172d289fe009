"""Test which inbox files jobs read and how reads are batched and partitioned. The corrupt packages are synthetic."""

import os
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, spark_partition_id

from dictdock import cli
from dictdock.operators import screening
from dictdock.sources import dbf as dbf_files
from dictdock.sources import folders, large, xml, xml_pieces
from dictdock.sources.folders import read_inbox
from dictdock.sources.xsd import parse_schema
from dictdock.streaming import runner
from tests.support.builders import archive, dbf, flat_xml, flat_xsd, write_file_tree
from tests.support.compare import assert_same_rows, list_files_recursively, collect_rows
from tests.support.watching import track_bytes_read

CODES = flat_xml({"Id": 1})
PRICES = dbf("ID:N6", [(1,)])
PACKAGE = archive(
    {
        "V0020125.xml": CODES,
        "TMU0125.dbf": PRICES,
        "noise.bin": Random(1).randbytes(100_000),
    }
)
DIRECTORY_BYTES = 500


@pytest.fixture
def fetched(monkeypatch, tmp_path):
    return track_bytes_read(monkeypatch, tmp_path / "fetches.log")


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that adds inbox files with increasing modification times and runs a CLI command."""
    schemas = write_file_tree(tmp_path / "xsd", {"v002.xsd": flat_xsd("Id")})
    mtimes = iter(range(1_700_000_000, 2**31))

    def run_command(name, files):
        inbox = write_file_tree(tmp_path / "in", files)
        for path in files:
            os.utime(f"{inbox}/{path}", (next(mtimes),) * 2)
        cli.main(
            [
                name,
                inbox,
                *([] if name == "scan-inbox" else [schemas, str(tmp_path / "out")]),
            ],
            spark,
        )

    return run_command


def test_scan_inbox_does_not_open_files(run, fetched, capsys):
    run("scan-inbox", {"7/NSI01251.zip": PACKAGE, "8/NSI01252.zip": PACKAGE})
    assert f"|25|01|2|{2 * len(PACKAGE)}|" in capsys.readouterr().out.replace(" ", "")
    assert fetched() == {}


def test_load_reads_current_packages_once_and_only_zip_directories_of_duplicates(
    run, fetched
):
    names = ["7/NSI01251.zip", "8/NSI01251.zip", "8/again/NSI01251.zip", "8/notes.zip"]
    run("load-tables", dict.fromkeys(names, PACKAGE))
    unique_bytes, superseded_bytes, resent_bytes, misnamed_bytes = map(
        fetched().get, names
    )
    assert (unique_bytes, resent_bytes - superseded_bytes, misnamed_bytes) == (
        len(PACKAGE),
        len(PACKAGE),
        None,
    )
    assert superseded_bytes < DIRECTORY_BYTES


def test_rerun_skips_unchanged_packages_including_corrupt_ones(run, fetched):
    run("bundle-pending", {"7/NSI01251.zip": PACKAGE, "8/NSI01251.zip": PACKAGE[:1000]})
    assert fetched() == {"7/NSI01251.zip": len(PACKAGE), "8/NSI01251.zip": 1000}
    run("bundle-pending", {})
    assert fetched() == {}
    run("bundle-pending", {"8/NSI01251.zip": PACKAGE})
    assert fetched() == {"8/NSI01251.zip": len(PACKAGE)}


def test_converts_only_requested_packages_and_exits_nonzero_on_failure(
    spark, fetched, tmp_path, capsys
):
    packages = {
        "7/NSI01251.zip": PACKAGE,
        "7/NSI01252.zip": PACKAGE,
        "7/NSI01253.zip": b"PK",
        "notes.zip": PACKAGE,
    }
    inbox = write_file_tree(tmp_path / "in", packages)
    schemas = write_file_tree(tmp_path / "xsd", {"v002.xsd": flat_xsd("Id")})

    def convert_packages(*names):
        cli.main(
            [
                "convert-package",
                *(f"{inbox}/{name}" for name in names),
                schemas,
                str(tmp_path / "out"),
            ],
            spark,
        )

    convert_packages("7/NSI01251.zip")
    assert fetched() == {"7/NSI01251.zip": len(PACKAGE)}
    with pytest.raises(SystemExit, match="1"):
        convert_packages(
            "7/NSI01251.zip", "7/NSI01253.zip", "7/NSI01254.zip", "notes.zip"
        )
    statuses = [line.split()[-1] for line in capsys.readouterr().out.splitlines()]
    assert statuses == ["ok", "bad_name", "ok", "bad_archive", "not_found"]
    expected_files = [
        "7/NSI01251.zip/NSI01251_CONVERTED.zip",
        "7/NSI01251.zip/NSI_report_0125_1.csv",
    ]
    assert list_files_recursively(tmp_path / "out") == expected_files
    assert len((tmp_path / "out" / expected_files[1]).read_text().splitlines()) == 3


def test_filter_pushdown_and_column_pruning_skip_standalone_file_reads(
    spark, fetched, tmp_path
):
    inbox = write_file_tree(
        tmp_path / "in", {"1/TMU0125.dbf": PRICES, "2/LPU0125.dbf": PRICES}
    )
    files_df = read_inbox(spark, inbox, "file_id")
    assert files_df.select("file_name").distinct().count() == 2 and fetched() == {}
    prices_df = screening.filter_convertible(screening.screen_dbf(files_df), "tmu")
    assert collect_rows(
        dbf_files.read_typed(prices_df, {"id": "int"}, ["sender_id"])
    ) == [(1, 0, 1)]
    assert fetched() == {"1/TMU0125.dbf": len(PRICES)}


def test_convert_xml_reads_only_validly_named_files_once(run, fetched):
    run("convert-xml", {"V0020125.xml": CODES, "notes.xml": CODES})
    assert fetched() == {"V0020125.xml": len(CODES)}


def test_tasks_read_separate_byte_ranges_of_large_document(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(large, "LARGE_FILE_BYTES", 200)
    monkeypatch.setattr(xml_pieces, "PIECE_BYTES", 150)
    document = flat_xml(*({"Id": i} for i in range(300)))
    schemas = {"v002": parse_schema(flat_xsd("Id"))}
    invalid_files = {
        "V0020225.xml": document[:-1],
        "V0020325.xml": document.replace(b"packet", b"other"),
    }
    files_df = read_inbox(
        spark,
        write_file_tree(tmp_path, {"V0020125.xml": document} | invalid_files),
        "file_id",
    )

    splits_df = large.split_into_ranges(
        screening.screen_xml(files_df, schemas), col(xml.INDEX), []
    )
    assert set(
        collect_rows(splits_df.selectExpr("content", "span.end - span.start < 200"))
    ) == {(None, True)}
    records_df = xml.read_records(screening.route_files(files_df, "xml"), schemas, [])
    rows = collect_rows(
        records_df.select("row_index", xml.cell_text(0), spark_partition_id())
    )
    assert sorted(row[:2] for row in rows) == [(i, str(i)) for i in range(300)]
    assert len({partition_id for *_, partition_id in rows}) >= min(
        4, spark.sparkContext.defaultParallelism
    )


def test_stream_limits_bytes_per_batch_and_per_task(
    spark, monkeypatch, fetched, tmp_path
):
    monkeypatch.setattr(folders, "TASK_BYTES", 1000)
    monkeypatch.setattr(runner, "batch_bytes", lambda _spark: 12_000)
    rng = Random(2)
    sizes = {f"{i}.zip": rng.choice([0, 10, 50, 400]) for i in range(300)}
    inbox, batches = (
        write_file_tree(
            tmp_path / "in", {name: bytes(size) for name, size in sizes.items()}
        ),
        [],
    )

    def record_batch_stats(batch_df, _batch_id):
        files_df = batch_df.select(
            spark_partition_id().alias("task"), length("content").alias("size")
        )
        batches.append(
            [
                stats
                for _, *stats in collect_rows(
                    files_df.groupBy("task").agg(F.sum("size"), F.count("*"))
                )
            ]
        )

    for _ in range(2):
        runner.process_available_batches(
            runner.stream_inbox(spark, inbox, "id", f"{tmp_path}/out"),
            f"{tmp_path}/out",
            record_batch_stats,
        )
    batches = list(filter(None, batches))
    assert len(batches) == -(-sum(sizes.values()) // 12_000)
    assert all(sum(size for size, _ in tasks) <= 12_000 + 400 for tasks in batches)
    assert max(size for tasks in batches for size, _ in tasks) <= 1000 + 400
    assert (
        sum(count for tasks in batches for _, count in tasks) == 300
        and fetched() == sizes
    )


def test_empty_inbox_returns_no_rows(spark, tmp_path):
    assert_same_rows(
        screening.screen_packages(folders.list_packages(spark, str(tmp_path)), {}), []
    )
