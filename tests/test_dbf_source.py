"""Tests for ``spark.read.format("dbf")``. The corrupt files are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from dictdock.sources import dbf as dbf_files
from dictdock.sources.dbf_source import DbfSource, dbf_reader
from dictdock.sources.folders import list_files, read_files
from tests.naive.formats import Dbf
from tests.support.builders import dbf, write_file_tree
from tests.support.compare import assert_same_rows, collect_rows

LONG = dbf(
    "Id:N6 NAME:C8", [(i, f" Ёж {i}") for i in range(500)], deleted=range(0, 500, 7)
)
FILES = {
    "1/long.dbf": LONG,
    "1/cut.dbf": LONG[:-20],
    "2/OLD.DBF": dbf(
        "name:C4 DAY:D8 NAME:C1",
        [("Ёж\0", "20240229", "x"), (b"\x98", "", "")],
        language=0x65,
    ),
    "2/none.dbf": dbf("UNUSED:C1"),
    "memo.dbf": dbf("NOTE:M10", [("1",)]),
    "empty.dbf": b"",
    "notes.txt": LONG,
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_file_tree(tmp_path_factory.mktemp("dbf"), FILES)


def test_folder_read_matches_expression_based_decoder(spark, folder):
    df = dbf_reader(spark).load(folder, partitionBytes=2000)
    assert df.columns == ["_path", "_record", "ID", "NAME", "DAY", "UNUSED"]
    files_df = dbf_files.with_header(
        read_files(
            list_files(spark, folder).where("path != 'notes.txt'"), folder, ["path"]
        )
    )
    expected_df = dbf_files.read_fields(
        files_df, df.columns[2:], ["path"], spread=False
    ).drop("row_index")
    assert_same_rows(df.drop("_record"), collect_rows(expected_df))


def test_splits_single_file_into_partitions_and_selects_schema_fields(spark, folder):
    df = (
        dbf_reader(spark)
        .schema("_record long, id string")
        .load(f"{folder}/1/long.dbf", partitionBytes=2000)
    )
    rows = collect_rows(
        df.select("_record", col("id").cast("int"), spark_partition_id())
    )
    assert [row[:2] for row in rows] == [(i, i) for i in range(500) if i % 7]
    assert len({partition_id for *_, partition_id in rows}) == 4


def read_without_spark(**options):
    source = DbfSource(options)
    reader = source.reader(source.schema())
    return [
        row
        for part in reader.partitions()
        for batch in reader.read(part)
        for row in pa.table(batch).to_pylist()
    ]


@pytest.mark.parametrize("partition_bytes", [1, 14, 15, 16, 97, 10**6])
def test_each_record_belongs_to_exactly_one_partition(folder, partition_bytes):
    rows = read_without_spark(
        path=folder, pathGlobFilter="LONG.*", partitionBytes=partition_bytes
    )
    assert [row["_record"] for row in rows] == [i for i in range(500) if i % 7]


def test_reads_valid_files_and_skips_corrupt_files(tmp_path):
    valid_dbf = dbf("A:C2 B:N3", [("ab", 1), ("cd", 2)])
    variants = [valid_dbf[:end] for end in range(len(valid_dbf))]
    variants += [
        valid_dbf[:i] + bytes([byte]) + valid_dbf[i + 1 :]
        for i in range(len(valid_dbf))
        for byte in (0, 13, 255)
    ]
    files = {f"{index}.dbf": content for index, content in enumerate(variants)}
    headers = read_without_spark(path=write_file_tree(tmp_path, files), rows="headers")
    assert {row["path"] for row in headers} == {
        name for name, content in files.items() if Dbf(content).sound
    }
