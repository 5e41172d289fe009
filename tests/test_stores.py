"""Check that stores scan only the data a load or query needs as they grow and their schemas evolve."""

import re
import shutil

import pytest
from pyspark.sql.functions import col, lit

from dictdock import cli
from dictdock.operators import screening
from dictdock.sinks import stores
from dictdock.sinks.dictionary_store import STORE_KEY, DictionaryStore
from dictdock.sinks.stores import LoadTable, ReplaceTable, UpsertTable
from dictdock.sources.xsd import parse_schema
from dictdock.streaming.dictionaries import (
    incremental_ingest,
    read_versions,
    stream_new_xml_versions,
)
from dictdock.workspace import staged
from tests.naive import discover_reference_implementations
from tests.support.builders import archive, at, dbf, flat_xml, flat_xsd
from tests.support.compare import assert_same_rows, get_executed_plan


def get_scanned_buckets(df):
    return {
        match[0]
        for file in df.inputFiles()
        if (match := re.search(r"key_bucket=\d+", file))
    }


def test_small_key_lookup_scans_only_matching_buckets(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(stores, "BUCKET_ROWS", 100)
    store = ReplaceTable(spark, tmp_path, ["id"], rank=["edition"])
    existing_df = spark.range(1000).withColumn("edition", lit(1))
    store.replace(existing_df, existing_df)
    assert len(get_scanned_buckets(store.versions.read())) > 20

    # These ids are int while the stored ones are bigint; they must still map to the same buckets.
    incoming_df = spark.sql(
        "SELECT * FROM VALUES (5, 1), (6, 2), (2000, 0) AS offered(id, edition)"
    )
    newer_df = store.versions.newer(incoming_df)
    assert_same_rows(newer_df, [(6, 2), (2000, 0)])
    newer_df = newer_df.withColumn("id", col("id").cast("bigint"))
    store.replace(newer_df, newer_df)
    matched_df = store.read(incoming_df)
    assert_same_rows(matched_df, [(5, 1), (6, 2), (2000, 0)])
    assert (
        1 <= len(get_scanned_buckets(newer_df)) <= 3
        and 1 <= len(get_scanned_buckets(matched_df)) <= 3
    )
    assert store.read().count() == 1001


def test_small_loads_are_compacted_without_rewriting_large_table(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(stores, "LOADS_PER_COMPACTION", 3)
    table = UpsertTable(spark, tmp_path, ["id"])
    for value, num_keys in enumerate([100, 2, 1]):
        table.upsert(spark.range(num_keys).withColumn("value", lit(value)))
    assert (table.log.loads(), table.log.bucketing()) == ([1, 4], (1, [100, 2]))
    assert_same_rows(
        table.read(), [(0, 2), (1, 1), *((key, 0) for key in range(2, 100))]
    )


@pytest.mark.parametrize("stream", [incremental_ingest, stream_new_xml_versions])
def test_key_bucketing_preserves_streaming_results(
    spark, awkward, monkeypatch, tmp_path, stream
):
    monkeypatch.setattr(stores, "BUCKET_ROWS", 5)
    expected = list(discover_reference_implementations()[stream.__name__](awkward))
    assert_same_rows(stream(spark, awkward.folder, str(tmp_path)), expected)
    assert len({folder.name for folder in tmp_path.rglob("key_bucket=*")}) > 2
    if stream is stream_new_xml_versions:
        files = {
            (f.sender_id, f.content): f
            for f in awkward.xml_files
            if f.status == "ok" and f.table == "v002"
        }
        records = [
            [cell or "" for cell in row] for file in files.values() for row in file.rows
        ]
        stored_df = read_versions(spark, str(tmp_path), "v002")
        assert records and stored_df.columns[3:] == next(iter(files.values())).header
        assert_same_rows(stored_df.drop("sender_id", "sha256", "row_index"), records)


def test_append_allows_added_and_missing_columns_but_rejects_type_changes(
    spark, tmp_path
):
    table = LoadTable(spark, tmp_path)
    table.append(spark.sql("SELECT 1 AS id, 'a' AS old"))
    table.append(spark.sql("SELECT true AS new, 2 AS id"))
    with pytest.raises(ValueError, match="id is stored as int"):
        table.append(spark.sql("SELECT 'x' AS id"))
    assert_same_rows(table.read(), [(1, "a", None), (2, None, True)])


def test_compaction_retires_exactly_the_superseded_and_uncommitted_rows(
    spark, tmp_path, capsys
):
    def build_delivery(delivery_id, *senders):
        metadata_sql = f"'25' ot_per_y, '01' ot_per_m, '1' ot_per_n, 0 arrived_at, 'tmu' table_name"
        return spark.sql(
            f"SELECT explode(array{*senders, senders[0]}) sender_id, {delivery_id} delivery_id, {metadata_sql}"
        )

    def compact(folder):
        cli.main(["compact-store", str(tmp_path / folder)], spark)
        *folder_uris, summary = capsys.readouterr().out.splitlines()
        return [
            uri.removeprefix(f"file:{tmp_path / folder}/") for uri in folder_uris
        ], summary

    store = DictionaryStore(spark, tmp_path / "store").records
    for df in (build_delivery(1, 7, 8), build_delivery(2, 9), build_delivery(3, 7)):
        store.replace(df, df.distinct())
    store.rows.append(build_delivery(4, 9))
    retired, _ = compact("store")
    assert [folder for folder in retired if folder.startswith("rows")] == [
        "rows/load=1",
        "rows/load=4",
    ]
    assert all((tmp_path / "store" / folder).exists() for folder in retired)

    def ignore_retired(parent, names):
        return [
            name for name in names if f"{parent.rpartition('/')[2]}/{name}" in retired
        ]

    shutil.copytree(str(tmp_path / "store"), tmp_path / "rest", ignore=ignore_retired)
    store_copy = DictionaryStore(spark, tmp_path / "rest").records
    expected = [(7, 3), (7, 3), (8, 1), (9, 2), (9, 2)]
    for df in (store_copy.read(), spark.read.parquet(store_copy.rows.uri)):
        assert_same_rows(df.select("sender_id", "delivery_id"), expected)
    assert compact("rest") == ([], "0 files and 0 bytes can be freed")


def test_partitions_and_columns_are_pruned_after_schema_evolution(
    spark, table, configure, tmp_path
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    store = DictionaryStore(spark, tmp_path)
    schemas = {"v002": parse_schema(flat_xsd("Id"))}
    earlier = {
        "TMU1224.dbf": dbf("CODE:C2 TARIF:N3", [("a", 1)]),
        "V0021224.xml": flat_xml({"Id": 7}),
    }
    later = {
        "TMU0125.dbf": dbf("NOTE:C3 Tarif:N5.1 SENDER_ID:C1", [("new", "2.5", "x")])
    }
    for i, (name, members) in enumerate(
        [("NSI12241.zip", earlier), ("NSI01251.zip", later)]
    ):
        packages = table("packages", [(i, 9, name, at(i), archive(members))])
        with staged(
            screening.select_members_for_load(packages, schemas)
        ) as selected_members:
            store.load(selected_members, schemas)

    prices_df = store.table("tmu")
    assert prices_df.columns == ["code", "tarif", "note", "sender_id_2", *STORE_KEY]
    expected = [
        ("a", "1", None, None, 9, "24", "12", "1"),
        (None, "2.5", "new", "x", 9, "25", "01", "1"),
    ]
    assert_same_rows(prices_df, expected)
    assert_same_rows(store.table("v002"), [("7", 9, "24", "12", "1")])
    filtered_df = prices_df.where("ot_per_y = '25' AND ot_per_m = '01'").select("tarif")
    (scan,) = (
        line for line in get_executed_plan(filtered_df).splitlines() if "/rows/" in line
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*table_name#\d+ = tmu[^\]]*ot_per_y#\d+ = 25", scan
    )
    assert "EqualTo(ot_per_m,01)" in scan
    assert scan.endswith(
        "ReadSchema: struct<sender_id:bigint,ot_per_m:string,ot_per_n:string,field_1:string>"
    )
