"""Tests for file, reloadable table and database sinks, including failed and repeated writes."""

from itertools import permutations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from dictdock.operators.frames import create_metadata_df
from dictdock.plans.claims.load import ClaimStore
from dictdock.plans.dictionaries.providers import ProviderMaster
from dictdock.sinks.stores import LoadTable, ReplaceTable, UpsertTable, publish
from tests.support.builders import at
from tests.support.compare import assert_same_rows, list_files_recursively

KEY = ["period", "update"]
EXISTING_ROWS = [
    ("0125", "1", "a"),
    ("0125", "1", "b"),
    ("0125", "2", "ё"),
    ("0125", "2", "ё"),
]
INCOMING_ROWS = [("0125", "1", None), ("0125", "01", "d")]


@pytest.fixture
def rows(spark):
    return lambda values: create_metadata_df(
        spark, values, "period string, update string, value string"
    )


def with_failing_column(df):
    return df.repartition(2).withColumn(
        "value", raise_error(lit("made to fail")).cast("string")
    )


def test_reload_replaces_only_matching_keys(spark, rows, tmp_path):
    store = ReplaceTable(spark, tmp_path, KEY)
    store.replace(rows(EXISTING_ROWS))
    snapshot_df = store.read()
    for values in (INCOMING_ROWS, INCOMING_ROWS, []):
        store.replace(rows(values))
        assert_same_rows(store.read(), EXISTING_ROWS[2:] + INCOMING_ROWS)
    assert_same_rows(snapshot_df, EXISTING_ROWS)


def test_rows_deleted_by_key_stay_deleted_after_compaction(spark, rows, tmp_path):
    store = ReplaceTable(spark, tmp_path / "a", KEY, partition_by=["period"])
    store.replace(rows(EXISTING_ROWS))
    store.replace(rows([]), rows(EXISTING_ROWS[:1]).select(*KEY))
    assert_same_rows(store.read().select(*KEY, "value"), EXISTING_ROWS[2:])
    assert_same_rows(
        store.compact_to(tmp_path / "b").rows.read().select(*KEY, "value"),
        EXISTING_ROWS[2:],
    )


def test_failed_load_is_not_visible_to_readers(spark, rows, tmp_path):
    store = ReplaceTable(spark, tmp_path, KEY)
    store.replace(rows(EXISTING_ROWS))
    for args in (
        [with_failing_column(rows(INCOMING_ROWS))],
        [rows(INCOMING_ROWS), with_failing_column(rows(INCOMING_ROWS))],
    ):
        with pytest.raises((PySparkException, Py4JJavaError), match="made to fail"):
            store.replace(*args)
        assert_same_rows(store.read(), EXISTING_ROWS)
    store.replace(rows(INCOMING_ROWS))
    assert_same_rows(store.read(), EXISTING_ROWS[2:] + INCOMING_ROWS)


def test_publish_replaces_table_without_deleting_files(spark, rows, tmp_path):
    (tmp_path / "notes.txt").write_text("not the table's")
    publish(rows(EXISTING_ROWS), tmp_path)
    files_before = list_files_recursively(tmp_path)
    assert_same_rows(publish(rows(INCOMING_ROWS), tmp_path), INCOMING_ROWS)
    assert set(files_before) < set(list_files_recursively(tmp_path))
    assert LoadTable(spark, tmp_path).retired_folders() == [f"file:{tmp_path}/load=1"]


def test_micro_batch_append_is_idempotent(spark, rows, tmp_path):
    log = LoadTable(spark, tmp_path)
    for batch_id in (0, 1, 1):
        log.append(rows(INCOMING_ROWS), batch_id)
    log.overwrite(log.read())
    log.append(rows(INCOMING_ROWS), 1)
    assert_same_rows(log.read(), INCOMING_ROWS * 2)


def test_index_size_and_scanned_files_do_not_grow_with_history(spark, rows, tmp_path):
    store = ReplaceTable(spark, tmp_path, KEY)
    index_sizes = set()
    for _ in range(4):
        store.replace(rows(INCOMING_ROWS))
        index_sizes.add((tmp_path / "rows/_index.json").stat().st_size)
    assert len(index_sizes) == 1
    assert {
        file.split("/")[-2] for file in store.read().inputFiles() if "/rows/" in file
    } == {"load=4"}


def test_upsert_keeps_highest_rank_and_auto_compacts(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr("dictdock.sinks.stores.LOADS_PER_COMPACTION", 3)
    store = UpsertTable(spark, tmp_path, ["period"], rank=["update"])
    for row in [("0125", "2", "first"), ("0125", "2", "again"), ("0125", "1", "late")]:
        store.upsert(rows([row]))
    assert_same_rows(store.log.read(), [("0125", "2", "again")])
    incoming_rows = [
        ("0125", "2", "same"),
        ("0125", "3", "newer"),
        ("0225", "1", "unknown"),
    ]
    assert_same_rows(store.newer(rows(incoming_rows)), incoming_rows[1:])


@pytest.mark.parametrize("order", [(0, 1, 2, 1), (2, 2, 0, 1)])
def test_provider_master_merge_is_idempotent_and_order_independent(
    spark, table, tmp_path, order
):
    releases = [
        ("9", {"A": "old", "B": "gone"}),
        ("10", {"A": "middle"}),
        ("11", {"A": None, "C": "new"}),
    ]
    master = ProviderMaster(spark, tmp_path)
    for update, names in (releases[i] for i in order):
        key = {"sender_id": 1, "ot_per_y": "25", "ot_per_m": "01", "ot_per_n": update}
        master.merge(
            table(
                "providers",
                [
                    key | {"code_lpu": code, "name_lpu": name}
                    for code, name in names.items()
                ],
            )
        )
    assert_same_rows(
        master.read().drop("sender_id", "adres", "level_s"),
        [
            ("A", None, "25-01-9", "25-01-11", 3, True),
            ("B", "gone", "25-01-9", "25-01-9", 1, False),
            ("C", "new", "25-01-11", "25-01-11", 1, True),
        ],
    )


@pytest.mark.parametrize("order", list(permutations(range(2))))
def test_claim_store_merge_is_idempotent_and_order_independent(
    spark, table, tmp_path, order
):
    batch = {"sender_id": 1, "batch_name": "R1", "sum_rub": "2.50"}
    submissions = [
        [batch | {"line_id": i, "batch_id": 9, "received_at": at(0)} for i in range(3)],
        [
            batch | {"line_id": i, "batch_id": 8, "received_at": at(i - 3)}
            for i in range(3, 5)
        ],
    ]
    store = ClaimStore(spark, tmp_path)
    for index in order * 2:
        store.merge(table("claim_services", submissions[index]))
    assert_same_rows(store.summary(), [(1, "R1", 8, 2, 5, 1, 3)])
