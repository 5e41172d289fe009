"""Check that streaming results are independent of arrival order, batch boundaries and restarts."""

from functools import partial
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dictdock import cli
from dictdock.catalog import load_reference_sql
from dictdock.sinks.dictionary_store import DictionaryStore
from dictdock.sinks.stores import LoadTable
from dictdock.sources.tables import read_table
from dictdock.sources.xsd import read_schemas
from dictdock.streaming import arrivals, claims, dictionaries
from dictdock.streaming.history import HistoryTable, expand_days, collect_distinct_days
from dictdock.streaming.runner import process_available_batches, replay, stream_table
from tests.naive import discover_reference_implementations
from tests.support.builders import (
    CorruptMember,
    archive,
    arrow_table,
    at,
    dbf,
    flat_xml,
    flat_xsd,
    write_file_tree,
)
from tests.support.compare import assert_same_rows, collect_rows, run_duckdb_sql

JOBS = {
    "incremental_ingest": (dictionaries.ingest_packages, ["packages"], "schemas"),
    "stream_new_xml_versions": (
        dictionaries.store_new_versions,
        ["xml_files"],
        "schemas",
    ),
    "stream_current_tariffs": (dictionaries.keep_current_tariffs, ["dbf_files"], None),
    "stream_daily_arrivals": (
        arrivals.count_daily_arrivals,
        ["packages", "xml_files", "dbf_files"],
        None,
    ),
    "stream_delivery_bursts": (arrivals.find_bursts, ["xml_files", "dbf_files"], None),
    "stream_claim_provider_check": (
        claims.check_providers,
        ["claim_services"],
        "providers",
    ),
    "stream_claim_patient_match": (
        claims.match_patients,
        ["claim_services", "claim_patients"],
        None,
    ),
}
NUM_BATCHES = 3


@pytest.mark.parametrize("name", JOBS)
def test_results_are_unaffected_by_out_of_order_input_and_crashes(
    spark, awkward, tmp_path, monkeypatch, name
):
    job_fn, input_tables, static_name = JOBS[name]
    static_inputs = {
        "schemas": read_schemas(spark, awkward.folder),
        "providers": read_table(spark, awkward.folder, "providers"),
    }
    job = partial(
        job_fn,
        output=str(tmp_path / "out"),
        **({static_name: static_inputs[static_name]} if static_name else {}),
    )
    original_load = LoadTable._load
    loads = []
    crash_after = []

    def load_with_injected_crash(*args):
        loads.append(original_load(*args))
        if [len(loads)] == crash_after:
            raise RuntimeError("made to crash")
        return loads[-1]

    def run_job():
        return job(
            *(
                stream_table(spark, str(tmp_path / table), table)
                for table in input_tables
            )
        )

    def write_input_batch(batch_index):
        for table in input_tables:
            rows = pq.read_table(f"{awkward.folder}/{table}.parquet")
            order = Random(table).sample(range(len(rows)), len(rows))
            (tmp_path / table).mkdir(exist_ok=True)
            pq.write_table(
                rows.take(order[batch_index::NUM_BATCHES]),
                tmp_path / table / f"{batch_index}.parquet",
            )

    monkeypatch.setattr(LoadTable, "_load", load_with_injected_crash)
    write_input_batch(0)
    run_job()
    # Crash one micro-batch after its first write and the next after its last write.
    for batch_index, num_writes in enumerate([1, len(loads)], start=1):
        write_input_batch(batch_index)
        crash_after[:] = [len(loads) + num_writes]
        with pytest.raises(StreamingQueryException, match="made to crash"):
            run_job()
        result = run_job()

    if name in load_reference_sql():
        assert_same_rows(
            result,
            run_duckdb_sql(load_reference_sql()[name], awkward.folder).to_pylist(),
        )
    else:
        assert_same_rows(result, discover_reference_implementations()[name](awkward))


def test_replay_from_hadoop_filesystem_emits_each_row_once_across_two_runs(
    spark, tmp_path
):
    rows = [(file_id, 1, "a.xml", at(), b"<a/>") for file_id in (4, 1, None, 3, 2)]
    pq.write_table(arrow_table("xml_files", rows), tmp_path / "xml_files.parquet")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.replay.link./in", tmp_path.as_uri()
    )
    ids_by_run = []

    def job(files, output):
        ids_by_run.append([])
        process_available_batches(
            files,
            output,
            lambda batch, _batch_id: ids_by_run[-1].extend(
                file_id for (file_id,) in collect_rows(batch)
            ),
        )

    replay(
        spark,
        "viewfs://replay/in",
        {"xml_files": ["file_id"]},
        job,
        str(tmp_path / "out"),
    )
    assert [sorted(file_ids, key=str) for file_ids in ids_by_run] == [
        [1, 2],
        [3, 4, None],
    ]


def test_ingests_zip_files_incrementally(spark, tmp_path):
    folders = [
        str(tmp_path / "in"),
        write_file_tree(tmp_path / "xsd", {"v002.xsd": flat_xsd("Id")}),
        str(tmp_path / "out"),
    ]
    initial = {
        "V0020125.xml": flat_xml({"Id": 1}),
        "TMU0125.dbf": dbf("CODE:C2", [("ё",)]),
    }
    # The corrupt archive member is synthetic.
    resent = {
        "V0020125.dbf": dbf("ID:N2 NAME:C4", [(2, "two")]),
        "TMU0125.dbf": CorruptMember(b"lost"),
    }
    write_file_tree(
        tmp_path / "in",
        {"7/NSI01251.zip": archive(initial), "8/NSI01251.zip": archive(initial)},
    )
    cli.main(["ingest", *folders], spark)
    write_file_tree(
        tmp_path / "in",
        {"7/again/NSI01251.zip": archive(resent), "8/again/NSI01251.zip": b""},
    )
    cli.main(["ingest", *folders], spark)

    store = DictionaryStore(spark, tmp_path / "out/dictionaries")
    period = ("25", "01", "1")
    assert store.table("v002").columns == [
        "id",
        "name",
        "sender_id",
        "ot_per_y",
        "ot_per_m",
        "ot_per_n",
    ]
    assert_same_rows(
        store.table("v002"), [("2", "two", 7, *period), ("1", None, 8, *period)]
    )
    assert_same_rows(store.table("tmu"), [("ё", 8, *period)])
    rejected_df = LoadTable(spark, tmp_path / "out/rejected").read()
    assert_same_rows(
        rejected_df.select("sender_id", "status"),
        [(7, "bad_member"), (8, "bad_archive")],
    )


def test_history_scans_only_requested_days_and_ignores_duplicate_batches(
    spark, tmp_path
):
    def create_df(*timestamps):
        return spark.createDataFrame(
            [(timestamp,) for timestamp in timestamps], "time long"
        )

    day_micros = 86_400_000_000
    history = HistoryTable(spark, str(tmp_path / "history"), span_days=2)
    early_df = create_df(-1, 0, day_micros - 1, day_micros, None)
    late_df = create_df(100 * day_micros, 300 * day_micros)
    history.add(early_df, 0)
    history.add(early_df, 0)
    scanned_files = history.read([-1, 0], early_df.schema).inputFiles()
    history.add(late_df, 1)
    result = history.read([-1, 0], early_df.schema)
    assert sorted(result.inputFiles()) == sorted(scanned_files)
    assert_same_rows(result, [(-1,), (0,), (day_micros - 1,)])
    assert expand_days(collect_distinct_days(early_df), 1) == {-2, -1, 0, 1, 2}
    assert (
        history.read([], early_df.schema).isEmpty()
        and history.read([50], early_df.schema).isEmpty()
    )
