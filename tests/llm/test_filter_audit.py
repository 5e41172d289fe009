"""Test the filter audit against its reference SQL and against applying the filters sequentially."""

import os
import random
import re
from collections import Counter
from itertools import permutations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import size

from dictdock.llm import filter_audit
from dictdock.llm.filter_audit import audit_filters
from dictdock.llm.queries import filter_interactions
from dictdock.llm.sql import FILTER_INTERACTIONS
from dictdock.sinks.stores import LoadTable
from tests.support.compare import assert_same_rows, collect_rows

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})


def write_document_batch(input_dir, batch_id, rows):
    """Write documents to a Parquet file, adding extra columns to expose name collisions.

    The modification time increases with batch_id, so each file is newer than earlier batches.
    """
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    for name in (
        "words",
        "part",
        "mask",
        "digest",
        "key",
        "toxic",
        "good",
        "documents",
        "step",
    ):
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    input_dir.mkdir(exist_ok=True)
    pq.write_table(table, input_dir / f"{batch_id}.parquet")
    os.utime(input_dir / f"{batch_id}.parquet", (1_700_000_000 + batch_id,) * 2)
    return str(input_dir)


def failed_filters(doc_id, text, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    conditions = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(set(text) & set("#$%&*|")),
        "E": any(
            None not in (other_id, doc_id)
            and other_id < doc_id
            and (other_text or "") == text
            for other_id, other_text, _ in rows
        ),
    }
    return {filter_id for filter_id, fails in conditions.items() if fails}


def apply_filters_sequentially(rows, labels):
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[column] == 1} - {None} for column in (1, 2)
    )
    for partition in {source or "" for *_, source in rows}:
        docs = [
            (i, failed_filters(i, text or "", rows))
            for i, text, source in rows
            if (source or "") == partition
        ]
        steps, total_removed = [], Counter()
        for order in permutations("ABCDE"):
            remaining = docs
            for step, filter_id in enumerate(order, 1):
                removed = [
                    doc_id for doc_id, failed in remaining if filter_id in failed
                ]
                remaining = [doc for doc in remaining if filter_id not in doc[1]]
                redundant = sum(filter_id in failed for _, failed in docs) - len(
                    removed
                )
                exclusive = sum(failed == {filter_id} for _, failed in docs)
                removed_by_label = (
                    sum(doc_id in ids for doc_id in removed)
                    for ids in (good_ids, toxic_ids)
                )
                steps.append(
                    (
                        filter_id,
                        partition,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        exclusive,
                        *removed_by_label,
                    )
                )
                total_removed[filter_id] += len(removed)
        yield from (
            (*metrics, total_removed[filter_id]) for filter_id, *metrics in steps
        )


@pytest.fixture(scope="module")
def odd_rows():
    def make_text(distinct_words, total_words):
        return " ".join(f"w{i % distinct_words}" for i in range(total_words))

    rng = random.Random(5)
    boundary_cases = [
        make_text(49, 49),
        make_text(50, 50),
        make_text(65, 100),
        make_text(64, 100),
        "A" + "🙂" * 19,
        "A" + "é" * 18,
    ]
    texts = [
        None,
        "",
        " \v",
        "a a A",
        *boundary_cases,
        make_text(60, 60) + "|",
        make_text(9, 60).upper(),
        make_text(9**5, 9**5),
    ]
    ids = [None, 2**62, 2**62 + 1, *range(-5, 80)]
    rows = [
        (rng.choice(ids), rng.choice(texts), rng.choice([None, "", "web", "books"]))
        for _ in range(150)
    ]
    rows += [
        (2**62 + 1, "large ids", "web"),
        (None, "large ids", "web"),
        (2**62, "large ids", "books"),
        *rows[:20],
    ]
    return sorted(rows, key=lambda row: -(row[0] or 0))


@pytest.fixture(scope="module")
def labels():
    rng = random.Random(6)
    return [
        (
            rng.choice([None, *range(90)]),
            rng.choice([0, 1, None]),
            rng.choice([0, 1, None]),
        )
        for _ in range(90)
    ]


def test_corpus_audit_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "labels"):
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(FILTER_INTERACTIONS).to_arrow_table()
    result_df = filter_interactions(spark, corpus_dir)
    assert result_df.columns == expected.column_names
    assert [dtype for _, dtype in result_df.dtypes] == [
        "string",
        "string",
        "int",
        *["bigint"] * 7,
    ]
    assert_same_rows(result_df, expected.to_pylist())


def test_edge_cases_match_reference_when_lowest_ids_arrive_last(
    spark, tmp_path, odd_rows, labels
):
    for batch_id, start in enumerate(range(0, len(odd_rows), 60)):
        input_dir = write_document_batch(
            tmp_path / "in", batch_id, odd_rows[start : start + 60]
        )
    result_df = audit_filters(
        spark,
        input_dir,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        progress=str(tmp_path),
        batch_bytes=1,
    )
    assert_same_rows(result_df, apply_filters_sequentially(odd_rows, labels))
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]*"))) == 3


def test_incremental_run_reads_only_new_files_retracts_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    labels_df = spark.createDataFrame([(5, 1, 0)], LABELS_SCHEMA)
    original_append = LoadTable.append

    def audit_batch(batch_id, rows):
        input_dir = write_document_batch(tmp_path / "in", batch_id, rows)
        filters = {"S": size("words") < 2}
        result_df = audit_filters(
            spark,
            input_dir,
            labels_df,
            filters,
            "X",
            str(tmp_path / "audit"),
            planned_bytes=1 << 40,
        )
        return sorted(
            collect_rows(
                result_df.where("filter_order = 'XS' AND step = 1").select(
                    "part", "removed", "good_lost"
                )
            )
        )

    def append_and_crash(*args):
        original_append(*args)
        raise RuntimeError("made to crash")

    assert audit_batch(0, [(5, "same", "old"), (6, "same", "old")]) == [("old", 1, 0)]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to crash"
    ):
        patch.setattr(LoadTable, "append", append_and_crash)
        audit_batch(1, [(2, "same", "new")])
    assert audit_batch(2, [(3, "same", "late")]) == [
        ("late", 1, 0),
        ("new", 0, 0),
        ("old", 2, 1),
    ]
    second_batch_df = (
        LoadTable(spark, tmp_path / "audit/changes")
        .read(loads=[2])
        .select("part", "mask", "documents")
    )
    assert_same_rows(
        second_batch_df, [("new", 0b10, 1), ("old", 0b10, -1), ("old", 0b11, 1)]
    )
    assert "RocksDB" in (tmp_path / "audit/checkpoint/offsets/0").read_text()
    with pytest.raises(ValueError, match="begun with the filters XS"):
        audit_filters(
            spark, str(tmp_path / "in"), labels_df, progress=str(tmp_path / "audit")
        )


def test_frequent_text_is_preaggregated_before_shuffle(spark):
    docs_df = spark.range(5000).selectExpr(
        "id AS doc_id", "'same' AS text", "'web' AS source"
    )
    masks_df = filter_audit._compute_filter_masks(
        docs_df, spark.createDataFrame([], LABELS_SCHEMA), {}, keys=64
    )
    aggregated = filter_audit._preaggregate_locally(masks_df.toArrow().to_pandas())
    assert sorted(zip(aggregated["mask"], aggregated.documents)) == [(0, 1), (1, 4999)]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert audit_filters(
        spark,
        write_document_batch(tmp_path, 0, []),
        spark.createDataFrame([], LABELS_SCHEMA),
    ).isEmpty()
