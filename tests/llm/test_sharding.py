import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql.functions import col, lit

from dictdock.llm import sharding
from dictdock.llm.queries import balanced_shards, stored_size
from dictdock.llm.sharding import (
    assign_shards,
    find_cross_shard_links,
    build_links_by_key,
    write_shards,
)
from tests.llm.support import documents

EDGES_SCHEMA = "a long, b long"


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_report_balances_shards_and_colocates_duplicate_texts(
    spark, corpus_dir, corpus
):
    rows = {row.doc_id: row for row in balanced_shards(spark, corpus_dir).collect()}
    shard_sizes = Counter()
    shards_by_content = defaultdict(set)
    for doc in corpus:
        row, content = rows[doc["doc_id"]], doc["text"].encode()
        assert (row.size, row.text_crc32) == (len(content) + 1, zlib.crc32(content))
        shard_sizes[row.shard] += row.size
        shards_by_content[content].add(row.shard)
    assert sorted(shard_sizes) == list(range(16))
    assert max(shard_sizes.values()) <= 1.01 * min(shard_sizes.values())
    assert all(len(shards) == 1 for shards in shards_by_content.values())
    assert_contiguous_slots(rows.values())


def test_label_propagation_colocates_communities_within_capacity(spark):
    rng = random.Random(0)
    edges = [
        (i, i // 20 * 20 + rng.randrange(20)) for i in range(1600) for _ in range(4)
    ]
    links_df = spark.createDataFrame(edges, EDGES_SCHEMA)
    docs_df = spark.range(1600).toDF("doc_id")
    sharded_df = assign_shards(
        docs_df, links_df, lit(1), shards=4, slack=0.05, max_steps=6
    )
    assert max(Counter(row.shard for row in sharded_df.collect()).values()) <= 420
    assert find_cross_shard_links(sharded_df, links_df).count() < 0.2 * len(edges)


def test_label_propagation_continues_while_edge_cut_decreases(spark, monkeypatch):
    original_grant = sharding._grant
    monkeypatch.setattr(
        sharding,
        "_grant",
        lambda move_requests, *args: original_grant(move_requests[:1], *args),
    )
    links_df = spark.createDataFrame([(i, 0) for i in range(1, 30)], EDGES_SCHEMA)
    docs_df = spark.range(30).toDF("doc_id")
    # Half of the star graph starts in the other shard and migrates one document per iteration.
    assert (
        assign_shards(docs_df, links_df, lit(1), shards=2, slack=1)
        .select("shard")
        .distinct()
        .count()
        == 1
    )


def test_splits_oversized_group_independently_of_partitioning(spark, configure):
    def collect_assignments(df):
        return sorted(
            assign_shards(
                df, build_links_by_key(df, col("text")), lit(1), shards=6
            ).collect()
        )

    docs_df = documents(
        spark, [(i, "copy" if i % 3 == 0 else f"text {i}") for i in range(3000)]
    )
    rows = collect_assignments(docs_df)
    assert max(Counter(row.shard for row in rows).values()) <= 505
    assert max(Counter(row.shard for row in rows if row.text == "copy").values()) >= 500
    configure({"spark.sql.shuffle.partitions": 3})
    assert collect_assignments(docs_df.repartition(5)) == rows


def test_shard_files_round_trip_with_edge_case_rows_and_links(spark, tmp_path):
    rows = [
        (None, "a"),
        (None, None),
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (4, "x" * 2_000_000),
        (5, "b"),
    ]
    links_df = spark.createDataFrame(
        [(1, 1), (1, None), (2, 99), (3, 5), (3, 5)], EDGES_SCHEMA
    )
    sharded_df = assign_shards(
        documents(spark, rows), links_df, stored_size(), shards=3
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    result = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter((row.doc_id, row.text, row.size) for row in result) == Counter(
        (*row, "extra") for row in rows
    )
    assert len({row.shard for row in result if row.doc_id in (3, 5)}) == 1
    assert_contiguous_slots(result)


def test_empty_input_produces_no_shards(spark):
    assert (
        assign_shards(
            documents(spark, []), spark.createDataFrame([], EDGES_SCHEMA), stored_size()
        ).count()
        == 0
    )
