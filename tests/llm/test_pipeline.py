import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import documents, generate_words

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def run_pipeline_stages(spark, data_dir, docs, labels, benchmark_items):
    """Run the pipeline and return the output rows of each stage, keyed by stage name."""
    tables = {
        "documents": documents(spark, docs, DOCUMENTS_SCHEMA),
        "labels": documents(spark, labels, "doc_id long, toxic int"),
        "benchmark": documents(spark, benchmark_items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    corpus_pipeline.run_pipeline(spark, str(data_dir), f"{data_dir}/out")
    stage_dfs = {
        name: spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    }
    assert all(df.columns == tables["documents"].columns for df in stage_dfs.values())
    return {name: df.collect() for name, df in stage_dfs.items()}


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    rng = random.Random(0)

    def generate_text(word_count):
        return " ".join(generate_words(rng, word_count))

    benchmark_text = generate_text(25)
    clean = [
        (i, generate_text(60), ["a", "a", "a", "b", None][i % 5]) for i in range(200)
    ]
    # The toxic samples are synthetic; those from ID 330 onward are obfuscated and unlabeled.
    toxic = [
        (
            i,
            f"{generate_text(40)} {'idiot, loser' if i < 330 else '1d10t, l o s e r'}",
            "a",
        )
        for i in range(300, 340)
    ]
    duplicates = [(400, clean[0][1], "b"), (401, clean[1][1] + " more", "b"), clean[2]]
    contaminated = [(500, f"{generate_text(100_000)} {benchmark_text.upper()}", "a")]
    edge_cases = [(600, None, None), (601, "", "a"), (None, generate_text(60), "b")]
    labels = [(i, 0) for i in range(100)] + [(i, 1) for i in range(300, 330)]
    return run_pipeline_stages(
        spark,
        tmp_path_factory.mktemp("corpus"),
        clean + toxic + duplicates + contaminated + edge_cases,
        labels,
        [(1, benchmark_text)],
    )


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_each_filter_drops_only_expected_documents(stages):
    clean_ids = [*range(200), 600, 601, None]
    assert ids(stages["toxicity"]) == Counter([*clean_ids, 2, 400, 401, 500])
    assert ids(stages["near_duplicates"]) == Counter([*clean_ids, 500])
    assert ids(stages["decontamination"]) == Counter(clean_ids)


def test_mixing_resamples_documents_to_match_source_weights(stages):
    source_counts = Counter(row.source for row in stages["mixing"])
    assert [
        source_counts["a"],
        source_counts["b"],
        source_counts[None],
    ] == pytest.approx([201 / 6, 201 / 3, 201 / 2], abs=1)
    assert max(ids(stages["mixing"]).values()) == 3


def test_each_sampled_row_gets_unique_shard_slot(stages):
    assert ids(stages["sharding"]) == ids(stages["mixing"])
    assert len({(row.shard, row.slot) for row in stages["sharding"]}) == len(
        stages["mixing"]
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert not any(run_pipeline_stages(spark, tmp_path, [], [], []).values())
