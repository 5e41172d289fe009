"""Build training shards from raw documents: filter toxic text, deduplicate, decontaminate, mix and shard.

Each stage reads the previous stage's full output from a Parquet table in the shared folder, so losing an executor
recomputes at most part of one stage. All stages except the last preserve their input columns. Handling of nulls,
ties and duplicate rows follows each stage's underlying operator, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import md5, substring_index

from dictdock.llm.decontamination import drop_contaminated
from dictdock.llm.jaccard import drop_near_duplicates
from dictdock.llm.mixing import materialize_mix
from dictdock.llm.queries import (
    SHARDS,
    build_corpus_mix,
    read_corpus_table,
    stored_size,
    fit_corpus_toxicity_model,
)
from dictdock.llm.sharding import assign_shards, build_links_by_key
from dictdock.llm.toxicity import drop_toxic
from dictdock.workspace import resolve_output_folder, write_through


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table. Null and empty texts are kept."""
    return drop_toxic(
        docs,
        fit_corpus_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels")),
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster. Texts without words never count as duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the mixture weights, up to three copies each. Documents without words are dropped."""
    return materialize_mix(docs, build_corpus_mix(docs))


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row, replacing any existing columns with those names.

    Near duplicates are already removed, so documents are linked by a shared first line, as in pages from one site.
    """
    return assign_shards(
        docs,
        build_links_by_key(docs, md5(substring_index("text", "\n", 1))),
        stored_size(),
        SHARDS,
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", place_in_shards),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's table under ``output`` (default: a new shared folder)."""
    output_dir = resolve_output_folder(spark, "corpus", output)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_through(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
