"""Queries that run each corpus operator on the tables in a data directory, using production settings.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text)
and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    md5,
    octet_length,
    sha2,
    size,
    struct,
    transform,
    unhex,
)

from dictdock.functions.columns import with_columns_evaluated_once
from dictdock.llm.batches import text_or_empty
from dictdock.llm.decontamination import find_leaks
from dictdock.llm.filter_audit import audit_filters
from dictdock.llm.jaccard import cluster_near_duplicates
from dictdock.llm.language_model import score_documents, train_language_model
from dictdock.llm.licenses import UNKNOWN, scan_licenses, train_license_model
from dictdock.llm.mixing import Mix, assign_cyclic_weights, mix_sources, word_count
from dictdock.llm.neighbours import build_index, search_index
from dictdock.llm.packing import pack_sequences, explode_sequence_pieces
from dictdock.llm.pii import CONTACT_AND_CARD_RECOGNIZERS, detect_pii
from dictdock.llm.sharding import assign_shards, build_links_by_key
from dictdock.llm.token_counts import attribute_to_sentences
from dictdock.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from dictdock.sources.tables import table_path
from dictdock.workspace import materialize

SHARDS = 16
SOURCE_WEIGHTS = (1, 2, 3)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contact detail and card counts, a digest of those spans, and all of its PII spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("personal_data", lambda span: span["kind"].isin(*kinds))

    kinds = [recognizer.kind for recognizer in CONTACT_AND_CARD_RECOGNIZERS]
    return detect_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("personal_data")).alias("spans"),
        array_max("personal_data.score").alias("top_score"),
    )


def license_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's likeliest confirmed license family, all confirmed ones, and unconfirmed notice count."""
    docs = read_corpus_table(spark, data_dir, "documents")
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    best = array_max(
        transform(
            confirmed, lambda n: struct(n["probability"], n["similarity"], n["family"])
        )
    )
    scanned = scan_licenses(docs, train_license_model(docs)).select(
        "doc_id", "notices", "licenses"
    )
    return with_columns_evaluated_once(
        scanned,
        best=best.cast("struct<probability:double,similarity:double,family:string>"),
    ).select(
        "doc_id",
        coalesce("best.family", lit(UNKNOWN)).alias("license"),
        "best.probability",
        "best.similarity",
        array_join("licenses", ",").alias("licenses"),
        (size("notices") - size(confirmed)).cast("long").alias("n_unconfirmed"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document that contains a benchmark item, with the item and the matching passage."""
    return find_leaks(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating exact duplicates. Null texts are not grouped."""
    docs = read_corpus_table(spark, data_dir, "documents")
    metadata = materialize(
        docs.select(
            "doc_id",
            stored_size().alias("size"),
            crc32(text_or_empty()).alias("text_crc32"),
            unhex(md5("text")).alias("digest"),
        )
    )
    sharded_docs = assign_shards(
        metadata.drop("digest"),
        build_links_by_key(metadata, col("digest")),
        col("size"),
        SHARDS,
    )
    return sharded_docs.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(
        docs,
        fit_corpus_toxicity_model(docs, read_corpus_table(spark, data_dir, "labels")),
    ).select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the corpus and its unigram baseline."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(10) == 0
    model = train_language_model(docs.where(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def paragraph_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return token counts per document, sentence and paragraph. A paragraph ends after a line break.

    A token that crosses a sentence boundary is attributed to the sentence containing most of its characters.
    """

    def format_counts(col_name: str) -> Column:
        return array_join(col(col_name).cast("array<long>").cast("array<string>"), ",")

    return attribute_to_sentences(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_tokens",
        "n_crossing",
        size("paragraph_tokens").cast("long").alias("n_paragraphs"),
        format_counts("paragraph_tokens").alias("paragraph_tokens"),
        size("section_tokens").cast("long").alias("n_sentences"),
        format_counts("section_tokens").alias("sentence_tokens"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    documents = build_corpus_mix(
        read_corpus_table(spark, data_dir, "documents")
    ).documents
    return documents.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("draws")).alias("taken"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a Jaccard threshold of 0.75 on five-word shingles."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of every twentieth vector."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(vectors), vectors.where(col("vec_id") % 20 == 0), k=20
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = explode_sequence_pieces(
        pack_sequences(read_corpus_table(spark, data_dir, "documents"))
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per source what four quality filters and exact deduplication each remove, in all 120 orderings."""
    return audit_filters(
        spark,
        table_path(data_dir, "documents"),
        read_corpus_table(spark, data_dir, "labels"),
    )


def fit_corpus_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model on 75% of the labels, holding out the rest for evaluation."""
    return train_toxicity(docs, labels.where(~_is_toxicity_holdout()))


def build_corpus_mix(docs: DataFrame) -> Mix:
    """Build a mix the size of the corpus, assigning ``SOURCE_WEIGHTS`` round-robin to sources sorted by name."""
    sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    return mix_sources(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS))


def stored_size() -> Column:
    """Return the byte length of ``text`` plus one separator byte."""
    return octet_length(text_or_empty()).cast("long") + 1


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _is_toxicity_holdout() -> Column:
    return _assign_fold(4) == 2
