"""Incrementally audit what each corpus filter removes, for every filter ordering, as document files arrive.

Each document has a bitmask with one bit per failed filter. All metrics are derived from counters: document counts
grouped by part, mask and labels. The duplicate filter fails a document if the same text appears anywhere with a
smaller id, so a later file can change an earlier document's mask. The streaming state therefore tracks the canonical
(minimum-id) document for each text. When a smaller id arrives, the previous canonical document is retracted from its
counter and recounted as a duplicate.

Texts are reduced to digests and masks during the scan. Duplicates are pre-aggregated within each task, so a very
frequent text sends one row per Arrow batch to the stateful operator. Texts are hash-bucketed into state keys, because
a Python call per text would cost more than the filters do; a micro-batch reads and writes only the keys it touches.
"""

from collections.abc import Iterator, Mapping
from itertools import permutations
from math import factorial

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dictdock.functions.columns import collection_literal, with_columns_evaluated_once
from dictdock.llm.batches import text_or_empty
from dictdock.operators.frames import create_metadata_df
from dictdock.sinks.stores import LoadTable
from dictdock.storage import temporary_folder
from dictdock.workspace import materialize, get_shared_folder

BATCH_BYTES = 256 << 20
MAX_BATCHES = 16
"""Each micro-batch repeats the label join, so a large backlog increases the batch size rather than the batch count."""

_BYTES_PER_STATE_KEY = 2 << 20
_MIN_STATE_KEYS = 64
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# Disk space that RocksDB preallocates per partition, regardless of state size.
_RESERVED_DISK_BYTES = 4 << 20

_COUNTER_KEYS = ["part", "mask", "good", "toxic"]
_DEDUP_STATE_COLUMNS = ["digest", "doc_id", *_COUNTER_KEYS]
_COUNTER_DELTA_SCHEMA = (
    "part string, mask int, good boolean, toxic boolean, documents long"
)
_DUPLICATE_BIT = 1


def quality_filters() -> dict[str, Column]:
    """Return the default failure conditions: too short, too repetitive, too much uppercase, or disallowed symbols."""
    word_count = size("words").cast("long")
    uppercase_count = regexp_count("text", lit("[A-Z]")).cast("long")
    return {
        "A": word_count < 50,
        "B": 100 * size(array_distinct("words")).cast("long") < 65 * word_count,
        "C": 100 * uppercase_count > 5 * length("text").cast("long"),
        "D": col("text").rlike("[#$%&*|]"),
    }


def audit_filters(
    spark: SparkSession,
    documents: str,
    labels: DataFrame,
    filters: Mapping[str, Column] | None = None,
    duplicate_filter: str = "E",
    progress: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    planned_bytes: int = 0,
) -> DataFrame:
    """Compute filter metrics per ``part`` (the document's ``source``), ``filter_order`` and ``step``.

    ``documents`` is a Parquet file or directory. ``filters`` maps a one-letter code to a failure condition on a
    document's columns and its ``words``, and defaults to ``quality_filters``. ``duplicate_filter`` is the code of the
    filter that fails a document whose text also appears with a smaller id.

    The metrics count the documents ``kept`` after the step, ``removed`` by it, ``redundant`` (fail its filter but were
    already removed), ``unique_fails`` (fail only its filter), and ``good_lost`` and ``toxic_lost`` (removed by it, with
    a ``quality`` or ``toxic`` label of 1). ``shapley`` is the filter's removal count summed over all orderings.

    With a ``progress`` directory, later calls read only new files and an interrupted run resumes from its checkpoint.
    All calls must use the same filters, and a document keeps the labels it had at ingestion. The first call fixes the
    state layout from the larger of the input size and ``planned_bytes``. Neither the layout nor ``batch_bytes`` affects
    the results.

    A null text or source is treated as empty, and a null condition passes. Texts are never truncated. Duplicate rows
    are all counted, and rows tied for a text's minimum id are all canonical. Rows with a null id are excluded from
    deduplication. A label applies if any of the document's label rows sets it. Extra columns are allowed, and empty
    input gives empty output.
    """
    filters = quality_filters() if filters is None else filters
    filter_codes = [duplicate_filter, *filters]
    if any(len(code) != 1 for code in filter_codes) or duplicate_filter in filters:
        raise ValueError("Each filter needs a letter of its own")
    if progress is None:
        with temporary_folder(get_shared_folder(spark)) as temp_dir:
            return audit_filters(
                spark,
                documents,
                labels,
                filters,
                duplicate_filter,
                temp_dir,
                batch_bytes,
                planned_bytes,
            )
    stream_df, total_bytes = _read_file_stream(
        spark, documents.rstrip("/"), batch_bytes
    )
    corpus_bytes = max(total_bytes, planned_bytes)
    num_keys = _get_or_init_state_key_count(
        LoadTable(spark, f"{progress}/layout"), "".join(filter_codes), corpus_bytes
    )
    changelog = LoadTable(spark, f"{progress}/changes")
    _process_available_files(
        _compute_counter_deltas(
            _compute_filter_masks(stream_df, labels, filters, num_keys)
        ),
        changelog,
        f"{progress}/checkpoint",
        corpus_bytes,
    )
    counters = _sum_counter_deltas(
        changelog.read()
        if changelog.exists()
        else create_metadata_df(spark, [], _COUNTER_DELTA_SCHEMA)
    )
    return _compute_audit_metrics(materialize(counters), filter_codes)


def _read_file_stream(
    spark: SparkSession, path: str, batch_bytes: int
) -> tuple[DataFrame, int]:
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    file_count, total_bytes, file_name = files.agg(
        count("*"), F.sum("length"), F.max("_metadata.file_name")
    ).first()
    # The streaming file source accepts a single file only through a glob pattern.
    pattern = (
        f"{path[:-1]}{{{path[-1]}}}"
        if file_count == 1 and path.rpartition("/")[2] == file_name
        else path
    )
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    return (
        reader.option(
            "maxBytesPerTrigger", max(batch_bytes, total_bytes // MAX_BATCHES)
        ).parquet(pattern),
        total_bytes,
    )


def _get_or_init_state_key_count(
    layout_table: LoadTable, filter_codes: str, corpus_bytes: int
) -> int:
    """Return the number of state keys that texts are hashed into, computing and persisting it on the first call."""
    if not layout_table.exists():
        num_keys = max(corpus_bytes // _BYTES_PER_STATE_KEY, _MIN_STATE_KEYS)
        layout_table.overwrite(
            create_metadata_df(
                layout_table.spark,
                [(filter_codes, num_keys)],
                "letters string, keys long",
            )
        )
        return num_keys
    stored_codes, num_keys = layout_table.read().first()
    if stored_codes != filter_codes:
        raise ValueError(f"This audit was begun with the filters {stored_codes}")
    return num_keys


def _compute_filter_masks(
    docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column], keys: int
) -> DataFrame:
    """Return each document's digest, mask and labels. ``contends`` marks deduplication candidates (non-null ids)."""
    texts = docs.drop("words").withColumn("text", text_or_empty())
    tokenized = with_columns_evaluated_once(
        texts, words=regexp_extract_all("text", lit(r"[^\x20\x09-\x0D]+"), 0)
    )
    failure_bits = (
        when(condition, _DUPLICATE_BIT << position).otherwise(0)
        for position, condition in enumerate(filters.values(), 1)
    )
    doc_masks = tokenized.select(
        col("doc_id").cast("long"),
        unhex(substring(sha2("text", 256), 1, 32)).alias("digest"),
        coalesce(col("source").cast("string"), lit("")).alias("part"),
        sum(failure_bits, lit(0)).alias("mask"),
    )
    doc_labels = labels.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    derived_columns = {
        "key": pmod(xxhash64("digest"), lit(keys)),
        "contends": col("doc_id").isNotNull(),
        "documents": lit(1).cast("long"),
    }
    return (
        doc_masks.join(doc_labels, "doc_id", "left")
        .withColumns(derived_columns)
        .fillna({"doc_id": 0, "good": False, "toxic": False})
    )


def _compute_counter_deltas(doc_masks: DataFrame) -> DataFrame:
    """Return the counter increments and retractions for each micro-batch."""
    preaggregated = doc_masks.mapInPandas(
        lambda batches: map(_preaggregate_locally, batches), doc_masks.schema
    )
    return preaggregated.groupBy("key").applyInPandasWithState(
        _update_dedup_state,
        _COUNTER_DELTA_SCHEMA,
        "holders binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )


def _preaggregate_locally(rows: pd.DataFrame) -> pd.DataFrame:
    """Keep each text's minimum-id candidates and sum the other rows per counter, under an arbitrary state key."""
    is_duplicate = _is_duplicate(rows[rows.contends]).reindex(
        rows.index, fill_value=False
    )
    rows = rows.assign(
        mask=rows["mask"] | is_duplicate * _DUPLICATE_BIT,
        contends=rows.contends & ~is_duplicate,
    )
    rows.loc[~rows.contends, ["digest", "doc_id"]] = b"", 0
    groups = rows.groupby(
        [*_DEDUP_STATE_COLUMNS, "contends"], as_index=False, sort=False
    )
    return groups.agg(key=("key", "first"), documents=("documents", "sum"))


def _update_dedup_state(
    _key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Count incoming rows, then reclassify stored or new rows as duplicates if a smaller id has the same text."""
    delta_columns = [*_COUNTER_KEYS, "documents"]
    state_columns = [*_DEDUP_STATE_COLUMNS, "documents"]
    canonical = (
        pa.ipc.deserialize_pandas(state.get[0], use_threads=False)
        if state.exists
        else None
    )
    for rows in arrivals:
        candidates = pd.concat(
            [canonical, rows.loc[rows.contends, state_columns]], ignore_index=True
        )
        is_duplicate = _is_duplicate(candidates)
        canonical = candidates[~is_duplicate]
        superseded = candidates.loc[is_duplicate, delta_columns]
        canonical = canonical.groupby(
            _DEDUP_STATE_COLUMNS, as_index=False, sort=False
        ).sum()
        retractions = superseded.assign(documents=-superseded.documents)
        duplicates = superseded.assign(mask=superseded["mask"] | _DUPLICATE_BIT)
        yield pd.concat(
            [rows[delta_columns], retractions, duplicates], ignore_index=True
        )
    state.update(
        (
            pa.ipc.serialize_pandas(
                canonical, nthreads=1, preserve_index=False
            ).to_pybytes(),
        )
    )


def _is_duplicate(candidates: pd.DataFrame) -> pd.Series:
    return candidates.doc_id > candidates.groupby(
        "digest", sort=False
    ).doc_id.transform("min")


def _process_available_files(
    deltas: DataFrame, changelog: LoadTable, checkpoint: str, corpus_bytes: int
) -> None:
    """Process all pending files. Appends are idempotent, so a replayed micro-batch is logged only once.

    State is stored in RocksDB on the executors' disks, unless its preallocated space would exceed the corpus size.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # State is updated only when a batch is evaluated, so materialize it even if it has already been logged.
        changelog.append(materialize(_sum_counter_deltas(batch)), batch_id)

    writer = (
        deltas.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
    )
    conf = deltas.sparkSession.conf
    original_provider = conf.get(_STATE_STORE_PROVIDER_KEY)
    if corpus_bytes >= _RESERVED_DISK_BYTES * int(
        conf.get("spark.sql.shuffle.partitions")
    ):
        conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        query = writer.start(checkpointLocation=checkpoint)
    finally:
        conf.set(_STATE_STORE_PROVIDER_KEY, original_provider)
    query.awaitTermination()


def _sum_counter_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(*_COUNTER_KEYS).agg(F.sum("documents").alias("documents"))


def _compute_audit_metrics(counters: DataFrame, filter_codes: list[str]) -> DataFrame:
    """Compute the metrics for every filter ordering and step from each part's counters (at most four per mask)."""
    filter_bits = {
        code: _DUPLICATE_BIT << position for position, code in enumerate(filter_codes)
    }
    steps = [
        {
            "filter_order": "".join(order),
            "step": i + 1,
            "own": filter_bits[code],
            "earlier": sum(map(filter_bits.get, order[:i])),
        }
        for order in permutations(sorted(filter_codes))
        for i, code in enumerate(order)
    ]
    fails_current = "c.mask & own != 0"
    fails_earlier = "c.mask & earlier != 0"
    is_removed = f"{fails_current} AND NOT {fails_earlier}"
    weights = {
        "kept": f"int(NOT ({fails_current} OR {fails_earlier}))",
        "removed": f"int({is_removed})",
        "redundant": f"int({fails_current} AND {fails_earlier})",
        "unique_fails": "int(c.mask = own)",
        "good_lost": f"int({is_removed} AND c.good)",
        "toxic_lost": f"int({is_removed} AND c.toxic)",
        # Among the filters a document fails, each comes first in the same number of orderings.
        "shapley": f"if({fails_current}, {factorial(len(filter_codes))} div bit_count(c.mask), 0)",
    }
    counters_by_part = counters.groupBy("part").agg(
        collect_list(struct(*counters.drop("part").columns)).alias("counters")
    )
    exploded_steps = inline(
        collection_literal(
            steps, "array<struct<filter_order:string, step:int, own:int, earlier:int>>"
        )
    )
    metric_exprs = (
        f"aggregate(counters, 0L, (n, c) -> n + c.documents * {w}) AS {name}"
        for name, w in weights.items()
    )
    return counters_by_part.select("*", exploded_steps).selectExpr(
        "part", "filter_order", "step", *metric_exprs
    )
