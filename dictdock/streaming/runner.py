"""Run streaming jobs on live inboxes or static tables.

A job takes its input streams and an output folder, processes all available data and stops. On restart, it resumes
from ``<output>/checkpoint``. No job sets a watermark, because late deliveries must never be dropped. Results are
independent of read order, batch sizes and restarts.

Tables are read in place by Spark's file source. Inboxes are streamed through a *manifest* of file metadata.
Only the manifest is persisted, and each micro-batch fetches the files listed in its part of it.
In both cases, micro-batches and their tasks are sized by bytes.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from dictdock.operators.skew import repartition_by_weight, repartition_for_parallelism
from dictdock.settings import setting
from dictdock.sinks.stores import UpsertTable
from dictdock.sources.folders import (
    fetch_cost,
    list_inbox,
    with_file_location,
    repartition_by_size,
    with_content,
)
from dictdock.sources.tables import TABLE_SCHEMAS, read_table, table_path
from dictdock.storage import exists, qualify_path
from dictdock.workspace import resolve_output_folder, run_concurrently

_BATCH_BYTES_PER_CORE = 256 << 20


def batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch byte limit per source. Files are read whole, so a single file may exceed it."""
    return int(
        setting("batchBytes")
        or _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream a landing table's Parquet files in size-limited batches as they are added to ``folder``."""
    return _build_stream_reader(spark, name).parquet(folder)


def stream_inbox(
    spark: SparkSession, folder: str, id_column: str, output: str
) -> DataFrame:
    """Stream an inbox, appending new or changed files (even empty ones) to the manifest at ``<output>/arrivals``."""
    listing = list_inbox(spark, folder, id_column)
    manifest_uri = qualify_path(spark, f"{output}/arrivals")
    known_files = (
        spark.read.schema(listing.schema).parquet(manifest_uri)
        if exists(manifest_uri)
        else listing.limit(0)
    )
    new_files = listing.join(known_files, id_column, "left_anti")
    # Each manifest file becomes one micro-batch.
    repartition_by_weight(
        new_files, "path", fetch_cost("size"), batch_bytes(spark)
    ).write.parquet(manifest_uri, "append")
    # Pass the schema as DDL to strip this listing's size metadata, which may not hold for earlier entries.
    manifest = (
        spark.readStream.schema(new_files.schema.toDDL())
        .option("maxFilesPerTrigger", 1)
        .parquet(manifest_uri)
    )
    return with_content(
        with_file_location(repartition_for_parallelism(manifest, "path"), folder)
    )


def process_available_batches(
    stream: DataFrame, output: str, handler: Callable[[DataFrame, int], None]
) -> None:
    """Pass each available micro-batch to ``handler``, which must be idempotent because the last may be retried."""

    def handle_inbox_batch(batch: DataFrame, batch_id: int) -> None:
        handler(with_content(repartition_by_size(batch)), batch_id)

    if "uri" in stream.columns:
        # Spark cannot prune across the foreachBatch boundary, so fetch inbox file content inside the handler.
        writer = _build_stream_writer(
            stream.drop("content", "large"), output, handle_inbox_batch
        )
    else:
        writer = _build_stream_writer(stream, output, handler)
    writer.start().awaitTermination()


def upsert_streaming_totals(totals: DataFrame, output: str, table: UpsertTable) -> None:
    """Run a streaming aggregation over the available data and upsert the updated groups into ``table``."""
    writer = _build_stream_writer(
        totals, output, lambda updates, _batch_id: table.upsert(updates)
    )
    writer.outputMode("update").start().awaitTermination()


def replay(
    spark: SparkSession,
    data_dir: str,
    tables: Mapping[str, Sequence[str]],
    job: Callable[..., DataFrame],
    output: str | None,
) -> DataFrame:
    """Run a streaming job over the selected columns of landing tables, writing to a new ``output`` folder.

    Regardless of table size, the job first processes about half of the rows, split by ID, then stops and restarts
    for the rest. Returns the job's final result.
    """
    output = resolve_output_folder(spark, "stream", output)
    if exists(f"{output}/checkpoint"):
        raise FileExistsError(
            f"{output} holds the progress of another stream, which a replay would count again"
        )
    median_ids = run_concurrently(
        spark,
        (
            partial(_approx_median_id, read_table(spark, data_dir, name))
            for name in tables
        ),
    )
    for arrived in (1, 2):
        streams = (
            _stream_table_halves(spark, data_dir, name, median_id, arrived).select(
                *columns
            )
            for (name, columns), median_id in zip(tables.items(), median_ids)
        )
        result = job(*streams, output=output)
    return result


def _stream_table_halves(
    spark: SparkSession, data_dir: str, name: str, middle: int, arrived: int
) -> DataFrame:
    """Stream the first ``arrived`` halves (1 or 2) of a landing table. The first half has the IDs up to ``middle``.

    Spark tracks progress per source and file, so each half is a separate source that matches no files until it is
    enabled. Its ID predicate is pushed down to the scan, which skips row groups containing only the other half's IDs.
    """
    # A table may be a single file, which a streaming source accepts only through a glob pattern.
    path = table_path(data_dir, f"{{{name}}}")
    first_source, second_source = (
        _build_stream_reader(spark, name).parquet(
            path, pathGlobFilter="*" if half < arrived else "/"
        )
        for half in (0, 1)
    )
    row_id = col(first_source.columns[0])
    return first_source.where(row_id <= middle).unionByName(
        second_source.where((row_id > middle) | row_id.isNull())
    )


def _approx_median_id(table: DataFrame) -> int:
    """Return the approximate median of a landing table's ID column, which is its first column."""
    return table.agg(percentile_approx(table.columns[0], 0.5, 100)).first()[0] or 0


def _build_stream_reader(spark: SparkSession, name: str) -> DataStreamReader:
    return spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes(spark)
    )


def _build_stream_writer(
    stream: DataFrame, output: str, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", f"{output}/checkpoint")
    return writer.foreachBatch(handler).trigger(availableNow=True)
