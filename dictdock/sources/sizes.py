"""Improve parallelism for tables with few input splits and for skew caused by large files."""

from collections.abc import Callable, Sequence
from urllib.parse import unquote

import pyarrow.parquet as pq
from pyarrow import ArrowException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    greatest,
    length,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    transform,
)

from dictdock.functions.columns import let
from dictdock.operators.skew import repartition_for_parallelism
from dictdock.sources import large
from dictdock.storage import open_file
from dictdock.workspace import STAGED_SIZE_COLUMN, with_max_size_metadata

RECORDS_PER_SLICE = 2000

# Spark assigns at least 4 MiB of Parquet to a scan task, but parsing is expensive enough to justify a task per 128 KiB.
_MIN_SCAN_BYTES = 4 << 20
_SMALLEST_TASK_BYTES = 128 << 10
_MAX_INSPECTED_FILES = 32


def repartition_small_table(rows: DataFrame) -> DataFrame:
    """Repartition a table that has too few input splits. A table with many files is never shuffled."""
    num_partitions = get_target_partition_count(rows)
    return rows.repartition(num_partitions) if num_partitions else rows


def get_target_partition_count(rows: DataFrame) -> int:
    """Return the partition count for ``repartition_small_table``, or 0 to skip repartitioning."""
    footers = _read_input_footers(rows)
    num_splits = sum(
        min(footer.num_row_groups, size // _MIN_SCAN_BYTES + 1)
        for size, footer in footers
    )
    max_partitions = sum(size for size, _ in footers) // _SMALLEST_TASK_BYTES
    num_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism, max_partitions
    )
    return num_partitions if num_partitions >= 2 * num_splits > 0 else 0


def read_by_file_size(
    files: DataFrame, read: Callable[[DataFrame, bool], DataFrame]
) -> DataFrame:
    """Return the union of ``read(small_files, False)`` and ``read(large_files, True)``.

    Each file is classified by its own size. Scanning the input twice is much cheaper than shuffling all of it for a few
    large files, and the second scan is skipped when column metadata or Parquet footers rule out large files.
    """
    threshold = large.LARGE_FILE_BYTES
    if STAGED_SIZE_COLUMN in files.columns:
        if files.schema[STAGED_SIZE_COLUMN].metadata.get("smallest", 0) >= threshold:
            return read(files, True)
        may_have_large = may_have_large_file(files)
    elif "large" in files.columns:
        files = files.withColumn(STAGED_SIZE_COLUMN, large.size_bytes())
        may_have_large = True
    else:
        files, may_have_large = files.withColumn(
            STAGED_SIZE_COLUMN, length("content")
        ), _row_groups_may_have_large_file(files)
    is_large = col(STAGED_SIZE_COLUMN) >= threshold
    small_files = with_max_size_metadata(files.drop("large"), threshold - 1)
    if not may_have_large:
        return read(small_files, False)
    large_files = files.where(is_large).withMetadata(
        STAGED_SIZE_COLUMN, {"smallest": threshold}
    )
    return read(small_files.where(~coalesce(is_large, lit(False))), False).unionByName(
        read(large_files, True)
    )


def may_have_large_file(files: DataFrame) -> bool:
    """Return whether staged or listed files may include a large file, based on the size column's metadata."""
    return (
        files.schema[STAGED_SIZE_COLUMN].metadata.get("largest", large.LARGE_FILE_BYTES)
        >= large.LARGE_FILE_BYTES
    )


def explode_records(
    files: DataFrame,
    records: Column,
    keep: Sequence[str],
    keep_empty: bool = False,
    spread: bool | None = None,
) -> DataFrame:
    """Explode each file's array of undecoded ``records`` into rows with ``row_index`` and ``record``.

    With ``spread``, records are repartitioned across the cluster in slices. By default, only large files are.
    """
    if spread is None:
        return read_by_file_size(
            files,
            lambda df, is_large: explode_records(
                df, records, keep, keep_empty, is_large
            ),
        )
    explode = posexplode_outer if keep_empty else posexplode
    row_index = col("row_index").cast("bigint")
    if spread:
        sliced = files.select(
            *keep,
            posexplode_outer(let(records, _slice_records)).alias("slice", "records")
        )
        files, records, keep = (
            repartition_for_parallelism(sliced),
            col("records"),
            sliced.columns[:-1],
        )
        row_index += col("slice") * RECORDS_PER_SLICE
    exploded = files.select(*keep, explode(records).alias("row_index", "record"))
    return exploded.withColumn("row_index", row_index).drop("slice")


def _slice_records(records: Column) -> Column:
    starts = sequence(
        lit(1), greatest(array_size(records), lit(1)), lit(RECORDS_PER_SLICE)
    )
    return transform(starts, lambda start: F.slice(records, start, RECORDS_PER_SLICE))


def _row_groups_may_have_large_file(files: DataFrame) -> bool:
    """Return False only if every row group was inspected and is below the large-file threshold."""
    row_groups = [
        footer.row_group(i)
        for _, footer in _read_input_footers(files)
        for i in range(footer.num_row_groups)
    ]
    return not row_groups or any(
        group.total_byte_size >= large.LARGE_FILE_BYTES for group in row_groups
    )


def _read_input_footers(rows: DataFrame) -> list[tuple[int, pq.FileMetaData]]:
    """Return each input file's size and footer, or an empty list if there are too many files or any is not Parquet."""
    uris = rows.inputFiles()
    if len(uris) > _MAX_INSPECTED_FILES or not all(
        uri.endswith(".parquet") for uri in uris
    ):
        return []
    footers = []
    try:
        for uri in uris:
            with open_file(unquote(uri)) as file:
                footers.append((file.size(), pq.read_metadata(file)))
    except (ArrowException, OSError):
        # Footers are only used to optimize the plan, and some storage systems are only accessible through Spark.
        return []
    return footers
