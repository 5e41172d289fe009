"""Read folders of delivered files into DataFrames shaped like the landing tables.

A folder is listed once, and jobs filter that listing by name, arrival time or what earlier runs have processed. Content
is fetched last, only for the remaining rows, and only if the query uses it.
"""

from collections.abc import Iterator, Sequence

from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    greatest,
    lit,
    regexp_extract,
    shiftrightunsigned,
    timestamp_micros,
    when,
    xxhash64,
)

from dictdock.functions.names import last_segment
from dictdock.operators.skew import repartition_by_weight, repartition_for_parallelism
from dictdock.sources import large
from dictdock.sources.expand import expand, map_per_file
from dictdock.sources.large import LARGE_FILE_SCHEMA, compute_file_stats
from dictdock.storage import resolve_filesystem, open_file, qualify_path
from dictdock.workspace import (
    STAGED_SIZE_COLUMN,
    materialize,
    run_with_observation,
    with_max_size_metadata,
)

TASK_BYTES = 128 << 20
MAX_FILES_PER_TASK = 2048

_ENTRY_SCHEMA = "path string, is_file boolean, modified_micros bigint, size bigint"
_CONTENT_SCHEMA = f"content binary, large {LARGE_FILE_SCHEMA}"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List ``folder`` once on the executors, returning each file's relative ``path``, ``modified_micros`` and ``size``.

    The listing is recursive. Unlike Spark's file sources, it includes empty and hidden files, which also need a
    processing outcome.
    """
    uri = qualify_path(spark, folder)

    def list_entries(path: str, recursive: bool) -> Iterator[tuple]:
        filesystem, root = resolve_filesystem(uri)
        for info in filesystem.get_file_info(
            FileSelector(f"{root}/{path}".rstrip("/"), recursive=recursive)
        ):
            yield info.path[len(root) + 1 :], info.is_file, (
                info.mtime_ns or 0
            ) // 1000, info.size

    def walk(path: str, is_file: bool, *metadata: int) -> Iterator[tuple]:
        yield from [(path, is_file, *metadata)] if is_file else list_entries(path, True)

    seed = spark.range(0, 1, 1, 1).select(
        lit("").alias("path"), lit(False).alias("recursive")
    )
    top_level = expand(seed, list_entries, seed.columns, _ENTRY_SCHEMA, keep=[])
    entries = expand(
        repartition_for_parallelism(top_level, "path"),
        walk,
        top_level.columns,
        _ENTRY_SCHEMA,
        keep=[],
    )
    return with_max_size_metadata(
        *run_with_observation(
            entries.where("is_file").drop("is_file"), materialize, F.max("size")
        ),
        "size",
    )


def read_files(
    paths: DataFrame, folder: str, keep: Sequence[str], row_bytes: int | None = None
) -> DataFrame:
    """Read the file at each row's ``path``, relative to ``folder``, into ``content``.

    Files of ``row_bytes`` or more stay in storage and are returned as ``large`` references. If there is a ``size``
    column, the rows are balanced with ``repartition_by_size``.
    """
    uri, row_bytes = (
        qualify_path(paths.sparkSession, folder),
        row_bytes or large.LARGE_FILE_BYTES,
    )
    repartitioned = (
        repartition_by_size(paths, "path", "size")
        if "size" in paths.columns
        else repartition_for_parallelism(paths, "path")
    )
    return expand(
        repartitioned,
        lambda path: [_fetch(f"{uri}/{path}", None, row_bytes)],
        ["path"],
        _CONTENT_SCHEMA,
        keep,
    )


def fetch_cost(size: str) -> Column:
    """Estimate a file's read cost in bytes. A minimum open cost, even for empty files, caps the files per task."""
    return greatest(size, lit(TASK_BYTES // MAX_FILES_PER_TASK))


def repartition_by_size(
    listed: DataFrame, name: str = "uri", size: str = STAGED_SIZE_COLUMN
) -> DataFrame:
    """Balance unread files across all cores, with at most ``TASK_BYTES`` per task, excluding its last file."""
    parallelism = listed.sparkSession.sparkContext.defaultParallelism
    return repartition_by_weight(
        listed, name, fetch_cost(size), TASK_BYTES, parallelism
    )


def list_inbox(spark: SparkSession, folder: str, id_column: str) -> DataFrame:
    """List inbox files with an id, ``sender_id``, ``file_name``, ``arrived_at``, ``path`` and ``size``.

    The sender id is the name of the top-level folder if numeric, and 0 otherwise. The arrival time is the file's
    modification time, and the id is a hash of that time and the path.
    """
    sender_id = regexp_extract("path", r"\A([0-9]+)/", 1).try_cast("bigint")
    return list_files(spark, folder).select(
        shiftrightunsigned(xxhash64("path", expr("modified_micros div 1000")), 1).alias(
            id_column
        ),
        coalesce(sender_id, lit(0)).alias("sender_id"),
        last_segment("path").alias("file_name"),
        timestamp_micros("modified_micros").alias("arrived_at"),
        "path",
        "size",
    )


def with_file_location(entries: DataFrame, folder: str) -> DataFrame:
    """Convert rows with a ``size`` and a ``path`` relative to ``folder`` into *listed* files with a full ``uri``."""
    uri = concat(lit(f"{qualify_path(entries.sparkSession, folder)}/"), "path")
    return entries.withColumn("path", uri).withColumnsRenamed(
        {"path": "uri", "size": STAGED_SIZE_COLUMN}
    )


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List an inbox of ZIP files for any operator that takes ``packages``. Files are only read when extracted."""
    return with_file_location(list_inbox(spark, folder, "delivery_id"), folder)


def with_content(listed: DataFrame, wanted: Column | None = None) -> DataFrame:
    """Add ``content`` and ``large`` to listed files. If ``wanted`` is given, rows that do not match it get nulls.

    Both are column expressions, so filters on other columns run first, and nothing is fetched if they are unused.
    """
    uri = col("uri") if wanted is None else when(wanted, col("uri"))
    row_bytes = large.LARGE_FILE_BYTES
    fetched = map_per_file(
        lambda files: (_fetch(*file, row_bytes) for file in files),
        _CONTENT_SCHEMA,
        uri,
        col(STAGED_SIZE_COLUMN),
    )
    return listed.withColumn("fetched", fetched).select(*listed.columns, "fetched.*")


def read_inbox(
    spark: SparkSession, folder: str, id_column: str, wanted: Column | None = None
) -> DataFrame:
    """Read inbox files of any size via ``list_inbox`` and ``with_content``, like ``xml_files`` or ``dbf_files``."""
    return with_content(
        repartition_by_size(
            with_file_location(list_inbox(spark, folder, id_column), folder)
        ),
        wanted,
    )


def _fetch(
    uri: str | None, listed_size: int | None, row_bytes: int
) -> tuple[bytes | None, dict | None]:
    """Read a file as either inline ``content`` or a ``large`` reference.

    Query plans rely on the listed size, so it determines which is returned even if the file has changed since.
    """
    if uri is None:
        return None, None
    with open_file(uri) as file:
        size = file.size() if listed_size is None else listed_size
        return (
            (file.read(), None)
            if size < row_bytes
            else (None, compute_file_stats(file) | {"uri": uri})
        )
