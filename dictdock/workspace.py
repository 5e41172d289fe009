"""Checkpoint, stage and cache intermediate results so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit

from dictdock.storage import qualify_path, temporary_folder

MAX_CONCURRENT_JOBS = 8
STAGED_SIZE_COLUMN = "content_bytes"

# Keep row groups small: rows may contain whole files, and Spark reads up to a full row group into memory at once.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, from ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="dictdock-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return qualify_path(spark, folder)


def resolve_output_folder(
    spark: SparkSession, prefix: str, output: str | None = None
) -> str:
    """Return the qualified URI of ``output``, defaulting to a unique path under the shared folder."""
    return (
        qualify_path(spark, output)
        if output
        else f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating their lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_through(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Unlike a checkpoint, this gives the planner accurate sizes."""
    rows.write.options(**SMALL_ROW_GROUP_OPTIONS).partitionBy(*partition_by).parquet(
        path
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_with_observation[T](
    rows: DataFrame, action: Callable[[DataFrame], T], metric: Column
) -> tuple[T, int]:
    """Run an action on ``rows`` and return its result and the observed ``metric`` (0 if null), with no extra job."""
    observation = Observation()
    result = action(rows.observe(observation, metric.alias("figure")))
    return result, observation.get["figure"] or 0


def with_max_size_metadata(
    files: DataFrame, max_size: int, column: str = STAGED_SIZE_COLUMN
) -> DataFrame:
    """Record the upper bound ``max_size`` in a file size column's metadata, which survives filters and joins."""
    return files.withMetadata(column, {"largest": max_size})


@contextmanager
def staged(rows: DataFrame, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Stage ``rows`` as a temporary table in the shared folder, so that each action reads only the data it needs.

    Files are staged with their size, and the maximum is observed during the write. Readers can then tell whether any
    file must be split across tasks without running a job or reading content.
    """
    if "content" in rows.columns and STAGED_SIZE_COLUMN not in rows.columns:
        large_file_size = col("large.size") if "large" in rows.columns else lit(None)
        rows = rows.withColumn(
            STAGED_SIZE_COLUMN, coalesce(length("content"), large_file_size)
        )
    with temporary_folder(get_shared_folder(rows.sparkSession)) as folder:
        write = partial(write_through, path=f"{folder}/rows", partition_by=partition_by)
        yield (
            with_max_size_metadata(
                *run_with_observation(rows, write, F.max(STAGED_SIZE_COLUMN))
            )
            if STAGED_SIZE_COLUMN in rows.columns
            else write(rows)
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def collect_metadata(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect planning metadata, such as column lists. Raises ValueError above ``max_rows`` instead of truncating."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise ValueError(
            f"More than {max_rows} {description}; raise the schemaBytes setting."
        )
    return collected
