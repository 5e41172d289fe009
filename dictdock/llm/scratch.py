"""Temporary tables for a job's intermediate results, stored in the shared folder to survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from dictdock.storage import temporary_folder
from dictdock.workspace import get_shared_folder, write_through

type Keep = Callable[[DataFrame], DataFrame]

_SETTINGS = {
    # Shuffle files are no longer needed once an intermediate result has been written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Text is processed in smaller slices anyway, and each batch is held in both the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Keep]:
    """Yield a checkpoint function that writes a DataFrame and reads it back. The tables are deleted on exit.

    Also temporarily overrides two session settings to reduce disk and memory usage without affecting results.
    """
    table_ids = count()
    with ExitStack() as stack:
        for name, value in _SETTINGS.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        folder = stack.enter_context(temporary_folder(get_shared_folder(spark)))
        yield lambda df: write_through(df, f"{folder}/{next(table_ids)}")
