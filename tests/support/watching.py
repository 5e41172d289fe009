"""Test instrumentation for tracking bytes read by tasks, Arrow batch sizes and Spark job counts."""

from collections import Counter
from contextlib import contextmanager
from functools import wraps
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import functions as F

from dictdock import storage
from dictdock.sources import folders, large


def track_bytes_read(monkeypatch, log_path: Path):
    """Log every task's file reads. Returns a function that reports the bytes read per file since its last call."""
    open_file, seen_lines = storage.open_file, []

    class TrackedFile:
        def __init__(self, uri):
            self.uri, self.file = uri, open_file(uri)

        def __getattr__(self, name):
            return getattr(self.file, name)

        def __enter__(self):
            return self

        def __exit__(self, *_exc_info):
            self.file.close()

        def read(self, size=None):
            return self.logged(self.file.read(size))

        def read_at(self, size, offset):
            return self.logged(self.file.read_at(size, offset))

        def logged(self, data):
            with log_path.open("a") as log_file:
                log_file.write(f"{len(data)} {self.uri.partition('/in/')[2]}\n")
            return data

    def get_bytes_read() -> dict[str, int]:
        totals = Counter()
        new_lines = log_path.read_text().splitlines()[len(seen_lines) :]
        seen_lines.extend(new_lines)
        for size, _, name in (line.partition(" ") for line in new_lines):
            totals[name] += int(size)
        return dict(totals)

    log_path.touch()
    for module in (folders, large):
        monkeypatch.setattr(module, "open_file", TrackedFile)
    return get_bytes_read


def track_batch_sizes(spark, monkeypatch, log_path: Path):
    """Reset the batch size limit to Spark's default and log the size of every Arrow batch entering or leaving Python.

    Returns a function that reports the largest batch size in bytes.
    """
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow
    arrow_udf = F.arrow_udf

    def log_size(data):
        if not isinstance(data, (pa.Array, pa.RecordBatch)):
            return map(log_size, data)
        with log_path.open("a") as log_file:
            log_file.write(f"{data.nbytes}\n")
        return data

    def instrument(func):
        return wraps(func)(lambda *args: log_size(func(*map(log_size, args))))

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    monkeypatch.setattr(
        df_class,
        "mapInArrow",
        lambda df, func, schema: map_in_arrow(df, instrument(func), schema),
    )
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda func: arrow_udf(return_type)(instrument(func)),
    )
    return lambda: max(map(int, log_path.read_text().split()))


@contextmanager
def counted_jobs(spark):
    """Yield a function that returns the number of Spark jobs started so far in the ``with`` block."""
    sc, job_group_id = spark.sparkContext, uuid4().hex

    def count_jobs() -> int:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(job_group_id))

    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield count_jobs
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
