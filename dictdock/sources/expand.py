"""Helpers for applying Python functions to file rows in size-bounded Arrow batches."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_ROWS = 8192

# A task runs one worker per Python operator, and each worker holds several copies of a batch: the Arrow input, the
# Python objects and the Arrow output.
BATCH_BYTES = 2 << 20

_MAX_PYTHON_LIST_ITEMS = 1024
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the Arrow batches that Spark sends to Python at ``BATCH_BYTES``, excluding each batch's last row.

    The setting is session-scoped and read at execution time, so it stays in effect for the rest of the session that
    ``df`` belongs to. An existing lower limit is left unchanged.
    """
    spark = df.sparkSession
    number, unit = re.fullmatch(
        r"(\d+)([kmg]?)b?", spark.conf.get(_ARROW_BATCH_BYTES_CONF).strip().lower()
    ).groups()
    if int(number) << {"": 0, "k": 10, "m": 20, "g": 30}[unit] > BATCH_BYTES:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    return df


def _release_memory_between_batches[T](batches: Iterable[T]) -> Iterator[T]:
    """Yield ``batches``, releasing unused memory to the OS after each one.

    Spark reuses workers across tasks and operators. Their allocators would otherwise retain the memory used for the
    largest file, so in a long job every worker would end up holding that peak amount.
    """
    for batch in batches:
        yield batch
        # Python's own buffers are on the system heap. Arrow only releases the current pool, so activate each in turn.
        for pool in (pa.system_memory_pool(), pa.default_memory_pool()):
            pa.set_memory_pool(pool)
            pool.release_unused()


def expand(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    result_schema: StructType | str,
    keep: Sequence[str],
) -> DataFrame:
    """Flat-map each row to the tuples from ``func(*input_cols)``, passing through its ``keep`` columns.

    Spark cannot prune columns across a Python operator, so only ``input_cols`` and ``keep`` are sent. A result
    column named ``content`` counts towards the batch size, since it may be much larger than the input. A value in a
    result column named ``large`` flushes the batch immediately.
    """
    schema = (
        StructType.fromDDL(result_schema)
        if isinstance(result_schema, str)
        else result_schema
    )
    arrow_fields = list(to_arrow_schema(schema))
    content_idx, large_idx = (
        schema.names.index(name) if name in schema.names else None
        for name in ("content", "large")
    )
    keep, input_cols = list(keep), list(input_cols)
    output_cols = keep + schema.names

    def build_batch(
        batch: pa.RecordBatch, row_indices: list[int], results: list[tuple]
    ) -> pa.RecordBatch:
        passthrough_arrays = [
            batch[name].take(pa.array(row_indices, pa.int32())) for name in keep
        ]
        result_arrays = [
            pa.array(values, field.type)
            for values, field in zip(zip(*results), arrow_fields)
        ]
        return pa.RecordBatch.from_arrays(
            passthrough_arrays + result_arrays, output_cols
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _release_memory_between_batches(batches):
            row_indices, results, size = [], [], 0
            for row_idx, values in enumerate(
                zip(*(batch[name] for name in input_cols))
            ):
                for result in func(*(value.as_py() for value in values)):
                    row_indices.append(row_idx)
                    results.append(result)
                    if content_idx is not None:
                        size += len(result[content_idx] or b"")
                    if (
                        len(results) >= BATCH_ROWS
                        or size >= BATCH_BYTES
                        or (large_idx is not None and result[large_idx])
                    ):
                        yield build_batch(batch, row_indices, results)
                        row_indices, results, size = [], [], 0
            if results:
                yield build_batch(batch, row_indices, results)

    input_df = limit_arrow_batch_size(df).select(*dict.fromkeys(keep + input_cols))
    return input_df.mapInArrow(
        process_batches,
        StructType([input_df.schema[name] for name in keep] + schema.fields),
    )


def collect_array(
    items: Iterable[tuple], item_type: pa.DataType
) -> list | pa.ChunkedArray:
    """Build an array for a ``map_per_file`` result, converting long arrays to Arrow in chunks to save memory."""
    chunks = batched(items, _MAX_PYTHON_LIST_ITEMS)
    first_chunk = next(chunks, ())
    if len(first_chunk) < _MAX_PYTHON_LIST_ITEMS:
        return list(first_chunk)
    return pa.chunked_array(
        [pa.array(chunk, item_type) for chunk in chain([first_chunk], chunks)]
    )


def map_per_file(
    func: Callable[[Iterator[list]], Iterable[tuple]],
    result_schema: str,
    *input_cols: Column,
    in_order: bool = False,
) -> Column:
    """Apply ``func`` to an iterator of a task's ``input_cols`` values, returning one ``result_schema`` struct per row.

    Unlike ``expand``, this is a column expression, so Spark can push filters below it and prune it if unused. Set
    ``in_order`` when a result may depend on earlier rows; it prevents filter pushdown. Apply ``limit_arrow_batch_size``
    to inputs that hold file content. Each array element in a result counts as a row towards the batch limit.
    """
    schema = StructType.fromDDL(result_schema)
    arrow_type = pa.struct(list(to_arrow_schema(schema)))

    @arrow_udf(schema)
    def process_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        results, row_count, size = [], 0, 0

        def track_size(values: Sequence) -> Sequence:
            nonlocal size
            size += sum(len(value) for value in values if isinstance(value, bytes))
            return values

        rows = (
            row
            for batch in _release_memory_between_batches(batches)
            for row in zip(*batch.flatten())
        )
        for result in func(
            track_size([value.as_py() for value in row]) for row in rows
        ):
            results.append(track_size(result))
            row_count += 1 + sum(
                len(value)
                for value in result
                if isinstance(value, (list, pa.ChunkedArray))
            )
            if row_count >= BATCH_ROWS or size >= BATCH_BYTES:
                yield pa.array(results, arrow_type)
                results, row_count, size = [], 0, 0
        if results:
            yield pa.array(results, arrow_type)

    input_struct = struct(*(col.alias(f"_{i}") for i, col in enumerate(input_cols)))
    return (process_files.asNondeterministic() if in_order else process_files)(
        input_struct
    )
