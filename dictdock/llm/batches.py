"""Run vectorized functions over text in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dictdock.llm.arrays import counts_to_offsets

SLICE_BYTES = 1 << 20

type Annotator = Callable[[pa.RecordBatch], dict]


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so each slice has at most ``max_bytes`` of ``text``, excluding its last row."""
    for batch in batches:
        if batch.num_rows:
            slice_ids = (
                counts_to_offsets(
                    pc.binary_length(batch["text"]).fill_null(0).to_numpy()
                )[:-1]
                // max_bytes
            )
            offsets = [0, *np.flatnonzero(np.diff(slice_ids)) + 1, batch.num_rows]
            yield from (
                batch.slice(start, end - start) for start, end in pairwise(offsets)
            )


def annotate(
    docs: DataFrame,
    make_annotator: Callable[[], Annotator],
    columns: str,
    *inputs: Column,
) -> DataFrame:
    """Add ``columns`` (a DDL schema) to ``docs`` without a shuffle, replacing existing columns with the same names.

    Each task calls ``make_annotator`` at most once. The annotator receives batch slices containing ``text`` (with nulls
    replaced by empty strings) and the other ``inputs``, and returns one array or list per output column.
    """
    schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def annotations(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        annotator = None
        for batch in slice_text_batches(map(pa.RecordBatch.from_struct_array, batches)):
            annotator = annotator or make_annotator()
            yield pa.RecordBatch.from_pydict(
                annotator(batch), arrow_schema
            ).to_struct_array()

    result = annotations(struct(text_or_empty().alias("text"), *inputs))
    return docs.withColumns({name: result[name] for name in schema.names})


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and row offsets. Unsigned hashes are reinterpreted as signed longs for Spark."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(column).to_numpy()
