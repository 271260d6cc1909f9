"""Batch conversions between Spark, Arrow and numpy, zero-copy where possible."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[Any]

_ROWS_PER_OUTPUT_BATCH = 2048
_BYTES_PER_OUTPUT_BATCH = 16 << 20


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's non-empty batches. It must yield columns in `schema` order."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)


def rows_to_column_batches(rows: Iterable[Sequence[Any]]) -> Iterator[Columns]:
    """Buffer rows into columnar batches, flushing at the row or byte limit."""
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += sum(len(value) for value in row if isinstance(value, bytes))
        if len(buffer) == _ROWS_PER_OUTPUT_BATCH or n_bytes >= _BYTES_PER_OUTPUT_BATCH:
            yield list(zip(*buffer))
            buffer, n_bytes = [], 0
    if buffer:
        yield list(zip(*buffer))


def split_by_column(
    batches: Batches, column: str
) -> Iterator[tuple[Any, pa.RecordBatch]]:
    """Split each batch by a low-cardinality column, such as one that determines array shapes."""
    for batch in batches:
        values = batch[column].unique()
        for value in values:
            group = (
                batch
                if len(values) == 1
                else batch.filter(pc.equal(batch[column], value))
            )
            yield value.as_py(), group


def split_runs(batches: Batches, column: str) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split each batch into zero-copy slices, one per run of equal values in an integer column."""
    for batch in batches:
        values = batch[column].to_numpy()
        boundaries = np.flatnonzero(np.diff(values)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield int(values[start]), batch.slice(start, end - start)


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length numeric lists to a float64 matrix with one row per list."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * n_cols
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary column's concatenated bytes and zero-based value offsets."""
    _, offset_buffer, data = values.buffers()
    offset_type = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    offsets = np.frombuffer(offset_buffer, offset_type, values.offset + len(values) + 1)
    offsets = offsets[values.offset :]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def unflatten_binary(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets; the inverse of `flatten_binary`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
