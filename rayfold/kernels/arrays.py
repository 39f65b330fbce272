"""Helpers for converting between Arrow and NumPy and for batching data into bounded chunks."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa

T = TypeVar("T")


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix. Null elements become NaN."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def chunk_by_cost(
    items: Iterable[T], cost_fn: Callable[[T], int], budget: int
) -> Iterator[list[T]]:
    """Group consecutive items into chunks, ending each chunk once its total cost reaches `budget`."""
    chunk, chunk_cost = [], 0
    for item in items:
        chunk.append(item)
        chunk_cost += cost_fn(item)
        if chunk_cost >= budget:
            yield chunk
            chunk, chunk_cost = [], 0
    if chunk:
        yield chunk


def align_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Align batch sizes to multiples of `n_rows` (except the last), staying close to the input sizes."""
    buffer = None
    for batch in batches:
        buffer = pa.concat_batches([buffer, batch]) if buffer else batch
        if n_aligned := len(buffer) - len(buffer) % n_rows:
            yield buffer.slice(0, n_aligned)
            buffer = buffer.slice(n_aligned)
    if buffer:
        yield buffer


def rebatch(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of exactly `n_rows`. The last batch may be smaller."""
    for batch in align_batches(batches, n_rows):
        yield from (
            batch.slice(start, n_rows) for start in range(0, len(batch), n_rows)
        )
