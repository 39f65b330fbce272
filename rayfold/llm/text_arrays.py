"""Helpers for processing Arrow text columns as NumPy byte buffers, in batches of bounded size."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes and the n + 1 offsets. `texts` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array from the slices of `data` between consecutive byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each `text` column holds at most `max_bytes`. An oversized text gets its own batch."""
    for batch in filter(len, batches):
        _, offsets = to_byte_buffer(batch["text"])
        start = 0
        while start < len(batch):
            stop = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def group_batches(
    batches: Iterable[pa.RecordBatch], by: Sequence[str]
) -> Iterator[tuple[tuple[pa.Scalar, ...], pa.RecordBatch]]:
    """Group the rows within each batch by the `by` columns, yielding `(key values, rows)` for each group."""
    for batch in batches:
        indexed = pa.table(
            batch.select(by).append_column("row", pa.array(np.arange(len(batch))))
        )
        for *key_values, row_indices in zip(
            *indexed.group_by(by, use_threads=False)
            .aggregate([("row", "list")])
            .columns
        ):
            yield tuple(key_values), batch.take(row_indices.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of `lengths`: the start offset of each element, followed by the total length."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)
