"""Integer encoding and corpus-level counting of byte n-grams.

An n-gram is encoded as a big-endian integer: a 0x01 marker byte followed by its n bytes. This gives n-grams of up
to seven bytes unique ids without hashing, and `gram >> 8` is the context of the last byte. Each text is left-padded
and terminated with an end-of-text marker, so every byte, including the marker, has a full-length context.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, explode, lit
from pyspark.sql.types import StructType

from rayfold.llm.documents import sanitized_text
from rayfold.llm.text_arrays import (
    group_batches,
    split_batches_by_bytes,
    to_byte_buffer,
)
from rayfold.runtime import map_in_arrow

# The padding and end-of-text bytes never occur in valid UTF-8.
PADDING = 0xFE
END_OF_TEXT = 0xFF
N_SYMBOLS = 256
MAX_NGRAM_LENGTH = 7

# Code lengths are summed in fixed point (units of 2**-24 bit), so the result is independent of summation order.
UNITS_PER_BIT = 1 << 24

# Per-task limits: n-grams processed per window, and partial counts buffered before a flush.
WINDOW_GRAMS = 1 << 20
MAX_BUFFERED_COUNTS = 1 << 21


class NgramWindow(NamedTuple):
    """Consecutive n-grams from the texts at `rows`. `starts` holds each text's offset into `grams`."""

    rows: slice
    starts: np.ndarray
    grams: np.ndarray


def ngram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    """Truncate each n-gram to its last `length` bytes."""
    return ngrams & (N_SYMBOLS**length - 1) | N_SYMBOLS**length


def suffix(ngram: Column, length: Column | int) -> Column:
    """Truncate an n-gram to its last `length` bytes. Column equivalent of `ngram_suffix`."""
    marker = call_function("shiftleft", lit(1).cast("bigint"), lit(length) * 8)
    return ngram % marker + marker


def explode_suffixes(ngrams: DataFrame, max_length: int) -> DataFrame:
    """Explode each row into one row per `length` from 1 to `max_length`, with `gram` truncated to that suffix."""
    lengths = explode(lit(list(range(1, max_length + 1))))
    return ngrams.withColumn("length", lengths).withColumn(
        "gram", suffix(col("gram"), col("length"))
    )


def iter_ngram_windows(texts: pa.Array, length: int) -> Iterator[NgramWindow]:
    """Yield windows with one n-gram per byte and per end-of-text marker. Long texts span multiple windows."""
    row_offset = 0
    for batch in split_batches_by_bytes(
        [pa.record_batch({"text": texts})], WINDOW_GRAMS
    ):
        for rows, starts, ngrams in _iter_batch_windows(batch["text"], length):
            yield NgramWindow(
                slice(row_offset + rows.start, row_offset + rows.stop), starts, ngrams
            )
        row_offset += len(batch)


def _iter_batch_windows(texts: pa.Array, length: int) -> Iterator[NgramWindow]:
    prefix, terminator, separator = pa.array(
        [bytes([PADDING] * (length - 1)), bytes([END_OF_TEXT]), b""], pa.large_binary()
    )
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(
            prefix, texts.cast(pa.large_binary()), terminator, separator
        )
    )
    ngram_offsets = offsets - (length - 1) * np.arange(len(offsets))
    for start in range(0, ngram_offsets[-1], WINDOW_GRAMS):
        stop = min(start + WINDOW_GRAMS, ngram_offsets[-1])
        rows = slice(
            int(np.searchsorted(ngram_offsets, start, "right")) - 1,
            int(np.searchsorted(ngram_offsets, stop)),
        )
        segment = data[
            start + (length - 1) * rows.start : stop + (length - 1) * rows.stop
        ]
        padded = np.concatenate([np.zeros(8 - length, np.uint8), segment])
        sliding_words = np.ndarray(len(segment) - length + 1, ">i8", padded, strides=1)
        ngrams = ngram_suffix(sliding_words, length)[segment[length - 1 :] != PADDING]
        yield NgramWindow(rows, np.maximum(ngram_offsets[rows] - start, 0), ngrams)


def count_ngrams(docs: DataFrame, length: int, by: Sequence[str]) -> DataFrame:
    """Return the `count` of each `gram` over the full texts, grouped by the `by` columns.

    Counts are pre-aggregated map-side, so frequent n-grams do not skew the shuffle.
    """
    if not 1 <= length <= MAX_NGRAM_LENGTH:
        raise ValueError(
            f"grams must be 1 to {MAX_NGRAM_LENGTH} bytes long, not {length}"
        )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = defaultdict(list)
        for group_key, batch in group_batches(batches, by):
            for window in iter_ngram_windows(batch["text"], length):
                buffered[group_key].append(
                    pa.table(
                        np.unique(window.grams, return_counts=True), ["gram", "count"]
                    )
                )
                if (
                    sum(len(table) for tables in buffered.values() for table in tables)
                    > MAX_BUFFERED_COUNTS
                ):
                    yield from _flush_counts(buffered, by)
        yield from _flush_counts(buffered, by)

    texts = docs.select(*by, sanitized_text().alias("text"))
    schema = (
        StructType([texts.schema[name] for name in by])
        .add("gram", "long")
        .add("count", "long")
    )
    return (
        map_in_arrow(texts, count_batches, schema)
        .groupBy(*by, "gram")
        .agg(F.sum("count").alias("count"))
    )


def _flush_counts(
    buffered: dict[tuple, list[pa.Table]], by: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    while buffered:
        group_key, tables = buffered.popitem()
        counts = (
            pa.concat_tables(tables)
            .group_by("gram", use_threads=False)
            .aggregate([("count", "sum")])
        )
        columns = [
            *(pa.repeat(value, len(counts)) for value in group_key),
            *counts.columns,
        ]
        yield from pa.table(columns, [*by, "gram", "count"]).to_batches()
