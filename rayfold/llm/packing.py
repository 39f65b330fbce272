"""Sequence packing by power-of-two decomposition (Pouransari et al. 2024).

Each document is split into chunks by the binary representation of its length, and chunks are bucketed by length.
Each chunk is its own sequence and each batch comes from one bucket, so there is no padding and no sequence crosses
a document boundary.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, struct, when

from rayfold.functions.draws import make_random_key, uniform
from rayfold.llm.documents import sanitized_text
from rayfold.llm.frames import materialize
from rayfold.llm.text_arrays import (
    from_bytes,
    lengths_to_offsets,
    split_batches_by_bytes,
)
from rayfold.llm.tokenizing import load_tokenizer
from rayfold.operators.ordered import running_sums
from rayfold.runtime import map_in_arrow, default_partition_count
from rayfold.sources import files

# Limits the amount of text tokenized at once, to bound task memory.
MAX_BATCH_BYTES = 4 << 20

_BLOCKS_PER_TASK = 4
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary"
)


def decompose_documents(
    docs: DataFrame, tokenizer_path: str, max_length: int = 1024, eos_token_id: int = 0
) -> DataFrame:
    """Return one row per chunk: `doc_id`, `start`, `length`, `doc_tokens` and `token_ids` (little-endian uint32).

    Each text is tokenized in full and `eos_token_id` is appended. The tokens are split into as many full chunks of
    `max_length` (a power of two) as possible, then one chunk per set bit of the remaining length, longest first. Null
    or empty text yields only `eos_token_id`. Rows with null or duplicate ids are still processed, and empty input
    produces empty output. Other columns are ignored regardless of their names.

    The tokenizer file can be on any file system that Spark supports, and executors do not need access to it.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(
            f"the longest sequence must be a power of two, not {max_length}"
        )
    spark = docs.sparkSession
    tokenizer_config_bc = spark.sparkContext.broadcast(
        files.read_bytes(spark, tokenizer_path).decode()
    )

    def decompose_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, MAX_BATCH_BYTES):
            token_ids, offsets = load_tokenizer(tokenizer_config_bc.value).encode(
                batch["text"]
            )
            # Workers are reused across tasks, and Arrow's allocator would otherwise retain memory freed by tokenization.
            pa.default_memory_pool().release_unused()
            token_ids = np.insert(token_ids, offsets[1:], eos_token_id).astype(
                "<u4", copy=False
            )
            doc_tokens = np.diff(offsets) + 1
            doc_indices, lengths = _decompose_lengths(doc_tokens, max_length)
            chunk_offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": chunk_offsets[:-1]
                    - lengths_to_offsets(doc_tokens)[doc_indices],
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "token_ids": from_bytes(
                        token_ids.view(np.uint8), chunk_offsets * token_ids.itemsize
                    ).cast(pa.binary()),
                }
            )

    return map_in_arrow(
        docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text")),
        decompose_batches,
        _PIECE_SCHEMA,
    )


def bucket_sequences(
    chunks: DataFrame, batch_tokens: int = 1 << 16, seed: int = 0
) -> DataFrame:
    """Assign each chunk a `sequence_id`, an `offset` in that sequence (always 0) and a `batch_no` within its bucket.

    Each bucket is randomly ordered by a seeded hash. Sequence ids are consecutive from 0, longest sequences first.
    Every batch except a bucket's last holds `batch_tokens` tokens, a power of two no smaller than the longest chunk.
    Row numbers are computed in blocks, so no single task has to process an entire bucket.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset", "batch_no"), "pieces")
    bucket_start_id, n_longer_chunks = lit(0), 0
    for length, n_chunks in sorted(
        chunks.groupBy("length").count().collect(), reverse=True
    ):
        bucket_start_id = when(col("length") == length, n_longer_chunks).otherwise(
            bucket_start_id
        )
        n_longer_chunks += n_chunks

    sort_key = uniform(make_random_key(seed, "doc_id", "start"), "sequence")
    keyed_chunks = chunks.select(
        "length", sort_key.alias("draw"), struct("*").alias("piece")
    )
    block = floor(
        col("draw") * default_partition_count(chunks.sparkSession) * _BLOCKS_PER_TASK
    )
    index_in_bucket = col("n_so_far") - 1
    return running_sums(
        keyed_chunks, ["length"], block, ["draw", "piece"], {"n_so_far": "1"}
    ).select(
        "piece.*",
        (bucket_start_id + index_in_bucket).alias("sequence_id"),
        lit(0).cast("bigint").alias("offset"),
        floor(index_in_bucket * col("length") / batch_tokens).alias("batch_no"),
    )


def _decompose_lengths(
    doc_tokens: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each chunk, in token order."""
    lengths = max_length >> np.arange(max_length.bit_length())
    n_chunks = doc_tokens[:, None] // lengths
    n_chunks[:, 1:] %= 2
    doc_indices, length_indices = np.divmod(
        np.repeat(np.arange(n_chunks.size), n_chunks.ravel()), len(lengths)
    )
    return doc_indices, lengths[length_indices]
