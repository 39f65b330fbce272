"""Near-duplicate detection using the Hamming distance between SimHash fingerprints (Charikar 2002)."""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, nvl

from rayfold.llm.components import connected_components
from rayfold.llm.documents import document_key, filter_kept_rows, sanitized_text
from rayfold.llm.frames import join_skewed_lookup, broadcast_if_small, materialize
from rayfold.llm.vantage_points import link_close_fingerprints
from rayfold.runtime import map_in_arrow

HASH_SEED = 42

# Long texts are shingled in chunks of roughly this many bytes.
STRETCH_BYTES = 1 << 20

_WHITESPACE = re.compile(rb"[\x20\x09-\x0D]")


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes, counting duplicates.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_words` words
    forms a single shingle, and a text with no words has fingerprint 0.
    """
    votes = np.zeros(64, np.int64)
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        votes += 2 * bit_counts - len(hashes)
    return np.packbits(votes > 0).view(np.int64).item()


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's `key` and SimHash `fingerprint`. Null text is treated as empty."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                simhash(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield batch.select(["key"]).append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    texts = docs.select(
        document_key().alias("key"), sanitized_text().cast("binary").alias("text")
    )
    return map_in_arrow(
        texts,
        fingerprint_batches,
        f"key {dict(texts.dtypes)['key']}, fingerprint bigint",
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id`, a `kept` flag and `key` for every input row.

    Documents are linked if their fingerprints differ in at most `max_distance` bits. Each connected component is
    identified by its smallest `doc_id` (nulls last), and that document is kept. Null, empty and blank texts all have
    fingerprint 0. Rows with the same id and text are each reported, with the same result. Empty input produces empty
    output. Fingerprints are deduplicated before the search, so repeats do not add to its cost. Texts are never
    truncated, and other columns are ignored regardless of their names.
    """
    fingerprints = materialize(
        fingerprint_documents(docs, shingle_words), "fingerprints"
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("first"), count("*").alias("n")
        ),
        "nodes",
    )
    components = connected_components(
        link_close_fingerprints(nodes.select("fingerprint"), max_distance)
    )

    labeled_nodes = nodes.join(
        broadcast_if_small(components.toDF("fingerprint", "component")),
        "fingerprint",
        "left",
    )
    duplicates = labeled_nodes.filter("n > 1 OR component IS NOT NULL").withColumn(
        "component", nvl("component", "fingerprint")
    )
    duplicates = materialize(duplicates, "shared-fingerprints")
    canonical_keys = materialize(
        duplicates.groupBy("component").agg(F.min("first").alias("keep_key")), "keepers"
    )
    canonical_lookup = join_skewed_lookup(
        duplicates, canonical_keys, "component"
    ).select("fingerprint", "keep_key")

    keep_key = coalesce("keep_key", "key")
    return join_skewed_lookup(
        fingerprints, canonical_lookup, "fingerprint", "left"
    ).select(
        "key.doc_id",
        "fingerprint",
        keep_key["doc_id"].alias("component_id"),
        (keep_key == col("key")).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the input rows kept by `find_near_duplicates`, unchanged. Exact duplicates of a kept row appear once."""
    return filter_kept_rows(
        docs, document_key(), find_near_duplicates(docs, shingle_words, max_distance)
    )


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    words, start, has_shingle = [], 0, False
    while start < len(text):
        separator = _WHITESPACE.search(text, start + STRETCH_BYTES)
        stop = separator.end() if separator else len(text)
        words += text[start:stop].lower().split()
        start = stop
        if len(words) >= shingle_words:
            yield map(
                b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
            )
            words = words[len(words) - shingle_words + 1 :]
            has_shingle = True
    if words and not has_shingle:
        yield iter([b" ".join(words)])
