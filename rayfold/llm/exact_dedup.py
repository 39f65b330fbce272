"""Exact deduplication using a tree merge of sorted digest runs, implemented entirely in Spark SQL."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    pmod,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from rayfold.llm.documents import document_key, filter_kept_rows, sanitized_text
from rayfold.llm.frames import join_skewed_lookup, materialize
from rayfold.llm.listed import join_on_key
from rayfold.runtime import default_partition_count

# Entries are merged only if both the digest and a second, independent hash of the text (`witness`) match.
_CONTENT_KEY_COLUMNS = ("digest", "witness")


def without_whitespace(text: Column) -> Column:
    """Remove all spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
    return regexp_replace(text, r"[\x20\x09-\x0D]", "")


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded text."""
    return unhex(sha2(text, 256))


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_whitespace,
    digest: Callable[[Column], Column] = sha256,
    fan_in: int = 8,
) -> DataFrame:
    """Return `doc_id`, `keep_id` (the retained document), `group_size`, `kept`, `digest` and `key` for every row.

    Texts are duplicates if they are identical after normalisation; null text is treated as empty. Each group keeps
    the text with the most code points, breaking ties by smallest `doc_id`, nulls last. Rows with the same id and
    text are reported and counted individually and get the same decision. Empty input produces empty output. Texts
    are compared in full regardless of length, and other columns are ignored regardless of name.

    Only digests are shuffled to find the groups. Texts within each group are then compared byte for byte, so a
    collision on both hashes raises an error instead of silently dropping a document.
    """
    texts = docs.select(
        document_key().alias("key"),
        length(sanitized_text()).alias("n_chars"),
        normalise(sanitized_text()).alias("normal"),
    )
    hashes = {"digest": digest(col("normal")), "witness": xxhash64("normal")}
    entries = materialize(texts.withColumns(hashes).drop("normal"), "digests")
    groups = merge_digest_runs(
        entries, default_partition_count(docs.sparkSession), fan_in
    ).filter("group_size > 1")
    content_key = struct(*_CONTENT_KEY_COLUMNS).alias("content")
    groups = materialize(
        groups.select(content_key, col("best.key").alias("keep_key"), "group_size"),
        "digest-groups",
    )
    members = join_skewed_lookup(
        entries.select(content_key, "key"), groups, "content", "left"
    )
    _check_digest_collisions(
        docs, normalise, members.filter("group_size > 1").select("key", "content")
    )

    keep_key = coalesce("keep_key", "key")
    return members.select(
        "key.doc_id",
        keep_key["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_key == col("key")).alias("kept"),
        "content.digest",
        "key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, unmodified. Repeats of a kept row are returned only once."""
    return filter_kept_rows(docs, document_key(), find_exact_duplicates(docs))


def merge_digest_runs(entries: DataFrame, n_runs: int, fan_in: int) -> DataFrame:
    """Aggregate the entries to one row per content key, with its `best` entry and `group_size`.

    Each partition first sorts its entries into a run. In each binomial round, partitions whose ids differ in one
    bit exchange the halves of their runs that belong to the other and merge the result. `fan_in`, a power of two,
    combines several rounds into one shuffle with a multiway merge. Each digest bucket is thus reduced along a
    binomial tree to the partition that owns it, and partitions stay balanced. A text contributes at most `fan_in`
    entries to a merge, however many duplicates it has.
    """
    if fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError(f"the fan-in must be a power of two above 1, not {fan_in}")
    n_runs = 1 << (n_runs - 1).bit_length()
    leaves = entries.select(
        pmod(F.hash("key", spark_partition_id()), lit(n_runs)).alias("run"),
        *_CONTENT_KEY_COLUMNS,
        struct((-col("n_chars")).alias("shortness"), "key").alias("best"),
        lit(1).alias("group_size"),
    )
    runs = _shuffle_and_merge(leaves, n_runs)
    n_merged = 1
    while n_merged < n_runs:
        n_merged = min(n_merged * fan_in, n_runs)
        target_run = (
            col("run") - col("run") % n_merged + pmod(F.hash("digest"), lit(n_merged))
        )
        runs = _shuffle_and_merge(runs.withColumn("run", target_run), n_runs)
    return runs.drop("run")


def _shuffle_and_merge(runs: DataFrame, n_runs: int) -> DataFrame:
    """Repartition by `run`, sort each partition by digest and aggregate entries with the same content key."""
    sorted_runs = runs.repartitionById(n_runs, "run").sortWithinPartitions(
        *_CONTENT_KEY_COLUMNS, "run"
    )
    return sorted_runs.groupBy(*_CONTENT_KEY_COLUMNS, "run").agg(
        F.min("best").alias("best"), F.sum("group_size").alias("group_size")
    )


def _check_digest_collisions(
    docs: DataFrame, normalise: Callable[[Column], Column], duplicates: DataFrame
) -> None:
    texts = join_on_key(
        docs.select(document_key().alias("key"), "text"),
        col("key"),
        duplicates.distinct(),
    )
    distinct_texts = texts.select("content", normalise(sanitized_text())).distinct()
    if (
        collision := distinct_texts.groupBy("content")
        .count()
        .filter("count > 1")
        .first()
    ):
        raise ValueError(
            f"different texts share the digest {collision.content.digest.hex()} and its witness"
        )
