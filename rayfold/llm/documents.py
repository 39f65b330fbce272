"""Document keys and helpers for applying keep/drop decisions to documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from rayfold.llm.listed import join_on_key

# Language code for text in an unknown language.
UNDETERMINED = "und"


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def document_key() -> Column:
    """Return a compact composite key that identifies documents even when ids are null or duplicated.

    Keys sort by `doc_id`, nulls last. Rows share a key only if both their id and text match.
    """
    return struct(
        isnull("doc_id").alias("has_no_id"),
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def is_held_out(n_folds: int, fold_index: int) -> Column:
    """Return whether a document is in the given fold, by the CRC-32 of its id as a string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold_index)


def filter_kept_rows(df: DataFrame, key: Column, decisions: DataFrame) -> DataFrame:
    """Return one row per kept key, given `decisions` with the `key` and `kept` flag of every row.

    Only dropped and duplicated keys are joined, which avoids shuffling the other rows. Rows that share a kept key
    are deduplicated by keeping the one with the smallest JSON representation of all columns.
    """
    dropped_keys = decisions.filter("NOT kept").select("key")
    duplicate_keys = (
        decisions.filter("kept")
        .groupBy("key")
        .count()
        .filter("count > 1")
        .select("key")
    )
    if duplicate_keys.isEmpty():
        return join_on_key(df, key, dropped_keys, "left_anti")
    duplicate_rows = join_on_key(df, key, duplicate_keys).select(
        key.alias("key"), struct("*").alias("row")
    )
    deduplicated = (
        duplicate_rows.groupBy("key")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )
    return join_on_key(df, key, dropped_keys.union(duplicate_keys), "left_anti").union(
        deduplicated
    )
