"""Skew-resistant joins for manifests in which a single patient or path accounts for many rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    concat_ws,
    explode,
    expr,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from rayfold.runtime import default_partition_count, partition_count_for_rows

# Lower bound on the target number of rows per split of a hot key.
MIN_PIECE_ROWS = 100

# Limits on the data sent to every task: salted keys, inlined variants and broadcast key bytes.
MAX_HOT_KEYS = 256
MAX_INLINE_VARIANTS = 10_000
MAX_BROADCAST_BYTES = 32 << 20

# Splits are hash-partitioned, so they must be small to distribute evenly.
# A key is hot once it fills about a quarter of a partition.
_SPLITS_PER_PARTITION = 64
_HOT_KEY_MIN_SPLITS = 16

_SKETCH_ITEMS = 8192
_BLOOM_FILTER_WORDS = 1 << 20
_ROW_OVERHEAD_BYTES = 64


def find_hot_keys(df: DataFrame, key: str) -> tuple[int, dict[int, int]]:
    """Return the row count and a mapping from each hot key's hash to the number of splits it needs.

    Uses a fixed-size frequent-items sketch, so the column is scanned once and no rows are shuffled.
    """
    sketch_sql = f"approx_top_k(xxhash64({key}), {MAX_HOT_KEYS}, {_SKETCH_ITEMS})"
    n_rows, top_keys = df.selectExpr("count(*)", sketch_sql).first()
    rows_per_split = max(
        n_rows / default_partition_count(df.sparkSession) / _SPLITS_PER_PARTITION,
        MIN_PIECE_ROWS,
    )
    split_counts = {
        key_hash: math.ceil(count / rows_per_split)
        for key_hash, count in top_keys or []
    }
    return n_rows, {
        key_hash: n_splits
        for key_hash, n_splits in split_counts.items()
        if n_splits >= _HOT_KEY_MIN_SPLITS
    }


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    also_on: Sequence[str] = (),
    rows_per_task: int | None = None,
    n_tasks: int | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `df`, which may be skewed on `key`, to a `lookup_df` with few rows per key.

    Rows with a hot key are salted across partitions and the matching lookup rows are replicated for each salt;
    other keys join normally. `how` must be `inner`, `left`, `left_semi` or `left_anti`, and the join key must
    have the same type on both sides.

    Set `rows_per_task`, the minimum rows worth a task, when downstream work is expensive relative to data size.
    Set `n_tasks`, the number of partitions, when the lookup table dominates the data size.
    Set `keys_from`, a cheaper table with the same keys for hot key detection, when `df` is expensive to compute.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would report the copies of a lookup row")
    join_keys = [key, *also_on]
    n_rows, split_counts = find_hot_keys(df if keys_from is None else keys_from, key)
    if split_counts:
        n_salts = _salt_count(key, split_counts)
        df = _assign_salts(df, n_salts)
        lookup_df = _replicate_for_salts(lookup_df, n_salts)
        join_keys = [*join_keys, "_salt"]
    if rows_per_task:
        n_tasks = partition_count_for_rows(df.sparkSession, n_rows, rows_per_task)
    if n_tasks:
        df = df.repartition(n_tasks, *join_keys)
        lookup_df = lookup_df.repartition(n_tasks, *join_keys)
    if n_tasks or (split_counts and how == "inner"):
        # Force a sort-merge join: broadcasting `df` would put all of a hot key's rows in the task that reads
        # its lookup row.
        lookup_df = lookup_df.hint("merge")
    return df.join(lookup_df, join_keys, how).drop("_salt")


def fits_broadcast(keys_df: DataFrame) -> bool:
    """Scan a DataFrame of string and numeric columns to check whether it fits within `MAX_BROADCAST_BYTES`."""
    row_bytes = octet_length(concat_ws("", *keys_df.columns)) + _ROW_OVERHEAD_BYTES
    return (keys_df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left semi join a large table to the distinct keys in `keys_df`, on all columns of `keys_df`.

    If the keys fit the broadcast limit, they are broadcast to avoid shuffling the large table.
    Otherwise both sides are shuffled.
    """
    return df.join(
        broadcast(keys_df) if fits_broadcast(keys_df) else keys_df,
        keys_df.columns,
        "left_semi",
    )


def bloom_filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is in `keys_df`, allowing false positives, without shuffling `df`.

    The keys are hashed into a fixed-size bitmap that is broadcast, so `keys_df` can be any size.
    """
    word_no = expr(f"pmod(xxhash64({key}), {_BLOOM_FILTER_WORDS})")
    bit_mask = expr(f"shiftleft(1L, int(shiftrightunsigned(xxhash64({key}), 58)))")
    bitmap_df = keys_df.groupBy(word_no.alias("_word_no")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_no == col("_word_no")) & (
        bit_mask.bitwiseAND(col("_bits")) != 0
    )
    return df.join(broadcast(bitmap_df), might_contain, "left_semi")


def cross_join_variants(df: DataFrame, variants_df: DataFrame) -> DataFrame:
    """Cross join `df` with the variants of a job, such as its label policies or runs.

    Up to `MAX_INLINE_VARIANTS` variants are inlined as a literal, which avoids a shuffle. Larger sets are
    replicated across a fixed number of salts, and each row is shuffled to one salt.
    """
    json_rows = (
        variants_df.select(to_json(struct("*")))
        .limit(MAX_INLINE_VARIANTS + 1)
        .collect()
    )
    if len(json_rows) <= MAX_INLINE_VARIANTS:
        json_array = f"[{','.join(variant for (variant,) in json_rows)}]"
        return df.select(
            "*", inline(from_json(lit(json_array), ArrayType(variants_df.schema)))
        )
    n_salts = lit(default_partition_count(df.sparkSession))
    return (
        _assign_salts(df, n_salts)
        .join(_replicate_for_salts(variants_df, n_salts), "_salt")
        .drop("_salt")
    )


def _salt_count(key: str, split_counts: dict[int, int]) -> Column:
    map_entries = ", ".join(
        f"{key_hash}L, {n_splits}" for key_hash, n_splits in split_counts.items()
    )
    return expr(f"coalesce(map({map_entries})[xxhash64({key})], 1)")


def _assign_salts(df: DataFrame, n_salts: Column) -> DataFrame:
    """Assign salts round-robin so even duplicate rows are spread out. The local sort keeps retries deterministic."""
    sorted_df = df.sortWithinPartitions(xxhash64(*df.columns), *df.columns)
    sequence_no = spark_partition_id() + monotonically_increasing_id()
    return sorted_df.withColumn("_salt", (sequence_no % n_salts).cast("int"))


def _replicate_for_salts(df: DataFrame, n_salts: Column) -> DataFrame:
    return df.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
