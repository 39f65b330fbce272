"""Helpers for materializing, repartitioning, sampling and joining DataFrames of unknown size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    log2,
    octet_length,
    to_json,
    xxhash64,
)

from rayfold.functions.draws import uniform
from rayfold.operators.joins import skew_join
from rayfold.runtime import estimate_scan_bytes, create_scratch_dir
from rayfold.sources.tables import materialize_table

MAX_BROADCAST_BYTES = 32 << 20

_BYTES_PER_FIELD = 32

# Spark assigns at least 4 MB to a scan task, but text processing is expensive enough to justify much smaller tasks.
_SCAN_BYTES_PER_TASK = 4 << 20
_TEXT_BYTES_PER_TASK = 256 << 10

_BINS_PER_DOUBLING = 8


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as a new table in shared storage, so it is computed once and survives executor loss."""
    return materialize_table(df, create_scratch_dir(df.sparkSession, label))


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition `df` by `key` if it is too small for its scan to use every core. Larger inputs are not shuffled."""
    n_bytes = estimate_scan_bytes(df)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if _TEXT_BYTES_PER_TASK < n_bytes < n_cores * _SCAN_BYTES_PER_TASK:
        return df.repartition(min(n_cores, n_bytes // _TEXT_BYTES_PER_TASK + 1), key)
    return df


def is_broadcastable(df: DataFrame) -> bool:
    """Measure whether `df` is small enough to broadcast. Arrays are sized as JSON; structs must be small and fixed-size."""
    variable_width_cols = [
        col(name) for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    variable_width_cols += [
        to_json(name) for name, dtype in df.dtypes if dtype.startswith("array")
    ]
    lengths = [coalesce(octet_length(column), lit(0)) for column in variable_width_cols]
    row_bytes = sum(lengths, lit(_BYTES_PER_FIELD * len(df.columns)).cast("bigint"))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size allows. Otherwise the join shuffles, so it should have no hot keys."""
    return broadcast(df) if is_broadcastable(df) else df


def join_skewed_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup` with one row per key. Both inputs should be cheap to scan.

    The lookup is broadcast if its measured size allows. Otherwise hot keys are detected and salted.
    """
    return (
        df.join(broadcast(lookup), key, how)
        if is_broadcastable(lookup)
        else skew_join(df, lookup, key, how)
    )


def filter_most_frequent(df: DataFrame, frequency: Column, limit: int) -> DataFrame:
    """Keep the rows above the lowest frequency threshold that leaves at most `limit`. Frequencies must be positive.

    The threshold comes from a log-scale histogram, which avoids sorting the rows and never splits ties.
    """
    bucket = floor(log2(frequency) * _BINS_PER_DOUBLING)
    remaining = limit
    for bucket_id, n_rows in sorted(df.groupBy(bucket).count().collect(), reverse=True):
        remaining -= n_rows
        if remaining < 0:
            return df.filter(bucket > bucket_id)
    return df


def sample_by_hash(df: DataFrame, key: str, n_rows: int, sample_size: int) -> DataFrame:
    """Deterministically sample about `sample_size` of the `n_rows` rows by key hash, or all rows if there are fewer."""
    return df.filter(uniform(xxhash64(key), "sample") * n_rows < sample_size)


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
