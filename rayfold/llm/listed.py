"""Join documents to a lookup table covering a subset of their keys, while avoiding a shuffle of unmatched rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from rayfold.llm.frames import is_broadcastable, make_unique_column_name

# Maximum size, in 64-bit words, of the Bloom filter used when the lookup is too large to broadcast.
FILTER_WORDS = 1 << 20


def join_on_key(
    df: DataFrame, key: Column, lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `df` on `key` to the first column of `lookup`, which must have the same type and is not returned.

    `how` is `inner`, `left` or `left_anti`. Null keys never match. The lookup is broadcast if its measured size
    allows. Otherwise a Bloom filter of its keys is broadcast, and only rows that pass it are shuffled for the exact
    join. The remaining rows cannot match, and are read in a second scan if the join type returns them.
    """
    if how not in ("inner", "left", "left_anti"):
        raise ValueError(f"a {how} join is not supported")
    key_col = make_unique_column_name(df, "listed_key")
    lookup = lookup.toDF(key_col, *lookup.columns[1:])
    if is_broadcastable(lookup):
        return df.join(broadcast(lookup), key == col(key_col), how).drop(key_col)

    word_idx_col = make_unique_column_name(df, "word_no")
    word_col = make_unique_column_name(df, "word")
    bloom_filter = lookup.groupBy(_word_no(col(key_col)).alias(word_idx_col)).agg(
        bit_or(_bits(col(key_col))).alias(word_col)
    )
    might_match = (
        key.isNotNull()
        & (_word_no(key) == col(word_idx_col))
        & (_bits(key).bitwiseAND(col(word_col)) == _bits(key))
    )
    candidates, unmatched = (
        df.join(broadcast(bloom_filter), might_match, join_type)
        for join_type in ("left_semi", "left_anti")
    )
    joined = candidates.join(lookup, key == col(key_col), how).drop(key_col)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def _word_no(key: Column) -> Column:
    return pmod(xxhash64(key), lit(FILTER_WORDS))


def _bits(key: Column) -> Column:
    """Return the key's two-bit mask within its Bloom filter word. Shifts are modulo 64, so each uses six hash bits."""
    one = lit(1).cast("bigint")
    bit_positions = (
        shiftrightunsigned(xxhash64(key), shift).cast("int") for shift in (52, 58)
    )
    first_bit, second_bit = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    return first_bit.bitwiseOR(second_bit)
