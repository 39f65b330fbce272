"""Order-dependent aggregates that avoid collecting an entire group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the latest row per key by `time_col`. Rows with the same key and time must be exact duplicates.

    Uses an aggregate so that partial aggregation deduplicates keys before the shuffle.
    """
    value_exprs = [
        f"max_by({name}, {time_col}) AS {name}"
        for name in df.columns
        if name not in (*keys, time_col)
    ]
    return df.groupBy(*keys).agg(
        *map(F.expr, [*value_exprs, f"max({time_col}) AS {time_col}"])
    )


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[str],
    sum_exprs: Mapping[str, str],
) -> DataFrame:
    """Add `group_size` and each expression's cumulative sum within the group, including the current row.

    `sum_exprs` maps output column names to SQL expressions. `block` splits a group into blocks of bounded size
    and must be non-decreasing in `order_by`. Windows are partitioned by block. Each block starts with an extra
    offset row, derived from the block totals, that holds the sums of all preceding blocks.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    cumulative_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    prior_blocks_window = f"{partition_clause} ORDER BY _block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    block_window = f"{partition_clause}, _block ORDER BY _group_size NULLS LAST, {', '.join(order_by)} {cumulative_frame}"

    values_df = df.withColumns(
        {
            "_block": block,
            **{f"_{name}": F.expr(expr) for name, expr in sum_exprs.items()},
        }
    )
    offsets_df = (
        values_df.groupBy(*keys, "_block")
        .agg(
            F.expr("count(*) AS _size"),
            *(F.expr(f"sum(_{name}) AS _{name}") for name in sum_exprs),
        )
        .selectExpr(
            *keys,
            "_block",
            f"sum(_size) OVER ({partition_clause}) AS _group_size",
            *(
                f"sum(_{name}) OVER ({prior_blocks_window}) AS _{name}"
                for name in sum_exprs
            ),
        )
    )
    return (
        values_df.unionByName(offsets_df, allowMissingColumns=True)
        .selectExpr(
            *df.columns,
            "_group_size",
            f"max(_group_size) OVER ({block_window}) AS group_size",
            *(f"sum(_{name}) OVER ({block_window}) AS {name}" for name in sum_exprs),
        )
        .filter("_group_size IS NULL")
        .drop("_group_size")
    )
