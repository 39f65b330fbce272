"""Sufficient statistics per group and finding for computing loss, F1 and all exact AUC variants.

Input rows have `targets` and `scores` vectors, and a cell is one (row, finding) pair. A target is 1, 0, soft
(between 0 and 1) or null, which excludes the cell. The formulas in `rayfold.functions.scores` use these columns:

- `n`, `n_positive`, `n_negative`, `n_soft`: cell counts, in total and by target type;
- `tn`, `fp`, `fn`, `tp`: confusion matrix counts for cells with a hard target;
- `wins`: the Mann-Whitney U statistic (positive-negative pairs where the positive scores higher; ties count 0.5);
- `positives_at_one`, `negatives_at_zero`: counts of cells that tie with masked targets and sentinels;
- `loss_sum`: the summed cross-entropy.

`wins` requires sorted scores. Groups known to be small are ranked with NumPy in a single task. All others
use a distributed sort, so neither a group nor a set of tied scores has to fit in memory.
"""

import operator
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, posexplode, spark_partition_id, when
from pyspark.sql.types import StructType

from rayfold.functions.scores import bce_loss
from rayfold.kernels import metrics
from rayfold.kernels.arrays import rebatch, to_matrix
from rayfold.runtime import map_in_arrow, ship_package

# Maximum rows per group that a task ranks in memory (about 150 MB of working memory).
MAX_TASK_ROWS = 1 << 18

# Maximum rows per mini-batch that can be packed into a single row.
MAX_PACKED_ROWS = 1024

_MAX_LISTED_GROUPS = 32
_BATCHES_PER_STEP = 64
_CELLS_PER_STEP = 1 << 16

_COUNT_CONDITIONS = {
    "n_positive": "target = 1",
    "n_negative": "target = 0",
    "n_soft": "target NOT IN (0, 1)",
    "tp": f"target = 1 AND score > {metrics.THRESHOLD}D",
    "fp": f"target = 0 AND score > {metrics.THRESHOLD}D",
    "positives_at_one": "target = 1 AND score = 1",
    "negatives_at_zero": "target = 0 AND score = 0",
}
_SUM_COLUMNS = (*_COUNT_CONDITIONS, "loss_sum", "wins")


def explode_to_cells(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode to one row per input row and finding, with the keys, `finding_no`, `target` and `score`."""
    exploded_df = df.select(
        *keys, "scores", posexplode("targets").alias("finding_no", "target")
    )
    return exploded_df.selectExpr(
        *keys, "finding_no", "target", "scores[finding_no] AS score"
    )


def build_large_group_predicate(df: DataFrame, keys: Sequence[str]) -> Column | bool:
    """Build a key predicate that matches every group with more than `MAX_TASK_ROWS` rows, and possibly others."""
    large_groups = (
        df.groupBy(*keys)
        .count()
        .where(col("count") > MAX_TASK_ROWS)
        .limit(_MAX_LISTED_GROUPS + 1)
        .collect()
    )
    if not large_groups or len(large_groups) > _MAX_LISTED_GROUPS:
        return bool(large_groups)
    predicates = (
        reduce(operator.and_, (col(key).eqNullSafe(group[key]) for key in keys))
        for group in large_groups
    )
    return reduce(operator.or_, predicates)


def compute_group_stats(
    df: DataFrame,
    keys: Sequence[str],
    is_large: Column | bool = True,
    row_keys: Sequence[str] = (),
) -> DataFrame:
    """Compute statistics per group and `finding_no`. Groups not matching `is_large` must not exceed `MAX_TASK_ROWS`.

    If `row_keys` is given, rows are deduplicated on those columns within each group.
    """

    def deduplicate(subset_df: DataFrame) -> DataFrame:
        return (
            subset_df.dropDuplicates([*keys, *row_keys]) if row_keys else subset_df
        ).select(*keys, "targets", "scores")

    df = df.select(*keys, *row_keys, "targets", "scores")
    stats_dfs = []
    if is_large is not False:
        stats_dfs.append(
            _compute_stats_by_sorting(deduplicate(df.where(lit(is_large))), keys)
        )
    if is_large is not True:
        small_groups_df = df.where(~lit(is_large)).repartition(*keys)
        stats_dfs.append(_compute_stats_in_arrow(deduplicate(small_groups_df), keys))
    return _add_derived_counts(reduce(DataFrame.unionByName, stats_dfs))


def compute_bounded_group_stats(
    df: DataFrame, keys: Sequence[str], max_group_rows: int
) -> DataFrame:
    """Run `compute_group_stats` on groups known to have at most `max_group_rows` rows."""
    return compute_group_stats(df, keys, max_group_rows > MAX_TASK_ROWS)


def compute_batch_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute statistics per mini-batch, deduplicating rows on the keys and `slot_no`.

    A single aggregation deduplicates and packs each batch, so tasks can rank many batches at once.
    The batch size limit is checked on `slot_no`, which lets the filter use Parquet statistics. Only
    oversized batches fall back to the distributed sort used for large groups.
    """
    oversized_keys = df.where(f"slot_no < 0 OR slot_no >= {MAX_PACKED_ROWS}").select(
        *keys
    )
    if oversized_keys.isEmpty():
        return _compute_packed_stats(df, keys)
    large_df, small_df = (
        df.join(oversized_keys.distinct(), list(keys), how)
        for how in ("left_semi", "left_anti")
    )
    return _compute_packed_stats(small_df, keys).unionByName(
        compute_group_stats(large_df, keys, row_keys=["slot_no"])
    )


def evaluate_batches(batched_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `batch_size`, `n_cells`, `loss`, `auc` and `finding_aucs` for each batch from `assign_batches`.

    Cells with a null target are excluded, and each finding is weighted by its remaining cell count. Metrics
    with no cells are null.
    """
    keys = [*by, "batch_no"]

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch(batches, _BATCHES_PER_STEP):
            stats = metrics.tally(
                *(
                    _to_padded_array(chunk["slots"], name)
                    for name in ("targets", "scores")
                )
            )
            n = stats["n_positive"] + stats["n_negative"] + stats["n_soft"]
            aucs, n_cells = metrics.penalized_auc(stats), n.sum(axis=1)
            sums = stats["loss_sum"].sum(axis=1), np.nansum(aucs * n, axis=1)
            means = (
                pa.array(total / np.maximum(n_cells, 1), mask=n_cells == 0)
                for total in sums
            )
            finding_aucs = pa.array(
                list(aucs), pa.list_(pa.float64()), from_pandas=True
            )
            sizes = chunk["slots"].value_lengths(), n_cells
            yield pa.record_batch(
                [*chunk.select(keys).columns, *sizes, *means, finding_aucs],
                names=schema.names,
            )

    metrics_ddl = "batch_size int, n_cells bigint, loss double, auc double, finding_aucs array<double>"
    schema = StructType(
        [*(batched_df.schema[key] for key in keys), *StructType.fromDDL(metrics_ddl)]
    )
    packed_df = batched_df.groupBy(*keys).agg(
        expr("sort_array(collect_list(struct(slot_no, targets, scores))) AS slots")
    )
    return map_in_arrow(packed_df, evaluate_partition, schema)


def _compute_packed_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BATCHES_PER_STEP):
                chunk = batch.slice(start, _BATCHES_PER_STEP)
                targets, scores = (
                    _to_padded_array(chunk["slots"], name)
                    for name in ("targets", "scores")
                )
                yield _build_stats_batch(chunk.select(keys), targets, scores)

    packed_df = df.groupBy(*keys).agg(
        expr("collect_set(struct(slot_no, targets, scores)) AS slots")
    )
    return _add_derived_counts(
        map_in_arrow(packed_df, process_partition, _build_stats_schema(df, keys))
    )


def _add_derived_counts(stats_df: DataFrame) -> DataFrame:
    return stats_df.selectExpr(
        "*",
        "n_positive + n_negative + n_soft AS n",
        "n_negative - fp AS tn",
        "n_positive - tp AS fn",
    )


def _build_stats_schema(df: DataFrame, keys: Sequence[str]) -> StructType:
    stats_ddl = ", ".join(
        f"{name} {'bigint' if name in _COUNT_CONDITIONS else 'double'}"
        for name in _SUM_COLUMNS
    )
    return StructType(
        [
            *(df.schema[key] for key in keys),
            *StructType.fromDDL(f"finding_no int, {stats_ddl}"),
        ]
    )


def _to_padded_array(slots: pa.ListArray, field_name: str) -> np.ndarray:
    """Convert a vector field of packed batches to a NaN-padded array of shape (batch, finding, slot)."""
    sizes = slots.value_lengths().to_numpy()
    values = to_matrix(slots.flatten().field(field_name))
    padded = np.full((len(sizes), sizes.max(), values.shape[1]), np.nan, values.dtype)
    padded[np.arange(sizes.max()) < sizes[:, None]] = values
    return np.ascontiguousarray(padded.swapaxes(1, 2))


def _build_stats_batch(
    group_keys: pa.RecordBatch | pa.Table, targets: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch | pa.Table:
    """Compute statistics from (group, finding, row) arrays, in chunks of findings, and attach the group keys."""
    n_groups, n_findings, _ = targets.shape
    n_chunks = min(targets.size // _CELLS_PER_STEP + 1, n_findings)
    chunk_stats = list(
        map(
            metrics.tally,
            np.array_split(targets, n_chunks, axis=1),
            np.array_split(scores, n_chunks, axis=1),
        )
    )
    group_nos, finding_nos = np.divmod(
        np.arange(n_groups * n_findings, dtype=np.int32), n_findings
    )
    result = group_keys.take(group_nos).append_column(
        "finding_no", pa.array(finding_nos)
    )
    for name in _SUM_COLUMNS:
        result = result.append_column(
            name, pa.array(np.hstack([stats[name] for stats in chunk_stats]).ravel())
        )
    return result


def _compute_stats_in_arrow(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    def process_group(group: pa.Table) -> pa.Table:
        targets, scores = (
            np.ascontiguousarray(to_matrix(group[name]).T)[None]
            for name in ("targets", "scores")
        )
        return _build_stats_batch(group.select(keys).slice(0, 1), targets, scores)

    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(process_group, _build_stats_schema(df, keys))


def _compute_stats_by_sorting(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute statistics using rank sums over one range-partitioned sort, entirely in Spark-generated code.

    Each positive is emitted twice, once before and once after the negatives with the same score. Counting the
    negatives preceding both entries gives twice its `wins`, so ties need no grouping, and salting can spread a
    skewed score over many partitions. Each partition produces one partial aggregate per group. These are
    then combined by a window over at most one row per partition.
    """
    group_keys = [*keys, "finding_no"]
    sort_keys = [*group_keys, "place", "side"]
    # Soft and null targets sort after all scores, so they never precede a positive.
    entries_df = explode_to_cells(df, keys).selectExpr(
        "*",
        "IF(target IN (0, 1), score, 2) AS place",
        "explode(IF(target = 1, array(-1, 1), array(0))) AS side",
    )
    # The low 33 bits of monotonically_increasing_id() are the row number within the partition.
    ranked_df = (
        entries_df.withColumn("salt", spark_partition_id())
        .repartitionByRange(*sort_keys, "salt")
        .sortWithinPartitions(*sort_keys)
        .selectExpr(
            "*",
            "spark_partition_id() AS stretch",
            "monotonically_increasing_id() % shiftleft(1L, 33) AS rank",
        )
    )
    is_first_entry = col("side") <= 0
    partition_stats = ranked_df.groupBy(*group_keys, "stretch").agg(
        *(
            expr(f"count_if(side <= 0 AND {condition}) AS {name}")
            for name, condition in _COUNT_CONDITIONS.items()
        ),
        F.sum(when(is_first_entry, bce_loss(col("target"), col("score")))).alias(
            "loss_sum"
        ),
        expr("min(rank) AS first_rank"),
        expr("count_if(side != 0) AS n_entries"),
        expr("sum(IF(side = 0, 0, rank)) AS rank_sum"),
    )
    preceding_window = f"PARTITION BY {', '.join(group_keys)} ORDER BY stretch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    within_partition_pairs = (
        "rank_sum - n_entries * first_rank - n_entries * (n_entries - 1) DIV 2"
    )
    cross_partition_pairs = (
        f"double(n_entries) * coalesce(sum(n_negative) OVER ({preceding_window}), 0)"
    )
    u_statistic = f"({within_partition_pairs} + {cross_partition_pairs}) / 2"
    agg_exprs = (expr(f"coalesce(sum({name}), 0) AS {name}") for name in _SUM_COLUMNS)
    return (
        partition_stats.withColumn("wins", expr(u_statistic))
        .groupBy(*group_keys)
        .agg(*agg_exprs)
    )
